-- Each month of 2014-2016 beside the same month a year earlier: litres over distinct invoice rows,
-- distinct crash cases, and the relative change of each.
WITH s AS (
    SELECT DISTINCT *, CASE WHEN regexp_full_match(sale_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                            THEN try_strptime(sale_date, '%m/%d/%Y')::DATE END AS d
    FROM liquor_invoices
), sm AS (
    SELECT strftime(d, '%Y%m') AS m, SUM(volume_sold_liters) AS volume
    FROM s WHERE d IS NOT NULL AND strftime(d, '%Y%m') BETWEEN '201301' AND '201612' GROUP BY 1
), cm AS (
    SELECT strftime(d, '%Y%m') AS m, COUNT(DISTINCT case_number) AS cases
    FROM (SELECT case_number, CASE WHEN regexp_full_match(crash_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                                   THEN try_strptime(crash_date, '%m/%d/%Y')::DATE END AS d
          FROM crash_reports)
    WHERE d IS NOT NULL AND strftime(d, '%Y%m') BETWEEN '201301' AND '201612' GROUP BY 1
), b AS (
    SELECT sm.m, sm.volume, cm.cases FROM sm JOIN cm ON sm.m = cm.m
)
SELECT cur.m AS monthOfYear,
       cur.volume,
       prev.volume AS volume_year_before,
       CASE WHEN prev.volume <> 0 THEN (cur.volume - prev.volume) / prev.volume END AS volume_change,
       cur.cases::BIGINT AS cases,
       prev.cases::BIGINT AS cases_year_before,
       CASE WHEN prev.cases <> 0 THEN (cur.cases - prev.cases)::DOUBLE / prev.cases END AS cases_change
FROM b cur
JOIN b prev ON prev.m = strftime(strptime(cur.m || '01', '%Y%m%d') - INTERVAL 12 MONTH, '%Y%m')
WHERE cur.m BETWEEN '201401' AND '201612'
ORDER BY 1
