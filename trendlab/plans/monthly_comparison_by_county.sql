-- Per county and month of 2014-2016: litres over distinct invoice rows, distinct crash cases.
WITH s AS (
    SELECT DISTINCT *, CASE WHEN regexp_full_match(sale_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                            THEN try_strptime(sale_date, '%m/%d/%Y')::DATE END AS d
    FROM liquor_invoices
), sm AS (
    SELECT county_number, strftime(d, '%Y%m') AS m, SUM(volume_sold_liters) AS volume
    FROM s WHERE d IS NOT NULL AND county_number IS NOT NULL GROUP BY 1, 2
), cm AS (
    SELECT county_number, strftime(d, '%Y%m') AS m, COUNT(DISTINCT case_number)::BIGINT AS crashes
    FROM (SELECT county_number, case_number,
                 CASE WHEN regexp_full_match(crash_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                      THEN try_strptime(crash_date, '%m/%d/%Y')::DATE END AS d
          FROM crash_reports)
    WHERE d IS NOT NULL AND county_number IS NOT NULL GROUP BY 1, 2
)
SELECT sm.county_number, sm.m AS monthOfYear, volume, crashes
FROM sm JOIN cm ON sm.county_number = cm.county_number AND sm.m = cm.m
WHERE sm.m BETWEEN '201401' AND '201612'
