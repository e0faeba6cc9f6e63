-- True monthly totals: litres over distinct invoice rows, distinct crash cases.
WITH s AS (
    SELECT DISTINCT *, CASE WHEN regexp_full_match(sale_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                            THEN try_strptime(sale_date, '%m/%d/%Y')::DATE END AS d
    FROM liquor_invoices
), sm AS (
    SELECT strftime(d, '%Y%m') AS m, ROUND(SUM(volume_sold_liters)) AS liquor_sold
    FROM s WHERE d IS NOT NULL GROUP BY 1
), cm AS (
    SELECT strftime(d, '%Y%m') AS m, COUNT(DISTINCT case_number)::BIGINT AS crashes
    FROM (SELECT case_number, CASE WHEN regexp_full_match(crash_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                                   THEN try_strptime(crash_date, '%m/%d/%Y')::DATE END AS d
          FROM crash_reports)
    WHERE d IS NOT NULL GROUP BY 1
)
SELECT sm.m AS monthOfYear, liquor_sold, crashes
FROM sm JOIN cm ON sm.m = cm.m
WHERE sm.m BETWEEN '201401' AND '201612'
ORDER BY 1
