-- Each month of 2014-2016 with its sales and crash row counts and which sides have data.
WITH months AS (
    SELECT strftime(m, '%Y%m') AS m FROM range(DATE '2014-01-01', DATE '2017-01-01', INTERVAL 1 MONTH) t(m)
), s AS (
    SELECT strftime(d, '%Y%m') AS m, COUNT(*) AS n
    FROM (SELECT CASE WHEN regexp_full_match(sale_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                      THEN try_strptime(sale_date, '%m/%d/%Y')::DATE END AS d FROM liquor_invoices)
    WHERE d IS NOT NULL GROUP BY 1
), c AS (
    SELECT strftime(d, '%Y%m') AS m, COUNT(*) AS n
    FROM (SELECT CASE WHEN regexp_full_match(crash_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                      THEN try_strptime(crash_date, '%m/%d/%Y')::DATE END AS d FROM crash_reports)
    WHERE d IS NOT NULL GROUP BY 1
)
SELECT months.m AS monthOfYear,
       COALESCE(s.n, 0)::BIGINT AS sales_rows,
       COALESCE(c.n, 0)::BIGINT AS crash_rows,
       CASE WHEN COALESCE(s.n, 0) > 0 AND COALESCE(c.n, 0) > 0 THEN 'both'
            WHEN COALESCE(s.n, 0) > 0 THEN 'sales_only'
            WHEN COALESCE(c.n, 0) > 0 THEN 'crashes_only'
            ELSE 'neither' END AS status
FROM months LEFT JOIN s ON months.m = s.m LEFT JOIN c ON months.m = c.m
ORDER BY 1
