-- The joined-row monthly table as two labelled series, ordered by month then series.
WITH l AS (
    SELECT strftime(d, '%Y%m') AS m, COUNT(*) AS n, SUM(volume_sold_liters) AS v
    FROM (SELECT CASE WHEN regexp_full_match(sale_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                      THEN try_strptime(sale_date, '%m/%d/%Y')::DATE END AS d, volume_sold_liters
          FROM liquor_invoices)
    WHERE d IS NOT NULL GROUP BY 1
), c AS (
    SELECT strftime(d, '%Y%m') AS m, COUNT(*) AS k
    FROM (SELECT CASE WHEN regexp_full_match(crash_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                      THEN try_strptime(crash_date, '%m/%d/%Y')::DATE END AS d FROM crash_reports)
    WHERE d IS NOT NULL GROUP BY 1
), t AS (
    SELECT l.m, ROUND(c.k * l.v) AS liquorSold, (l.n * c.k)::DOUBLE AS Crashes
    FROM l JOIN c ON l.m = c.m WHERE l.m BETWEEN '201401' AND '201612'
)
SELECT m AS monthOfYear, 'Crashes' AS series, Crashes AS value FROM t
UNION ALL
SELECT m AS monthOfYear, 'liquorSold' AS series, liquorSold AS value FROM t
ORDER BY 1, 2
