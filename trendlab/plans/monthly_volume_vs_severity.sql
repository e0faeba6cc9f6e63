-- Joined-row monthly totals with severity: join every dated sales row to every
-- dated crash row of the same month, then sum litres and whole-number severity codes.
WITH l AS (
    SELECT strftime(d, '%Y%m') AS m, volume_sold_liters AS v
    FROM (SELECT CASE WHEN regexp_full_match(sale_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                      THEN try_strptime(sale_date, '%m/%d/%Y')::DATE END AS d, volume_sold_liters
          FROM liquor_invoices)
    WHERE d IS NOT NULL
), c AS (
    SELECT strftime(d, '%Y%m') AS m,
           CASE WHEN regexp_full_match(s, '[+-]?[0-9]+') THEN TRY_CAST(s AS BIGINT) END AS sev
    FROM (SELECT CASE WHEN regexp_full_match(crash_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                      THEN try_strptime(crash_date, '%m/%d/%Y')::DATE END AS d,
                 regexp_replace(crash_severity, '^[\t\n\x{0b}\x{0c}\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS s
          FROM crash_reports)
    WHERE d IS NOT NULL
)
SELECT ROUND(SUM(l.v)) AS liquorSold, SUM(c.sev)::BIGINT AS Crashes, l.m AS monthOfYear
FROM l JOIN c ON l.m = c.m
WHERE l.m BETWEEN '201401' AND '201612'
GROUP BY l.m
ORDER BY l.m
