-- True monthly totals: litres over distinct invoice rows, and the sum over cases
-- of each case's smallest whole-number severity code in the month.
WITH s AS (
    SELECT DISTINCT *, CASE WHEN regexp_full_match(sale_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                            THEN try_strptime(sale_date, '%m/%d/%Y')::DATE END AS d
    FROM liquor_invoices
), sm AS (
    SELECT strftime(d, '%Y%m') AS m, ROUND(SUM(volume_sold_liters)) AS liquor_sold
    FROM s WHERE d IS NOT NULL GROUP BY 1
), c AS (
    SELECT strftime(d, '%Y%m') AS m, case_number,
           CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS sev
    FROM (SELECT case_number,
                 CASE WHEN regexp_full_match(crash_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                      THEN try_strptime(crash_date, '%m/%d/%Y')::DATE END AS d,
                 regexp_replace(crash_severity, '^[\t\n\x{0b}\x{0c}\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t
          FROM crash_reports)
    WHERE d IS NOT NULL
), per_case AS (
    SELECT m, case_number, MIN(sev) AS sev FROM c GROUP BY m, case_number
), cm AS (
    SELECT m, SUM(sev)::BIGINT AS severity FROM per_case GROUP BY m
)
SELECT sm.m AS monthOfYear, liquor_sold, severity
FROM sm JOIN cm ON sm.m = cm.m
WHERE sm.m BETWEEN '201401' AND '201612'
ORDER BY 1
