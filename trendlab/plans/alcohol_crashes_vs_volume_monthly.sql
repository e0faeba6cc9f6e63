-- Per month of 2014-2016: litres over distinct invoice rows, distinct cases, and
-- distinct cases with a row whose trimmed, lower-cased substance mentions alcohol.
WITH s AS (
    SELECT DISTINCT *, CASE WHEN regexp_full_match(sale_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                            THEN try_strptime(sale_date, '%m/%d/%Y')::DATE END AS d
    FROM liquor_invoices
), sm AS (
    SELECT strftime(d, '%Y%m') AS m, SUM(volume_sold_liters) AS volume FROM s WHERE d IS NOT NULL GROUP BY 1
), c AS (
    SELECT strftime(d, '%Y%m') AS m, case_number,
           COALESCE(contains(lower(regexp_replace(drug_or_alcohol, '^[\t\n\x{0b}\x{0c}\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), 'alcohol'), false) AS alc
    FROM (SELECT *, CASE WHEN regexp_full_match(crash_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                         THEN try_strptime(crash_date, '%m/%d/%Y')::DATE END AS d
          FROM crash_reports)
    WHERE d IS NOT NULL
), cm AS (
    SELECT m, COUNT(DISTINCT case_number)::BIGINT AS cases,
           COUNT(DISTINCT CASE WHEN alc THEN case_number END)::BIGINT AS alcohol_cases
    FROM c GROUP BY 1
)
SELECT sm.m AS monthOfYear, volume, cases, alcohol_cases
FROM sm JOIN cm ON sm.m = cm.m
WHERE sm.m BETWEEN '201401' AND '201612'
ORDER BY 1
