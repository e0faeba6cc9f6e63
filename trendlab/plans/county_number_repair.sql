-- Rows without a county number, with the one number their county name stands for, else their store's.
WITH rows AS (
    SELECT 'sales' AS source, invoice_line_id AS record_id, county, county_number, store_number FROM liquor_invoices
    UNION ALL
    SELECT 'crashes', case_number, county, county_number, NULL FROM crash_reports
), named AS (
    SELECT *, nullif(lower(regexp_replace(county, '^[\t\n\x{0b}\x{0c}\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '') AS name FROM rows
), names AS (
    SELECT name, MIN(county_number) AS number FROM named WHERE name IS NOT NULL
    GROUP BY 1 HAVING COUNT(DISTINCT county_number) = 1
), stores AS (
    SELECT store_number, MIN(county_number) AS number FROM named WHERE store_number IS NOT NULL
    GROUP BY 1 HAVING COUNT(DISTINCT county_number) = 1
)
SELECT source, record_id, COALESCE(n.number, s.number) AS county_number,
       CASE WHEN n.number IS NOT NULL THEN 'name' WHEN s.number IS NOT NULL THEN 'store' END AS filled_from
FROM named r LEFT JOIN names n ON r.name = n.name LEFT JOIN stores s ON r.store_number = s.store_number
WHERE r.county_number IS NULL
