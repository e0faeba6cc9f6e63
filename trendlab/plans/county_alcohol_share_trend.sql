-- Per county and year: distinct cases, alcohol-involved cases, share, litres and litres per case.
WITH c AS (
    SELECT county_number, year(d) AS y, case_number,
           COALESCE(contains(lower(regexp_replace(drug_or_alcohol, '^[\t\n\x{0b}\x{0c}\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), 'alcohol'), false) AS alc
    FROM (SELECT *, CASE WHEN regexp_full_match(crash_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                         THEN try_strptime(crash_date, '%m/%d/%Y')::DATE END AS d
          FROM crash_reports)
    WHERE d IS NOT NULL AND county_number IS NOT NULL
), cases AS (
    SELECT county_number, y, COUNT(DISTINCT case_number)::BIGINT AS cases,
           COUNT(DISTINCT CASE WHEN alc THEN case_number END)::BIGINT AS alcohol_cases
    FROM c GROUP BY 1, 2
), v AS (
    SELECT county_number, year(d) AS y, SUM(volume_sold_liters) AS volume
    FROM (SELECT DISTINCT *, CASE WHEN regexp_full_match(sale_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                                  THEN try_strptime(sale_date, '%m/%d/%Y')::DATE END AS d
          FROM liquor_invoices)
    WHERE d IS NOT NULL AND county_number IS NOT NULL GROUP BY 1, 2
)
SELECT cases.county_number, cases.y::INTEGER AS year, cases, alcohol_cases,
       alcohol_cases / cases AS alcohol_share, volume, volume / cases AS litres_per_case
FROM cases LEFT JOIN v ON v.county_number = cases.county_number AND v.y = cases.y
