-- Distinct crash cases per substance category trimmed of white space and lower-cased.
WITH c AS (
    SELECT case_number,
           lower(regexp_replace(drug_or_alcohol, '^[\t\n\x{0b}\x{0c}\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS f
    FROM crash_reports
)
SELECT CASE WHEN f <> '' THEN f END AS category, COUNT(DISTINCT case_number)::BIGINT AS cases
FROM c GROUP BY 1
