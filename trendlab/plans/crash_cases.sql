-- One row per crash case: agreed parsed date, smallest whole-number severity, distinct units, rows.
WITH c AS (
    SELECT case_number, unit_number,
           CASE WHEN regexp_full_match(crash_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                THEN try_strptime(crash_date, '%m/%d/%Y')::DATE END AS d,
           regexp_replace(crash_severity, '^[\t\n\x{0b}\x{0c}\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t
    FROM crash_reports WHERE case_number IS NOT NULL
)
SELECT case_number,
       CASE WHEN COUNT(DISTINCT d) = 1 THEN MIN(d) END AS crash_date,
       MIN(CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS BIGINT) END)::INTEGER AS severity,
       COUNT(DISTINCT unit_number)::BIGINT AS units,
       COUNT(*)::BIGINT AS rows
FROM c GROUP BY case_number
