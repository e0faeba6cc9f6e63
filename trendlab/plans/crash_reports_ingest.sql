-- Distinct crash rows whose crash_date parses, with the whole-number severity.
SELECT case_number, unit_number, d AS crash_date,
       CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS INTEGER) END AS severity,
       drug_or_alcohol, county_number, reported_at
FROM (SELECT *, CASE WHEN regexp_full_match(crash_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                     THEN try_strptime(crash_date, '%m/%d/%Y')::DATE END AS d,
             regexp_replace(crash_severity, '^[\t\n\x{0b}\x{0c}\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t
      FROM (SELECT DISTINCT * FROM crash_reports))
WHERE d IS NOT NULL
