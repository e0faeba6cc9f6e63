-- Problems per crash case, one row per (case, problem) with the affected row count.
WITH r AS (
    SELECT case_number,
           CASE WHEN regexp_full_match(crash_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                THEN try_strptime(crash_date, '%m/%d/%Y')::DATE END IS NULL AS bad_date,
           NOT COALESCE(regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) BETWEEN 1 AND 5, false) AS bad_severity,
           drug_or_alcohol IS NULL AS null_substance,
           COUNT(*) OVER (PARTITION BY case_number, unit_number) > 1 AS repeated_unit,
           COUNT(DISTINCT crash_date) OVER (PARTITION BY case_number) > 1 AS date_conflict
    FROM (SELECT *, regexp_replace(crash_severity, '^[\t\n\x{0b}\x{0c}\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t
          FROM crash_reports)
)
SELECT case_number, problem, COUNT(*)::BIGINT AS rows
FROM (SELECT case_number, 'bad_date' AS problem FROM r WHERE bad_date
      UNION ALL SELECT case_number, 'bad_severity' FROM r WHERE bad_severity
      UNION ALL SELECT case_number, 'null_substance' FROM r WHERE null_substance
      UNION ALL SELECT case_number, 'repeated_unit' FROM r WHERE repeated_unit
      UNION ALL SELECT case_number, 'date_conflict' FROM r WHERE date_conflict)
GROUP BY 1, 2
