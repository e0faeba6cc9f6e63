-- Per month over all dates: raw crash rows, distinct cases, summed whole-number severity.
SELECT strftime(d, '%Y%m') AS monthOfYear, COUNT(*)::BIGINT AS crash_rows,
       COUNT(DISTINCT case_number)::BIGINT AS cases,
       SUM(CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS BIGINT) END)::BIGINT AS severity_sum
FROM (SELECT case_number,
             CASE WHEN regexp_full_match(crash_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                  THEN try_strptime(crash_date, '%m/%d/%Y')::DATE END AS d,
             regexp_replace(crash_severity, '^[\t\n\x{0b}\x{0c}\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t
      FROM crash_reports)
WHERE d IS NOT NULL
GROUP BY 1 ORDER BY 1
