-- Per month over all dates: distinct crash cases and crash rows.
SELECT strftime(d, '%Y%m') AS monthOfYear, COUNT(DISTINCT case_number)::BIGINT AS cases, COUNT(*)::BIGINT AS crash_rows
FROM (SELECT case_number, CASE WHEN regexp_full_match(crash_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                               THEN try_strptime(crash_date, '%m/%d/%Y')::DATE END AS d
      FROM crash_reports)
WHERE d IS NOT NULL
GROUP BY 1 ORDER BY 1
