-- Distinct daily rows whose report_date parses, typed.
SELECT agency_id, d AS report_date, crash_severity, crashes, submitted_at
FROM (SELECT DISTINCT *, CASE WHEN regexp_full_match(report_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                              THEN try_strptime(report_date, '%m/%d/%Y')::DATE END AS d
      FROM daily_crash_counts)
WHERE d IS NOT NULL
