-- Per (agency, parsed day, severity) the latest submission; ties to the larger count, null lowest.
WITH r AS (
    SELECT *, CASE WHEN regexp_full_match(report_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                   THEN try_strptime(report_date, '%m/%d/%Y')::DATE END AS d
    FROM daily_crash_counts
), ranked AS (
    SELECT agency_id, d, crash_severity, crashes, submitted_at,
           row_number() OVER (PARTITION BY agency_id, d, crash_severity
                              ORDER BY submitted_at DESC, crashes DESC NULLS LAST) AS rn
    FROM r WHERE d IS NOT NULL
)
SELECT agency_id, d AS report_date, crash_severity, crashes, submitted_at FROM ranked WHERE rn = 1
