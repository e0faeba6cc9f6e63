-- Problems per (agency, date text, severity): bad dates, missing or negative counts,
-- and re-submissions (another, different row with the same agency, severity and day).
WITH r AS (
    SELECT *, CASE WHEN regexp_full_match(report_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                   THEN try_strptime(report_date, '%m/%d/%Y')::DATE END AS d
    FROM daily_crash_counts
), keyed AS (
    SELECT r.*, (SELECT COUNT(*) FROM r r2
                 WHERE r2.agency_id IS NOT DISTINCT FROM r.agency_id
                   AND r2.crash_severity IS NOT DISTINCT FROM r.crash_severity
                   AND r2.d = r.d
                   AND (r2.report_date IS DISTINCT FROM r.report_date
                        OR r2.crashes IS DISTINCT FROM r.crashes
                        OR r2.submitted_at IS DISTINCT FROM r.submitted_at)) > 0 AS resubmitted
    FROM r
)
SELECT agency_id, report_date, crash_severity, problem, COUNT(*)::BIGINT AS rows
FROM (SELECT agency_id, report_date, crash_severity, 'bad_date' AS problem FROM keyed WHERE d IS NULL
      UNION ALL SELECT agency_id, report_date, crash_severity, 'null_crashes' FROM keyed WHERE crashes IS NULL
      UNION ALL SELECT agency_id, report_date, crash_severity, 'negative_crashes' FROM keyed WHERE crashes < 0
      UNION ALL SELECT agency_id, report_date, crash_severity, 'resubmitted' FROM keyed WHERE resubmitted)
GROUP BY 1, 2, 3, 4
