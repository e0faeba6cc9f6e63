-- Per day and severity: crashes of the latest daily submissions beside crash cases, either side may lack.
WITH r AS (
    SELECT *, CASE WHEN regexp_full_match(report_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                            THEN try_strptime(report_date, '%m/%d/%Y')::DATE END AS d,
           regexp_replace(crash_severity, '^[\t\n\x{0b}\x{0c}\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t
    FROM daily_crash_counts
), latest AS (
    SELECT *, row_number() OVER (PARTITION BY agency_id, d, crash_severity
                                 ORDER BY submitted_at DESC, crashes DESC NULLS LAST) AS rn
    FROM r WHERE d IS NOT NULL
), reported AS (
    SELECT d AS day, TRY_CAST(t AS INTEGER) AS severity, SUM(crashes)::BIGINT AS reported
    FROM latest WHERE rn = 1 AND regexp_full_match(t, '[+-]?[0-9]+') GROUP BY 1, 2
), c AS (
    SELECT case_number, CASE WHEN regexp_full_match(crash_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                            THEN try_strptime(crash_date, '%m/%d/%Y')::DATE END AS d,
           regexp_replace(crash_severity, '^[\t\n\x{0b}\x{0c}\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t
    FROM crash_reports WHERE case_number IS NOT NULL
), cases AS (
    SELECT case_number, CASE WHEN COUNT(DISTINCT d) = 1 THEN MIN(d) END AS day,
           MIN(CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS BIGINT) END)::INTEGER AS severity
    FROM c GROUP BY 1
), counted AS (
    SELECT day, severity, COUNT(*)::BIGINT AS counted FROM cases
    WHERE day IS NOT NULL AND severity IS NOT NULL GROUP BY 1, 2
)
SELECT COALESCE(a.day, b.day) AS day, COALESCE(a.severity, b.severity) AS severity, reported,
       COALESCE(counted, 0) AS counted, reported - COALESCE(counted, 0) AS difference
FROM reported a FULL OUTER JOIN counted b ON a.day = b.day AND a.severity = b.severity
