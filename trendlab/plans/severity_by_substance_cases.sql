-- Distinct crash cases per (substance, severity) pair as stored, all dates.
SELECT drug_or_alcohol, crash_severity, COUNT(DISTINCT case_number)::BIGINT AS cases
FROM crash_reports
GROUP BY 1, 2
