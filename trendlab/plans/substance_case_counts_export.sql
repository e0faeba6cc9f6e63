-- Distinct case-number texts per substance category exactly as stored.
SELECT drug_or_alcohol, COUNT(DISTINCT case_number)::BIGINT AS amount FROM crash_reports GROUP BY 1
