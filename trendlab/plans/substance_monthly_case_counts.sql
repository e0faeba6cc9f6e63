-- Distinct crash cases per month and substance category exactly as stored.
SELECT strftime(d, '%Y%m') AS monthOfYear, drug_or_alcohol, COUNT(DISTINCT case_number)::BIGINT AS cases
FROM (SELECT *, CASE WHEN regexp_full_match(crash_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                     THEN try_strptime(crash_date, '%m/%d/%Y')::DATE END AS d
      FROM crash_reports)
WHERE d IS NOT NULL
GROUP BY 1, 2
