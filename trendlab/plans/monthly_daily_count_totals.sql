-- Raw daily crash totals rolled up to months over all dates.
SELECT strftime(d, '%Y%m') AS monthOfYear, COUNT(*)::BIGINT AS daily_rows, SUM(crashes)::BIGINT AS crashes
FROM (SELECT *, CASE WHEN regexp_full_match(report_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                     THEN try_strptime(report_date, '%m/%d/%Y')::DATE END AS d
      FROM daily_crash_counts)
WHERE d IS NOT NULL
GROUP BY 1 ORDER BY 1
