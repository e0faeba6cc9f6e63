-- True monthly totals: litres over distinct invoice rows, and daily crash totals
-- counting per (agency, day, severity) only the latest submission.
WITH s AS (
    SELECT DISTINCT *, CASE WHEN regexp_full_match(sale_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                            THEN try_strptime(sale_date, '%m/%d/%Y')::DATE END AS d
    FROM liquor_invoices
), sm AS (
    SELECT strftime(d, '%Y%m') AS m, ROUND(SUM(volume_sold_liters)) AS liquor_sold
    FROM s WHERE d IS NOT NULL GROUP BY 1
), dc AS (
    SELECT *, CASE WHEN regexp_full_match(report_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                   THEN try_strptime(report_date, '%m/%d/%Y')::DATE END AS d
    FROM daily_crash_counts
), ranked AS (
    SELECT d, crashes,
           row_number() OVER (PARTITION BY agency_id, d, crash_severity
                              ORDER BY submitted_at DESC, crashes DESC NULLS LAST) AS rn
    FROM dc WHERE d IS NOT NULL
), cm AS (
    SELECT strftime(d, '%Y%m') AS m, SUM(crashes)::BIGINT AS crashes FROM ranked WHERE rn = 1 GROUP BY 1
)
SELECT sm.m AS monthOfYear, liquor_sold, crashes
FROM sm JOIN cm ON sm.m = cm.m
WHERE sm.m BETWEEN '201401' AND '201612'
ORDER BY 1
