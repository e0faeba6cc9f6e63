-- Joined-row monthly totals with daily crash totals: every dated sales row joined
-- to every dated daily row of the same month, then summed.
WITH l AS (
    SELECT strftime(d, '%Y%m') AS m, volume_sold_liters AS v
    FROM (SELECT CASE WHEN regexp_full_match(sale_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                      THEN try_strptime(sale_date, '%m/%d/%Y')::DATE END AS d, volume_sold_liters
          FROM liquor_invoices)
    WHERE d IS NOT NULL
), c AS (
    SELECT strftime(d, '%Y%m') AS m, crashes
    FROM (SELECT CASE WHEN regexp_full_match(report_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                      THEN try_strptime(report_date, '%m/%d/%Y')::DATE END AS d, crashes
          FROM daily_crash_counts)
    WHERE d IS NOT NULL
)
SELECT ROUND(SUM(l.v)) AS liquorSold, SUM(c.crashes)::BIGINT AS Crashes, l.m AS monthOfYear
FROM l JOIN c ON l.m = c.m
WHERE l.m BETWEEN '201401' AND '201612'
GROUP BY l.m
ORDER BY l.m
