-- Correlation of monthly litres (distinct invoice rows) with distinct crash cases lag months later.
WITH s AS (
    SELECT DISTINCT *, CASE WHEN regexp_full_match(sale_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                            THEN try_strptime(sale_date, '%m/%d/%Y')::DATE END AS d
    FROM liquor_invoices
), sm AS (
    SELECT strftime(d, '%Y%m') AS m, SUM(volume_sold_liters) AS volume
    FROM s WHERE d IS NOT NULL AND strftime(d, '%Y%m') BETWEEN '201401' AND '201612' GROUP BY 1
), cm AS (
    SELECT strftime(d, '%Y%m') AS m, COUNT(DISTINCT case_number) AS cases
    FROM (SELECT case_number, CASE WHEN regexp_full_match(crash_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                                   THEN try_strptime(crash_date, '%m/%d/%Y')::DATE END AS d
          FROM crash_reports)
    WHERE d IS NOT NULL AND strftime(d, '%Y%m') BETWEEN '201401' AND '201612' GROUP BY 1
), lags AS (
    SELECT unnest(range(0, 4)) AS lag
), pairs AS (
    SELECT lags.lag, sm.volume, cm.cases::DOUBLE AS cases
    FROM sm JOIN lags ON true
    JOIN cm ON cm.m = strftime(strptime(sm.m || '01', '%Y%m%d') + to_months(lags.lag::INTEGER), '%Y%m')
    WHERE sm.volume IS NOT NULL
)
SELECT lag::INTEGER AS lag, COUNT(*)::BIGINT AS months, corr(volume, cases) AS correlation
FROM pairs GROUP BY lag ORDER BY lag
