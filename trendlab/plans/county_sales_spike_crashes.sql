-- Distinct crash cases from 7 days before to 7 days after days of unusually large liquor sales in a county.
WITH s AS (
    SELECT DISTINCT *, CASE WHEN regexp_full_match(sale_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                            THEN try_strptime(sale_date, '%m/%d/%Y')::DATE END AS d
    FROM liquor_invoices
), sold AS (
    SELECT county_number AS c, d, SUM(volume_sold_liters) AS v FROM s
    WHERE year(d) BETWEEN 2014 AND 2016 AND county_number IS NOT NULL GROUP BY 1, 2
), daily AS (
    SELECT c, d, COALESCE(v, 0) AS v
    FROM (SELECT c, (DATE '2014-01-01' + i::INTEGER)::DATE AS d FROM (SELECT DISTINCT c FROM sold), range(1096) AS days(i))
    LEFT JOIN sold USING (c, d)
), spikes AS (
    SELECT c, d FROM (SELECT *, avg(v) OVER (PARTITION BY c) + 2 * stddev_pop(v) OVER (PARTITION BY c) AS usual FROM daily)
    WHERE v > usual
), cases AS (
    SELECT county_number AS c, d, COUNT(DISTINCT case_number) AS n
    FROM (SELECT *, CASE WHEN regexp_full_match(crash_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                            THEN try_strptime(crash_date, '%m/%d/%Y')::DATE END AS d
          FROM crash_reports)
    WHERE d IS NOT NULL AND county_number IS NOT NULL GROUP BY 1, 2
)
SELECT o::INTEGER AS offset_days, COUNT(spikes.d) AS spikes, COALESCE(SUM(n), 0)::BIGINT AS cases
FROM range(-7, 8) AS offsets(o) LEFT JOIN spikes ON true
LEFT JOIN cases ON cases.c = spikes.c AND cases.d = spikes.d + o::INTEGER
GROUP BY 1
