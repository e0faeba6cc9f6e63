-- Per day of 2014-2016: litres over distinct invoice rows, distinct crash cases.
WITH s AS (
    SELECT DISTINCT *, CASE WHEN regexp_full_match(sale_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                            THEN try_strptime(sale_date, '%m/%d/%Y')::DATE END AS d
    FROM liquor_invoices
), sd AS (
    SELECT d, SUM(volume_sold_liters) AS volume FROM s WHERE d IS NOT NULL GROUP BY 1
), cd AS (
    SELECT d, COUNT(DISTINCT case_number)::BIGINT AS crashes
    FROM (SELECT case_number, CASE WHEN regexp_full_match(crash_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                                   THEN try_strptime(crash_date, '%m/%d/%Y')::DATE END AS d
          FROM crash_reports)
    WHERE d IS NOT NULL GROUP BY 1
)
SELECT sd.d AS day, volume, crashes
FROM sd JOIN cd ON sd.d = cd.d
WHERE sd.d BETWEEN DATE '2014-01-01' AND DATE '2016-12-31'
ORDER BY 1
