-- Crash cases on litres over all counties and the 36 months of 2014-2016, county and month means removed.
WITH s AS (
    SELECT DISTINCT *, CASE WHEN regexp_full_match(sale_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                            THEN try_strptime(sale_date, '%m/%d/%Y')::DATE END AS d
    FROM liquor_invoices
), sm AS (
    SELECT county_number AS c, strftime(d, '%Y%m') AS m, SUM(volume_sold_liters) AS v FROM s
    WHERE year(d) BETWEEN 2014 AND 2016 AND county_number IS NOT NULL GROUP BY 1, 2
), cm AS (
    SELECT county_number AS c, strftime(d, '%Y%m') AS m, COUNT(DISTINCT case_number) AS n
    FROM (SELECT *, CASE WHEN regexp_full_match(crash_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                            THEN try_strptime(crash_date, '%m/%d/%Y')::DATE END AS d
          FROM crash_reports)
    WHERE year(d) BETWEEN 2014 AND 2016 AND county_number IS NOT NULL GROUP BY 1, 2
), grid AS (
    SELECT c, strftime(DATE '2014-01-01' + to_months(i::INTEGER), '%Y%m') AS m
    FROM (SELECT c FROM sm UNION SELECT c FROM cm), range(36) AS months(i)
), panel AS (
    SELECT c, m, COALESCE(v, 0) AS x, COALESCE(n, 0)::DOUBLE AS y
    FROM grid LEFT JOIN sm USING (c, m) LEFT JOIN cm USING (c, m)
), rest AS (
    SELECT x - avg(x) OVER (PARTITION BY c) - avg(x) OVER (PARTITION BY m) + avg(x) OVER () AS x,
           y - avg(y) OVER (PARTITION BY c) - avg(y) OVER (PARTITION BY m) + avg(y) OVER () AS y
    FROM panel
), sums AS (
    SELECT SUM(x * x) AS xx, SUM(x * y) AS xy, SUM(y * y) AS yy, (SELECT COUNT(DISTINCT c) FROM grid) AS n FROM rest
)
SELECT xy / xx AS slope, sqrt((yy - xy * xy / xx) / (35 * n - 36) / xx) AS std_error,
       xy * xy / xx / yy AS r2_within, n AS counties
FROM sums
