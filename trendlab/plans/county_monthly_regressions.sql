-- Per county, a least-squares line of distinct crash cases on litres over its months of 2014-2016.
WITH s AS (
    SELECT DISTINCT *, CASE WHEN regexp_full_match(sale_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                            THEN try_strptime(sale_date, '%m/%d/%Y')::DATE END AS d
    FROM liquor_invoices
), sm AS (
    SELECT county_number, strftime(d, '%Y%m') AS m, SUM(volume_sold_liters) AS x
    FROM s WHERE d IS NOT NULL AND county_number IS NOT NULL GROUP BY 1, 2
), cm AS (
    SELECT county_number, strftime(d, '%Y%m') AS m, COUNT(DISTINCT case_number) AS y
    FROM (SELECT county_number, case_number,
                 CASE WHEN regexp_full_match(crash_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                      THEN try_strptime(crash_date, '%m/%d/%Y')::DATE END AS d
          FROM crash_reports)
    WHERE d IS NOT NULL AND county_number IS NOT NULL GROUP BY 1, 2
), pts AS (
    SELECT sm.county_number, x, y::DOUBLE AS y FROM sm JOIN cm USING (county_number, m)
    WHERE m BETWEEN '201401' AND '201612' AND x IS NOT NULL
)
SELECT county_number, COUNT(*)::BIGINT AS n_months,
       CASE WHEN VAR_POP(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN VAR_POP(x) > 0 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN VAR_POP(x) > 0 AND VAR_POP(y) > 0 THEN regr_r2(y, x) END AS r2
FROM pts GROUP BY county_number HAVING COUNT(*) >= 3
