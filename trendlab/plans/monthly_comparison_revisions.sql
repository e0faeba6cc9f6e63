-- Per month of 2014-2016 and arrival month: litres and distinct cases among the rows that had arrived.
WITH s AS (
    SELECT DISTINCT *, CASE WHEN regexp_full_match(sale_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                            THEN try_strptime(sale_date, '%m/%d/%Y')::DATE END AS d
    FROM liquor_invoices
), sm AS (
    SELECT strftime(d, '%Y%m') AS m, strftime(loaded_at, '%Y%m') AS k, volume_sold_liters AS v FROM s
    WHERE year(d) BETWEEN 2014 AND 2016
), cm AS (
    SELECT strftime(d, '%Y%m') AS m, strftime(reported_at, '%Y%m') AS k, case_number
    FROM (SELECT *, CASE WHEN regexp_full_match(crash_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                            THEN try_strptime(crash_date, '%m/%d/%Y')::DATE END AS d
          FROM crash_reports)
    WHERE year(d) BETWEEN 2014 AND 2016
), keys AS (
    SELECT m, k FROM sm UNION SELECT m, k FROM cm
)
SELECT m AS monthOfYear, k AS known_by,
       (SELECT SUM(v) FROM sm WHERE sm.m = keys.m AND sm.k <= keys.k) AS volume,
       (SELECT COUNT(DISTINCT case_number) FROM cm WHERE cm.m = keys.m AND cm.k <= keys.k)::BIGINT AS crashes
FROM keys
