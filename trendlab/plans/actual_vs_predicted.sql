-- Test months with actual and predicted crash rows.
WITH l AS (
    SELECT strftime(d, '%Y%m') AS m, COUNT(*) AS n, SUM(volume_sold_liters) AS v
    FROM (SELECT CASE WHEN regexp_full_match(sale_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                      THEN try_strptime(sale_date, '%m/%d/%Y')::DATE END AS d, volume_sold_liters
          FROM liquor_invoices)
    WHERE d IS NOT NULL GROUP BY 1
), c AS (
    SELECT strftime(d, '%Y%m') AS m, COUNT(*) AS k
    FROM (SELECT CASE WHEN regexp_full_match(crash_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                      THEN try_strptime(crash_date, '%m/%d/%Y')::DATE END AS d FROM crash_reports)
    WHERE d IS NOT NULL GROUP BY 1
), monthly AS (
    SELECT l.m AS monthOfYear, ROUND(c.k * l.v) AS liquorSold, (l.n * c.k)::BIGINT AS Crashes
    FROM l JOIN c ON l.m = c.m WHERE l.m BETWEEN '201401' AND '201612'
), labelled AS (
    SELECT *, CASE WHEN ('0x' || substr(md5('42:' || monthOfYear), 1, 8))::UBIGINT % 100 < 70
                   THEN 'train' ELSE 'test' END AS split
    FROM monthly WHERE liquorSold IS NOT NULL AND Crashes IS NOT NULL
), fit AS (
    SELECT regr_slope(Crashes, liquorSold) AS slope, regr_intercept(Crashes, liquorSold) AS intercept
    FROM labelled WHERE split = 'train'
), scored AS (
    SELECT labelled.*, slope * liquorSold + intercept AS prediction FROM labelled, fit
)
SELECT monthOfYear, Crashes::DOUBLE AS actual, prediction AS predicted FROM scored WHERE split = 'test'
