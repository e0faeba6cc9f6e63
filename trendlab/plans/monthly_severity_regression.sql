-- Least-squares line of monthly summed severity on monthly litres (joined-row table).
WITH l AS (
    SELECT strftime(d, '%Y%m') AS m, COUNT(*) AS n, SUM(volume_sold_liters) AS v
    FROM (SELECT CASE WHEN regexp_full_match(sale_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                      THEN try_strptime(sale_date, '%m/%d/%Y')::DATE END AS d, volume_sold_liters
          FROM liquor_invoices)
    WHERE d IS NOT NULL GROUP BY 1
), c AS (
    SELECT strftime(d, '%Y%m') AS m, COUNT(*) AS k,
           SUM(CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS BIGINT) END) AS s
    FROM (SELECT CASE WHEN regexp_full_match(crash_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                      THEN try_strptime(crash_date, '%m/%d/%Y')::DATE END AS d,
                 regexp_replace(crash_severity, '^[\t\n\x{0b}\x{0c}\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t
          FROM crash_reports)
    WHERE d IS NOT NULL GROUP BY 1
), monthly AS (
    SELECT l.m AS monthOfYear, ROUND(c.k * l.v) AS liquorSold, (l.n * c.s)::BIGINT AS Crashes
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
SELECT ANY_VALUE(slope) AS slope, ANY_VALUE(intercept) AS intercept,
       sqrt(AVG(CASE WHEN split = 'train' THEN (Crashes - prediction) ^ 2 END)) AS train_rmse,
       1 - SUM(CASE WHEN split = 'train' THEN (Crashes - prediction) ^ 2 END)
           / (VAR_POP(CASE WHEN split = 'train' THEN Crashes END) * COUNT(CASE WHEN split = 'train' THEN 1 END)) AS train_r2,
       sqrt(AVG(CASE WHEN split = 'test' THEN (Crashes - prediction) ^ 2 END)) AS test_rmse,
       COUNT(CASE WHEN split = 'train' THEN 1 END)::BIGINT AS n_train,
       COUNT(CASE WHEN split = 'test' THEN 1 END)::BIGINT AS n_test
FROM scored, fit
