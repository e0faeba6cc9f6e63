-- Least-squares line of true monthly distinct cases on true monthly litres.
WITH s AS (
    SELECT DISTINCT *, CASE WHEN regexp_full_match(sale_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                            THEN try_strptime(sale_date, '%m/%d/%Y')::DATE END AS d
    FROM liquor_invoices
), sm AS (
    SELECT strftime(d, '%Y%m') AS m, ROUND(SUM(volume_sold_liters)) AS liquor_sold FROM s WHERE d IS NOT NULL GROUP BY 1
), cm AS (
    SELECT strftime(d, '%Y%m') AS m, COUNT(DISTINCT case_number)::BIGINT AS crashes
    FROM (SELECT case_number, CASE WHEN regexp_full_match(crash_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                                   THEN try_strptime(crash_date, '%m/%d/%Y')::DATE END AS d
          FROM crash_reports)
    WHERE d IS NOT NULL GROUP BY 1
), monthly AS (
    SELECT sm.m AS monthOfYear, liquor_sold AS liquorSold, crashes AS Crashes
    FROM sm JOIN cm ON sm.m = cm.m WHERE sm.m BETWEEN '201401' AND '201612'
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
