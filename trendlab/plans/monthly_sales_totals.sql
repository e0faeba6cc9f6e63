-- Per month over all dates: raw invoice rows, litres and dollars.
SELECT strftime(d, '%Y%m') AS monthOfYear, COUNT(*)::BIGINT AS line_rows,
       SUM(volume_sold_liters) AS volume_liters, SUM(sale_dollars) AS sale_dollars
FROM (SELECT *, CASE WHEN regexp_full_match(sale_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                     THEN try_strptime(sale_date, '%m/%d/%Y')::DATE END AS d
      FROM liquor_invoices)
WHERE d IS NOT NULL
GROUP BY 1 ORDER BY 1
