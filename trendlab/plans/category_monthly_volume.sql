-- Per product category (as stored) and month over all dates, over distinct invoice rows.
SELECT category_name, strftime(d, '%Y%m') AS monthOfYear,
       SUM(volume_sold_liters) AS volume, SUM(sale_dollars) AS dollars
FROM (SELECT DISTINCT *, CASE WHEN regexp_full_match(sale_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                              THEN try_strptime(sale_date, '%m/%d/%Y')::DATE END AS d
      FROM liquor_invoices)
WHERE d IS NOT NULL
GROUP BY 1, 2
