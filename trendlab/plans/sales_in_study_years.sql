-- Invoice rows dated 2014-01-01 to 2016-12-31, with the parsed date.
SELECT invoice_line_id, d AS sale_date, volume_sold_liters
FROM (SELECT invoice_line_id, volume_sold_liters,
             CASE WHEN regexp_full_match(sale_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                  THEN try_strptime(sale_date, '%m/%d/%Y')::DATE END AS d
      FROM liquor_invoices)
WHERE d BETWEEN DATE '2014-01-01' AND DATE '2016-12-31'
