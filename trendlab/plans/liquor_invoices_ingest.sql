-- Distinct invoice rows whose sale_date parses, typed.
SELECT invoice_line_id, d AS sale_date, store_number, county_number, category_name, item_number,
       bottles_sold, sale_dollars, volume_sold_liters, loaded_at
FROM (SELECT DISTINCT *, CASE WHEN regexp_full_match(sale_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                              THEN try_strptime(sale_date, '%m/%d/%Y')::DATE END AS d
      FROM liquor_invoices)
WHERE d IS NOT NULL
