-- Problems per invoice line id, one row per (id, problem) with the affected row count.
WITH r AS (
    SELECT invoice_line_id,
           CASE WHEN regexp_full_match(sale_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                THEN try_strptime(sale_date, '%m/%d/%Y')::DATE END IS NULL AS bad_date,
           volume_sold_liters IS NULL AS null_volume,
           COALESCE(volume_sold_liters < 0, false) AS negative_volume,
           COUNT(*) OVER (PARTITION BY invoice_line_id) > 1 AS repeated_id
    FROM liquor_invoices
)
SELECT invoice_line_id, problem, COUNT(*)::BIGINT AS rows
FROM (SELECT invoice_line_id, 'bad_date' AS problem FROM r WHERE bad_date
      UNION ALL SELECT invoice_line_id, 'null_volume' FROM r WHERE null_volume
      UNION ALL SELECT invoice_line_id, 'negative_volume' FROM r WHERE negative_volume
      UNION ALL SELECT invoice_line_id, 'repeated_id' FROM r WHERE repeated_id)
GROUP BY 1, 2
