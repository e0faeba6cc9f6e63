-- Per calendar year present on both sides: litres over distinct invoice rows, distinct crash cases.
WITH s AS (
    SELECT DISTINCT *, CASE WHEN regexp_full_match(sale_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                            THEN try_strptime(sale_date, '%m/%d/%Y')::DATE END AS d
    FROM liquor_invoices
), sy AS (
    SELECT year(d)::INTEGER AS y, SUM(volume_sold_liters) AS volume FROM s WHERE d IS NOT NULL GROUP BY 1
), cy AS (
    SELECT year(d)::INTEGER AS y, COUNT(DISTINCT case_number)::BIGINT AS crashes
    FROM (SELECT case_number, CASE WHEN regexp_full_match(crash_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                                   THEN try_strptime(crash_date, '%m/%d/%Y')::DATE END AS d
          FROM crash_reports)
    WHERE d IS NOT NULL GROUP BY 1
)
SELECT sy.y AS year, volume, crashes FROM sy JOIN cy ON sy.y = cy.y ORDER BY 1
