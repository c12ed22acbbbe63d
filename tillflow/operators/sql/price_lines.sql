-- Lines re-priced under the square preset: every 10th line per merchant 10% off, 8% tax.
WITH n AS (
  SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY date NULLS FIRST,
              transaction_id NULLS FIRST, line_no NULLS FIRST, product_id NULLS FIRST,
              quantity NULLS FIRST, unit_price NULLS FIRST) AS n,
         CAST(quantity * unit_price AS DECIMAL(24,2)) AS g
  FROM till_lines
), a AS (
  SELECT *, CASE WHEN n % 10 = 0 THEN g * 0.10 ELSE 0 END AS d FROM n
)
SELECT merchant_id, transaction_id, line_no, product_id, quantity, unit_price,
       CAST(g AS DECIMAL(18,2)) AS gross_sales,
       CAST(round_even(d, 2) AS DECIMAL(18,2)) AS discount,
       CAST(round_even(g - d, 2) AS DECIMAL(18,2)) AS net_sales,
       CAST(round_even((g - d) * 0.08, 2) AS DECIMAL(18,2)) AS tax,
       CAST(round_even((g - d) * 1.08, 2) AS DECIMAL(18,2)) AS line_total
FROM a
