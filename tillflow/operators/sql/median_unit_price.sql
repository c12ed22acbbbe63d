-- Exact median selling price per merchant and product id.
WITH lm AS (
  SELECT t.*, p.cogs,
         CAST(t.unit_price - p.cogs AS DECIMAL(18,2)) AS unit_margin,
         CAST(t.quantity * (t.unit_price - p.cogs) - t.discount AS DECIMAL(18,2)) AS gross_profit
  FROM till_lines t
  LEFT JOIN product_master p ON p.merchant_id = t.merchant_id AND p.product_id = t.product_id
),
med AS (
  SELECT merchant_id, product_id, median(CAST(unit_price AS DOUBLE)) AS price
  FROM lm WHERE product_id IS NOT NULL AND unit_price IS NOT NULL
  GROUP BY merchant_id, product_id
)
SELECT * FROM med
