-- Costed products ranked by gross profit per day for reordering.
WITH lm AS (
  SELECT t.*, p.cogs,
         CAST(t.unit_price - p.cogs AS DECIMAL(18,2)) AS unit_margin,
         CAST(t.quantity * (t.unit_price - p.cogs) - t.discount AS DECIMAL(18,2)) AS gross_profit
  FROM till_lines t
  LEFT JOIN product_master p ON p.merchant_id = t.merchant_id AND p.product_id = t.product_id
),
sp AS (
  SELECT merchant_id, min(date) AS first_day, max(date) AS last_day,
         CAST(max(date) - min(date) + 1 AS INTEGER) AS days
  FROM till_lines GROUP BY merchant_id
),
vel AS (
  SELECT lm.merchant_id, product_id, product_name, cogs, CAST(sum(quantity) AS BIGINT) AS qty,
         CAST(coalesce(sum(gross_profit), 0) AS DECIMAL(18,2)) AS gp,
         CAST(sum(quantity) AS DOUBLE) / sp.days AS qty_per_day,
         CAST(coalesce(sum(gross_profit), 0) AS DOUBLE) / sp.days AS gp_per_day
  FROM lm JOIN sp ON sp.merchant_id = lm.merchant_id
  WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND cogs IS NOT NULL
  GROUP BY lm.merchant_id, product_id, product_name, cogs, sp.days
)
SELECT merchant_id,
       CAST(row_number() OVER (PARTITION BY merchant_id ORDER BY gp_per_day DESC NULLS LAST, qty_per_day DESC NULLS LAST, product_id, product_name, cogs) AS INTEGER) AS rank,
       product_id, product_name, cogs, qty, gp, qty_per_day, gp_per_day
FROM vel
