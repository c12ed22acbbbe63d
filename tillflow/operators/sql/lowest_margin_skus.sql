-- The five lowest-margin products per merchant.
WITH lm AS (
  SELECT t.*, p.cogs,
         CAST(t.unit_price - p.cogs AS DECIMAL(18,2)) AS unit_margin,
         CAST(t.quantity * (t.unit_price - p.cogs) - t.discount AS DECIMAL(18,2)) AS gross_profit
  FROM till_lines t
  LEFT JOIN product_master p ON p.merchant_id = t.merchant_id AND p.product_id = t.product_id
),
sm AS (
  SELECT merchant_id, product_id, product_name,
         CAST(coalesce(sum(net_sales), 0) AS DECIMAL(18,2)) AS revenue,
         CAST(coalesce(sum(gross_profit), 0) AS DECIMAL(18,2)) AS gp
  FROM lm WHERE product_id IS NOT NULL AND product_name IS NOT NULL
  GROUP BY merchant_id, product_id, product_name
), smp AS (
  SELECT *, CASE WHEN revenue > 0 THEN CAST(gp AS DOUBLE) / CAST(revenue AS DOUBLE) ELSE 0.0 END AS margin_pct FROM sm
),
low AS (
  SELECT merchant_id, CAST(row_number() OVER (PARTITION BY merchant_id ORDER BY margin_pct, revenue, product_id, product_name) AS INTEGER) AS rank,
         product_id, product_name, revenue, gp, margin_pct
  FROM smp QUALIFY rank <= 5
)
SELECT * FROM low
