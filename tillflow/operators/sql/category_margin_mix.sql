-- Revenue, gross profit, margin fraction and joined sale lines per merchant and category.
WITH lm AS (
  SELECT t.*, p.cogs,
         CAST(t.quantity * (t.unit_price - p.cogs) - t.discount AS DECIMAL(18,2)) AS gross_profit
  FROM till_lines t
  LEFT JOIN product_master p ON p.merchant_id = t.merchant_id AND p.product_id = t.product_id
), c AS (
  SELECT merchant_id, category, CAST(coalesce(sum(net_sales), 0) AS DECIMAL(18,2)) AS revenue,
         CAST(coalesce(sum(gross_profit), 0) AS DECIMAL(18,2)) AS gp, count(*) AS lines
  FROM lm GROUP BY merchant_id, category
)
SELECT merchant_id, category, revenue, gp,
       CASE WHEN revenue > 0 THEN CAST(gp AS DOUBLE) / CAST(revenue AS DOUBLE) ELSE 0.0 END AS margin_pct,
       CAST(lines AS BIGINT) AS lines
FROM c
