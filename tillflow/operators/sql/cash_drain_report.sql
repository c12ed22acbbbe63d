-- Biggest drain, worst-margin product and the rule-based advice lines per merchant.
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
),
d AS (SELECT merchant_id, coalesce(sum(discount), 0) AS discounts FROM lm GROUP BY merchant_id),
r AS (SELECT merchant_id, sum(refund_amount) AS refunds FROM refund_log GROUP BY merchant_id),
p AS (SELECT merchant_id, sum(processor_fees) AS fees FROM card_payouts GROUP BY merchant_id),
u AS (
  SELECT d.merchant_id, 'Discounts' AS category, d.discounts AS amount FROM d
  UNION ALL SELECT d.merchant_id, 'Refunds', coalesce(r.refunds, 0) FROM d LEFT JOIN r ON r.merchant_id = d.merchant_id
  UNION ALL SELECT d.merchant_id, 'Processor fees', coalesce(p.fees, 0) FROM d LEFT JOIN p ON p.merchant_id = d.merchant_id
),
drains AS (
  SELECT merchant_id, category, CAST(amount AS DECIMAL(18,2)) AS amount,
         CAST(row_number() OVER (PARTITION BY merchant_id ORDER BY amount DESC, category) AS INTEGER) AS rank
  FROM u
)
SELECT d.merchant_id, d.category AS top_drain, d.amount AS top_drain_amount,
       w.product_id AS worst_product_id, w.product_name AS worst_product_name,
       w.margin_pct AS worst_margin_pct,
       'Biggest cash drain: ' || d.category || ' (€' || CAST(d.amount AS VARCHAR) || ')' AS headline,
       CASE WHEN w.product_id IS NOT NULL THEN
         'Review ' || w.product_name || ' pricing - only ' || printf('%.1f', round_even(w.margin_pct * 100, 1)) || '% margin'
       END AS quick_win,
       'Focus on reducing ' || lower(d.category) || ' to improve cash flow' AS action
FROM drains d LEFT JOIN low w ON w.merchant_id = d.merchant_id AND w.rank = 1
WHERE d.rank = 1
