-- Discounts, refunds and processor fees per merchant, ranked by amount.
WITH lm AS (
  SELECT t.*, p.cogs,
         CAST(t.unit_price - p.cogs AS DECIMAL(18,2)) AS unit_margin,
         CAST(t.quantity * (t.unit_price - p.cogs) - t.discount AS DECIMAL(18,2)) AS gross_profit
  FROM till_lines t
  LEFT JOIN product_master p ON p.merchant_id = t.merchant_id AND p.product_id = t.product_id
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
SELECT * FROM drains
