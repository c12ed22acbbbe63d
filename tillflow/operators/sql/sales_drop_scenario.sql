-- Monthly contribution before and after a 10% sales drop, with burn and runway.
WITH lm AS (
  SELECT t.*, p.cogs,
         CAST(t.unit_price - p.cogs AS DECIMAL(18,2)) AS unit_margin,
         CAST(t.quantity * (t.unit_price - p.cogs) - t.discount AS DECIMAL(18,2)) AS gross_profit
  FROM till_lines t
  LEFT JOIN product_master p ON p.merchant_id = t.merchant_id AND p.product_id = t.product_id
),
g AS (
  SELECT merchant_id, coalesce(sum(gross_profit), 0) AS gp,
         count(*) FILTER (WHERE cogs IS NULL) AS unknown_cost_lines,
         CAST(max(date) - min(date) + 1 AS INTEGER) AS days
  FROM lm GROUP BY merchant_id
),
r AS (SELECT merchant_id, sum(refund_amount) AS refunds FROM refund_log GROUP BY merchant_id),
p AS (SELECT merchant_id, sum(processor_fees) AS fees FROM card_payouts GROUP BY merchant_id),
c AS (
  SELECT g.merchant_id, g.days, g.unknown_cost_lines,
         CAST(g.gp - coalesce(r.refunds, 0) - coalesce(p.fees, 0) AS DOUBLE) * 30 / g.days AS monthly,
         m.cash_balance, m.monthly_fixed_costs
  FROM g LEFT JOIN r ON r.merchant_id = g.merchant_id LEFT JOIN p ON p.merchant_id = g.merchant_id
  LEFT JOIN merchants m ON m.merchant_id = g.merchant_id
), s AS (
  SELECT *, monthly * (1 - 10 / 100.0) AS scenario,
         CASE WHEN cash_balance IS NOT NULL AND monthly_fixed_costs IS NOT NULL
              THEN CAST(monthly_fixed_costs AS DOUBLE) - monthly * (1 - 10 / 100.0) END AS burn
  FROM c
)
SELECT merchant_id, 10 AS drop_pct, days, monthly AS monthly_contribution,
       scenario AS scenario_contribution, burn AS monthly_burn,
       CASE WHEN burn > 0 THEN CAST(cash_balance AS DOUBLE) / burn END AS runway_months,
       CAST(unknown_cost_lines AS BIGINT) AS unknown_cost_lines
FROM s
