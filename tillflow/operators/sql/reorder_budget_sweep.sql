-- Reorder plan outcomes per merchant for each budget of a fixed ladder.
WITH RECURSIVE lm AS (
  SELECT t.*, p.cogs,
         CAST(t.quantity * (t.unit_price - p.cogs) - t.discount AS DECIMAL(18,2)) AS gross_profit
  FROM till_lines t
  LEFT JOIN product_master p ON p.merchant_id = t.merchant_id AND p.product_id = t.product_id
),
sp AS (
  SELECT merchant_id, CAST(max(date) - min(date) + 1 AS INTEGER) AS days
  FROM till_lines GROUP BY merchant_id
),
vel AS (
  SELECT lm.merchant_id, product_id, product_name, cogs, CAST(sum(quantity) AS BIGINT) AS qty,
         CAST(coalesce(sum(gross_profit), 0) AS DECIMAL(18,2)) AS gp, sp.days,
         CAST(sum(quantity) AS DOUBLE) / sp.days AS qty_per_day,
         CAST(coalesce(sum(gross_profit), 0) AS DOUBLE) / sp.days AS gp_per_day
  FROM lm JOIN sp ON sp.merchant_id = lm.merchant_id
  WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND cogs IS NOT NULL
  GROUP BY lm.merchant_id, product_id, product_name, cogs, sp.days
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY gp_per_day DESC NULLS LAST,
            qty_per_day DESC NULLS LAST, product_id, product_name, cogs) AS rank
  FROM vel
),
budgets AS (
  SELECT s.merchant_id, CAST(b.budget AS DECIMAL(18,2)) AS budget
  FROM (SELECT DISTINCT merchant_id FROM till_lines) s
  CROSS JOIN (VALUES (50), (100), (250), (500), (1000), (2500)) AS b(budget)
),
cand AS (
  SELECT r.*, b.budget, CAST(r.cogs * 100 AS BIGINT) AS c,
         CASE WHEN r.qty > 0 AND r.days IS NOT NULL
              THEN greatest(1, CAST((5 * r.qty + r.days - 1) // r.days AS BIGINT)) ELSE 1 END AS target,
         row_number() OVER (PARTITION BY r.merchant_id, b.budget ORDER BY r.rank) AS k
  FROM ranked r JOIN budgets b ON b.merchant_id = r.merchant_id
  WHERE r.cogs > 0
), walk AS (
  SELECT merchant_id, budget, CAST(0 AS BIGINT) AS k, CAST(budget * 100 AS BIGINT) AS rem,
         CAST(0 AS BIGINT) AS buy
  FROM budgets
  UNION ALL
  SELECT w.merchant_id, w.budget, w.k + 1,
         w.rem - greatest(0, least(n.target, w.rem // n.c)) * n.c,
         greatest(0, least(n.target, w.rem // n.c))
  FROM walk w JOIN cand n ON n.merchant_id = w.merchant_id AND n.budget = w.budget AND n.k = w.k + 1
), plan AS (
  SELECT n.merchant_id, n.budget, n.rank, n.product_id, n.product_name, n.cogs, w.buy, n.gp, n.qty,
         CAST(w.buy AS HUGEINT) * CAST(n.gp * 100 AS HUGEINT) AS num, greatest(1, n.qty) AS den
  FROM walk w JOIN cand n ON n.merchant_id = w.merchant_id AND n.budget = w.budget AND n.k = w.k
  WHERE w.buy > 0
), plan2 AS (
  SELECT *, CAST(floor(CAST(num AS DOUBLE) / den) AS HUGEINT) AS q FROM plan
), plan3 AS (
  SELECT *, num - q * den AS r FROM plan2
), plan_rows AS (
  SELECT merchant_id, budget,
         CAST(row_number() OVER (PARTITION BY merchant_id, budget ORDER BY rank) AS INTEGER) AS step,
         product_id, product_name, cogs AS unit_cogs, CAST(buy AS BIGINT) AS suggested_qty,
         CAST(buy * cogs AS DECIMAL(18,2)) AS budget_spend,
         CAST((q + CASE WHEN 2 * r > den THEN 1 WHEN 2 * r = den AND q % 2 <> 0 THEN 1 ELSE 0 END)
              / 100.0 AS DECIMAL(18,2)) AS est_gp_uplift_week
  FROM plan3
),
agg AS (
  SELECT merchant_id, budget, sum(budget_spend) AS spent, count(*) AS n,
         sum(suggested_qty) AS units, sum(est_gp_uplift_week) AS profit
  FROM plan_rows GROUP BY merchant_id, budget
)
SELECT b.merchant_id, b.budget, CAST(coalesce(a.spent, 0) AS DECIMAL(18,2)) AS spent,
       CAST(b.budget - coalesce(a.spent, 0) AS DECIMAL(18,2)) AS remaining,
       CAST(coalesce(a.n, 0) AS BIGINT) AS products_bought,
       CAST(coalesce(a.units, 0) AS BIGINT) AS units,
       CAST(coalesce(a.profit, 0) AS DECIMAL(18,2)) AS est_weekly_profit
FROM budgets b LEFT JOIN agg a ON a.merchant_id = b.merchant_id AND a.budget = b.budget
