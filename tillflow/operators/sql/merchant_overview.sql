-- One overview row per merchant with sales, joined from the snapshot, drain report,
-- reorder summary and clearance total statements.
SELECT s.merchant_id, s.transactions, s.gross_sales, s.card_sales, s.cash_sales, s.refunds,
       s.processor_fees, r.top_drain, r.top_drain_amount, u.budget, u.spent, u.remaining,
       u.first_product, c.total AS clearance_cash
FROM (
    WITH lm AS (
      SELECT t.*, p.cogs,
             CAST(t.unit_price - p.cogs AS DECIMAL(18,2)) AS unit_margin,
             CAST(t.quantity * (t.unit_price - p.cogs) - t.discount AS DECIMAL(18,2)) AS gross_profit
      FROM till_lines t
      LEFT JOIN product_master p ON p.merchant_id = t.merchant_id AND p.product_id = t.product_id
    ),
    s AS (
      SELECT merchant_id, min(date) AS first_day, max(date) AS last_day,
             count(DISTINCT transaction_id) AS transactions,
             CAST(coalesce(sum(quantity), 0) AS BIGINT) AS items_sold,
             CAST(coalesce(sum(gross_sales), 0) AS DECIMAL(18,2)) AS gross_sales,
             CAST(coalesce(sum(discount), 0) AS DECIMAL(18,2)) AS discounts,
             CAST(coalesce(sum(tax), 0) AS DECIMAL(18,2)) AS tax,
             CAST(coalesce(sum(tip_amount), 0) AS DECIMAL(18,2)) AS tips,
             CAST(coalesce(sum(CASE WHEN payment_type = 'CARD' THEN line_total END), 0) AS DECIMAL(18,2)) AS card_sales,
             CAST(coalesce(sum(CASE WHEN payment_type = 'CASH' THEN line_total END), 0) AS DECIMAL(18,2)) AS cash_sales
      FROM lm GROUP BY merchant_id
    ),
    r AS (SELECT merchant_id, sum(refund_amount) AS refunds FROM refund_log GROUP BY merchant_id),
    p AS (SELECT merchant_id, sum(processor_fees) AS fees, sum(net_payout_amount) AS net
          FROM card_payouts GROUP BY merchant_id)
    SELECT s.merchant_id, first_day, last_day, CAST(transactions AS BIGINT) AS transactions, items_sold,
           gross_sales, discounts, tax, tips, card_sales, cash_sales,
           CAST(coalesce(p.fees, 0) AS DECIMAL(18,2)) AS processor_fees,
           CAST(coalesce(r.refunds, 0) AS DECIMAL(18,2)) AS refunds,
           CAST(coalesce(p.net, 0) AS DECIMAL(18,2)) AS net_payouts
    FROM s LEFT JOIN r ON r.merchant_id = s.merchant_id LEFT JOIN p ON p.merchant_id = s.merchant_id
) s
LEFT JOIN (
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
) r ON r.merchant_id = s.merchant_id
LEFT JOIN (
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
      SELECT s.merchant_id, CAST(coalesce(m.reorder_budget, 500) AS DECIMAL(18,2)) AS budget
      FROM (SELECT DISTINCT merchant_id FROM till_lines) s
      LEFT JOIN merchants m ON m.merchant_id = s.merchant_id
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
      SELECT merchant_id, sum(budget_spend) AS spent, count(*) AS n, sum(suggested_qty) AS units,
             sum(est_gp_uplift_week) AS profit, min_by(product_name, step) AS first_product
      FROM plan_rows GROUP BY merchant_id
    )
    SELECT b.merchant_id, b.budget, CAST(coalesce(a.spent, 0) AS DECIMAL(18,2)) AS spent,
           CAST(b.budget - coalesce(a.spent, 0) AS DECIMAL(18,2)) AS remaining,
           CASE WHEN b.budget > 0 THEN CAST(coalesce(a.spent, 0) AS DOUBLE) / CAST(b.budget AS DOUBLE) * 100 END AS pct_used,
           a.first_product, CAST(coalesce(a.n, 0) AS BIGINT) AS products_bought,
           CAST(coalesce(a.units, 0) AS BIGINT) AS units,
           CAST(coalesce(a.profit, 0) AS DECIMAL(18,2)) AS est_weekly_profit
    FROM budgets b LEFT JOIN agg a ON a.merchant_id = b.merchant_id
) u ON u.merchant_id = s.merchant_id
LEFT JOIN (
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
    uv AS (
      SELECT lm.merchant_id, product_id, product_name, CAST(sum(quantity) AS BIGINT) AS qty,
             CAST(sum(quantity) AS DOUBLE) / sp.days AS qty_per_day
      FROM lm JOIN sp ON sp.merchant_id = lm.merchant_id
      WHERE product_id IS NOT NULL AND product_name IS NOT NULL
      GROUP BY lm.merchant_id, product_id, product_name, sp.days
    ),
    slow AS (
      SELECT merchant_id, CAST(rank_ AS INTEGER) AS rank, product_id, product_name, qty, qty_per_day FROM (
        SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY qty_per_day, product_id, product_name) AS rank_,
               count(*) OVER (PARTITION BY merchant_id) AS n
        FROM uv
      ) WHERE rank_ <= greatest(1, floor(n * 2 / 10))
    ),
    med AS (
      SELECT merchant_id, product_id, median(CAST(unit_price AS DOUBLE)) AS price
      FROM lm WHERE product_id IS NOT NULL AND unit_price IS NOT NULL
      GROUP BY merchant_id, product_id
    ),
    ce AS (
      SELECT s.merchant_id, s.rank, s.product_id, s.product_name, s.qty_per_day, m.price,
             0.2 AS discount_rate, 1.5 AS assumed_lift,
             CAST(round_even(CAST(s.qty AS DECIMAL(38,6)) * 7 * 0.5 / sp.days, 0) AS BIGINT) AS extra_units,
             CAST(round_even(CAST(m.price AS DECIMAL(38,6)) * 0.8, 2) AS DECIMAL(18,2)) AS discounted_price
      FROM slow s JOIN sp ON sp.merchant_id = s.merchant_id
      LEFT JOIN med m ON m.merchant_id = s.merchant_id AND m.product_id = s.product_id
    )
    SELECT sp.merchant_id,
           CAST(coalesce(sum(ce.extra_units * ce.discounted_price), 0) AS DECIMAL(18,2)) AS total,
           CAST(count(ce.merchant_id) AS BIGINT) AS products
    FROM sp LEFT JOIN ce ON ce.merchant_id = sp.merchant_id
    GROUP BY sp.merchant_id
) c ON c.merchant_id = s.merchant_id
