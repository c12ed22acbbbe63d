-- Extra cash from a one-week 20% markdown of each slow mover.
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
SELECT *, CAST(extra_units * discounted_price AS DECIMAL(18,2)) AS extra_cash_inflow FROM ce
