-- Sale lines joined to their catalog cost, with unit margin and gross profit.
WITH lm AS (
  SELECT t.*, p.cogs,
         CAST(t.unit_price - p.cogs AS DECIMAL(18,2)) AS unit_margin,
         CAST(t.quantity * (t.unit_price - p.cogs) - t.discount AS DECIMAL(18,2)) AS gross_profit
  FROM till_lines t
  LEFT JOIN product_master p ON p.merchant_id = t.merchant_id AND p.product_id = t.product_id
)
SELECT merchant_id, date, transaction_id, line_no, product_id, product_name, category, quantity,
       unit_price, gross_sales, discount, net_sales, tax, line_total, payment_type, tip_amount,
       cogs, unit_margin, gross_profit
FROM lm
