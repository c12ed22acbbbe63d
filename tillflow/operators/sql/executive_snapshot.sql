-- Business snapshot per merchant over the joined lines, plus whole refund and payout sums.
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
