-- Headline business figures over the lines as stored.
WITH s AS (
  SELECT merchant_id, min(date) AS first_day, max(date) AS last_day,
         CAST(max(date) - min(date) + 1 AS INTEGER) AS days,
         CAST(count(*) AS BIGINT) AS line_count,
         CAST(count(DISTINCT transaction_id) AS BIGINT) AS transactions,
         CAST(coalesce(sum(line_total), 0) AS DECIMAL(18,2)) AS revenue,
         CAST(coalesce(sum(discount), 0) AS DECIMAL(18,2)) AS discounts
  FROM till_lines GROUP BY merchant_id
),
r AS (SELECT merchant_id, sum(refund_amount) AS refunds FROM refund_log GROUP BY merchant_id),
p AS (SELECT merchant_id, sum(processor_fees) AS fees FROM card_payouts GROUP BY merchant_id)
SELECT s.*, CAST(coalesce(r.refunds, 0) AS DECIMAL(18,2)) AS refunds,
       CAST(coalesce(p.fees, 0) AS DECIMAL(18,2)) AS fees
FROM s LEFT JOIN r ON r.merchant_id = s.merchant_id LEFT JOIN p ON p.merchant_id = s.merchant_id
