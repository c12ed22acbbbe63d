-- Cash sales, payouts received and refunds per day, with a running balance.
WITH moved AS (
  SELECT merchant_id, date AS day, line_total AS cash_sales, NULL AS payouts, NULL AS refunds
  FROM till_lines WHERE payment_type = 'CASH'
  UNION ALL SELECT merchant_id, payout_date, NULL, net_payout_amount, NULL FROM card_payouts
  UNION ALL SELECT merchant_id, refund_date, NULL, NULL, refund_amount FROM refund_log
),
days AS (
  SELECT merchant_id, day,
         CAST(coalesce(sum(cash_sales), 0) AS DECIMAL(18,2)) AS cash_sales,
         CAST(coalesce(sum(payouts), 0) AS DECIMAL(18,2)) AS payouts,
         CAST(coalesce(sum(refunds), 0) AS DECIMAL(18,2)) AS refunds
  FROM moved GROUP BY merchant_id, day
)
SELECT *, CAST(cash_sales + payouts - refunds AS DECIMAL(18,2)) AS net,
       CASE WHEN day IS NOT NULL THEN CAST(sum(cash_sales + payouts - refunds) OVER (
         PARTITION BY merchant_id, day IS NULL ORDER BY day) AS DECIMAL(18,2)) END AS balance
FROM days
