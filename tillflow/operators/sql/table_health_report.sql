-- Rows and money that distort a merchant's answers, by issue.
WITH matched AS (
  SELECT t.merchant_id, t.net_sales, t.gross_sales,
         (SELECT count(*) FROM product_master p WHERE p.merchant_id = t.merchant_id AND p.product_id = t.product_id) AS k,
         (SELECT count(cogs) FROM product_master p WHERE p.merchant_id = t.merchant_id AND p.product_id = t.product_id) AS costed
  FROM till_lines t
),
receipts AS (
  SELECT merchant_id, transaction_id, coalesce(sum(line_total), 0) + coalesce(sum(tip_amount), 0) AS total
  FROM till_lines GROUP BY ALL
),
refunded AS (
  SELECT merchant_id, original_transaction_id AS transaction_id, coalesce(sum(refund_amount), 0) AS refund
  FROM refund_log GROUP BY ALL
),
found AS (
  SELECT merchant_id, 'unknown cost' AS issue, net_sales AS amount FROM matched WHERE costed = 0
  UNION ALL SELECT merchant_id, 'product listed twice', gross_sales * (k - 1) FROM matched WHERE k > 1
  UNION ALL SELECT merchant_id, 'unclear payment type', line_total FROM till_lines
            WHERE coalesce(payment_type, '') NOT IN ('CARD', 'CASH', 'OTHER')
  UNION ALL SELECT merchant_id, 'refund without receipt', refund_amount FROM refund_log r WHERE NOT EXISTS (
              SELECT 1 FROM till_lines t WHERE t.merchant_id = r.merchant_id AND t.transaction_id = r.original_transaction_id)
  UNION ALL SELECT merchant_id, 'refund above receipt', refund - total FROM refunded JOIN receipts
            USING (merchant_id, transaction_id) WHERE refund > total
)
SELECT merchant_id, issue, count(*) AS affected_rows, CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS amount
FROM found GROUP BY ALL
