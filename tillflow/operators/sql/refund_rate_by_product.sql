-- Refunds spread over their receipts' lines by line total, summed per product.
WITH r AS (
  SELECT merchant_id, original_transaction_id AS transaction_id, sum(refund_amount) AS refund
  FROM refund_log WHERE refund_amount IS NOT NULL
  GROUP BY merchant_id, original_transaction_id
), t AS (
  SELECT merchant_id, transaction_id, sum(line_total) AS receipt_total, count(*) AS receipt_lines
  FROM till_lines GROUP BY merchant_id, transaction_id
), m AS (
  SELECT l.merchant_id, l.transaction_id, l.product_id, l.product_name,
         CAST(r.refund AS DOUBLE) * CASE WHEN t.receipt_total <> 0
              THEN CAST(l.line_total AS DOUBLE) / CAST(t.receipt_total AS DOUBLE)
              ELSE 1.0 / t.receipt_lines END AS alloc
  FROM till_lines l
  JOIN r ON r.merchant_id = l.merchant_id AND r.transaction_id = l.transaction_id
  JOIN t ON t.merchant_id = l.merchant_id AND t.transaction_id = l.transaction_id
  WHERE l.product_id IS NOT NULL AND l.product_name IS NOT NULL
), p AS (
  SELECT merchant_id, product_id, product_name, sum(alloc) AS refunded,
         count(DISTINCT transaction_id) AS receipts
  FROM m GROUP BY merchant_id, product_id, product_name
), v AS (
  SELECT merchant_id, product_id, product_name,
         CAST(coalesce(sum(line_total), 0) AS DECIMAL(18,2)) AS revenue
  FROM till_lines WHERE product_id IS NOT NULL AND product_name IS NOT NULL
  GROUP BY merchant_id, product_id, product_name
)
SELECT v.merchant_id, v.product_id, v.product_name, v.revenue,
       coalesce(p.refunded, 0.0) AS refunded, CAST(coalesce(p.receipts, 0) AS BIGINT) AS refunded_receipts,
       CASE WHEN v.revenue > 0 THEN coalesce(p.refunded, 0.0) / CAST(v.revenue AS DOUBLE) END AS refund_rate
FROM v LEFT JOIN p ON p.merchant_id = v.merchant_id AND p.product_id = v.product_id
                  AND p.product_name = v.product_name
