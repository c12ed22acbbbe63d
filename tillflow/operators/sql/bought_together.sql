-- Products on the same receipt, with the receipts of both, of each and of the merchant.
WITH held AS (
  SELECT DISTINCT merchant_id, transaction_id, product_id FROM till_lines WHERE product_id IS NOT NULL
),
each AS (SELECT merchant_id, product_id, count(*) AS n FROM held GROUP BY ALL),
totals AS (SELECT merchant_id, count(DISTINCT transaction_id) AS receipts FROM held GROUP BY ALL),
pairs AS (
  SELECT a.merchant_id, a.product_id AS product_a, b.product_id AS product_b, count(*) AS receipts_both
  FROM held a JOIN held b
    ON a.merchant_id = b.merchant_id AND a.transaction_id = b.transaction_id AND a.product_id < b.product_id
  GROUP BY ALL
)
SELECT p.merchant_id, product_a, product_b, receipts_both, a.n AS receipts_a, b.n AS receipts_b, receipts,
       CAST(receipts_both AS DOUBLE) * receipts / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs p
JOIN each a ON a.merchant_id = p.merchant_id AND a.product_id = product_a
JOIN each b ON b.merchant_id = p.merchant_id AND b.product_id = product_b
JOIN totals t ON t.merchant_id = p.merchant_id
