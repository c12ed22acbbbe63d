-- Row counts of the four tables per merchant and which are missing.
WITH c AS (
  SELECT m.merchant_id,
         (SELECT count(*) FROM till_lines t WHERE t.merchant_id = m.merchant_id) AS transactions_rows,
         (SELECT count(*) FROM refund_log t WHERE t.merchant_id = m.merchant_id) AS refunds_rows,
         (SELECT count(*) FROM card_payouts t WHERE t.merchant_id = m.merchant_id) AS payouts_rows,
         (SELECT count(*) FROM product_master t WHERE t.merchant_id = m.merchant_id) AS products_rows
  FROM merchants m
)
SELECT merchant_id, CAST(transactions_rows AS BIGINT) AS transactions_rows,
       CAST(refunds_rows AS BIGINT) AS refunds_rows, CAST(payouts_rows AS BIGINT) AS payouts_rows,
       CAST(products_rows AS BIGINT) AS products_rows,
       list_concat(CASE WHEN transactions_rows = 0 THEN ['transactions'] ELSE []::VARCHAR[] END,
                   CASE WHEN refunds_rows = 0 THEN ['refunds'] ELSE []::VARCHAR[] END,
                   CASE WHEN payouts_rows = 0 THEN ['payouts'] ELSE []::VARCHAR[] END,
                   CASE WHEN products_rows = 0 THEN ['products'] ELSE []::VARCHAR[] END) AS missing,
       transactions_rows > 0 AND refunds_rows > 0 AND payouts_rows > 0 AND products_rows > 0 AS complete
FROM c
