-- Every 20th sale line of each merchant in a fixed order, in the refunds shape.
WITH n AS (
  SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY date NULLS FIRST,
              transaction_id NULLS FIRST, line_no NULLS FIRST, product_id NULLS FIRST,
              quantity NULLS FIRST, discount NULLS FIRST, tax NULLS FIRST,
              line_total NULLS FIRST) - 1 AS pos
  FROM till_lines
), k AS (SELECT *, pos // 20 AS i FROM n WHERE pos % 20 = 0)
SELECT merchant_id, 'sq_refund_' || CAST(i AS VARCHAR) AS refund_id,
       transaction_id AS original_transaction_id, date AS refund_date, line_total AS refund_amount,
       ['Customer complaint', 'Wrong item', 'Duplicate charge'][i % 3 + 1] AS reason
FROM k
