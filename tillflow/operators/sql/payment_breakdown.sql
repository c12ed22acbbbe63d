-- Sales and line counts per recorded payment type.
SELECT merchant_id, payment_type, CAST(coalesce(sum(line_total), 0) AS DECIMAL(18,2)) AS amount,
       CAST(count(*) AS BIGINT) AS lines
FROM till_lines WHERE payment_type IS NOT NULL
GROUP BY merchant_id, payment_type
