-- First and last sale day and the days between them per merchant.
WITH sp AS (
  SELECT merchant_id, min(date) AS first_day, max(date) AS last_day,
         CAST(max(date) - min(date) + 1 AS INTEGER) AS days
  FROM till_lines GROUP BY merchant_id
)
SELECT merchant_id, first_day, last_day, days FROM sp
