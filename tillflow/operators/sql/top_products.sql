-- The three best-selling product names by units per merchant.
SELECT merchant_id, CAST(rank_ AS INTEGER) AS rank, product_name, units FROM (
  SELECT merchant_id, product_name, CAST(sum(quantity) AS BIGINT) AS units,
         row_number() OVER (PARTITION BY merchant_id ORDER BY sum(quantity) DESC, product_name) AS rank_
  FROM till_lines WHERE product_name IS NOT NULL
  GROUP BY merchant_id, product_name
) WHERE rank_ <= 3
