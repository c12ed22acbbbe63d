-- Tax-inclusive totals split into net and 22% VAT.
WITH c AS (
  SELECT *, CAST(round_even(CAST(line_total * 100 AS BIGINT) * 22 / 122.0, 0) AS BIGINT) AS tax_c
  FROM till_lines
)
SELECT merchant_id, transaction_id, line_no, line_total,
       CAST(line_total - tax_c / 100.0 AS DECIMAL(18,2)) AS net,
       CAST(tax_c / 100.0 AS DECIMAL(18,2)) AS tax
FROM c
