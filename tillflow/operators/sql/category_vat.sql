-- VAT on top of net sales: 10% for Cibo and Bevande, otherwise 22%.
WITH r AS (
  SELECT *, CASE WHEN category IN ('Cibo', 'Bevande') THEN 0.10 ELSE 0.22 END AS rate FROM till_lines
)
SELECT merchant_id, transaction_id, line_no, category, net_sales, CAST(rate AS DOUBLE) AS vat_rate,
       CAST(round_even(net_sales * rate, 2) AS DECIMAL(18,2)) AS tax,
       CAST(net_sales + round_even(net_sales * rate, 2) AS DECIMAL(18,2)) AS line_total
FROM r
