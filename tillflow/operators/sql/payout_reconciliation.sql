-- Reported card payouts per day next to the card volume they should cover.
WITH ds AS (
  SELECT merchant_id, date, count(*) AS card_lines,
         CAST(coalesce(sum(line_total), 0) + coalesce(sum(tip_amount), 0) AS DECIMAL(20,2)) AS vol
  FROM till_lines WHERE payment_type = 'CARD' AND date IS NOT NULL
  GROUP BY merchant_id, date
), settled AS (
  SELECT merchant_id, date AS covering_sales_date, CAST(card_lines AS BIGINT) AS card_lines,
         CAST(vol AS DECIMAL(18,2)) AS gross_card_volume,
         CAST(round_even(vol * 0.026 + 0.05 * card_lines, 2) AS DECIMAL(18,2)) AS processor_fees,
         CAST(round_even(vol - (vol * 0.026 + 0.05 * card_lines), 2) AS DECIMAL(18,2)) AS net_payout_amount,
         date + 1 AS payout_date
  FROM ds
),
rep AS (
  SELECT merchant_id, covering_sales_date AS day, sum(gross_card_volume) AS rv,
         sum(processor_fees) AS rf, sum(net_payout_amount) AS rn, count(*) AS rows_
  FROM card_payouts WHERE covering_sales_date IS NOT NULL
  GROUP BY merchant_id, covering_sales_date
)
SELECT coalesce(s.merchant_id, r.merchant_id) AS merchant_id,
       coalesce(s.covering_sales_date, r.day) AS day,
       s.gross_card_volume AS expected_volume,
       CAST(r.rv AS DECIMAL(18,2)) AS reported_volume, CAST(r.rf AS DECIMAL(18,2)) AS reported_fees,
       CAST(r.rn AS DECIMAL(18,2)) AS reported_net, CAST(coalesce(r.rows_, 0) AS BIGINT) AS payout_rows,
       CAST(r.rv - s.gross_card_volume AS DECIMAL(18,2)) AS volume_gap
FROM settled s FULL OUTER JOIN rep r ON r.merchant_id = s.merchant_id AND r.day = s.covering_sales_date
