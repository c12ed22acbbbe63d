-- Stand-in daily card payouts under the generic schedule: 2.6% plus 0.05 per card line.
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
)
SELECT * FROM settled
