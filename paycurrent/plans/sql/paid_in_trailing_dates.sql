-- Rows whose UTC paid date lies within 1, 3 or 12 months before 2021-05-31 (inclusive).
SELECT ticket_number, w.months, merchant_id, CAST(paid_date AS DATE) AS paid_day
FROM ledger
JOIN (VALUES (1, DATE '2021-04-30'), (3, DATE '2021-02-28'), (12, DATE '2020-05-31')) AS w(months, lo)
  ON CAST(paid_date AS DATE) BETWEEN w.lo AND DATE '2021-05-31'
