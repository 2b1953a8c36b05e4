-- Paid-out net per merchant and local day over three months before 2021-05-31, with month and grand totals.
WITH r AS (
  SELECT merchant_id, CAST(paid_date - INTERVAL 5 HOUR AS DATE) AS d,
         TRY_CAST(json_extract_string(CASE WHEN json_valid(amount_detail) THEN amount_detail END, '$.monto_depositar') AS DECIMAL(18,2)) AS net
  FROM ledger
  WHERE status_id = 16 AND CAST(paid_date AS DATE) BETWEEN DATE '2021-02-28' AND DATE '2021-05-31'
), days AS (
  SELECT merchant_id, d, sum(net) AS amount FROM r GROUP BY merchant_id, d
), months AS (
  SELECT merchant_id, strftime(d, '%Y-%m') AS month, sum(amount) AS total FROM days GROUP BY 1, 2
)
SELECT days.merchant_id, strftime(days.d, '%Y-%m') AS month, CAST(day(days.d) AS INTEGER) AS day,
       CAST(days.amount AS DECIMAL(38,2)) AS amount, CAST(m.total AS DECIMAL(38,2)) AS total,
       CAST(g.cash_flow AS DECIMAL(38,2)) AS cash_flow
FROM days
JOIN months m ON m.merchant_id = days.merchant_id AND m.month = strftime(days.d, '%Y-%m')
JOIN (SELECT merchant_id, sum(total) AS cash_flow FROM months GROUP BY 1) g ON g.merchant_id = days.merchant_id
