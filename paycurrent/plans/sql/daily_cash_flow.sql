-- Paid-out net per merchant by local day over the month before 2021-05-31, with the total.
WITH r AS (
  SELECT merchant_id, CAST(paid_date - INTERVAL 5 HOUR AS DATE) AS d,
         TRY_CAST(json_extract_string(CASE WHEN json_valid(amount_detail) THEN amount_detail END, '$.monto_depositar') AS DECIMAL(18,2)) AS net
  FROM ledger
  WHERE status_id = 16 AND CAST(paid_date AS DATE) BETWEEN DATE '2021-04-30' AND DATE '2021-05-31'
), days AS (SELECT merchant_id, d, CAST(sum(net) AS DECIMAL(38,2)) AS amount FROM r GROUP BY 1, 2)
SELECT merchant_id, CAST(sum(amount) AS DECIMAL(38,2)) AS total,
       list({'date': d, 'amount': amount} ORDER BY d) AS cash_flow
FROM days GROUP BY merchant_id HAVING sum(amount) IS NOT NULL
