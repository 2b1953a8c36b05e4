-- Paid-out net per merchant by UTC year over twelve months before 2021-05-31, with the total.
WITH r AS (
  SELECT merchant_id, CAST(year(paid_date) AS INTEGER) AS y,
         TRY_CAST(json_extract_string(CASE WHEN json_valid(amount_detail) THEN amount_detail END, '$.monto_depositar') AS DECIMAL(18,2)) AS net
  FROM ledger
  WHERE status_id = 16 AND CAST(paid_date AS DATE) BETWEEN DATE '2020-05-31' AND DATE '2021-05-31'
), years AS (SELECT merchant_id, y, CAST(sum(net) AS DECIMAL(38,2)) AS amount FROM r GROUP BY 1, 2)
SELECT merchant_id, CAST(sum(amount) AS DECIMAL(38,2)) AS total,
       list({'year': y, 'amount': amount} ORDER BY y) AS cash_flow
FROM years GROUP BY merchant_id HAVING sum(amount) IS NOT NULL
