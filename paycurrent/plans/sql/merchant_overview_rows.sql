-- Payable balance and count, and the regular-customer list, per merchant.
WITH pay AS (
  SELECT merchant_id,
    sum(TRY_CAST(json_extract_string(CASE WHEN json_valid(amount_detail) THEN amount_detail END, '$.monto_depositar') AS DECIMAL(18,2))) AS bal,
    count(*) AS n
  FROM ledger WHERE status_id = 15 GROUP BY 1
), reg AS (
  SELECT DISTINCT l.merchant_id, b.id AS customer_id, b.first_name AS names, b.last_name AS last_names, b.email, b.phone
  FROM ledger l JOIN buyers b ON b.id = l.customer_id
  WHERE l.status_id IN (14, 15, 16) AND l.paid_date >= TIMESTAMP '2021-02-01' AND l.paid_date < TIMESTAMP '2021-06-01'
), cust AS (
  SELECT merchant_id, list({'customer_id': customer_id, 'names': names, 'last_names': last_names, 'email': email, 'phone': phone}
                           ORDER BY customer_id, names, last_names, email, phone) AS customers
  FROM reg GROUP BY 1
)
SELECT m.id AS merchant_id, CAST(coalesce(pay.bal, 0) AS DECIMAL(38,2)) AS payable_balance,
       CAST(coalesce(pay.n, 0) AS BIGINT) AS total_transactions, coalesce(cust.customers, []) AS customers
FROM merchants m LEFT JOIN pay ON pay.merchant_id = m.id LEFT JOIN cust ON cust.merchant_id = m.id
