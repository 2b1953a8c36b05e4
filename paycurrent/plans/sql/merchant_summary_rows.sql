-- Per merchant: daily, monthly and yearly cash-flow totals, balances, payable count and regular customers.
WITH net AS (
  SELECT *, TRY_CAST(json_extract_string(CASE WHEN json_valid(amount_detail) THEN amount_detail END, '$.monto_depositar') AS DECIMAL(18,2)) AS n
  FROM ledger
), d1 AS (
  SELECT merchant_id, sum(n) AS t FROM net WHERE status_id = 16 AND CAST(paid_date AS DATE) BETWEEN DATE '2021-04-30' AND DATE '2021-05-31' GROUP BY 1
), d3 AS (
  SELECT merchant_id, sum(n) AS t FROM net WHERE status_id = 16 AND CAST(paid_date AS DATE) BETWEEN DATE '2021-02-28' AND DATE '2021-05-31' GROUP BY 1
), d12 AS (
  SELECT merchant_id, sum(n) AS t FROM net WHERE status_id = 16 AND CAST(paid_date AS DATE) BETWEEN DATE '2020-05-31' AND DATE '2021-05-31' GROUP BY 1
), bal AS (
  SELECT merchant_id, coalesce(sum(n) FILTER (WHERE status_id = 14), 0) AS ab, coalesce(sum(n) FILTER (WHERE status_id = 15), 0) AS pb,
         count(*) FILTER (WHERE status_id = 15) AS pc
  FROM net GROUP BY 1
), reg AS (
  SELECT merchant_id, count(DISTINCT l.customer_id) AS rc FROM ledger l JOIN buyers b ON b.id = l.customer_id
  WHERE l.status_id IN (14, 15, 16) AND l.paid_date >= TIMESTAMP '2021-02-01' AND l.paid_date < TIMESTAMP '2021-06-01' GROUP BY 1
)
SELECT m.id AS merchant_id, CAST(d1.t AS DECIMAL(38,2)) AS daily_total, CAST(d3.t AS DECIMAL(38,2)) AS monthly_total,
  CAST(d12.t AS DECIMAL(38,2)) AS yearly_total, CAST(coalesce(bal.ab, 0) AS DECIMAL(38,2)) AS approved_balance,
  CAST(coalesce(bal.pb, 0) AS DECIMAL(38,2)) AS payable_balance, CAST(coalesce(bal.pc, 0) AS BIGINT) AS payable_count,
  CAST(coalesce(reg.rc, 0) AS BIGINT) AS regular_customers
FROM merchants m
LEFT JOIN d1 ON d1.merchant_id = m.id LEFT JOIN d3 ON d3.merchant_id = m.id LEFT JOIN d12 ON d12.merchant_id = m.id
LEFT JOIN bal ON bal.merchant_id = m.id LEFT JOIN reg ON reg.merchant_id = m.id
