-- First page per merchant of approved payments (14) paid Feb-May 2021, newest local paid second first.
WITH r AS (
  SELECT l.merchant_id, l.ticket_number AS trans_id,
         strftime(l.paid_date - INTERVAL 5 HOUR, '%Y-%m-%d %H:%M:%S') AS paid_date,
         l.amount_due AS amount_paid, c.code AS currency,
         CASE WHEN b.id IS NULL THEN 0 ELSE l.customer_id END AS customer_id,
         CASE WHEN b.id IS NULL THEN '' ELSE b.first_name END AS customer_names,
         CASE WHEN b.id IS NULL THEN '' ELSE b.last_name END AS customer_last_names,
         s.name AS status
  FROM ledger l
  JOIN (SELECT DISTINCT id, code FROM lookups WHERE kind = 'currency') c ON c.id = l.currency_id
  LEFT JOIN buyers b ON b.id = l.customer_id
  LEFT JOIN (SELECT DISTINCT id, name FROM lookups WHERE kind = 'status' AND table_name = 'transaction_x') s ON s.id = l.status_id
  WHERE l.status_id = 14 AND l.paid_date >= TIMESTAMP '2021-02-01' AND l.paid_date < TIMESTAMP '2021-06-01'
), p AS (
  SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY paid_date DESC, trans_id) AS position,
         count(*) OVER (PARTITION BY merchant_id) AS total_results
  FROM r
)
SELECT merchant_id, trans_id, paid_date, amount_paid, currency, customer_id, customer_names, customer_last_names,
       status, CAST(position AS BIGINT) AS position, CAST(total_results AS BIGINT) AS total_results,
       CAST(ceil(total_results / 10.0) AS BIGINT) AS total_pages, CAST(1 AS BIGINT) AS current_page
FROM p WHERE position <= 10
