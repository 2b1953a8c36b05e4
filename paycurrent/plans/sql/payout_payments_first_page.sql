-- First page per merchant of paid-out payments (16) paid Feb-May 2021, largest amount first, with payout time.
WITH r AS (
  SELECT l.merchant_id, l.ticket_number AS trans_id, l.amount_due AS amount_paid, c.code AS currency,
         coalesce(TRY_CAST(json_extract_string(CASE WHEN json_valid(l.amount_detail) THEN l.amount_detail END, '$.monto_depositar') AS DECIMAL(18,2)), 0) AS amount_payable,
         CASE WHEN b.id IS NULL THEN 0 ELSE l.customer_id END AS customer_id,
         CASE WHEN b.id IS NULL THEN '' ELSE b.first_name END AS customer_names,
         CASE WHEN b.id IS NULL THEN '' ELSE b.last_name END AS customer_last_names,
         strftime(p.t - INTERVAL 5 HOUR, '%Y-%m-%d %H:%M:%S') AS payout_date,
         s.name AS status
  FROM ledger l
  JOIN (SELECT DISTINCT id, code FROM lookups WHERE kind = 'currency') c ON c.id = l.currency_id
  LEFT JOIN buyers b ON b.id = l.customer_id
  LEFT JOIN (SELECT DISTINCT id, name FROM lookups WHERE kind = 'status' AND table_name = 'transaction_x') s ON s.id = l.status_id
  LEFT JOIN (SELECT ticket_number, max(created_at) AS t FROM status_log WHERE status_id = 16 GROUP BY 1) p ON p.ticket_number = l.ticket_number
  WHERE l.status_id = 16 AND l.paid_date >= TIMESTAMP '2021-02-01' AND l.paid_date < TIMESTAMP '2021-06-01'
), q AS (
  SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY amount_paid DESC NULLS FIRST, trans_id) AS position,
         count(*) OVER (PARTITION BY merchant_id) AS total_results
  FROM r
)
SELECT merchant_id, trans_id, amount_paid, currency, amount_payable, customer_id, customer_names, customer_last_names,
       payout_date, status, CAST(position AS BIGINT) AS position, CAST(total_results AS BIGINT) AS total_results,
       CAST(ceil(total_results / 10.0) AS BIGINT) AS total_pages, CAST(1 AS BIGINT) AS current_page
FROM q WHERE position <= 10
