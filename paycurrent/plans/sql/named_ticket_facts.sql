-- Ledger facts of every ticket named by a request, with shard name and link validity at 2021-06-01.
WITH k AS (
  SELECT DISTINCT t AS ticket_number FROM (
    SELECT CASE
      WHEN path LIKE '/paylink/ipay-confirm/%' THEN substr(path, length('/paylink/ipay-confirm/') + 1)
      WHEN NOT json_valid(body) OR body IS NULL THEN NULL
      WHEN path IN ('/callback/card/checkout-charge', '/backoffice/dashboard/void-transaction', '/psp/void-reply') THEN json_extract_string(body, '$.tn')
      WHEN path = '/backoffice/control/settle-transaction' THEN json_extract_string(body, '$.ticket_number')
      WHEN path IN ('/balance/v1/transactions/detail', '/balance/v1/transactions/voucher-detail') THEN json_extract_string(body, '$.trans_id')
    END AS t
    FROM requests
  ) WHERE t IS NOT NULL
)
SELECT k.ticket_number, l.ticket_number IS NOT NULL AS found,
  CASE WHEN l.ticket_number IS NOT NULL THEN 'transaction_' || CAST((year(l.created_at) + dayofyear(l.created_at)) % 2 AS VARCHAR) END AS tname,
  l.merchant_id, l.status_id, s.name AS status, c.code AS currency, l.amount_due,
  l.paid_date - INTERVAL 5 HOUR AS paid_date,
  CASE WHEN l.ticket_number IS NOT NULL THEN TIMESTAMP '2021-06-01 00:00:00' <= l.ticket_expires_at END AS valid_token
FROM k LEFT JOIN ledger l ON l.ticket_number = k.ticket_number
LEFT JOIN (SELECT DISTINCT id, code FROM lookups WHERE kind = 'currency') c ON c.id = l.currency_id
LEFT JOIN (SELECT DISTINCT id, name FROM lookups WHERE kind = 'status' AND table_name = 'transaction_x') s ON s.id = l.status_id
