-- Ledger rows with buyer names, currency code and status name; unknown currencies dropped.
SELECT l.ticket_number, l.merchant_id, l.user_id, l.status_id, s.name AS status_name, l.amount_due,
       c.code AS currency,
       CASE WHEN b.id IS NULL THEN 0 ELSE l.customer_id END AS customer_id,
       CASE WHEN b.id IS NULL THEN '' ELSE b.first_name END AS customer_names,
       CASE WHEN b.id IS NULL THEN '' ELSE b.last_name END AS customer_last_names,
       l.paid_date, l.created_at
FROM ledger l
JOIN (SELECT DISTINCT id, code FROM lookups WHERE kind = 'currency') c ON c.id = l.currency_id
LEFT JOIN buyers b ON b.id = l.customer_id
LEFT JOIN (SELECT DISTINCT id, name FROM lookups WHERE kind = 'status' AND table_name = 'transaction_x') s
  ON s.id = l.status_id
