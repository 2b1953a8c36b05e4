-- The ten newest rows by local creation time, hiding statuses 9 and 15-18.
SELECT l.ticket_number, m.name AS com_name, l.amount_due, s.name AS status,
       coalesce(right(l.masked_number, 4), '') AS last_numbers,
       l.created_at - INTERVAL 5 HOUR AS created_at, co.name AS country, c.code AS currency
FROM ledger l
LEFT JOIN merchants m ON m.id = l.merchant_id
LEFT JOIN (SELECT DISTINCT id, name FROM lookups WHERE kind = 'status' AND table_name = 'transaction_x') s ON s.id = l.status_id
LEFT JOIN (SELECT DISTINCT id, name FROM lookups WHERE kind = 'country') co ON co.id = l.country_id
LEFT JOIN (SELECT DISTINCT id, code FROM lookups WHERE kind = 'currency') c ON c.id = l.currency_id
WHERE l.status_id NOT IN (9, 15, 16, 17, 18)
ORDER BY l.created_at DESC, l.ticket_number
LIMIT 10
