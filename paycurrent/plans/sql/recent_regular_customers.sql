-- Buyers with a completed payment (14-16) paid from February through May 2021, per merchant.
SELECT DISTINCT l.merchant_id, b.id AS customer_id, b.first_name AS names, b.last_name AS last_names, b.email, b.phone
FROM ledger l JOIN buyers b ON b.id = l.customer_id
WHERE l.status_id IN (14, 15, 16) AND l.paid_date >= TIMESTAMP '2021-02-01' AND l.paid_date < TIMESTAMP '2021-06-01'
