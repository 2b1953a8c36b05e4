-- One wide back-office row per ticket; every lookup a left join.
SELECT l.ticket_number, l.fingerprint, m.id AS com_id, m.name AS com_name, m.address AS com_address,
  m.phone AS com_phone, m.date_joined AS com_date_joined, m.email AS com_email,
  m.taxpayer_code AS com_taxpayer_code, m.taxpayer AS com_taxpayer, p.name AS charging_mode,
  p.agreement_id, a.name AS agreement, l.amount_due, l.tax, l.amount_detail,
  l.psp_approval_code AS approval_code, l.cost_buyer, l.paid_date, l.status_id, s.name AS status,
  l.description, l.created_at AS tx_created_at, l.updated_at AS tx_updated_at, co.name AS country,
  c.code AS currency, u.user_account_id AS usr_id, u.email AS usr_email, u.first_name AS usr_fname,
  u.last_name AS usr_lname, m.bank_account AS com_bank_account, right(l.masked_number, 4) AS last_numbers
FROM ledger l
LEFT JOIN merchants m ON m.id = l.merchant_id
LEFT JOIN merchant_users u ON u.user_account_id = l.user_id
LEFT JOIN plans p ON p.id = l.charging_mode_id
LEFT JOIN (SELECT DISTINCT id, name FROM lookups WHERE kind = 'agreement') a ON a.id = p.agreement_id
LEFT JOIN (SELECT DISTINCT id, name FROM lookups WHERE kind = 'country') co ON co.id = l.country_id
LEFT JOIN (SELECT DISTINCT id, code FROM lookups WHERE kind = 'currency') c ON c.id = l.currency_id
LEFT JOIN (SELECT DISTINCT id, name FROM lookups WHERE kind = 'status' AND table_name = 'transaction_x') s ON s.id = l.status_id
