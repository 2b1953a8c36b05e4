-- Default settlement report: every status except 9-13, with merchant object, documents and settled flag.
WITH docs AS (
  SELECT d.merchant_id,
    list({'doc': t.name, 'number': coalesce(d.document_number, ''), 'status': s.name,
          'verified': CASE WHEN d.verified THEN 'SI' ELSE 'NO' END}
         ORDER BY t.name, coalesce(d.document_number, ''), s.name, CASE WHEN d.verified THEN 'SI' ELSE 'NO' END) AS com_docs
  FROM tax_documents d
  JOIN (SELECT DISTINCT id, name FROM lookups WHERE kind = 'document_type') t ON t.id = d.document_type_id
  JOIN (SELECT DISTINCT id, name FROM lookups WHERE kind = 'doc_status') s ON s.id = d.status_id
  GROUP BY d.merchant_id
)
SELECT l.ticket_number,
  {'name': m.name, 'email': m.email, 'address': coalesce(m.address, ''),
   'member': coalesce(u.first_name || ' ' || u.last_name, ''), 'phone': coalesce(m.phone, ''),
   'member_doc': coalesce(u.doc_number, ''),
   'date_joined': strftime(m.date_joined - INTERVAL 5 HOUR, '%Y-%m-%d %H:%M:%S'),
   'taxpayer': coalesce(m.taxpayer, ''), 'charging_mode': p.name, 'agreement': a.name} AS commerce,
  docs.com_docs, m.bank_account AS com_bank_account, l.amount_due, l.tax, l.amount_detail,
  l.psp_approval_code AS approval_code, l.cost_buyer, l.paid_date, s.name AS status,
  coalesce(l.description, '') AS trans_description, co.name AS country, c.code AS currency,
  l.created_at - INTERVAL 5 HOUR AS trans_created_at,
  CASE WHEN l.status_id BETWEEN 15 AND 22 THEN 1 ELSE 0 END AS settle
FROM ledger l
LEFT JOIN merchants m ON m.id = l.merchant_id
LEFT JOIN merchant_users u ON u.user_account_id = l.user_id
LEFT JOIN plans p ON p.id = l.charging_mode_id
LEFT JOIN (SELECT DISTINCT id, name FROM lookups WHERE kind = 'agreement') a ON a.id = p.agreement_id
LEFT JOIN (SELECT DISTINCT id, name FROM lookups WHERE kind = 'country') co ON co.id = l.country_id
LEFT JOIN (SELECT DISTINCT id, code FROM lookups WHERE kind = 'currency') c ON c.id = l.currency_id
LEFT JOIN (SELECT DISTINCT id, name FROM lookups WHERE kind = 'status' AND table_name = 'transaction_x') s ON s.id = l.status_id
LEFT JOIN docs ON docs.merchant_id = l.merchant_id
WHERE l.status_id NOT IN (9, 10, 11, 12, 13)
