-- Merchant search with no filters: the first ten merchant profile rows by com_id, with totals.
WITH cur AS (
  SELECT merchant_id, arg_max(charging_mode_id, (created_at, profile_id)) AS cm FROM profiles GROUP BY 1
), docs AS (
  SELECT d.merchant_id,
    list({'doc': t.name, 'number': coalesce(d.document_number, ''), 'status': s.name,
          'verified': CASE WHEN d.verified THEN 'SI' ELSE 'NO' END}
         ORDER BY t.name, coalesce(d.document_number, ''), s.name, CASE WHEN d.verified THEN 'SI' ELSE 'NO' END) AS docs
  FROM tax_documents d
  JOIN (SELECT DISTINCT id, name FROM lookups WHERE kind = 'document_type') t ON t.id = d.document_type_id
  JOIN (SELECT DISTINCT id, name FROM lookups WHERE kind = 'doc_status') s ON s.id = d.status_id
  GROUP BY d.merchant_id
), rows AS (
  SELECT m.id AS com_id, m.name AS com_name, m.email AS com_email, m.active AS com_active, m.phone AS com_phone,
    docs.docs, co.name AS country, cur.cm AS cm_id, p.name AS cm_name, a.name AS cm_agreement,
    p.max_monthly_transactions, p.max_amount_per_link, p.max_daily_amount, p.max_monthly_amount
  FROM merchants m
  LEFT JOIN cur ON cur.merchant_id = m.id
  LEFT JOIN plans p ON p.id = cur.cm
  LEFT JOIN (SELECT DISTINCT id, name FROM lookups WHERE kind = 'agreement') a ON a.id = p.agreement_id
  LEFT JOIN (SELECT DISTINCT id, name FROM lookups WHERE kind = 'country') co ON co.id = m.country_id
  LEFT JOIN docs ON docs.merchant_id = m.id
)
SELECT *, CAST((SELECT count(*) FROM rows) AS BIGINT) AS total_results,
  CAST(ceil((SELECT count(*) FROM rows) / 10.0) AS BIGINT) AS total_pages,
  CAST(least(1, ceil((SELECT count(*) FROM rows) / 10.0)) AS BIGINT) AS current_page,
  CAST(least(10, (SELECT count(*) FROM rows)) AS BIGINT) AS total_returned
FROM rows ORDER BY com_id LIMIT 10
