-- Per merchant, its sorted documents with known type and status.
SELECT d.merchant_id,
  list({'doc': t.name, 'number': coalesce(d.document_number, ''), 'status': s.name,
        'verified': CASE WHEN d.verified THEN 'SI' ELSE 'NO' END}
       ORDER BY t.name, coalesce(d.document_number, ''), s.name, CASE WHEN d.verified THEN 'SI' ELSE 'NO' END) AS com_docs
FROM tax_documents d
JOIN (SELECT DISTINCT id, name FROM lookups WHERE kind = 'document_type') t ON t.id = d.document_type_id
JOIN (SELECT DISTINCT id, name FROM lookups WHERE kind = 'doc_status') s ON s.id = d.status_id
GROUP BY d.merchant_id
