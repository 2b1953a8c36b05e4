-- Detail records of the (merchant, ticket) pairs named by detail lookups.
WITH k AS (
  SELECT DISTINCT TRY_CAST(TRY_CAST(json_extract_string(body, '$.merchant_id') AS DECIMAL(38,6)) AS BIGINT) AS merchant_id,
         json_extract_string(body, '$.trans_id') AS trans_id
  FROM requests WHERE path = '/balance/v1/transactions/detail' AND json_valid(body)
), j AS (
  SELECT l.*, CASE WHEN json_valid(l.amount_detail) THEN l.amount_detail END AS d FROM ledger l
)
SELECT l.merchant_id, l.ticket_number AS trans_id,
  CASE WHEN b.id IS NULL THEN '' ELSE b.first_name END AS customer_names,
  CASE WHEN b.id IS NULL THEN '' ELSE b.last_name END AS customer_last_names,
  s.name AS status, strftime(l.paid_date - INTERVAL 5 HOUR, '%Y-%m-%d %H:%M:%S') AS paid_date, l.amount_due,
  CASE WHEN l.country_id = 1 THEN CAST(
      TRY_CAST(json_extract_string(d, '$.total_comision') AS DECIMAL(18,2)) + TRY_CAST(json_extract_string(d, '$.retefuente') AS DECIMAL(18,2))
    + TRY_CAST(json_extract_string(d, '$.reteiva') AS DECIMAL(18,2)) + TRY_CAST(json_extract_string(d, '$.reteica') AS DECIMAL(18,2)) AS DECIMAL(18,2))
    ELSE 0 END AS amount_retained,
  coalesce(TRY_CAST(json_extract_string(d, '$.monto_depositar') AS DECIMAL(18,2)), 0) AS amount_payable,
  c.code AS currency,
  {'amount_iva': coalesce(TRY_CAST(json_extract_string(d, '$.valor_iva') AS DECIMAL(18,2)), 0),
   'impoconsumo': coalesce(TRY_CAST(json_extract_string(d, '$.impoconsumo') AS DECIMAL(18,2)), 0),
   'retefuente': coalesce(TRY_CAST(json_extract_string(d, '$.retefuente') AS DECIMAL(18,2)), 0),
   'reteiva': coalesce(TRY_CAST(json_extract_string(d, '$.reteiva') AS DECIMAL(18,2)), 0),
   'reteica': coalesce(TRY_CAST(json_extract_string(d, '$.reteica') AS DECIMAL(18,2)), 0)} AS tax,
  coalesce(TRY_CAST(json_extract_string(d, '$.total_comision') AS DECIMAL(18,2)), 0) AS fee,
  trim(l.psp_approval_code) AS sku
FROM k JOIN j l ON l.merchant_id = k.merchant_id AND l.ticket_number = k.trans_id
JOIN (SELECT DISTINCT id, code FROM lookups WHERE kind = 'currency') c ON c.id = l.currency_id
LEFT JOIN buyers b ON b.id = l.customer_id
LEFT JOIN (SELECT DISTINCT id, name FROM lookups WHERE kind = 'status' AND table_name = 'transaction_x') s ON s.id = l.status_id
