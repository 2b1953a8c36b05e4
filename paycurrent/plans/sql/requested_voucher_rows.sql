-- Receipt rows of the (merchant, ticket) pairs named by voucher lookups, with a Spanish date.
WITH k AS (
  SELECT DISTINCT TRY_CAST(TRY_CAST(json_extract_string(body, '$.merchant_id') AS DECIMAL(38,6)) AS BIGINT) AS merchant_id,
         json_extract_string(body, '$.trans_id') AS trans_id
  FROM requests WHERE path = '/balance/v1/transactions/voucher-detail' AND json_valid(body)
), j AS (
  SELECT l.*, CASE WHEN json_valid(l.amount_detail) THEN l.amount_detail END AS d, l.paid_date - INTERVAL 5 HOUR AS lt FROM ledger l
)
SELECT l.merchant_id, l.ticket_number AS trans_id,
  CASE WHEN b.id IS NULL THEN '' ELSE b.first_name END AS customer_names,
  CASE WHEN b.id IS NULL THEN '' ELSE b.last_name END AS customer_last_names,
  strftime(l.lt, '%d') || ' ' || (['enero','febrero','marzo','abril','mayo','junio','julio','agosto','septiembre','octubre','noviembre','diciembre'])[month(l.lt)]
    || ' ' || strftime(l.lt, '%Y') || ' a las ' || strftime(l.lt, '%I:%M') || ' ' || CASE WHEN hour(l.lt) < 12 THEN 'a.m' ELSE 'p.m' END AS paid_date,
  l.amount_due AS amount_paid, c.code AS currency,
  coalesce(TRY_CAST(json_extract_string(d, '$.valor_iva') AS DECIMAL(18,2)), 0) AS iva,
  coalesce(TRY_CAST(json_extract_string(d, '$.valor_base_iva') AS DECIMAL(18,2)), 0) AS taxable_income,
  l.untaxed_amount AS net_amount,
  coalesce(TRY_CAST(json_extract_string(d, '$.monto_depositar') AS DECIMAL(18,2)), 0) AS total_balance,
  coalesce(json_extract_string(CASE WHEN json_valid(l.psp_pos) THEN l.psp_pos END, '$.code'), '') AS unique_code,
  coalesce(json_extract_string(CASE WHEN json_valid(l.psp_pos) THEN l.psp_pos END, '$.terminal'), '') AS terminal,
  coalesce(l.psp_reference, '') AS transaction_number, coalesce(l.psp_reference, '') AS reference,
  l.description, s.name AS status,
  coalesce(array_to_string(CAST(json_extract(CASE WHEN json_valid(l.outcome_metadata) THEN l.outcome_metadata END, '$.errors') AS VARCHAR[]), ' | '), '') AS details,
  trim(l.psp_approval_code) AS sku
FROM k JOIN j l ON l.merchant_id = k.merchant_id AND l.ticket_number = k.trans_id
JOIN (SELECT DISTINCT id, code FROM lookups WHERE kind = 'currency') c ON c.id = l.currency_id
LEFT JOIN buyers b ON b.id = l.customer_id
LEFT JOIN (SELECT DISTINCT id, name FROM lookups WHERE kind = 'status' AND table_name = 'transaction_x') s ON s.id = l.status_id
