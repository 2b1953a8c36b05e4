-- Rows, amount and ticket range of the ledger rows in each payout-order scope.
WITH req AS (
  SELECT event_id, received_at, body FROM requests
  WHERE path = '/balance/v1/payable-balance/order' AND json_valid(body)
), firsts AS (
  SELECT event_id, arg_min(body, received_at) AS body FROM req GROUP BY 1
), s AS (
  SELECT event_id,
    TRY_CAST(TRY_CAST(json_extract_string(body, '$.merchant_id') AS DECIMAL(38,6)) AS BIGINT) AS merchant_id,
    TRY_CAST(TRY_CAST(json_extract_string(body, '$.role_id') AS DECIMAL(38,6)) AS INTEGER) AS role_id,
    TRY_CAST(TRY_CAST(json_extract_string(body, '$.user_id') AS DECIMAL(38,6)) AS BIGINT) AS user_id,
    (SELECT list(k ORDER BY k) FROM (SELECT DISTINCT unnest(json_keys(body)) AS k)) AS ks
  FROM firsts
), v AS (
  SELECT * FROM s WHERE ks = ['merchant_id', 'role_id', 'user_id']
    AND merchant_id IS NOT NULL AND role_id IS NOT NULL AND user_id IS NOT NULL
)
SELECT v.event_id, v.merchant_id, v.role_id, v.user_id, CAST(count(l.ticket_number) AS BIGINT) AS rows,
  CAST(coalesce(sum(l.amount_due), 0) AS DECIMAL(38,2)) AS amount_due,
  min(l.ticket_number) AS first_ticket, max(l.ticket_number) AS last_ticket
FROM v LEFT JOIN ledger l ON l.merchant_id = v.merchant_id
  AND (NOT (v.role_id = 4 AND v.user_id <> 0) OR l.user_id = v.user_id)
GROUP BY v.event_id, v.merchant_id, v.role_id, v.user_id
