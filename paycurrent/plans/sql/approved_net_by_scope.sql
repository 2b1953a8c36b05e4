-- Status-14 measure per merchant (user_id 0, every merchant) and per ledger (merchant, user) pair.
SELECT m.id AS merchant_id, CAST(0 AS BIGINT) AS user_id,
       coalesce((SELECT CAST(coalesce(sum(CASE WHEN status_id = 14 THEN TRY_CAST(json_extract_string(CASE WHEN json_valid(amount_detail) THEN amount_detail END, '$.monto_depositar') AS DECIMAL(18,2)) END), 0) AS DECIMAL(38,2)) FROM ledger l WHERE l.merchant_id = m.id), 0) AS balance
FROM merchants m
UNION ALL
SELECT merchant_id, user_id, CAST(coalesce(sum(CASE WHEN status_id = 14 THEN TRY_CAST(json_extract_string(CASE WHEN json_valid(amount_detail) THEN amount_detail END, '$.monto_depositar') AS DECIMAL(18,2)) END), 0) AS DECIMAL(38,2)) AS balance
FROM ledger GROUP BY merchant_id, user_id
