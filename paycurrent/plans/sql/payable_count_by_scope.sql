-- Status-15 measure per merchant (user_id 0, every merchant) and per ledger (merchant, user) pair.
SELECT m.id AS merchant_id, CAST(0 AS BIGINT) AS user_id,
       coalesce((SELECT CAST(count(*) FILTER (WHERE status_id = 15) AS BIGINT) FROM ledger l WHERE l.merchant_id = m.id), 0) AS total_transactions
FROM merchants m
UNION ALL
SELECT merchant_id, user_id, CAST(count(*) FILTER (WHERE status_id = 15) AS BIGINT) AS total_transactions
FROM ledger GROUP BY merchant_id, user_id
