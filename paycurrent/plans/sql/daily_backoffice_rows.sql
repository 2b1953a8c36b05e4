-- Per local creation day: counts and gross amounts overall, approved, accredited, settlement rows and settled.
SELECT CAST(created_at - INTERVAL 5 HOUR AS DATE) AS day, CAST(count(*) AS BIGINT) AS total_trans,
  CAST(sum(amount_due) AS DECIMAL(38,2)) AS total_amount,
  CAST(count(*) FILTER (WHERE status_id = 14) AS BIGINT) AS total_approved,
  CAST(coalesce(sum(amount_due) FILTER (WHERE status_id = 14), 0) AS DECIMAL(38,2)) AS approved_amount,
  CAST(count(*) FILTER (WHERE status_id = 16) AS BIGINT) AS total_accredited,
  CAST(coalesce(sum(amount_due) FILTER (WHERE status_id = 16), 0) AS DECIMAL(38,2)) AS accredited_amount,
  CAST(count(*) FILTER (WHERE status_id NOT IN (9, 10, 11, 12, 13)) AS BIGINT) AS settlement_rows,
  CAST(count(*) FILTER (WHERE status_id BETWEEN 15 AND 22) AS BIGINT) AS settled
FROM ledger GROUP BY 1
