-- Counts and gross amounts by outcome bucket, overall (merchant_id null) and per merchant.
WITH per AS (
  SELECT merchant_id,
    count(*) AS total_trans, sum(amount_due) AS total_amount,
    count(*) FILTER (WHERE status_id = 9) AS total_created, sum(amount_due) FILTER (WHERE status_id = 9) AS created_amount,
    count(*) FILTER (WHERE status_id NOT IN (9, 14, 16, 17, 18)) AS total_declined,
    sum(amount_due) FILTER (WHERE status_id NOT IN (9, 14, 16, 17, 18)) AS declined_amount,
    count(*) FILTER (WHERE status_id = 14) AS total_approved, sum(amount_due) FILTER (WHERE status_id = 14) AS approved_amount,
    count(*) FILTER (WHERE status_id = 16) AS total_accredited, sum(amount_due) FILTER (WHERE status_id = 16) AS accredited_amount
  FROM ledger GROUP BY ROLLUP (merchant_id)
)
SELECT merchant_id, CAST(total_trans AS BIGINT) AS total_trans, CAST(coalesce(total_amount, 0) AS DECIMAL(38,2)) AS total_amount,
  CAST(total_created AS BIGINT) AS total_created, CAST(coalesce(created_amount, 0) AS DECIMAL(38,2)) AS created_amount,
  CAST(total_declined AS BIGINT) AS total_declined, CAST(coalesce(declined_amount, 0) AS DECIMAL(38,2)) AS declined_amount,
  CAST(total_approved AS BIGINT) AS total_approved, CAST(coalesce(approved_amount, 0) AS DECIMAL(38,2)) AS approved_amount,
  CAST(total_accredited AS BIGINT) AS total_accredited, CAST(coalesce(accredited_amount, 0) AS DECIMAL(38,2)) AS accredited_amount
FROM per
