-- Completed payments per merchant and local month (UTC-5) against the limits of the current plan.
WITH days AS (
  SELECT merchant_id, CAST(paid_date - INTERVAL 5 HOUR AS DATE) AS day, count(*) AS payments, sum(amount_due) AS amount
  FROM ledger WHERE status_id IN (14, 15, 16) AND paid_date IS NOT NULL GROUP BY ALL
), months AS (
  SELECT merchant_id, strftime(day, '%Y-%m') AS month, CAST(sum(payments) AS BIGINT) AS payments,
         sum(amount) AS month_amount, max(amount) AS top_day_amount
  FROM days GROUP BY ALL
), latest AS (
  SELECT merchant_id, arg_max(charging_mode_id, (created_at, profile_id)) AS plan_id FROM profiles GROUP BY merchant_id
)
SELECT m.merchant_id, month, payments, month_amount, top_day_amount,
       payments > p.max_monthly_transactions AS over_count,
       month_amount > p.max_monthly_amount AS over_month,
       top_day_amount > p.max_daily_amount AS over_day
FROM months m LEFT JOIN latest l USING (merchant_id) LEFT JOIN plans p ON p.id = l.plan_id
