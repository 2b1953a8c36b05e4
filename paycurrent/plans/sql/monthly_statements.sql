-- Monthly statements: what each merchant is owed, month by month (local time) through May 2021.
WITH history AS (
    SELECT s.ticket_number, s.status_id, l.merchant_id,
           strftime(s.created_at - INTERVAL 5 HOUR, '%Y-%m') AS month,
           coalesce(TRY_CAST(json_extract_string(l.amount_detail, '$.monto_depositar') AS DECIMAL(18, 2)), 0) AS net,
           s.status_id IN (14, 15) AS owed,
           coalesce(lag(s.status_id IN (14, 15)) OVER (PARTITION BY s.ticket_number ORDER BY s.created_at, s.log_id), false) AS was_owed
    FROM status_log s JOIN ledger l USING (ticket_number)
    WHERE strftime(s.created_at - INTERVAL 5 HOUR, '%Y-%m') <= '2021-05'
), monthly AS (
    SELECT merchant_id, month,
           sum(CASE WHEN owed THEN net ELSE 0 END) AS credited,
           sum(CASE WHEN NOT owed AND status_id = 16 THEN net ELSE 0 END) AS paid_out,
           sum(CASE WHEN NOT owed AND status_id <> 16 THEN net ELSE 0 END) AS withdrawn,
           sum(CASE WHEN owed THEN 1 ELSE -1 END) AS opened
    FROM history WHERE owed <> was_owed GROUP BY ALL
), months AS (
    SELECT merchant_id, strftime(d, '%Y-%m') AS month
    FROM (SELECT merchant_id, unnest(generate_series(CAST(min(month) || '-01' AS DATE), DATE '2021-05-01', INTERVAL 1 MONTH)) AS d
          FROM monthly GROUP BY merchant_id)
), joined AS (
    SELECT merchant_id, month, coalesce(credited, 0) AS credited, coalesce(paid_out, 0) AS paid_out,
           coalesce(withdrawn, 0) AS withdrawn, coalesce(opened, 0) AS opened
    FROM months LEFT JOIN monthly USING (merchant_id, month)
)
SELECT merchant_id, month,
       coalesce(sum(credited - paid_out - withdrawn) OVER (PARTITION BY merchant_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS opening,
       credited, paid_out, withdrawn,
       sum(credited - paid_out - withdrawn) OVER (PARTITION BY merchant_id ORDER BY month) AS closing,
       CAST(sum(opened) OVER (PARTITION BY merchant_id ORDER BY month) AS BIGINT) AS open_tickets
FROM joined
