-- Tickets whose ledger status differs from the last logged status, or that lack a ledger row or a log row.
WITH last AS (
  SELECT ticket_number, arg_max(status_id, (created_at, log_id)) AS last_log_status, count(*) AS log_rows,
         count(*) - count(DISTINCT status_id) AS repeated_rows
  FROM status_log GROUP BY 1
)
SELECT coalesce(l.ticket_number, g.ticket_number) AS ticket_number, l.merchant_id, l.status_id AS ledger_status,
       g.last_log_status, CAST(coalesce(g.log_rows, 0) AS BIGINT) AS log_rows,
       CAST(coalesce(g.repeated_rows, 0) AS BIGINT) AS repeated_rows
FROM ledger l FULL OUTER JOIN last g ON g.ticket_number = l.ticket_number
WHERE l.ticket_number IS NULL OR g.ticket_number IS NULL OR l.status_id <> g.last_log_status
