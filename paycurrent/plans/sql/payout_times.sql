-- Local time of each ticket's latest status-16 history row.
SELECT l.ticket_number, p.t - INTERVAL 5 HOUR AS payout_date
FROM ledger l
LEFT JOIN (SELECT ticket_number, max(created_at) AS t FROM status_log WHERE status_id = 16 GROUP BY 1) p
  ON p.ticket_number = l.ticket_number
