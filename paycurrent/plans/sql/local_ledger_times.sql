-- Local (UTC-5) timestamps, dates and paid text of every ledger row.
SELECT ticket_number,
       created_at - INTERVAL 5 HOUR AS created_local,
       paid_date - INTERVAL 5 HOUR AS paid_local,
       updated_at - INTERVAL 5 HOUR AS updated_local,
       CAST(created_at - INTERVAL 5 HOUR AS DATE) AS created_local_date,
       CAST(paid_date - INTERVAL 5 HOUR AS DATE) AS paid_local_date,
       strftime(paid_date - INTERVAL 5 HOUR, '%Y-%m-%d %H:%M:%S') AS paid_local_text
FROM ledger
