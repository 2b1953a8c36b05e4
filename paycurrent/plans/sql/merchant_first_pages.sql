-- First page (10 rows) of each merchant's ledger rows, newest first, with page counters.
WITH r AS (
  SELECT merchant_id, ticket_number AS trans_id,
         row_number() OVER (PARTITION BY merchant_id ORDER BY created_at DESC, ticket_number) AS position,
         count(*) OVER (PARTITION BY merchant_id) AS total_results
  FROM ledger
)
SELECT merchant_id, trans_id, CAST(position AS BIGINT) AS position, CAST(total_results AS BIGINT) AS total_results,
       CAST(ceil(total_results / 10.0) AS BIGINT) AS total_pages,
       CAST(least(1, ceil(total_results / 10.0)) AS BIGINT) AS current_page,
       CAST(least(10, total_results) AS BIGINT) AS total_returned
FROM r WHERE position <= 10
