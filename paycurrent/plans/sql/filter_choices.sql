-- Active agreements and active transaction statuses.
SELECT DISTINCT 'agreement' AS kind, id, name FROM lookups WHERE kind = 'agreement' AND active
UNION
SELECT DISTINCT 'status' AS kind, id, name FROM lookups WHERE kind = 'status' AND active AND table_name = 'transaction_x'
