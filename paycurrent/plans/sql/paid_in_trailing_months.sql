-- Ledger rows paid in the four UTC calendar months from February through May 2021.
SELECT ticket_number, merchant_id, strftime(paid_date, '%Y-%m') AS paid_month
FROM ledger
WHERE paid_date >= TIMESTAMP '2021-02-01' AND paid_date < TIMESTAMP '2021-06-01'
