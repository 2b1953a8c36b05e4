-- Every merchant (no date range given).
SELECT id, name, email, active, address, phone, date_joined, taxpayer_code, taxpayer, bank_account, country_id
FROM merchants
