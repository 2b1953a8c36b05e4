-- Active plans of country 1 whose agreement is active.
SELECT p.id AS cm_id, p.name AS cm_name, p.rate AS cm_rate, p.fixed_charge AS cm_fixed_charge,
       a.id AS ag_id, a.name AS ag_name
FROM plans p
JOIN (SELECT DISTINCT id, name FROM lookups WHERE kind = 'agreement' AND active) a ON a.id = p.agreement_id
WHERE p.active AND p.country_id = 1
