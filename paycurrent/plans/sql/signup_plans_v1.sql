-- Plan of each valid v1 signup: the lowest active plan id for its legal form, agreement, country and VAT flag.
WITH firsts AS (
  SELECT event_id, arg_min(body, received_at) AS body FROM requests
  WHERE path = '/backoffice/commerce/signup-payment-profile' GROUP BY event_id
), p AS (
  SELECT event_id, CASE WHEN json_valid(body) THEN body END AS j FROM firsts
), s AS (
  SELECT event_id,
    CASE WHEN json_type(j) = 'OBJECT' THEN (SELECT list(k ORDER BY k) FROM (SELECT DISTINCT unnest(json_keys(j)) AS k)) END AS ks,
    TRY_CAST(TRY_CAST(json_extract_string(j, '$.merchant_id') AS DECIMAL(38,6)) AS BIGINT) AS merchant_id,
    TRY_CAST(TRY_CAST(json_extract_string(j, '$.taxpayer_type') AS DECIMAL(38,6)) AS INTEGER) AS taxpayer_type,
    TRY_CAST(TRY_CAST(json_extract_string(j, '$.country_id') AS DECIMAL(38,6)) AS INTEGER) AS country_id,
    TRY_CAST(TRY_CAST(json_extract_string(j, '$.agreement') AS DECIMAL(38,6)) AS INTEGER) AS agreement,
    TRY_CAST(TRY_CAST(json_extract_string(j, '$.vat_rate') AS DECIMAL(38,6)) AS INTEGER) AS vat_id
  FROM p
), v AS (
  SELECT s.*, vr.id IS NOT NULL AS vat_known, coalesce(vr.rate <> 0, true) AS apply_iva
  FROM s LEFT JOIN (SELECT DISTINCT id, rate FROM lookups WHERE kind = 'vat_rate' AND active) vr ON vr.id = s.vat_id
  WHERE ks = ['agreement', 'country_id', 'merchant_id', 'taxpayer_type', 'vat_rate']
    AND merchant_id IS NOT NULL AND taxpayer_type IS NOT NULL AND country_id IS NOT NULL AND agreement IS NOT NULL AND vat_id IS NOT NULL
), m AS (
  SELECT v.event_id, v.merchant_id, v.vat_known,
    (SELECT min(id) FROM plans pl WHERE pl.active AND pl.juridical_person = (v.taxpayer_type <> 1)
       AND pl.agreement_id = v.agreement AND pl.country_id = v.country_id AND pl.apply_iva = v.apply_iva) AS plan
  FROM v
)
SELECT event_id, merchant_id,
  CASE WHEN NOT vat_known THEN 100 WHEN plan IS NULL THEN 404 ELSE 200 END AS code,
  CASE WHEN vat_known AND plan IS NOT NULL THEN plan END AS charging_mode_id,
  CASE WHEN vat_known AND plan IS NOT NULL THEN 1 END AS status_id
FROM m
