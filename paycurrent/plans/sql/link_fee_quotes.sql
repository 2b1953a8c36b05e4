-- Amount document of every valid link (v1, v2) and preview request, first copy per event.
WITH firsts AS (
  SELECT event_id, arg_min(path, received_at) AS path, arg_min(body, received_at) AS body, arg_min(event_ts, received_at) AS event_ts
  FROM requests WHERE path IN ('/paylink/send-payment', '/paylink/v2/generate', '/paylink/v2/preview') GROUP BY event_id
), checked AS (
  SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM firsts
), parsed AS (
  SELECT *,
    CASE WHEN json_type(j) = 'OBJECT'
         THEN (SELECT list(k ORDER BY k) FROM (SELECT DISTINCT unnest(json_keys(j)) AS k)) END AS ks,
    CASE WHEN path = '/paylink/send-payment' THEN 1 ELSE 2 END AS version,
    TRY_CAST(TRY_CAST(json_extract_string(j, '$.merchant_id') AS DECIMAL(38,6)) AS BIGINT) AS merchant_id,
    TRY_CAST(TRY_CAST(json_extract_string(j, '$.amount') AS DECIMAL(38,6)) AS DECIMAL(18,2)) AS amount,
    TRY_CAST(TRY_CAST(json_extract_string(j, '$.cost_buyer') AS DECIMAL(38,6)) AS INTEGER) = 1 AS cost_buyer,
    TRY_CAST(TRY_CAST(json_extract_string(j, '$.vat_id') AS DECIMAL(38,6)) AS INTEGER) AS vat_id,
    TRY_CAST(json_extract_string(j, '$.user_id') AS DECIMAL(38,6)) AS user_num,
    TRY_CAST(json_extract_string(j, '$.source') AS DECIMAL(38,6)) AS source_num
  FROM checked
), valid AS (
  SELECT * FROM parsed
  WHERE merchant_id IS NOT NULL AND amount IS NOT NULL AND cost_buyer IS NOT NULL AND user_num IS NOT NULL AND source_num IS NOT NULL
    AND ((version = 1 AND ks = ['amount', 'cost_buyer', 'description', 'fingerprint', 'merchant_id', 'source', 'test_mode', 'user_id'])
      OR (version = 2 AND vat_id IS NOT NULL AND ks = ['amount', 'cost_buyer', 'description', 'fingerprint', 'merchant_id', 'source', 'user_id', 'vat_id']))
), cur AS (
  SELECT merchant_id, arg_max(charging_mode_id, (created_at, profile_id)) AS cm, arg_max(status_id, (created_at, profile_id)) AS st
  FROM profiles GROUP BY 1
), rules AS (
  SELECT id AS country_id,
    max(rate) FILTER (WHERE code = 'default_vat') AS default_vat, max(rate) FILTER (WHERE code = 'fee_vat') AS fee_vat,
    max(rate) FILTER (WHERE code = 'consumption') AS consumption, max(rate) FILTER (WHERE code = 'retefuente') AS retefuente,
    max(rate) FILTER (WHERE code = 'reteiva') AS reteiva, max(rate) FILTER (WHERE code = 'reteica') AS reteica
  FROM (SELECT DISTINCT kind, id, code, rate FROM lookups WHERE kind = 'tax_rule') GROUP BY 1
), q AS (
  SELECT v.event_id, v.merchant_id, v.amount AS base, v.cost_buyer, p.rate, p.fixed_charge, r.*,
    CASE WHEN coalesce(cur.st, 0) <> 2 THEN 'no_profile'
         WHEN v.version = 2 AND vr.rate IS NULL THEN 'bad_vat' END AS result,
    CASE WHEN v.version = 2 THEN vr.rate WHEN p.apply_iva THEN r.default_vat ELSE 0 END AS vat
  FROM valid v
  LEFT JOIN cur ON cur.merchant_id = v.merchant_id
  LEFT JOIN plans p ON p.id = cur.cm
  LEFT JOIN merchants m ON m.id = v.merchant_id
  LEFT JOIN rules r ON r.country_id = m.country_id
  LEFT JOIN (SELECT DISTINCT id, rate FROM lookups WHERE kind = 'vat_rate') vr ON vr.id = v.vat_id
), a AS (
  SELECT *, CAST(round(base * vat, 2) AS DECIMAL(18,2)) AS valor_iva,
            CAST(round(base * consumption, 2) AS DECIMAL(18,2)) AS impoconsumo
  FROM q
), b AS (
  SELECT *, CAST(base + valor_iva + impoconsumo AS DECIMAL(18,2)) AS gross FROM a
), c AS (
  SELECT *, CAST(round(gross * rate, 2) + fixed_charge AS DECIMAL(18,2)) AS comision FROM b
), d AS (
  SELECT *, CAST(comision + round(comision * fee_vat, 2) AS DECIMAL(18,2)) AS total_comision,
            CAST(round(base * retefuente, 2) AS DECIMAL(18,2)) AS rf,
            CAST(round(base * reteica, 2) AS DECIMAL(18,2)) AS ri,
            CAST(round(valor_iva * reteiva, 2) AS DECIMAL(18,2)) AS rv
  FROM c
), e AS (
  SELECT *, CAST(gross + CASE WHEN cost_buyer THEN total_comision ELSE 0 END AS DECIMAL(18,2)) AS cobrar FROM d
)
SELECT event_id, merchant_id, result,
  CASE WHEN result IS NULL THEN base END AS valor_base,
  CASE WHEN result IS NULL THEN CAST(CASE WHEN vat > 0 THEN base ELSE 0 END AS DECIMAL(18,2)) END AS valor_base_iva,
  CASE WHEN result IS NULL THEN valor_iva END AS valor_iva,
  CASE WHEN result IS NULL THEN impoconsumo END AS impoconsumo,
  CASE WHEN result IS NULL THEN comision END AS comision,
  CASE WHEN result IS NULL THEN total_comision END AS total_comision,
  CASE WHEN result IS NULL THEN rf END AS retefuente,
  CASE WHEN result IS NULL THEN rv END AS reteiva,
  CASE WHEN result IS NULL THEN ri END AS reteica,
  CASE WHEN result IS NULL THEN cobrar END AS monto_cobrar,
  CASE WHEN result IS NULL THEN CAST(cobrar - total_comision - rf - rv - ri AS DECIMAL(18,2)) END AS monto_depositar
FROM e
