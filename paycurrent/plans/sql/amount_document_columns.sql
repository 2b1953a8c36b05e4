-- The eleven amount keys as decimals (0 when absent) and the retained amount.
WITH d AS (
  SELECT ticket_number, country_id,
         CASE WHEN json_valid(amount_detail) THEN amount_detail END AS j
  FROM ledger
), v AS (
  SELECT ticket_number, country_id,
    TRY_CAST(json_extract_string(j, '$.monto_cobrar') AS DECIMAL(18,2)) AS monto_cobrar,
    TRY_CAST(json_extract_string(j, '$.monto_depositar') AS DECIMAL(18,2)) AS monto_depositar,
    TRY_CAST(json_extract_string(j, '$.valor_base') AS DECIMAL(18,2)) AS valor_base,
    TRY_CAST(json_extract_string(j, '$.valor_base_iva') AS DECIMAL(18,2)) AS valor_base_iva,
    TRY_CAST(json_extract_string(j, '$.valor_iva') AS DECIMAL(18,2)) AS valor_iva,
    TRY_CAST(json_extract_string(j, '$.impoconsumo') AS DECIMAL(18,2)) AS impoconsumo,
    TRY_CAST(json_extract_string(j, '$.comision') AS DECIMAL(18,2)) AS comision,
    TRY_CAST(json_extract_string(j, '$.total_comision') AS DECIMAL(18,2)) AS total_comision,
    TRY_CAST(json_extract_string(j, '$.retefuente') AS DECIMAL(18,2)) AS retefuente,
    TRY_CAST(json_extract_string(j, '$.reteiva') AS DECIMAL(18,2)) AS reteiva,
    TRY_CAST(json_extract_string(j, '$.reteica') AS DECIMAL(18,2)) AS reteica
  FROM d
)
SELECT ticket_number,
  coalesce(monto_cobrar, 0) AS monto_cobrar, coalesce(monto_depositar, 0) AS monto_depositar,
  coalesce(valor_base, 0) AS valor_base, coalesce(valor_base_iva, 0) AS valor_base_iva,
  coalesce(valor_iva, 0) AS valor_iva, coalesce(impoconsumo, 0) AS impoconsumo,
  coalesce(comision, 0) AS comision, coalesce(total_comision, 0) AS total_comision,
  coalesce(retefuente, 0) AS retefuente, coalesce(reteiva, 0) AS reteiva, coalesce(reteica, 0) AS reteica,
  CASE WHEN country_id = 1 THEN CAST(total_comision + retefuente + reteiva + reteica AS DECIMAL(18,2))
       ELSE 0 END AS amount_retained
FROM v
