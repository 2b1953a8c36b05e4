-- Validity of every distinct request by its route's key set and castable numbers.
WITH r AS (
  SELECT DISTINCT ON (event_id, received_at) event_id, received_at, path, body FROM requests
), routed AS (
  SELECT *,
    CASE WHEN path LIKE '/paylink/ipay-confirm/%' THEN '/paylink/ipay-confirm'
         WHEN path LIKE '/paylink/ipay-order-register/%' THEN '/paylink/ipay-order-register'
         WHEN path LIKE '/psp/checkout-web/get-payment/%' THEN '/psp/checkout-web/get-payment'
         ELSE path END AS route,
    CASE WHEN path LIKE '/paylink/ipay-confirm/%' THEN substr(path, length('/paylink/ipay-confirm/') + 1)
         WHEN path LIKE '/paylink/ipay-order-register/%' THEN substr(path, length('/paylink/ipay-order-register/') + 1)
         WHEN path LIKE '/psp/checkout-web/get-payment/%' THEN substr(path, length('/psp/checkout-web/get-payment/') + 1)
    END AS path_param,
    CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j
  FROM r
), k AS (
  SELECT *, (SELECT list(x ORDER BY x) FROM (SELECT DISTINCT unnest(json_keys(j)) AS x)) AS ks FROM routed
), n AS (
  SELECT *, list_filter(
      ['merchant_id', 'user_id', 'source', 'amount', 'cost_buyer', 'vat_id', 'status_id', 'sys_user_id', 'sys_userid',
       'role_id', 'current_profile_id', 'new_profile_id', 'taxpayer_type', 'country_id', 'agreement', 'vat_rate'],
      lambda x: list_contains(ks, x) AND TRY_CAST(json_extract_string(j, '$.' || x) AS DECIMAL(38,6)) IS NULL
    ) AS bad_numbers
  FROM k
), v AS (
  SELECT *, CASE
    WHEN route = '/psp/checkout-web/get-payment' THEN coalesce(path_param <> '', false)
    WHEN j IS NULL THEN false
    WHEN route = '/paylink/send-payment' THEN ks = ['amount', 'cost_buyer', 'description', 'fingerprint', 'merchant_id', 'source', 'test_mode', 'user_id'] AND len(bad_numbers) = 0
    WHEN route IN ('/paylink/v2/generate', '/paylink/v2/preview') THEN ks = ['amount', 'cost_buyer', 'description', 'fingerprint', 'merchant_id', 'source', 'user_id', 'vat_id'] AND len(bad_numbers) = 0
    WHEN route = '/backoffice/control/settle-transaction' THEN ks = ['notes', 'status_id', 'sys_user_id', 'ticket_number'] AND len(bad_numbers) = 0
    WHEN route = '/backoffice/dashboard/void-transaction' THEN ks = ['notes', 'sys_userid', 'tn'] AND len(bad_numbers) = 0
    WHEN route = '/psp/void-reply' THEN ks = ['code', 'tn']
    WHEN route = '/balance/v1/payable-balance/order' THEN ks = ['merchant_id', 'role_id', 'user_id'] AND len(bad_numbers) = 0
    WHEN route = '/backoffice/payment-profile/update' THEN ks = ['current_profile_id', 'merchant_id', 'new_profile_id', 'sys_user_id'] AND len(bad_numbers) = 0
    WHEN route = '/backoffice/commerce/signup-payment-profile' THEN ks = ['agreement', 'country_id', 'merchant_id', 'taxpayer_type', 'vat_rate'] AND len(bad_numbers) = 0
    WHEN route = '/backoffice/commerce/signup-payment-profile-v2' THEN ks = ['agreement', 'country_id', 'merchant_id', 'taxpayer_type'] AND len(bad_numbers) = 0
    WHEN route IN ('/balance/v1/transactions/detail', '/balance/v1/transactions/voucher-detail') THEN ks = ['merchant_id', 'trans_id'] AND len(bad_numbers) = 0
    WHEN route = '/paylink/ipay-confirm' THEN list_has_all(ks, ['code', 'weft'])
    WHEN route = '/callback/card/checkout-charge' THEN
      list_has_all(ks, ['approval_code', 'buyer', 'buyer_fingerprint', 'code', 'ldigits', 'merchant', 'psp_id', 'psp_outcome', 'tn'])
      AND coalesce(json_type(j, '$.buyer') = 'OBJECT' AND list_has_all(json_keys(j, '$.buyer'), ['name', 'email', 'phone']), false)
      AND coalesce(json_type(j, '$.psp_outcome') = 'OBJECT' AND list_has_all(json_keys(j, '$.psp_outcome'), ['receipt_code']), false)
      AND coalesce(json_type(j, '$.merchant') = 'OBJECT' AND list_has_all(json_keys(j, '$.merchant'), ['code', 'terminal']), false)
    ELSE true END AS valid
  FROM n
)
SELECT event_id, received_at, route, path_param, valid, CASE WHEN valid THEN NULL ELSE 100 END AS code FROM v
