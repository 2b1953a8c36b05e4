"""The inbound request feed: routes, body parsing and validation.

A body is parsed once into a struct whose fields are all text (Spark keeps a
nested object's raw JSON text in a string field), and its top-level key set is
read with ``json_object_keys``. Typed values are cast from those texts by the
jobs that use them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paycurrent.settings import CODE_BAD_PARAMS

# Routes whose last path segment is a parameter (ticket number or token).
PARAM_ROUTES = (
    "/paylink/ipay-confirm",
    "/paylink/ipay-order-register",
    "/psp/checkout-web/get-payment",
)

SEND_PAYMENT = "/paylink/send-payment"
GENERATE_V2 = "/paylink/v2/generate"
PREVIEW_V2 = "/paylink/v2/preview"
CONFIRM = "/paylink/ipay-confirm"
ORDER_REGISTER = "/paylink/ipay-order-register"
CHECKOUT_VISIT = "/psp/checkout-web/get-payment"
CARD_CALLBACK = "/callback/card/checkout-charge"
SETTLE = "/backoffice/control/settle-transaction"
VOID = "/backoffice/dashboard/void-transaction"
VOID_REPLY = "/psp/void-reply"
PAYOUT_ORDER = "/balance/v1/payable-balance/order"
PROFILE_UPDATE = "/backoffice/payment-profile/update"
SIGNUP_V1 = "/backoffice/commerce/signup-payment-profile"
SIGNUP_V2 = "/backoffice/commerce/signup-payment-profile-v2"
DETAIL = "/balance/v1/transactions/detail"
VOUCHER = "/balance/v1/transactions/voucher-detail"

_LINK_V1 = ("merchant_id", "source", "amount", "test_mode", "cost_buyer", "fingerprint", "user_id", "description")
_LINK_V2 = ("merchant_id", "source", "amount", "vat_id", "cost_buyer", "fingerprint", "user_id", "description")

# Exact top-level key sets per route, and the keys among them that must read as numbers.
EXACT_KEYS: dict[str, tuple[tuple[str, ...], tuple[str, ...]]] = {
    SEND_PAYMENT: (_LINK_V1, ("merchant_id", "source", "amount", "cost_buyer", "user_id")),
    GENERATE_V2: (_LINK_V2, ("merchant_id", "source", "amount", "vat_id", "cost_buyer", "user_id")),
    PREVIEW_V2: (_LINK_V2, ("merchant_id", "source", "amount", "vat_id", "cost_buyer", "user_id")),
    SETTLE: (("ticket_number", "status_id", "notes", "sys_user_id"), ("status_id", "sys_user_id")),
    VOID: (("tn", "notes", "sys_userid"), ("sys_userid",)),
    VOID_REPLY: (("tn", "code"), ()),
    PAYOUT_ORDER: (("merchant_id", "role_id", "user_id"), ("merchant_id", "role_id", "user_id")),
    PROFILE_UPDATE: (
        ("merchant_id", "current_profile_id", "new_profile_id", "sys_user_id"),
        ("merchant_id", "current_profile_id", "new_profile_id", "sys_user_id"),
    ),
    SIGNUP_V1: (
        ("merchant_id", "taxpayer_type", "country_id", "agreement", "vat_rate"),
        ("merchant_id", "taxpayer_type", "country_id", "agreement", "vat_rate"),
    ),
    SIGNUP_V2: (
        ("merchant_id", "taxpayer_type", "country_id", "agreement"),
        ("merchant_id", "taxpayer_type", "country_id", "agreement"),
    ),
    DETAIL: (("merchant_id", "trans_id"), ("merchant_id",)),
    VOUCHER: (("merchant_id", "trans_id"), ("merchant_id",)),
}

# Keys that must be present (extra keys allowed): top level, then nested objects.
CONFIRM_KEYS = ("code", "weft")
CALLBACK_KEYS = (
    "tn", "code", "ldigits", "approval_code", "psp_id", "buyer", "buyer_fingerprint",
    "psp_outcome", "merchant",
)
CALLBACK_NESTED = {"buyer": ("name", "email", "phone"), "psp_outcome": ("receipt_code",), "merchant": ("code", "terminal")}

BODY_FIELDS = sorted({
    *[k for keys, _ in EXACT_KEYS.values() for k in keys], *CONFIRM_KEYS, *CALLBACK_KEYS,
    "ipay_order",
})
BODY = T.StructType([T.StructField(k, T.StringType(), True) for k in BODY_FIELDS])


def route_of(path: Column) -> tuple[Column, Column]:
    """Route and path parameter: parameter routes lose their last segment."""
    route = path
    param = F.lit(None).cast("string")
    for r in reversed(PARAM_ROUTES):
        hit = path.startswith(r + "/")
        route = F.when(hit, F.lit(r)).otherwise(route)
        param = F.when(hit, F.substring(path, F.lit(len(r) + 2), F.length(path))).otherwise(param)
    return route, param


def _has_all(keys: Column, wanted) -> Column:
    return F.forall(F.array(*[F.lit(k) for k in wanted]), lambda k: F.array_contains(keys, k))


def _is_number(c: Column) -> Column:
    return c.try_cast("decimal(38,6)").isNotNull()


def _exact(keys: Column, wanted) -> Column:
    return F.array_sort(F.array_distinct(keys)) == F.array(*[F.lit(k) for k in sorted(wanted)])


def validity(route: Column, param: Column, keys: Column, b: Column) -> Column:
    """True when the request has its route's keys and castable values."""
    is_obj = keys.isNotNull()
    v = F.when(route == CHECKOUT_VISIT, F.coalesce(param != "", F.lit(False)))
    for r, (wanted, numeric) in EXACT_KEYS.items():
        cond = is_obj & _exact(keys, wanted)
        for k in numeric:
            cond = cond & _is_number(b.getField(k))
        v = v.when(route == r, F.coalesce(cond, F.lit(False)))
    v = v.when(route == CONFIRM, F.coalesce(is_obj & _has_all(keys, CONFIRM_KEYS), F.lit(False)))
    cb = is_obj & _has_all(keys, CALLBACK_KEYS)
    for k, nested in CALLBACK_NESTED.items():
        nk = F.json_object_keys(b.getField(k))
        cb = cb & nk.isNotNull() & _has_all(nk, nested)
    v = v.when(route == CARD_CALLBACK, F.coalesce(cb, F.lit(False)))
    return v.otherwise(F.coalesce(is_obj, F.lit(False)))


def parse_requests(requests: DataFrame) -> DataFrame:
    """Distinct requests with route, path_param, parsed body ``b``, validity and code."""
    return parse_copies(requests.dropDuplicates(["event_id", "received_at"]))


def parse_copies(requests: DataFrame) -> DataFrame:
    """``parse_requests`` row by row, copies included, so it also works on a stream."""
    route, param = route_of(F.col("path"))
    r = requests.withColumn("route", route).withColumn("path_param", param)
    r = r.withColumn("keys", F.json_object_keys("body")).withColumn("b", F.from_json("body", BODY))
    r = r.withColumn("valid", validity(F.col("route"), F.col("path_param"), F.col("keys"), F.col("b")))
    return r.withColumn(
        "code", F.when(F.col("valid"), F.lit(None).cast("int")).otherwise(F.lit(CODE_BAD_PARAMS))
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Validity tag of every distinct request."""
    return parse_requests(requests).select("event_id", "received_at", "route", "path_param", "valid", "code")


def first_arrivals(requests: DataFrame) -> DataFrame:
    """One row per event_id: the copy that arrived first (redeliveries are dropped)."""
    cols = requests.columns
    first = F.min_by(F.struct(*cols), F.col("received_at"))
    return requests.groupBy("event_id").agg(first.alias("r")).select("r.*")


def events_on(requests: DataFrame, *routes: str) -> DataFrame:
    """First arrival of each event on the given routes, parsed and validated.

    ``requests`` may also be the result of ``parsed_events``, so that several jobs share one parse.
    """
    if "route" in requests.columns:
        return requests.filter(F.col("route").isin(*routes))
    r = requests.filter(_route_filter(routes))
    return parse_copies(first_arrivals(r))


def parsed_events(requests: DataFrame, *routes: str) -> DataFrame:
    """First arrival of every event, parsed and validated once for all ``routes``, or for every route without them.

    Later copies aren't parsed.
    """
    first = first_arrivals(requests)
    return parse_copies(first.filter(route_of(F.col("path"))[0].isin(*routes)) if routes else first)


def _route_filter(routes) -> Column:
    cond = F.lit(False)
    for rt in routes:
        if rt in PARAM_ROUTES:
            cond = cond | F.col("path").startswith(rt + "/")
        else:
            cond = cond | (F.col("path") == rt)
    return cond


def num(b: Column, key: str, typ: str = "bigint") -> Column:
    """A body value cast from its text; numeric text such as "10" or "10.0" is accepted."""
    return b.getField(key).try_cast("decimal(38,6)").try_cast(typ)
