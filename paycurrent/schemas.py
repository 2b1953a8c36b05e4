"""Declared schemas of the stored tables and of the JSON documents they carry.

Tables are always read with these schemas, never inferred, so a file whose
columns cannot be read as the declared types fails the job.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(9, 6)
SUM_MONEY = T.DecimalType(38, 2)
TS = T.TimestampNTZType()
STR = T.StringType()
LONG = T.LongType()
INT = T.IntegerType()
BOOL = T.BooleanType()
STR_MAP = T.MapType(STR, STR)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LEDGER = _struct(
    ("ticket_number", STR), ("id", LONG), ("crypt_ticket_number", STR), ("merchant_id", LONG),
    ("user_id", LONG), ("status_id", INT), ("transaction_group_id", INT), ("source_id", INT),
    ("country_id", INT), ("currency_id", INT), ("charging_mode_id", INT),
    ("untaxed_amount", MONEY), ("tax", MONEY), ("amount_due", MONEY), ("amount_detail", STR),
    ("cost_buyer", BOOL), ("test_mode", BOOL), ("fingerprint", STR), ("description", STR),
    ("ticket_expires_at", TS), ("paid_date", TS), ("customer_id", LONG), ("psp_id", INT),
    ("payment_method_id", INT), ("psp_approval_code", STR), ("psp_reference", STR),
    ("masked_number", STR), ("buyer", STR), ("buyer_fingerprint", STR), ("psp_pos", STR),
    ("outcome_metadata", STR), ("ticket_metadata", STR), ("psp_order_metadata", STR),
    ("created_at", TS), ("updated_at", TS), ("payout_token", STR),
)

STATUS_LOG = _struct(
    ("log_id", LONG), ("ticket_number", STR), ("merchant_id", LONG), ("status_id", INT),
    ("created_at", TS), ("notes", STR), ("agent_id", LONG),
)

MERCHANTS = _struct(
    ("id", LONG), ("name", STR), ("email", STR), ("active", BOOL), ("address", STR), ("phone", STR),
    ("date_joined", TS), ("taxpayer_code", STR), ("taxpayer", STR), ("bank_account", STR),
    ("country_id", INT),
)

MERCHANT_USERS = _struct(
    ("user_account_id", LONG), ("merchant_id", LONG), ("role_id", INT), ("first_name", STR),
    ("last_name", STR), ("email", STR), ("doc_number", STR), ("user_active", BOOL),
    ("link_active", BOOL),
)

BUYERS = _struct(
    ("id", LONG), ("first_name", STR), ("last_name", STR), ("email", STR), ("phone", STR),
    ("active", BOOL), ("created_at", TS),
)

PLANS = _struct(
    ("id", INT), ("code", STR), ("name", STR), ("rate", RATE), ("fixed_charge", MONEY),
    ("juridical_person", BOOL), ("apply_iva", BOOL), ("agreement_id", INT), ("country_id", INT),
    ("active", BOOL), ("unit_duration", STR), ("duration_per_link", INT),
    ("max_amount_per_link", MONEY), ("max_daily_amount", MONEY), ("max_monthly_amount", MONEY),
    ("max_monthly_transactions", INT),
)

PROFILES = _struct(
    ("profile_id", LONG), ("merchant_id", LONG), ("charging_mode_id", INT), ("status_id", INT),
    ("created_at", TS), ("agent_id", LONG),
)

TAX_DOCUMENTS = _struct(
    ("document_id", LONG), ("merchant_id", LONG), ("document_type_id", INT),
    ("document_number", STR), ("status_id", INT), ("verified", BOOL),
)

LOOKUPS = _struct(
    ("kind", STR), ("id", INT), ("code", STR), ("name", STR), ("table_name", STR), ("active", BOOL),
    ("ref_id", INT), ("rate", RATE),
)

REQUESTS = _struct(
    ("event_id", LONG), ("received_at", TS), ("event_ts", TS), ("method", STR), ("path", STR),
    ("body", STR),
)

PSP_CALLS = _struct(("record_id", LONG), ("received_at", TS), ("body", STR))

ACCESS_LOG = _struct(
    ("record_id", LONG), ("method", STR), ("path", STR), ("endpoint", STR), ("host", STR),
    ("remote_addr", STR), ("user_agent", STR), ("referrer", STR), ("correlation_id", STR),
    ("request_id", STR), ("message", STR), ("status", INT), ("code", INT),
    ("content_length", LONG), ("started_at", TS), ("ended_at", TS), ("headers", STR_MAP),
    ("uri_params", STR_MAP), ("json_params", STR_MAP),
)

DOCUMENTS = _struct(
    ("doc_id", LONG), ("text", STR), ("lang", STR), ("source", STR), ("n_chars", LONG),
)

TABLES: dict[str, T.StructType] = {
    "ledger": LEDGER,
    "status_log": STATUS_LOG,
    "merchants": MERCHANTS,
    "merchant_users": MERCHANT_USERS,
    "buyers": BUYERS,
    "plans": PLANS,
    "profiles": PROFILES,
    "tax_documents": TAX_DOCUMENTS,
    "lookups": LOOKUPS,
    "requests": REQUESTS,
    "psp_calls": PSP_CALLS,
    "access_log": ACCESS_LOG,
    "documents": DOCUMENTS,
}

# Keys of the amount document; every one is money.
AMOUNT_KEYS = (
    "monto_cobrar", "monto_depositar", "valor_base", "valor_base_iva", "valor_iva",
    "impoconsumo", "comision", "total_comision", "retefuente", "reteiva", "reteica",
)
AMOUNT_DETAIL = _struct(*[(k, MONEY) for k in AMOUNT_KEYS])

PSP_POS = _struct(("code", STR), ("terminal", STR))
OUTCOME_METADATA = _struct(("receipt_code", STR), ("errors", T.ArrayType(STR)))

DOC_ENTRY = _struct(("doc", STR), ("number", STR), ("status", STR), ("verified", STR))
