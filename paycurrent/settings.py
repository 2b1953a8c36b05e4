"""Shared business constants and the location of stored outputs.

Status sets, the display zone and the default report date are parameters of the
operators; the values here are only their defaults.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

# Display zone of every local time in the reports (UTC-5, no daylight saving).
LOCAL_ZONE = "America/Bogota"

# Default report date; jobs never read the clock.
DEFAULT_AS_OF = dt.date(2021, 5, 31)

# Default "now" for link validity checks (start of the day after DEFAULT_AS_OF).
DEFAULT_NOW = dt.datetime(2021, 6, 1, 0, 0, 0)

# Transaction status ids.
PENDING = 9
LINK_EXPIRED = 10
REJECTED_BY_PSP = 13
APPROVED = 14
PAYABLE = 15
ACCREDITED = 16
VOID_DONE = 20
VOID_CLAIM = 21
VOID_MANUAL = 22

# Profile status ids: signups start pending; only enabled profiles may sell.
PROFILE_PENDING = 1
PROFILE_ENABLED = 2

# Statuses that finish a payment and make the buyer a regular customer.
COMPLETED_STATUSES = (14, 15, 16)
# Statuses listed in the activity summary.
FINISHED_STATUSES = tuple(range(13, 23))
# Statuses left out of the default settlement report.
UNSETTLED_STATUSES = (9, 10, 11, 12, 13)
# Statuses flagged as settled in the settlement report.
SETTLED_STATUSES = tuple(range(15, 23))
# Statuses hidden from the latest-transactions list.
LATEST_HIDDEN_STATUSES = (9, 15, 16, 17, 18)

# Outcome codes returned per request or command.
CODE_OK = 200
CODE_BAD_PARAMS = 100
CODE_NOT_VOIDABLE = 110
CODE_NO_PROFILE = 205
CODE_ALREADY_PROCESSED = 210
CODE_REFUSED = 300
CODE_NOT_FOUND = 404
CODE_WRITE_FAILED = 500

# Checkout URL used when a caller gives none; <TK> is replaced by the token.
DEFAULT_URL_TEMPLATE = "https://checkout.pagos.test/pay/<TK>"

# Name stamped on every trace record.
TRACE_LOG_NAME = "tracer-microservice-payments"

STORE_CONF = "paycurrent.store.path"


def store_root(spark: SparkSession) -> str:
    """Folder under which jobs keep their stored tables and snapshot versions.

    Taken from ``paycurrent.store.path`` when set, else a ``paycurrent`` folder in
    the cluster's shared ``spark.checkpoint.dir``. The driver and all executors must see it, so
    there is no local default.
    """
    explicit = spark.conf.get(STORE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not shared:
        raise ValueError(f"set {STORE_CONF} or spark.checkpoint.dir to a folder that the driver and all executors share")
    return shared.rstrip("/") + "/paycurrent"
