"""Time helpers.

Stored times are UTC wall-clock values without a zone (``timestamp_ntz``).
Local display converts them with ``convert_timezone``. Time-window filters are
turned into UTC literals on the driver so that they reach the parquet scan as
pushed filters instead of wrapping the column in a function.
"""

from __future__ import annotations

import calendar
import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from paycurrent.settings import LOCAL_ZONE

UTC = ZoneInfo("UTC")


def to_local(col: str | Column, zone: str = LOCAL_ZONE) -> Column:
    """UTC wall-clock time to the wall-clock time of ``zone``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), c)


def clock_text(col: str | Column, length: int = 19) -> Column:
    """The first ``length`` characters of a time as ``yyyy-MM-dd HH:mm:ss``.

    ``date_format`` reads a zone-less time as one of the session's zone, which moves times
    that this zone skips. A cast to text doesn't.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.substring(c.cast("string"), 1, length)


def local_text(col: str | Column, zone: str = LOCAL_ZONE) -> Column:
    """Local time as ``yyyy-MM-dd HH:mm:ss``."""
    return clock_text(to_local(col, zone))


def add_months(d: dt.date, n: int) -> dt.date:
    """Calendar month arithmetic clamped to the month end (31 May - 3 = 28 Feb)."""
    m = d.month - 1 + n
    y = d.year + m // 12
    m = m % 12 + 1
    return dt.date(y, m, min(d.day, calendar.monthrange(y, m)[1]))


def as_date(v: dt.date | dt.datetime | str) -> dt.date:
    if isinstance(v, dt.datetime):
        return v.date()
    if isinstance(v, dt.date):
        return v
    return dt.date.fromisoformat(str(v)[:10])


def midnight(d: dt.date) -> dt.datetime:
    return dt.datetime(d.year, d.month, d.day)


def local_midnight_utc(d: dt.date, zone: str = LOCAL_ZONE) -> dt.datetime:
    """UTC wall-clock time of local midnight starting day ``d``."""
    local = dt.datetime(d.year, d.month, d.day, tzinfo=ZoneInfo(zone))
    return local.astimezone(UTC).replace(tzinfo=None)


def local_date_range(col: str | Column, start, end, zone: str = LOCAL_ZONE) -> Column:
    """Rows whose local date lies in ``[start, end]``, written as a raw UTC range."""
    c = F.col(col) if isinstance(col, str) else col
    lo = local_midnight_utc(as_date(start), zone)
    hi = local_midnight_utc(as_date(end) + dt.timedelta(days=1), zone)
    return (c >= F.lit(lo)) & (c < F.lit(hi))


def month_window(col: str | Column, as_of, n: int = 3) -> Column:
    """UTC month of ``col`` from ``n`` months before ``as_of``'s month through its month."""
    c = F.col(col) if isinstance(col, str) else col
    first = as_date(as_of).replace(day=1)
    lo = midnight(add_months(first, -n))
    hi = midnight(add_months(first, 1))
    return (c >= F.lit(lo)) & (c < F.lit(hi))


def date_window(col: str | Column, as_of, months: int) -> Column:
    """UTC date of ``col`` in ``[as_of - months, as_of]`` inclusive."""
    c = F.col(col) if isinstance(col, str) else col
    d = as_date(as_of)
    lo = midnight(add_months(d, -months))
    hi = midnight(d + dt.timedelta(days=1))
    return (c >= F.lit(lo)) & (c < F.lit(hi))
