"""Text columns: search-term cleaning, receipt dates and small formatting rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paycurrent.functions.timeutil import to_local
from paycurrent.settings import LOCAL_ZONE

# Characters a search term may keep; everything else is removed.
SEARCH_TERM_DROP = r"[^a-zA-Z0-9\-&_.@ áéíóúÁÉÍÓÚñÑ]"

# Spanish month names, January to December, as printed on receipts.
SPANISH_MONTHS = (
    "enero", "febrero", "marzo", "abril", "mayo", "junio",
    "julio", "agosto", "septiembre", "octubre", "noviembre", "diciembre",
)


def clean_search_term(term: str | None) -> str | None:
    """Trim a search term and strip characters outside the allowed set."""
    if term is None:
        return None
    import re

    cleaned = re.sub(SEARCH_TERM_DROP, "", term.strip())
    return cleaned


def contains_term(col: Column, term: str) -> Column:
    """Case-insensitive substring match where ``_`` matches any one character."""
    return col.ilike("%" + term + "%")


def receipt_date(col: str | Column, zone: str = LOCAL_ZONE) -> Column:
    """Local time as ``dd <month> yyyy a las hh:mm a.m|p.m`` with Spanish month names."""
    t = to_local(col, zone)
    months = F.array(*[F.lit(m) for m in SPANISH_MONTHS])

    def two(number: Column) -> Column:
        return F.lpad(number.cast("string"), 2, "0")

    return F.concat(
        two(F.dayofmonth(t)), F.lit(" "),
        F.element_at(months, F.month(t)), F.lit(" "),
        F.year(t).cast("string"), F.lit(" a las "),
        two((F.hour(t) + 11) % 12 + 1), F.lit(":"), two(F.minute(t)), F.lit(" "),
        F.when(F.hour(t) < 12, F.lit("a.m")).otherwise(F.lit("p.m")),
    )


def last_four(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
        F.substring(c, -4, 4)
    )


def split_words(col: Column) -> Column:
    """Words of a name split on any Unicode white space, empty parts dropped."""
    parts = F.split(F.trim(F.regexp_replace(col, r"(?U)\s+", " ")), " ")
    return F.filter(parts, lambda p: p != "")
