"""Money columns read from the ``amount_detail`` JSON document.

The document is parsed once with a declared decimal schema (never through
floats), so an 18-digit amount keeps every digit. A null, unparsable or empty
document, a missing key and a JSON null all read as null here; callers choose
whether that becomes 0.00.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paycurrent.schemas import AMOUNT_DETAIL, AMOUNT_KEYS, MONEY, SUM_MONEY


def zero() -> Column:
    """0.00 as money."""
    return F.lit(0).cast(MONEY)


def zero_sum() -> Column:
    """0.00 as a widened sum."""
    return F.lit(0).cast(SUM_MONEY)


def amount_doc(col: str | Column = "amount_detail") -> Column:
    """The amount document as a struct of eleven decimal(18,2) fields."""
    c = F.col(col) if isinstance(col, str) else col
    return F.from_json(c, AMOUNT_DETAIL)


def net(col: str | Column = "amount_detail") -> Column:
    """Net owed to the merchant (``monto_depositar``), null when absent."""
    return amount_doc(col).getField("monto_depositar")


def amount_fields(col: str | Column = "amount_detail", default_zero: bool = True) -> list[Column]:
    """The eleven amount keys as columns named after them."""
    doc = amount_doc(col)
    out = []
    for k in AMOUNT_KEYS:
        v = doc.getField(k)
        out.append((F.coalesce(v, zero()) if default_zero else v).alias(k))
    return out


def retained(doc: Column, country: Column) -> Column:
    """Fee plus the three withholdings in country 1, else 0.00.

    Null in country 1 when any of the four parts is missing.
    """
    total = (
        doc.getField("total_comision") + doc.getField("retefuente")
        + doc.getField("reteiva") + doc.getField("reteica")
    ).cast(MONEY)
    return F.when(country == 1, total).otherwise(zero())


def sum_money(c: Column) -> Column:
    """Exact decimal sum widened to decimal(38,2)."""
    return F.sum(c).cast(SUM_MONEY)


def sum_or_zero(c: Column) -> Column:
    return F.coalesce(F.sum(c).cast(SUM_MONEY), zero_sum())


def round_cents(c: Column) -> Column:
    """Half-up rounding of a decimal product to cents."""
    return F.round(c, 2).cast(MONEY)
