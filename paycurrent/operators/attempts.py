"""What came before each card payment attempt from the same device and the same IP address, as fraud checks need it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paycurrent.functions.timeutil import clock_text
from paycurrent.operators import lifecycle as lc

COUNTS = ["attempts", "rejections", "buyers"]


def card_attempts(requests: DataFrame) -> DataFrame:
    """Every valid card callback as an attempt, whatever its ticket."""
    traced = lambda key: F.get_json_object("buyer_fingerprint", f"$.{key}").alias(key)
    return lc.callback_events(requests).filter("valid").select(
        "event_id", "ticket_number", F.col("event_ts").alias("at"), (~F.col("approve")).cast("bigint").alias("rejected"),
        F.lower("buyer_email").alias("email"), traced("device"), traced("ip"),
    )


def _slot(time: str) -> Column:
    """The ten minutes that a time falls in. A device or address with very many attempts is split by them."""
    return clock_text(time, 15)


def _with_neighbours(uses: DataFrame) -> DataFrame:
    """Adds when the same buyer's previous and next attempts from the same origin were made."""
    buyer = ["origin", "value", "email"]
    slots = uses.groupBy(*buyer, "slot").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    by_slot = Window.partitionBy(*buyer).orderBy("slot")
    slots = slots.select(*buyer, "slot", F.lag("last").over(by_slot).alias("earlier"), F.lead("first").over(by_slot).alias("later"))
    inside = Window.partitionBy(*buyer, "slot").orderBy("at", "event_id")
    return uses.join(slots, [*buyer, "slot"], "left").withColumn(
        "previous", F.coalesce(F.lag("at").over(inside), "earlier")
    ).withColumn("next", F.coalesce(F.lead("at").over(inside), "later"))


def attempt_history(attempts: DataFrame, hours: int = 24) -> DataFrame:
    """Attempts, rejections and different buyers in the ``hours`` before each attempt, by device and by IP address.

    An attempt counts from right after it until its time plus ``hours``, a buyer from each attempt until the next one. So all
    counts are running totals of what begins and ends, and no attempt is compared with others. An attempt exactly ``hours`` earlier still counts. Null and empty
    devices, addresses and emails count for nothing.
    """
    span = F.make_dt_interval(hours=F.lit(hours))
    origins = F.array(*[F.struct(F.lit(o).alias("origin"), F.col(o).alias("value")) for o in ("device", "ip")])
    uses = attempts.select("event_id", "at", "rejected", "email", F.explode(origins).alias("o")).select("*", "o.*").drop("o")
    uses = _with_neighbours(uses.filter("value != ''").withColumn("slot", _slot("at")))
    known, one = F.col("email").isNotNull(), F.lit(1).cast("bigint")
    arrives = known & (F.col("previous").isNull() | (F.col("previous") + span < F.col("at")))
    leaves = known & (F.col("next").isNull() | (F.col("next") > F.col("at") + span))

    def mark(at: Column, ends: bool, buyers: Column) -> Column:
        sign = -1 if ends else 1
        changes = zip(COUNTS, (one, F.col("rejected"), buyers.cast("bigint")))
        return F.struct(at.alias("at"), F.lit(ends).alias("ends"), *[(c * sign).alias(n) for n, c in changes])

    both = F.array(mark(F.col("at"), False, arrives), mark(F.col("at") + span, True, leaves))
    marks = uses.select("event_id", "origin", "value", F.explode(both).alias("m")).select("event_id", "origin", "value", "m.*").withColumn("slot", _slot("at"))
    where = ["origin", "value"]
    before = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    slots = marks.groupBy(*where, "slot").agg(*[F.sum(c).alias(c) for c in COUNTS])
    slots = slots.select(*where, "slot", *[F.sum(c).over(before(*where).orderBy("slot")).alias(f"{c}_before") for c in COUNTS])
    inside = before(*where, "slot").orderBy("at", "ends", "event_id")
    totals = marks.select("event_id", *where, "slot", "ends", *[F.sum(c).over(inside).alias(c) for c in COUNTS]).filter("not ends")
    totals = totals.join(slots, [*where, "slot"])
    found = totals.groupBy("event_id").agg(*[
        F.max(F.when(F.col("origin") == o, F.coalesce(c, F.lit(0)) + F.coalesce(f"{c}_before", F.lit(0)))).alias(f"{o}_{c}")
        for o in ("device", "ip") for c in COUNTS
    ])
    names = [c for c in found.columns if c != "event_id"]
    return attempts.select("event_id", "ticket_number").join(found, "event_id", "left").na.fill(0, names).select("event_id", "ticket_number", *[
        f"{o}_{c}" for o in ("device", "ip") for c in COUNTS
    ])
