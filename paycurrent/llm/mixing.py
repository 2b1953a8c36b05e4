"""Mixing sources to target weights by weighted sampling without replacement.

Every document draws an exponential key divided by its quality weight, and a source is
taken in the order of its keys until its budget is full. That order is a weighted
sample without replacement for every prefix (Efraimidis and Spirakis), so better documents
come first but none is excluded. A source whose target exceeds its size is taken whole,
once or more, before the rest of the target is selected.

Everything is DataFrame operations. No source is sorted as a whole: its keys are counted
in ranges first, and only the range in which the budget ends needs an order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paycurrent.llm.common import WORD_PATTERN, free_name, shared_folder, stored

# Ranges of sampling keys that are summed before any are sorted.
RANGES = 4096
# Parts into which the documents of a source are dealt when its figures are joined to them.
LANES = 64


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def prose_weight(text: Column, size: Column) -> Column:
    """Default quality weight, 0.1 to 1: lower for very short texts and for odd word lengths."""
    per_word = F.length(text) / F.greatest(size, F.lit(1))
    shape = F.when(per_word.between(3.5, 11), 1.0).otherwise(0.4)
    return F.greatest(F.lit(0.1), F.least(F.lit(1.0), size / 100) * F.coalesce(shape, F.lit(0.1)))


def source_targets(sources: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), most_epochs: int = 3) -> DataFrame:
    """The target of each source: ``sources`` (source, source_size) with a ``target``.

    Sources in code-point order, null last, get ``weights`` in turn and share the sum of all
    sizes by weight. No target exceeds ``most_epochs`` times its source's size; what a source
    cannot take is shared among the others by weight. The targets are then
    min(limit, weight x level) with one common level, which is found by passing the sources
    in the order in which a rising level would fill them. One row per source is sorted.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    weighed = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int"))).withColumn(
        "limit", F.col("source_size") * F.lit(float(most_epochs))
    )
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(onward)
    # The first source that its share does not fill sets the level for all after it.
    return (
        weighed.withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(everything))
        .select("source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target"))
    )


def with_source_figures(pool: DataFrame, figures: DataFrame) -> DataFrame:
    """``pool`` with the columns of its source, dealt by source and lane so that no source stays in one task."""
    spread = figures.withColumnRenamed("source", "of_source").withColumn(
        "of_lane", F.explode(F.sequence(F.lit(0), F.lit(LANES - 1)))
    )
    same = pool["source"].eqNullSafe(F.col("of_source")) & (F.pmod(pool["range"], F.lit(LANES)) == F.col("of_lane"))
    return pool.join(spread, same, "left").drop("of_source", "of_lane")


def select_prefix(pool: DataFrame, budgets: DataFrame) -> DataFrame:
    """Select documents of each source in the order of their keys until its budget is full.

    ``pool`` has the columns source, doc, size, key, range and chosen; ``budgets`` has source and
    budget. Documents that are chosen already, or are larger than the whole budget, are passed over.
    Returns ``pool`` with more rows chosen; those chosen now never exceed the budget.
    """
    offered = (
        with_source_figures(pool, budgets)
        .withColumn("free", ~F.col("chosen") & (F.col("size") <= F.coalesce("budget", F.lit(0.0))))
    )
    sums = offered.where("free").groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    so_far = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = sums.withColumn("through", F.sum("range_size").over(so_far)).withColumnsRenamed(
        {"source": "of_source", "range": "of_range"}
    )
    placed = offered.join(
        ranges, offered["source"].eqNullSafe(ranges["of_source"]) & (offered["range"] == ranges["of_range"]), "left"
    )
    ends_here = F.col("free") & (F.col("through") > F.col("budget")) & (F.col("through") - F.col("range_size") < F.col("budget"))
    in_order = Window.partitionBy("source", "range").orderBy("key", "doc", "size")
    last = placed.where(ends_here).withColumn(
        "reached", F.col("through") - F.col("range_size") + F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    )
    rest = placed.where(~F.coalesce(ends_here, F.lit(False)))
    full = rest.withColumn("chosen", F.col("chosen") | F.coalesce(F.col("free") & (F.col("through") <= F.col("budget")), F.lit(False)))
    cut = last.withColumn("chosen", F.col("reached") <= F.col("budget"))
    return full.select(*pool.columns).unionByName(cut.select(*pool.columns))


def mix_sources(
    docs: DataFrame,
    doc: str = "doc_id",
    source: str = "source",
    text: str = "text",
    weight: Column | None = None,
    weights: tuple[float, ...] = (1.0, 2.0, 3.0),
    most_epochs: int = 3,
    seed: int = 17,
    passes: int = 4,
) -> DataFrame:
    """How often each document enters the mix.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (of the source),
    ``copies`` (times that the whole document is taken, 0 to ``most_epochs``) and ``taken``
    (``copies`` x ``size``). ``weight`` is a column of ``docs`` with the quality weight of a document.

    The first pass ends at the first document that the budget cannot hold; each later one
    goes on behind it with documents that still fit, so a source ends within a small
    document of its target. Null is a source of its own. Null and empty texts have no words and
    follow their source's complete epochs. Repeated rows are sampled as one more document each. A rerun gives the same mix.
    """
    folder = shared_folder(docs.sparkSession)
    sized = docs.select(
        F.col(doc).alias("doc"), F.col(source).alias("source"), F.col(text).alias("text"),
        (F.lit(None) if weight is None else weight).cast("double").alias("weight"),
    ).withColumn("size", word_count(F.col("text")))
    quality = F.greatest(F.coalesce("weight", prose_weight(F.col("text"), F.col("size"))), F.lit(1e-6))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc"), 11) + 0.5) / float(1 << 53)
    key = -F.log(uniform) / quality
    pool = stored(
        sized.select("source", "doc", "size", key.alias("key"))
        # Any rising function of the key serves to cut ranges; this one spreads them evenly.
        .withColumn("range", F.floor((1 - F.exp(-F.col("key"))) * RANGES))
        .withColumn("chosen", F.lit(False)),
        folder, "keys",
    )
    sources = pool.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(
        source_targets(sources, weights, most_epochs)
        .withColumn("epochs", F.coalesce(F.floor(F.try_divide("target", "source_size") + 1e-9), F.lit(0)))
        .withColumn("part", F.greatest(F.col("target") - F.col("epochs") * F.col("source_size"), F.lit(0.0))),
        folder, "targets",
    )
    for k in range(passes):
        used = pool.where("chosen").groupBy(F.col("source").alias("of_source")).agg(F.sum("size").alias("used"))
        budgets = targets.join(used, targets["source"].eqNullSafe(used["of_source"]), "left").select(
            "source", (F.col("part") - F.coalesce("used", F.lit(0))).alias("budget")
        )
        pool = stored(select_prefix(pool, budgets), folder, f"chosen{k}")
    # Where all epochs are complete, documents without words still fit a budget of nothing.
    copies = F.least(F.col("epochs") + F.col("chosen").cast("int"), F.lit(most_epochs)).cast("int")
    return (
        with_source_figures(pool, targets)
        .withColumn("copies", copies)
        .select(
            F.col("doc").alias("doc_id"), "source", "size", "source_size", "target", "copies",
            (F.col("copies") * F.col("size")).alias("taken"),
        )
    )


def take_mix(docs: DataFrame, mix: DataFrame, doc: str = "doc_id") -> DataFrame:
    """``docs`` with each row repeated as often as ``mix`` takes it; rows not taken are left out.

    Rows that share an id are all taken as often as the one that is taken most.
    """
    key, times, copy = (free_name(docs, name) for name in ("id", "times", "copy"))
    copies = mix.groupBy(F.col("doc_id").alias(key)).agg(F.max("copies").alias(times)).where(F.col(times) > 0)
    taken = docs.join(copies, docs[doc].eqNullSafe(copies[key]))
    return taken.withColumn(copy, F.explode(F.array_repeat(F.lit(1), F.col(times)))).select(*docs.columns)
