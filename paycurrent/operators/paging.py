"""Pages of ordered rows with the counters the service returns.

Per-key pages use a ``row_number`` filter, which Spark turns into a
``WindowGroupLimit`` that keeps only the first rows of every key before the
shuffle, so a hot merchant costs no more than any other. Totals come from a
separate grouped count (partial aggregation); a window count in the same select
would disable the group limit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paycurrent.sources.store import cut

DEFAULT_PAGE = 1
DEFAULT_LIMIT = 10
MAX_LIMIT = 500
# Rows that one task sorts with ease. Pages of a whole table that end further on are found by key ranges.
TOP_ROWS = 100_000


@dataclass(frozen=True)
class PageRequest:
    page: int
    limit: int
    offset: int


def page_request(page: int | None = None, limit: int | None = None) -> PageRequest:
    """Page rules: defaults unless both are given; signs dropped; the offset uses
    the requested limit, and only then a limit above 500 falls back to 10."""
    if page is None or limit is None:
        return PageRequest(DEFAULT_PAGE, DEFAULT_LIMIT, 0)
    p, lim = abs(int(page)), abs(int(limit))
    offset = max(0, lim * p - lim)
    if lim > MAX_LIMIT:
        lim = DEFAULT_LIMIT
    return PageRequest(p, lim, offset)


def paginate(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    page: int | None = None,
    limit: int | None = None,
) -> DataFrame:
    """One page per key: adds position, total_results, total_pages, current_page, total_returned.

    A zero limit or a page past the end yields no rows for that key.
    """
    pr = page_request(page, limit)
    if pr.limit == 0:
        return (
            df.limit(0).withColumn("position", F.lit(0).cast("bigint"))
            .withColumn("total_results", F.lit(0).cast("bigint"))
            .withColumn("total_pages", F.lit(0).cast("bigint"))
            .withColumn("current_page", F.lit(0).cast("bigint"))
            .withColumn("total_returned", F.lit(0).cast("bigint"))
        )
    if not keys:
        return _paginate_global(df, order, pr)
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn("position", F.row_number().over(w)).filter(
        (F.col("position") > pr.offset) & (F.col("position") <= pr.offset + pr.limit)
    )
    totals = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("total_results"))
    return _with_counters(ranked.join(totals, keys), pr)


def _with_counters(df: DataFrame, pr: PageRequest) -> DataFrame:
    total = F.col("total_results")
    pages = F.ceil(total / F.lit(pr.limit)).cast("bigint")
    return (
        df.withColumn("position", F.col("position").cast("bigint"))
        .withColumn("total_results", total.cast("bigint"))
        .withColumn("total_pages", pages)
        .withColumn("current_page", F.least(F.lit(pr.page).cast("bigint"), pages))
        .withColumn(
            "total_returned",
            F.greatest(F.lit(0), F.least(F.lit(pr.limit), total - F.lit(pr.offset))).cast("bigint"),
        )
    )


def _paginate_global(df: DataFrame, order: list[Column], pr: PageRequest) -> DataFrame:
    """A page of the whole table: the first rows by a top-k sort, deep pages by counted key ranges."""
    if pr.offset + pr.limit > TOP_ROWS:
        return _deep_page(df, order, pr)
    total = df.count()
    page_rows = df.orderBy(*order).offset(pr.offset).limit(pr.limit)
    # The page has at most 500 rows, so numbering it in one partition is bounded.
    w = Window.orderBy(*order)
    ranked = page_rows.withColumn("position", F.row_number().over(w) + F.lit(pr.offset))
    return _with_counters(ranked.withColumn("total_results", F.lit(total)), pr)


def _deep_page(df: DataFrame, order: list[Column], pr: PageRequest) -> DataFrame:
    """A page far into the table.

    The rows are dealt to ranges of the order and counted there, so only the ranges that hold the page are
    sorted, and no task gets the rows of all earlier pages. The dealt rows are stored, as ranges may differ if they are computed again.
    """
    dealt = cut(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    # One row for each range.
    sizes = sorted(tuple(r) for r in dealt.groupBy("_range").count().collect())
    total, held = 0, []
    for number, size in sizes:
        if total < pr.offset + pr.limit and total + size > pr.offset:
            held.append((number, total))
        total += size
    before = F.lit(0)
    for number, rows in held:
        before = F.when(F.col("_range") == number, F.lit(rows)).otherwise(before)
    w = Window.partitionBy("_range").orderBy(*order)
    ranked = dealt.filter(F.col("_range").isin([n for n, _ in held])).withColumn("position", F.row_number().over(w) + before)
    page_rows = ranked.filter((F.col("position") > pr.offset) & (F.col("position") <= pr.offset + pr.limit)).drop("_range")
    return _with_counters(page_rows.withColumn("total_results", F.lit(total)), pr)
