"""URL filtering by listed rules, and by association rules mined from what those decide.

The list says which hosts and paths to allow or block. For URLs that it doesn't cover, FP-growth
looks for combinations of URL parts (host suffixes, folders, file types) that nearly always
come with one verdict among the URLs it does. Combinations that are frequent and certain enough become rules
of their own. An inverted index from part to rule finds those that fit a URL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, with A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, URL, 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """The path up to a query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def listed_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits, or nulls. Meant for lists of some hundred rules."""
    name = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = rule.fits(host, path)
        name, verdict = F.when(fits, rule.name).otherwise(name), F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def url_items(host: Column, path: Column) -> Column:
    """At most seven parts that describe a URL: host suffixes, leading folders and the file type.

    Numbers become ``#``, so pages that only differ in a number are alike.
    """
    labels = F.split(host, r"\.")
    suffixes = [F.when((host != "") & (F.size(labels) >= k), F.array_join(F.slice(labels, -k, k), ".")) for k in (1, 2, 3)]
    plain = F.regexp_replace(F.lower(path), r"\d+", "#")
    folders = F.filter(F.split(plain, "/"), lambda part: part != "")
    leading = [F.concat(F.lit(f"/{k}:"), F.get(folders, F.lit(k))) for k in (0, 1, 2)]
    kind = F.regexp_extract(plain, r"(\.[a-z#]{1,5})$", 1)
    return F.array_distinct(F.array_compact(F.array(*suffixes, *leading, F.when(kind != "", kind))))


def mine_rules(labelled: DataFrame, min_support: float, min_confidence: float, min_rows: int = 20) -> DataFrame:
    """Rules from item combinations to a verdict: ``items``, ``verdict``, ``confidence``, ``support``.

    ``labelled`` has ``items`` and ``verdict``. A combination must occur in a share of at least
    ``min_support`` of the rows, so the number of rules doesn't grow with them, and in ``min_rows`` rows. It
    must come with its verdict in a share of at least ``min_confidence`` of its cases.
    """
    verdicts = [f"verdict={v}" for v in (ALLOW, BLOCK)]
    baskets = labelled.select(F.array_append("items", F.concat(F.lit("verdict="), "verdict")).alias("items"))
    rows = baskets.count()
    if rows < min_rows:
        return baskets.select("items", F.lit("").alias("verdict"), F.lit(0.0).alias("confidence"), F.lit(0.0).alias("support"))
    mined = FPGrowth(itemsCol="items", minSupport=max(min_support, min_rows / rows), minConfidence=min_confidence).fit(baskets)
    return mined.associationRules.where(F.col("consequent")[0].isin(verdicts)).select(
        F.col("antecedent").alias("items"),
        F.substring_index(F.col("consequent")[0], "=", -1).alias("verdict"),
        "confidence", "support",
    )


def match_rules(patterns: DataFrame, rules: DataFrame) -> DataFrame:
    """The verdict of the best mined rule for each row of ``patterns``, which has distinct ``items``.

    A rule fits when the index finds all its items. The most confident one decides, then the most
    frequent, then the longest; between equals, blocking wins. Patterns that no rule fits are left out.
    """
    index = rules.withColumn("rule", F.struct("confidence", "support", F.size("items").alias("length"), "verdict"))
    index = index.select("rule", F.xxhash64("items").alias("rule_id"), F.explode("items").alias("item"))
    hits = patterns.select("items", F.explode("items").alias("item")).join(index, "item")
    fitting = hits.groupBy("items", "rule_id", "rule").count().where(F.col("count") == F.col("rule.length"))
    return fitting.groupBy("items").agg(F.max("rule").alias("rule")).select("items", "rule.verdict", "rule.confidence")


def judge_urls(
    pages: DataFrame,
    rules: list[Rule],
    page: str = "page_id",
    url: str = "url",
    min_support: float = 0.01,
    min_confidence: float = 0.9,
) -> DataFrame:
    """Allow or block every URL.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the listed rule that decided, else null),
    ``verdict`` and ``confidence`` (of the mined rule, where one decided). URLs that neither kind of rule
    covers are allowed, as are null URLs and those without ``://``, whose host and path are empty. Each
    row is judged on its own, so repeated rows get equal results. When no URL is covered by the
    list, nothing can be learned. An empty table gives an empty result.
    """
    split = pages.select(F.col(page).alias("page_id"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    name, verdict = listed_rule(F.col("host"), F.col("path"), rules)
    known = split.select("*", name.alias("rule"), verdict.alias("listed"), url_items(F.col("host"), F.col("path")).alias("items"))
    mined = mine_rules(
        known.where("listed is not null").select("items", F.col("listed").alias("verdict")), min_support, min_confidence
    )
    found = match_rules(known.where("listed is null").select("items").distinct(), mined)
    open_ones = known.where("listed is null").join(found, "items", "left")
    columns = ["page_id", "host", "path", "rule"]
    return open_ones.select(*columns, F.coalesce("verdict", F.lit(ALLOW)).alias("verdict"), "confidence").unionByName(
        known.where("listed is not null").select(
            *columns, F.col("listed").alias("verdict"), F.lit(None).cast("double").alias("confidence")
        )
    )
