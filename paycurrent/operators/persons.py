"""Buyers that are one person: every new spelling of an email creates another buyer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paycurrent.schemas import SUM_MONEY
from paycurrent.settings import ACCREDITED, APPROVED, PAYABLE
from paycurrent.sources.store import cut


def shared_contacts(buyers: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) from each buyer to the lowest id with the same email or phone.

    Emails are compared in lower case without white space around them, phones by their digits. A contact that very
    many buyers share gives one link for each of them.
    """
    email = F.concat(F.lit("@"), F.lower(F.regexp_replace("email", r"^\s+|\s+$", "")))
    phone = F.concat(F.lit("#"), F.regexp_replace("phone", "[^0-9]", ""))
    contacts = buyers.select("id", F.explode(F.array(email, phone)).alias("contact")).filter(F.length("contact") > 1)
    lowest = contacts.groupBy("contact").agg(F.min("id").alias("b"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    return contacts.join(lowest, "contact").filter("id != b").select(F.col("id").alias("a"), "b").distinct()


def lowest_reachable(links: DataFrame) -> DataFrame:
    """``id`` and ``person_id``, the lowest id that links lead to, for every id that isn't the lowest itself.

    In every round each id links its higher neighbours, then its lower ones, to the lowest id that it knows. Chains get
    shorter by half or more each time, until every id links to its lowest one directly.
    """
    links, before = cut(links), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("person_id"))
        before = state
        known = links.groupBy("a").agg(F.min("b").alias("low"))
        known = known.unionByName(links.select(F.col("b").alias("a"), F.col("b").alias("low"))).groupBy("a").agg(F.min("low").alias("low"))
        up = links.select(F.col("b").alias("id"), F.col("a").alias("higher")).join(known, F.col("id") == F.col("a"))
        outward = up.select(F.col("higher").alias("a"), F.col("low").alias("b")).distinct()
        lowest = outward.groupBy("a").agg(F.min("b").alias("low"))
        inward = outward.join(lowest, "a")
        links = cut(
            inward.select("a", F.col("low").alias("b")).union(inward.filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))).distinct()
        )


def merge_buyers(buyers: DataFrame, tx: DataFrame) -> DataFrame:
    """Each buyer's person, with the number of buyers and the payments that the person has in all."""
    persons = lowest_reachable(shared_contacts(buyers))
    people = buyers.select("id").join(persons, "id", "left").select(F.col("id").alias("buyer_id"), F.coalesce("person_id", "id").alias("person_id"))
    paid = tx.filter(F.col("status_id").isin(APPROVED, PAYABLE, ACCREDITED) & F.col("customer_id").isNotNull())
    paid = paid.groupBy(F.col("customer_id").alias("buyer_id")).agg(F.count(F.lit(1)).alias("payments"), F.sum("amount_due").alias("amount"))
    totals = people.join(paid, "buyer_id", "left").groupBy("person_id").agg(
        F.count(F.lit(1)).alias("person_buyers"), F.coalesce(F.sum("payments"), F.lit(0)).alias("payments"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(SUM_MONEY).alias("amount"),
    )
    return people.join(totals, "person_id").select("buyer_id", "person_id", "person_buyers", "payments", "amount")


def merged_ledger_rows(tx: DataFrame, people: DataFrame) -> DataFrame:
    """The ledger rows that change hands, with the person as their customer."""
    moved = people.filter("buyer_id != person_id").select(F.col("buyer_id").alias("customer_id"), "person_id")
    return tx.join(moved, "customer_id").withColumn("customer_id", F.col("person_id")).select(*tx.columns)
