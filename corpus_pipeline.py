"""From raw documents to packed training sequences.

``STAGES`` lists the steps in their order. Each takes the session, the documents that the step
before it left and the folder of the tables, and returns documents with the same columns; the
last returns packed sequences. ``run`` applies them, with each result stored in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paycurrent.llm.common import free_name, shared_folder, stored
from paycurrent.llm.language import identify_language, train_language_model
from paycurrent.llm.mixing import mix_sources, take_mix
from paycurrent.llm.near_duplicates import drop_near_duplicates
from paycurrent.llm.packing import pack_documents
from paycurrent.llm.quality import quality_verdicts


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter and those that fit no language with a probability of one half.

    The languages are those in the ``lang`` column. When no row has one, nothing is dropped.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs
    name = free_name(docs, "language")
    found = identify_language(docs, model)
    return found.where((F.col(name)["lang_pred"] != "und") & (F.col(name)["score"] >= 0.5)).drop(name)


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or do not compress like prose."""
    name = free_name(docs, "quality")
    return quality_verdicts(docs).where(F.col(name)["kept"]).drop(name)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source to its target weight; documents taken more than once are repeated."""
    return take_mix(docs, mix_sources(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the documents and pack them into sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near-duplicates", keep_one_of_each_group),
    ("mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    results = shared_folder(spark)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), results, name)
    return docs
