"""Jobs that apply the operators to stored tables.

Each takes the session and the folder that holds ``documents.parquet`` and the other tables,
and returns the operator's whole result as flat columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paycurrent.llm.hamming_search import binary_code, nearest_codes
from paycurrent.llm.language import identify_language, train_language_model
from paycurrent.llm.mixing import mix_sources
from paycurrent.llm.near_duplicates import near_duplicates
from paycurrent.llm.packing import pack_documents
from paycurrent.llm.phrases import mine_phrases
from paycurrent.llm.quality import quality_verdicts
from paycurrent.llm.sharding import assign_shards
from paycurrent.llm.simhash import fingerprint_groups
from paycurrent.llm.toxicity import balanced_sample, score_toxicity, train_toxicity_model
from paycurrent.llm.url_rules import ALLOW, BLOCK, Rule, judge_urls


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def fold(key: Column, folds: int) -> Column:
    """Stable fold of a key, for splits into rows to learn from and rows held out."""
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(folds))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labels of four folds in five."""
    docs = read(spark, folder, "documents")
    model = train_language_model(docs.where(fold(F.col("doc_id"), 5) != 0))
    found = identify_language(docs.select("doc_id", "text"), model)
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False))
    return found.select("doc_id", held_out.alias("held_out"), "language.lang_pred", "language.score")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, and whether it is the one to keep."""
    return near_duplicates(read(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two folds in three."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    labels = read(spark, folder, "labels").select("doc_id", "toxic").where(fold(F.col("doc_id"), 3) != 1)
    # At most some 3000 rows, so the texts needn't be shuffled to join them.
    sample = F.broadcast(balanced_sample(labels, "doc_id"))
    scored = score_toxicity(docs, train_toxicity_model(docs.join(sample, "doc_id")))
    score = F.col("toxicity.score")
    held_out = F.coalesce(fold(F.col("doc_id"), 3) == 1, F.lit(False))
    return scored.select(
        "doc_id", held_out.alias("held_out"), score.alias("score"), (score >= 0.7).cast("int").alias("predicted")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts, compression figures and the keep-or-drop verdict of every document."""
    judged = quality_verdicts(read(spark, folder, "documents").select("doc_id", "text"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select(
        "doc_id", *(f"quality.{c}" for c in [*counts, "base_failed", "kept", "ratio", "odd_chunks"])
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place among 16 shards, and its shard once there are 17."""
    placed = assign_shards(read(spark, folder, "documents"), 16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix takes whose sources weigh 1, 2, 3 and so on in turn."""
    mixed = mix_sources(read(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 2048 tokens: one row per piece, with a checksum of its tokens."""
    pieces = pack_documents(read(spark, folder, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


# Hosts and paths with a verdict of their own; the longest that fits a URL decides.
URL_RULES = [
    Rule("org", "/", ALLOW),
    Rule("example.org", "/es/", BLOCK),
    Rule("example.org", "/en/1", BLOCK),
    Rule("com", "/fr/", ALLOW),
    Rule("com", "/de/", BLOCK),
]


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to allow or block every page by its URL."""
    return judge_urls(read(spark, folder, "pages").select("page_id", "url"), URL_RULES)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest of all embeddings, by their sign codes, for those whose id is divisible by 100."""
    vectors = read(spark, folder, "embeddings").where("embedding is not null and not exists(embedding, x -> x is null)")
    codes = vectors.select(F.col("vec_id").alias("id"), binary_code(F.col("embedding")).alias("code"))
    return nearest_codes(codes, codes.where(F.col("id") % 100 == 0), 10)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group that near fingerprints connect it with."""
    return fingerprint_groups(read(spark, folder, "documents"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language in the documents whose words belong together most."""
    return mine_phrases(read(spark, folder, "documents"))
