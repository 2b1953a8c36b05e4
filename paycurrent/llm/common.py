"""Helpers the operators share: text columns through Arrow, and stored intermediate tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# White space that separates words: space, tab, newline, vertical tab, form feed
# and carriage return. ``bytes.split()`` and ``bytes.strip()`` use the same set.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def shared_folder(spark: SparkSession) -> str:
    """A new folder for this run's intermediate tables, in the checkpoint folder all executors see."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return f"{root.rstrip('/')}/llm-{uuid.uuid4().hex}"


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as a table in ``folder`` and continue from it.

    Work that several later steps read is then done once, its lineage ends here,
    and a lost executor takes nothing with it.
    """
    path = f"{folder}/{name}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Size of the filter that likely_among() broadcasts: 2 MB, however many keys there are.
FILTER_BITS = 1 << 24


def likely_among(key: Column, keys: DataFrame) -> Column:
    """True for every key in the single column of ``keys``, and for few others.

    A table with long rows can be reduced to those that a join will need before it is shuffled. With very
    many keys more rows pass, up to all, so the exact join must follow.
    """
    place = F.pmod(F.xxhash64(keys.columns[0]), F.lit(FILTER_BITS))
    bit = F.expr("shiftleft(1L, int(place % 64))")
    words = keys.select(place.alias("place")).groupBy(F.floor(F.col("place") / 64).alias("word")).agg(F.bit_or(bit).alias("bits"))
    found = words.toPandas()
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    shared = keys.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("boolean")
    def test(places: pd.Series) -> pd.Series:
        at = places.to_numpy()
        return pd.Series((shared.value[at // 64] >> (at % 64)) & 1 == 1)

    return test(F.pmod(F.xxhash64(key), F.lit(FILTER_BITS)))


def free_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not use yet, whatever the case of its letters."""
    taken = {c.lower() for c in df.columns}
    name = base
    while name.lower() in taken:
        name += "_"
    return name


def per_text(score: Callable[[bytes | None], tuple], returns: str, prepare: Callable | None = None) -> Callable[[Column], Column]:
    """A column function that applies ``score`` to each text's UTF-8 bytes, in Arrow batches.

    ``returns`` is the struct type of its result. With ``prepare``, each task calls it
    once and passes its value to ``score`` as a second argument.
    """
    from pyspark.sql.pandas.types import to_arrow_type
    from pyspark.sql.types import DataType

    kind = to_arrow_type(DataType.fromDDL(returns))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        extra = (prepare(),) if prepare else ()
        for texts in batches:
            rows = [score(t.as_buffer().to_pybytes() if t.is_valid else None, *extra) for t in texts.cast(pa.large_binary())]
            columns = zip(*rows) if rows else [[] for _ in kind]
            yield pa.StructArray.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, kind)], fields=list(kind)
            )

    # Marked non-deterministic so that the optimizer evaluates it once per row,
    # even when both a filter and a projection read the result.
    return F.arrow_udf(run, returns).asNondeterministic()
