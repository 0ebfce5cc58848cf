"""Intermediate tables on shared storage, and joins that shuffle little."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closingbell.session import checkpoint_root


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the folder of ``spark.checkpoint.dir`` and read back.

    Cuts the lineage: what follows reads files that every executor sees, so a lost
    executor costs only its own tasks.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


FILTER_BITS = 1 << 26


def _sifted(df: DataFrame, ids: DataFrame, key: str, keep: tuple[bool, ...]) -> list[DataFrame]:
    """Rows of ``df`` that may match ``ids`` (True) or surely don't (False), by a bit filter of fixed size (8 MB)."""
    places = F.explode(F.transform(F.lit([1, 2, 3]), lambda seed: F.shiftrightunsigned(F.xxhash64(key, seed), 38)))
    words = ids.select(places.alias("at")).groupBy(F.shiftright("at", 6).alias("word"))
    set_bits = words.agg(F.bit_or(F.expr("shiftleft(1L, int(at & 63))")).alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[set_bits["word"].to_numpy()] = set_bits["bits"].to_numpy()
    shared, names = df.sparkSession.sparkContext.broadcast(bits), df.columns

    def sift(batches: Iterator[pa.RecordBatch], wanted: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.stack([batch[f"_at{i}"].to_numpy() for i in (1, 2, 3)])
            found = (shared.value[at >> 6] >> (at & 63) & 1).all(0) == wanted
            if found.any():
                yield batch.select(names).filter(pa.array(found))

    hashed = df.select("*", *[F.shiftrightunsigned(F.xxhash64(key, F.lit(i)), 38).alias(f"_at{i}") for i in (1, 2, 3)])
    return [hashed.mapInArrow(lambda batches, w=wanted: sift(batches, w), df.schema) for wanted in keep]


def rows_of(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` whose ``key`` (a long) is in ``ids``, written once; ``ids`` has the column ``key``.

    Most other rows are dropped before anything is shuffled; the exact join follows, so the
    filter only ever saves work.  ``ids`` may repeat: an aggregate ahead of the join would keep
    Spark from splitting a key of very many rows.
    """
    (likely,) = _sifted(df, ids, key, (True,))
    return saved(likely.join(ids, key, "left_semi"), "rows")


def likely_rows(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """All rows of ``df`` whose ``key`` is in ``ids`` and few others, written once without a shuffle.

    For wide rows that are joined by ``key`` afterwards: that join drops the others.
    """
    return saved(*_sifted(df, ids, key, (True,)), "rows")


def join_few(df: DataFrame, few: DataFrame, key: str) -> DataFrame:
    """Left join of ``few``, one row a key, that shuffles only the rows of ``df`` that may have a match."""
    likely, rest = _sifted(df, few.select(key), key, (True, False))
    added = [F.lit(None).cast(f.dataType).alias(f.name) for f in few.schema if f.name != key]
    names = [*df.columns, *[c for c in few.columns if c != key]]
    return likely.join(few, key, "left").select(names).union(rest.select("*", *added))


def with_texts(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """Add ``text_a`` and ``text_b``, the texts of the documents ``a`` and ``b``, to ``pairs``."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = likely_rows(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), ids, "doc_id")
    return pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")


def with_running_total(df: DataFrame, part: str, amount: str, total: str) -> DataFrame:
    """Add the sum of ``amount`` over all rows of smaller ``part``.

    Only one row for each part (a task that wrote the table) is ordered in one place.  Those
    rows are broadcast, 12 bytes a task, so the table itself isn't shuffled.
    """
    sums = df.groupBy(part).agg(F.sum(amount).alias("_sum"))
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return df.join(F.broadcast(sums.select(part, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias(total))), part)
