"""Near-duplicate documents by weighted MinHash signatures of their five-word shingles.

Every shingle owns Poisson processes over its discretised weight: one for each interval
(0, 1], (1, 2], (2, 4], (4, 8] ...  A point has a time, a signature component and a place in
the interval; it counts if the shingle occurs often enough to reach that place.  A component
keeps the earliest point, so two texts agree in it with a probability equal to their weighted
Jaccard similarity.  Most shingles end after a point or two, when they are later than every
component's earliest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .classes import components
from .storage import saved, with_texts
from .texts import mixed, shingle_counts, word_slices

SHINGLE = 5
SIMILARITY = 0.8
#: Of 128 components each band takes 8: texts that are 0.8 alike share a band with a
#: probability over 0.99, those 0.3 alike with one below 0.01.
COMPONENTS, BANDS, BAND_ROWS = 128, 48, 8
_BAND_COMPONENTS = np.stack([np.random.default_rng(b).permutation(COMPONENTS)[:BAND_ROWS] for b in range(BANDS)])
_STEP = np.uint64(0x9E3779B97F4A7C15)


def signatures(text: np.ndarray, shingle: np.ndarray, count: np.ndarray, texts: int, size: int = COMPONENTS) -> np.ndarray:
    """Earliest point time of each component for each text; infinite where a text has no shingle."""
    times = np.full(texts * size, np.inf)
    levels = np.ceil(np.log2(count)).astype(np.int64) + 1
    level = np.arange(levels.sum()) - np.repeat(np.cumsum(levels) - levels, levels)
    text, count = np.repeat(text, levels), np.repeat(count, levels)
    state = mixed(np.repeat(shingle, levels) + _STEP * level.astype(np.uint64))
    width = np.maximum(1 << np.maximum(level - 1, 0), 1)
    base = np.where(level > 0, width, 0)
    time = np.zeros(len(text))
    while len(text):
        state = mixed(state + _STEP)
        time = time - np.log(((state >> np.uint64(12)) + np.uint64(1)).astype(np.float64) / 2.0**52) / width
        other = mixed(state ^ _STEP)
        place = base + 1 + (other >> np.uint64(32)).astype(np.int64) % width
        counts = place <= count
        at = text * size + (other & np.uint64(0xFFFFFFFF)).astype(np.int64) % size
        np.minimum.at(times, at[counts], time[counts])
        left = np.flatnonzero(time < times.reshape(-1, size).max(1)[text])
        if len(left) < len(text):
            text, count, state, width, base, time = (x[left] for x in (text, count, state, width, base, time))
    return times.reshape(-1, size)


def band_keys(documents: DataFrame) -> DataFrame:
    """``doc_id, digest, keys``: a digest of the text and a key for each band of its signature."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = mixed(np.arange(1, BAND_ROWS + 1, dtype=np.uint64))
        for batch in batches:
            out = []
            for words in word_slices(batch["text"], 1 << 21):
                text, shingle, count = shingle_counts(words, SHINGLE)
                times = signatures(text, shingle, count, words.rows).view(np.uint64)[:, _BAND_COMPONENTS]
                bands = mixed((times * factors).sum(2) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
                out += [b if n else [] for b, n in zip(bands, words.counts)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["digest"], pa.array(out, pa.list_(pa.int64()))], ["doc_id", "digest", "keys"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    given = documents.select(F.col("doc_id").cast("long"), F.md5(text.cast("binary")).alias("digest"), text.alias("text"))
    return given.mapInArrow(keys, "doc_id long, digest string, keys array<long>")


def overlaps(a: pa.Array, b: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of the shingles of each two texts, counted exactly."""

    def counted(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = [(np.uint64(w.first) + t.astype(np.uint64) << np.uint64(40) | s, c) for w in word_slices(texts) for t, s, c in [shingle_counts(w, SHINGLE)]]
        return tuple(np.concatenate(x) for x in zip(*found))

    (ka, na), (kb, nb) = counted(a), counted(b)
    both, i, j = np.intersect1d(ka, kb, assume_unique=True, return_indices=True)
    row = lambda keys: (keys >> np.uint64(40)).astype(np.int64)
    shared = np.bincount(row(both), np.minimum(na[i], nb[j]), len(a))
    total = np.bincount(row(ka), na, len(a)) + np.bincount(row(kb), nb, len(a)) - shared
    return np.where(total > 0, shared / np.maximum(total, 1), 0)


def similar(pairs: DataFrame, documents: DataFrame, least: float) -> DataFrame:
    """The pairs ``a, b`` of document ids whose texts are at least ``least`` alike."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some = batch.slice(at, 256)
                alike = pa.array(overlaps(some["text_a"], some["text_b"]) >= least)
                yield some.select(["a", "b"]).filter(alike)

    return saved(with_texts(pairs, documents).select("a", "b", "text_a", "text_b").mapInArrow(verify, "a long, b long"), "similar")


def near_duplicates(documents: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``doc_id, class_id`` for every row: documents linked by a chain of near copies share their smallest id.

    Equal texts are one class from the start, and only their first document is compared.
    Documents of a band are compared with its first one, then those still apart with one
    drawn by hash (another in each band), and at last all that are still in different classes
    with each other: a large group of copies costs a few comparisons each, and no link that
    would join two classes is lost.  Null texts count as empty; empty texts are equal.  Rows
    without an id have no class.
    """
    keyed = saved(band_keys(documents.where("doc_id is not null")), "bands")
    firsts = keyed.groupBy("digest").agg(F.min(F.struct("doc_id", "keys")).alias("first")).select("digest", "first.*")
    keys = firsts.select("doc_id", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("head"), F.count("*").alias("n")).where("n > 1")
    members = saved(keys.join(shared, "key").select("key", "doc_id", "head"), "members")
    pairs = members.where("doc_id > head").select(F.col("head").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = similar(saved(pairs, "pairs"), documents, least)
    for compare in (_with_drawn, _all_apart):
        classes = components(links)
        now = members.join(classes.withColumnRenamed("id", "doc_id"), "doc_id", "left")
        now = now.select("key", "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
        mixed_keys = now.groupBy("key").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high")).where("low < high")
        apart = saved(now.join(mixed_keys.select("key"), "key"), "apart")
        pairs = compare(apart).select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b")).distinct()
        links = links.union(similar(saved(pairs, "pairs"), documents, least))
    classes = components(links).withColumnRenamed("id", "_first")
    of_text = firsts.select("digest", F.col("doc_id").alias("_first")).join(classes, "_first", "left")
    of_text = of_text.select("digest", F.coalesce("class_id", "_first").alias("class_id"))
    return keyed.select("doc_id", "digest").join(of_text, "digest").select("doc_id", "class_id")


def _with_drawn(apart: DataFrame) -> DataFrame:
    """Each document with one of its band in another class, drawn by hash."""
    drawn = apart.groupBy("key").agg(F.min_by(F.struct(F.col("doc_id").alias("other"), F.col("class_id").alias("of")), F.xxhash64("doc_id", "key")).alias("head"))
    return apart.join(drawn.select("key", "head.*"), "key").where("class_id != of")


def _all_apart(apart: DataFrame) -> DataFrame:
    """Every two documents of a band that are in different classes."""
    return apart.join(apart.toDF("key", "other", "of"), "key").where("class_id < of")
