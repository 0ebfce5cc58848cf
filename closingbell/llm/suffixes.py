"""Passages that documents share, by a sparse suffix array.

Only the suffixes that start at anchors are kept: positions chosen by the text itself, one in
about thirteen words, and at least one in every 50.  Sorted by what they start with, suffixes
of a shared passage are neighbours.  Where suffixes start alike but the words around them differ,
each 50-word window around the anchor is looked up too.  Documents that meet in one of these ways
are then compared word by word, to the left and to the right.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .repeats import window_hashes
from .storage import likely_rows, rows_of, saved, with_texts
from .texts import anchor_runs, run_hashes, word_slices

LEAST, GRAM = 50, 25
ORDER = ["head", "rest", "doc_id", "at"]
MATCHES = "doc_id long, start long, length long, earlier_id long, earlier_start long"


def suffixes(documents: DataFrame, least: int, gram: int) -> DataFrame:
    """``head, rest`` (hashes of a suffix's first ``gram`` words and of those up to ``least``), ``doc_id`` and place.

    ``around`` is a hash of all words of the windows that have this anchor: ``windows`` of them, the first at ``start``.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for words in word_slices(batch["text"]):
                at, start, count = anchor_runs(words, least, gram)
                row = np.searchsorted(words.bounds, at, "right") - 1
                end = np.minimum(at + least, words.bounds[row + 1])
                columns = [run_hashes(words.hash, at, at + gram).view(np.int64), run_hashes(words.hash, at + gram, end).view(np.int64), ids[words.first + row], at - words.bounds[row]]
                columns += [run_hashes(words.hash, start, start + count - 1 + least).view(np.int64), (start - words.bounds[row]).astype(np.int32), count.astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [*ORDER, "around", "start", "windows"])

    return documents.mapInArrow(find, "head long, rest long, doc_id long, at long, around long, start int, windows int")


def neighbours(ordered: DataFrame) -> DataFrame:
    """Each two suffixes of different documents that follow one another and start alike; sorted partitions in, pairs out.

    A partition's first and last suffix come back with a null ``b`` too, ``part`` and ``opens``
    telling which they are, so that ``across_partitions`` can pair them.
    """

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last = TaskContext.get().partitionId(), None

        def edge(row: tuple[int, int, int], opens: bool) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip((*row, None, None, part, opens), types)], names)

        names = ["head", "a", "at_a", "b", "at_b", "part", "opens"]
        types = [*[pa.int64()] * 5, pa.int32(), pa.bool_()]
        for batch in batches:
            columns = [batch[c].to_numpy() for c in ("head", "doc_id", "at")]
            if not batch.num_rows:
                continue
            start = tuple(int(x[0]) for x in columns)
            if last is None:
                yield edge(start, True)
            before = [np.concatenate(([x], c[:-1])) for x, c in zip(last or start, columns)]
            use = (before[0] == columns[0]) & (before[1] != columns[1])
            last = tuple(int(x[-1]) for x in columns)
            found = [pa.array(c[use]) for c in (*columns, *before[1:])]
            yield pa.RecordBatch.from_arrays([*found, *[pa.nulls(int(use.sum()), t) for t in types[5:]]], names)
        if last is not None:
            yield edge(last, False)

    return ordered.select(*ORDER).mapInArrow(pair, "head long, a long, at_a long, b long, at_b long, part int, opens boolean")


def across_partitions(pairs: DataFrame) -> DataFrame:
    """The pairs that ``neighbours`` left open: each partition's first suffix with the last one before it.

    The window orders two rows for each partition.
    """
    order = Window.orderBy("part", F.col("opens").desc())
    before = F.lag(F.struct("head", F.col("a").alias("b"), F.col("at_a").alias("at_b"))).over(order)
    edges = pairs.where("b is null").select("head", "a", "at_a", "opens", before.alias("before"))
    return edges.where("opens and before.head = head and before.b != a").select("a", "at_a", "before.b", "before.at_b")


def same_windows(documents: DataFrame, firsts: DataFrame, least: int) -> DataFrame:
    """``a, at_a, b, at_b``: windows of the stretches ``firsts``, each with the first document that has the same window."""
    spans = firsts.groupBy("first.doc_id").agg(F.collect_list(F.struct("first.start", "first.windows")).alias("spans"))
    spans = saved(spans, "spans")
    texts = likely_rows(documents, spans.select("doc_id"), "doc_id")
    windows = saved(window_hashes(texts.join(spans, "doc_id"), least), "windows")
    earliest = windows.groupBy("hash").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.max("doc_id").alias("last")).where("first.doc_id < last")
    pairs = windows.join(saved(earliest, "earliest"), "hash").where("doc_id > first.doc_id")
    pairs = pairs.selectExpr("doc_id a", "bigint(start) at_a", "first.doc_id b", "bigint(first.start) at_b")
    # Windows at the same distance that overlap belong to one passage: one of them will do.
    near = pairs.groupBy("a", "b", (F.col("at_a") - F.col("at_b")).alias("apart"), F.floor(F.col("at_a") / least).alias("part"))
    return near.agg(F.min("at_a").alias("at_a"), F.min("at_b").alias("at_b")).select("a", "at_a", "b", "at_b")


def _matches(a: np.ndarray, b: np.ndarray, seeds: list[dict], least: int) -> list[tuple[int, int, int]]:
    """Longest common stretches of two hashed texts through the seeds: both starts and the length."""
    found, done = [], {}
    for i, j in sorted((s["at_a"], s["at_b"]) for s in seeds):
        if i < done.get(i - j, 0) or i >= len(a) or j >= len(b):  # beyond the end: the seed is of another text with the same id
            continue
        left = a[:i][::-1][: min(i, j)] != b[:j][::-1][: min(i, j)]
        right = a[i : i + len(b) - j] != b[j : j + len(a) - i]
        before = int(left.argmax()) if left.any() else len(left)
        after = int(right.argmax()) if right.any() else len(right)
        done[i - j] = i + after
        if before + after >= least:
            found.append((i - before, j - before, before + after))
    return found


def shared_passages(documents: DataFrame, least: int = LEAST, gram: int = GRAM) -> DataFrame:
    """Passages of ``least`` or more words that two documents share: place and length in the later, place in the earlier.

    Each document is matched with its neighbours in suffix order and the first documents that have
    the same words, not with every other one, so the rows grow with the documents and not with their
    pairs.  Every ``least`` words that an earlier document has too lie in a passage found; null, empty and shorter texts have none; rows without an id take no part.
    Ids should be unique: texts that share one are all compared at the places found in any of them.
    """
    given = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = saved(suffixes(given, least, gram), "suffixes")
    heads = found.groupBy("head").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    repeated = rows_of(found, saved(heads.where("low < high").select("head"), "heads"), "head")
    ordered = repeated.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
    pairs = saved(neighbours(ordered), "neighbours")
    seeds = pairs.where("b is not null").select("a", "at_a", "b", "at_b").union(across_partitions(pairs))
    # And the first document with the same words around the anchor; it stands for the others where those words vary.
    firsts = repeated.groupBy("head", "around").agg(F.min(F.struct("doc_id", "at", "start", "windows")).alias("first"))
    firsts = saved(firsts, "firsts")
    varied = firsts.groupBy("head").count().where("count > 1").select("head")
    alike = repeated.join(firsts, ["head", "around"]).where("doc_id > first.doc_id")
    seeds = seeds.union(alike.selectExpr("doc_id a", "at at_a", "first.doc_id b", "first.at at_b"))
    seeds = seeds.union(same_windows(given, firsts.join(varied, "head", "left_semi"), least))
    later = F.col("a") > F.col("b")
    seeds = seeds.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"),
        F.struct(F.when(later, F.col("at_a")).otherwise(F.col("at_b")).alias("at_a"), F.when(later, F.col("at_b")).otherwise(F.col("at_a")).alias("at_b")).alias("seed"),
    )
    grouped = saved(seeds.groupBy("a", "b").agg(F.collect_set("seed").alias("seeds")), "seeds")

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some = batch.slice(at, 256)
                hashed = [[w.hash[w.bounds[r] : w.bounds[r + 1]] for w in word_slices(some[c]) for r in range(w.rows)] for c in ("text_a", "text_b")]
                rows = [
                    (a, i, n, b, j)
                    for a, b, x, y, s in zip(some["a"].to_pylist(), some["b"].to_pylist(), *hashed, some["seeds"].to_pylist())
                    for i, j, n in _matches(x, y, s, least)
                ]
                columns = np.array(rows, np.int64).reshape(-1, 5).T
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "start", "length", "earlier_id", "earlier_start"])

    return with_texts(grouped, given).select("a", "b", "text_a", "text_b", "seeds").mapInArrow(extend, MATCHES)
