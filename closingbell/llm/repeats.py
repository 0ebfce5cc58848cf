"""Remove passages that an earlier document already has: exact, for windows of 50 consecutive words.

Windows with the same words have the same anchor (their rarest-hashed run of 25 words), and
the windows of one anchor form a short stretch of text.  Whole stretches are compared first:
one row for about thirteen words, and copies of a passage settle there.  Only stretches that
share an anchor and still differ, at a passage's edges or around edits, are compared window
by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import join_few, rows_of, saved
from .texts import anchor_runs, run_hashes, word_slices

WINDOW, GRAM = 50, 25


def stretches(documents: DataFrame, window: int, gram: int) -> DataFrame:
    """``anchor, stretch`` (hashes), ``doc_id``, first window and number of windows of each stretch."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for words in word_slices(batch["text"]):
                at, start, count = anchor_runs(words, window, gram)
                row = np.searchsorted(words.bounds, start, "right") - 1
                columns = [
                    run_hashes(words.hash, at, at + gram).view(np.int64),
                    run_hashes(words.hash, start, start + count - 1 + window).view(np.int64),
                    ids[words.first + row], (start - words.bounds[row]).astype(np.int32), count.astype(np.int32),
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "stretch", "doc_id", "start", "windows"])

    return documents.mapInArrow(find, "anchor long, stretch long, doc_id long, start int, windows int")


def window_hashes(texts: DataFrame, window: int) -> DataFrame:
    """``doc_id, hash, start`` of each window in the ``spans`` (start, windows) of each text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch["spans"].to_pylist()
            for words in word_slices(batch["text"]):
                most = words.counts - window + 1  # a text that shares its id with a longer one may have fewer windows
                own = [(r, s["start"], min(s["windows"], most[r] - s["start"])) for r in range(words.rows) for s in spans[words.first + r] if s["start"] < most[r]]
                row, start, count = np.array(own, np.int64).reshape(-1, 3).T
                at = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
                row = np.repeat(row, count)
                begin = words.bounds[row] + at
                hashes = run_hashes(words.hash, begin, begin + window).view(np.int64)
                ids = batch["doc_id"].to_numpy()[words.first + row]
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(hashes), pa.array(at.astype(np.int32))], ["doc_id", "hash", "start"])

    return texts.select("doc_id", "text", "spans").mapInArrow(cut, "doc_id long, hash long, start int")


def repeated_windows(documents: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """``doc_id, start, windows``: stretches of windows that also start in a document with a smaller id."""
    given = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = saved(stretches(given, window, gram), "stretches")
    shared = found.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), (F.min("stretch") < F.max("stretch")).alias("varied"))
    shared = saved(shared.where("low < high").select("anchor", "varied"), "anchors")
    repeated = rows_of(found, shared.select("anchor"), "anchor")
    # Written first, so that the join reads plain tables and Spark can split a passage that very many documents have.
    firsts = saved(repeated.groupBy("anchor", "stretch").agg(F.min("doc_id").alias("first")).join(shared, "anchor"), "firsts")
    judged = saved(repeated.join(firsts, ["anchor", "stretch"]), "judged")
    whole = judged.where("doc_id > first").select("doc_id", "start", "windows")
    # The first document of each stretch, where others share its anchor but not all its words.
    open_ = judged.where("doc_id = first and varied").groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))
    open_ = saved(open_, "open")
    texts = rows_of(given, open_.select("doc_id"), "doc_id")
    windows = saved(window_hashes(texts.join(open_, "doc_id"), window), "windows")
    earliest = windows.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    single = windows.join(earliest, "hash").where("doc_id > first").select("doc_id", "start", F.lit(1).alias("windows"))
    return whole.union(single)


def without_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_removed, text``: each document without the words of repeated windows.

    Windows are judged on the input, not on what is left.  The words kept are joined by one
    space.  Null and empty texts have no words; texts shorter than a window, and rows without
    an id, stay as they are.  Ids should be unique: texts that share one lose the same places.
    """
    spans = repeated_windows(documents, window).groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, counts, removed, kept = batch["spans"], [], [], []
            for words in word_slices(batch["text"]):
                for r in range(words.rows):
                    a, b = words.bounds[r], words.bounds[r + 1]
                    covered = np.zeros(b - a + 1, np.int64)
                    for s in spans[words.first + r].as_py() or ():
                        covered[min(s["start"], b - a)] += 1
                        covered[min(s["start"] + s["windows"] - 1 + window, b - a)] -= 1
                    keep = np.flatnonzero(np.cumsum(covered[:-1]) == 0) + a
                    counts.append(b - a)
                    removed.append(b - a - len(keep))
                    text = words.data.tobytes() if r == 0 else text
                    kept.append(b" ".join([text[i:j] for i, j in zip(words.start[keep].tolist(), words.end[keep].tolist())]).decode())
            columns = [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "text"])

    given = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return join_few(given, saved(spans, "spans"), "doc_id").mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string")
