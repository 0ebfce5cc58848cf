"""Quality rules: plain text statistics, then a likelihood ratio between trusted texts and the corpus.

Each run of four bytes is hashed to a bucket.  Two multinomials over the buckets are counted,
one from trusted documents and one from the whole corpus; a text's score is the mean logarithm
of their ratio over its runs, so it doesn't depend on the text's length.  A text is kept when
its score reaches a threshold, the same way on every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import join_few, saved
from .texts import SLICE_BYTES, Words, byte_run_hashes, line_runs, mixed, text_buffers, word_slices

GRAM = 4
BUCKETS = 1 << 16
#: The threshold where no labelled document is bad.
THRESHOLD = -0.5
#: Ratios are whole multiples of this, so that a score is the same however rows are grouped.
_UNIT = 1 / (1 << 20)
#: Labelled scores are counted by multiples of this, so that their table stays small however many there are.
STEP = 1 / (1 << 14)
_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True


def gram_pieces(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Place, buckets and validity of the runs of ``GRAM`` bytes; a run that crosses into the next text isn't valid."""
    crossing = np.unique((offsets[1:, None] - np.arange(1, GRAM)).ravel())
    for at in range(0, len(data) - GRAM + 1, SLICE_BYTES):
        piece = data[at : at + SLICE_BYTES + GRAM - 1].astype(np.uint32)
        n = len(piece) - GRAM + 1
        run = piece[:n] | piece[1 : n + 1] << 8 | piece[2 : n + 2] << 16 | piece[3:] << 24
        valid = np.ones(n, bool)
        valid[crossing[np.searchsorted(crossing, at) : np.searchsorted(crossing, at + n)] - at] = False
        yield at, (run * np.uint32(2654435761) >> np.uint32(16)).astype(np.int32), valid


def scores(texts: pa.Array, ratios: np.ndarray) -> np.ndarray:
    """The mean of ``ratios`` over each text's runs of bytes; 0 for a text without any."""
    data, offsets = text_buffers(texts)
    units, sums = np.rint(ratios / _UNIT).astype(np.int64), np.zeros(len(offsets) - 1, np.int64)
    for at, buckets, valid in gram_pieces(data, offsets):
        total = np.concatenate(([0], np.cumsum(units[buckets] * valid)))
        sums += np.diff(total[np.clip(offsets - at, 0, len(buckets))])
    return sums * _UNIT / np.maximum(np.diff(offsets) - GRAM + 1, 1)


def repeated_words(words: Words, size: int = 3) -> np.ndarray:
    """For each text, the words in runs of ``size`` words that it has twice or more."""
    at, hashes = words.shingles(size)
    keys = mixed(hashes + words.row[at].astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    again = at[np.union1d(order[1:][same], order[:-1][same])]
    covered = np.zeros(len(words.hash), bool)
    for i in range(size):
        covered[again + i] = True
    return np.bincount(words.row, covered, words.rows).astype(np.int64)


def repeated_lines(words: Words) -> np.ndarray:
    """For each text, the lines with a word that equal an earlier line of it."""
    start, end = line_runs(words)
    worded = np.searchsorted(words.start, start) < np.searchsorted(words.start, end)
    start, end = start[worded], end[worded]
    row = np.searchsorted(words.offsets, start, "right") - 1
    keys = mixed(byte_run_hashes(words.data, start, end) + row.astype(np.uint64))
    return np.bincount(row, minlength=words.rows) - np.bincount(row[np.unique(keys, return_index=True)[1]], minlength=words.rows)


def statistics(texts: pa.Array) -> np.ndarray:
    """Words, their characters, symbols, repeated lines and repeated words of each text: five rows of integers."""
    out = [np.zeros((5, 0), np.int64)]
    for words in word_slices(texts):
        characters = np.concatenate(([0], np.cumsum(words.data & 0xC0 != 0x80)))
        total = np.concatenate(([0], np.cumsum(characters[words.end] - characters[words.start])))
        symbols = np.concatenate(([0], np.cumsum(_SYMBOLS[words.data])))
        own = (words.counts, np.diff(total[words.bounds]), np.diff(symbols[words.offsets]), repeated_lines(words), repeated_words(words))
        out.append(np.stack(own))
    return np.concatenate(out, 1)


STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def rule_failed() -> Column:
    """Too few words, or over half of them in repeated runs of three."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _labelled(labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``_good`` of every labelled document; one with several labels is good if all of them are."""
    return labels.where("quality is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg((F.min("quality") > 0).alias("_good"))


def count_ratios(documents: DataFrame, labels: DataFrame) -> np.ndarray:
    """The logarithm, by bucket, of how much likelier it is in trusted documents than in all.

    Every document is counted; all that are labelled good are the trusted ones.  A task gives
    one count for each bucket, whatever it read.  Without trusted documents all ratios are 0.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            data, offsets = text_buffers(batch["text"])
            good = np.concatenate(([0], np.cumsum(np.diff(offsets) * batch["good"].to_numpy(zero_copy_only=False))))
            trusted = np.concatenate([data[a:b] for a, b, g in zip(offsets[:-1], offsets[1:], np.diff(good)) if g] or [data[:0]])
            ends = np.unique(good)
            for own, (text, cuts) in zip(counts, ((data, offsets), (trusted, ends))):
                for _, buckets, valid in gram_pieces(text, cuts):
                    own += np.bincount(buckets[valid], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS, dtype=np.int32)), *map(pa.array, counts)], ["bucket", "corpus", "trusted"])

    good = saved(_labelled(labels).where("_good"), "trusted")
    given = join_few(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), good, "doc_id")
    counted = given.select("text", F.coalesce("_good", F.lit(False)).alias("good")).mapInArrow(count, "bucket int, corpus long, trusted long")
    table = counted.groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("trusted").alias("trusted")).toArrow().sort_by("bucket")
    if not table.num_rows or not np.any(table["trusted"].to_numpy()):
        return np.zeros(BUCKETS)
    corpus, trusted = (np.log((c + 1) / (c.sum() + BUCKETS)) for c in (table["corpus"].to_numpy(), table["trusted"].to_numpy()))
    return trusted - corpus


def with_ratio(documents: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``doc_id``, the ``STATISTICS`` and the likelihood ``score`` of each text.

    Null and empty texts have no words and a score of 0.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch["doc_id"], *map(pa.array, statistics(batch["text"])), pa.array(scores(batch["text"], ratios))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *STATISTICS, "score"])

    given = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return given.mapInArrow(measure, f"doc_id long, {', '.join(f'{s} long' for s in STATISTICS)}, score double")


def best_threshold(labelled: list[tuple[float, bool]], counts: list[int] | None = None) -> float:
    """The score that parts good from bad with the fewest errors; in the middle of the widest such gap.

    ``counts`` tells how many documents each row stands for (default: one).
    """
    if all(good for _, good in labelled):
        return THRESHOLD
    values, good = (np.array(x) for x in zip(*labelled))
    order = np.argsort(values, kind="stable")
    values, good, n = values[order], good[order], np.array(counts or [1] * len(labelled))[order]
    errors = np.concatenate(([0], np.cumsum(n * good))) + np.concatenate((np.cumsum((n * ~good)[::-1])[::-1], [0]))
    edges = np.concatenate(([values[0] - 1], values, [values[-1] + 1]))
    gaps = np.diff(edges)  # equal scores can't be parted
    gaps = np.where(errors == errors[gaps > 0].min(), gaps, -1)
    return float(edges[gaps.argmax()] + gaps.max() / 2)


def judged(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, the ``STATISTICS``, ``score``, ``base_failed`` and ``kept`` of each document.

    ``labels`` (doc_id, quality 0 or 1) names the trusted documents and sets the threshold, all
    of them.  A document that fails a plain rule isn't kept, whatever its score.  Each row is
    judged by its text alone; repeated rows give repeated results.
    """
    measured = saved(with_ratio(documents, count_ratios(documents, labels)), "rules").withColumn("base_failed", rule_failed())
    known = measured.where("not base_failed").join(_labelled(labels), "doc_id")
    # Rounded half up: a threshold between two steps parts the scores themselves as it parts the steps.
    counted = known.groupBy((F.floor(F.col("score") / STEP + 0.5) * STEP).alias("score"), "_good").count().collect()
    threshold = best_threshold([(r["score"], r["_good"]) for r in counted], [r["count"] for r in counted])
    return measured.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))
