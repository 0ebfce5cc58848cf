"""Runs of words that repeat with a short period, found in one pass over each text.

A word that also stands ``lag`` words earlier extends the match on that lag's diagonal.  A
diagonal that ends after enough matches is a run, say ``a b a b a b a b`` with lag 2.
Following every earlier occurrence of a word takes quadratic time where words are frequent,
so the diagonals are kept sparse: at each scale of 1, 2, 4, ... words only the nearest earlier
occurrence of the whole window counts.  A window at least as long as a run's period has that
nearest occurrence exactly one period earlier, so no run is lost or given twice.  Windows that
occur once drop out, and few texts reach the larger scales.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import Words, mixed, word_slices

#: A run has at least this many words, and at least this many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _equal(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A number for each distinct key, whether the key occurs more than once, and its nearest earlier place (-1: none)."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    number, earlier, repeated = np.zeros(len(keys), np.int64), np.full(len(keys), -1), np.zeros(len(keys), bool)
    number[order[1:]] = np.cumsum(~same)
    earlier[order[1:][same]] = order[:-1][same]
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    return number, repeated, earlier


def periodic_runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of words and smallest period of every longest run, by start, then period.

    Words are numbered through all texts of ``words``; a run lies inside one text.
    """
    text_end = np.repeat(words.bounds[1:], words.counts)
    at = np.arange(len(words.hash))
    number, repeated, earlier = _equal(mixed(words.hash + words.row.astype(np.uint64)))
    found, size = [], 1
    while len(at):
        lag = np.where(earlier >= 0, at - at[earlier], 0)
        near = (lag <= size) & (2 * lag > size)
        starts, lags = at[near], lag[near]
        if len(starts):
            first = np.flatnonzero(np.concatenate(([True], (np.diff(starts) != 1) | (np.diff(lags) != 0))))
            period = lags[first]
            begin, end = starts[first] - period, starts[np.append(first[1:], len(starts)) - 1] + size
            long = end - begin >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
            found.append(np.stack((begin, end - begin, period))[:, long])
        # A window of twice the size occurs again only if both of its halves do.
        names = np.full(len(words.hash) + size, -1)
        names[at[repeated]] = number[repeated]
        at = at[repeated]
        at = at[(names[at + size] >= 0) & (at + 2 * size <= text_end[at])]
        number, repeated, earlier = _equal(names[at] * len(names) + names[at + size])
        size *= 2
    start, length, period = np.concatenate([np.zeros((3, 0), np.int64), *found], 1)
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def collapsed(words: Words, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> np.ndarray:
    """The words that stay when each run keeps only its first period."""
    covered = np.zeros(len(words.hash) + 1, np.int64)
    np.add.at(covered, start + period, 1)
    np.add.at(covered, start + length, -1)
    return np.flatnonzero(np.cumsum(covered[:-1]) == 0)


def without_runs(documents: DataFrame) -> DataFrame:
    """``doc_id, runs, text``: the periodic runs of each text, and its words with each run cut to its first period.

    ``runs`` holds start (a word's number from 0), length and period, all in words, by start,
    then period.  The words kept are joined by one space.  Null, empty and blank texts have no
    runs and an empty text; each row is judged alone, so repeated rows and ids change nothing.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_slices(batch["text"]):
                start, length, period = periodic_runs(words)
                keep = collapsed(words, start, length, period)
                row = np.searchsorted(words.bounds, start, "right") - 1
                runs = pa.StructArray.from_arrays([pa.array(start - words.bounds[row]), pa.array(length), pa.array(period)], fields=list(_RUN))
                of_text = pa.array(np.searchsorted(start, words.bounds).astype(np.int32))
                kept, data = np.searchsorted(keep, words.bounds), words.data.tobytes()
                begin, end = words.start[keep].tolist(), words.end[keep].tolist()
                texts = [b" ".join([data[i:j] for i, j in zip(begin[a:b], end[a:b])]).decode() for a, b in zip(kept[:-1], kept[1:])]
                columns = [batch["doc_id"].slice(words.first, words.rows), pa.ListArray.from_arrays(of_text, runs), pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "text"])

    given = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return given.mapInArrow(find, "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string")
