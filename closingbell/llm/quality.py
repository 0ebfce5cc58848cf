"""Text quality by a factorisation machine.

Features are a text's distinct words (hashed), statistics of its structure and numeric
metadata columns.  Every feature has a weight and a short vector; each pair of features adds
the product of its values and vectors.  The sum over all pairs is half of the squared sum less
the sum of squares, so a score takes time linear in the number of features.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .texts import word_slices

WORD_BUCKETS = 1 << 16
BINS = 24
#: Of a text's structure: shares of five kinds of characters, of distinct, commonest and repeated words, and two lengths.
STATISTICS = 10
RANK = 8
#: Labelled documents the model is fitted on at most: those with the smallest hashed ids.
SAMPLE = 8000
_CLASSES = np.zeros((5, 256), bool)
for _i, _chars in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"!?-()", b"#$%&*+/<=>@[\\]^_`{|}~", b"\n")):
    _CLASSES[_i, list(_chars)] = True


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return np.clip(part / np.maximum(whole, 1), 0, 1)


def features(texts: pa.Array, metadata: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For slices of a batch: word buckets, their bounds by text, and a bin of each statistic and metadata column."""
    for words in word_slices(texts):
        rows = words.rows
        keys = np.sort(words.row.astype(np.uint64) << np.uint64(40) | words.hash >> np.uint64(24))
        first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, int)
        repeats = np.diff(np.append(first, len(keys)))
        row = (keys[first] >> np.uint64(40)).astype(int)
        bounds = np.searchsorted(row, np.arange(rows + 1))
        most = np.zeros(rows)
        np.maximum.at(most, row, repeats)
        again = np.zeros(len(words.hash), bool)
        again[1:] = words.hash[1:] == words.hash[:-1]
        count, size = words.counts, np.diff(words.offsets)
        total = np.zeros(len(words.data) + 1, np.int64)
        classes = []
        for kind in _CLASSES:  # one after the other, as all at once take 60 bytes of memory a byte of text
            np.cumsum(kind[words.data], out=total[1:])
            classes.append(np.diff(total[words.offsets]))
        measures = [
            *(_share(c, size) for c in classes),
            _share(np.diff(bounds), count),
            _share(most, count),
            _share(np.bincount(words.row, again, rows), count),
            _share(size / 24, count),
            np.log2(count + 1) / 24,
            *(np.log2(np.abs(np.nan_to_num(m[words.first : words.first + rows], nan=0, posinf=0, neginf=0)) + 1) / 32 for m in metadata),
        ]
        bins = (np.sqrt(np.clip(np.stack(measures, 1), 0, 1)) * (BINS - 1)).round().astype(np.int32)
        yield (keys[first] & np.uint64(WORD_BUCKETS - 1)).astype(np.int32), bounds, WORD_BUCKETS + BINS * np.arange(bins.shape[1], dtype=np.int32) + bins


@dataclass
class FactorisationMachine:
    """``table`` has a row for each feature: its weight, then its vector; ``metadata`` names the numeric columns used."""

    table: np.ndarray
    metadata: tuple[str, ...]
    bias: float = 0.0

    def parts(self, words: np.ndarray, bounds: np.ndarray, bins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Feature rows, values and texts, and each text's sum of weighted vectors."""
        count = np.diff(bounds)
        rows = np.arange(len(count))
        feature = np.concatenate((words, bins.ravel()))
        text = np.concatenate((np.repeat(rows, count), np.repeat(rows, bins.shape[1])))
        value = np.concatenate((np.repeat(1 / np.sqrt(np.maximum(count, 1)), count), np.ones(bins.size))).astype(np.float32)
        held = self.table[feature] * value[:, None]
        sums = np.stack([np.bincount(text, c, len(rows)) for c in held.T], 1)
        squares = np.bincount(text, (held[:, 1:] ** 2).sum(1), len(rows))
        logit = self.bias + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(1) - squares)
        return logit, sums, feature, value

    def score(self, words: np.ndarray, bounds: np.ndarray, bins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.parts(words, bounds, bins)[0], -30, 30)))

    @classmethod
    def fit(cls, rows: list[tuple[np.ndarray, np.ndarray, int]], metadata: tuple[str, ...], epochs: int = 12, rate: float = 0.02, decay: float = 1e-4) -> FactorisationMachine:
        """Logistic loss, Adam over small batches.  Without rows every score is 0.5."""
        random = np.random.default_rng(7)
        table = random.normal(0, 0.02 if rows else 0, (WORD_BUCKETS + BINS * (STATISTICS + len(metadata)), 1 + RANK)).astype(np.float32)
        table[:, 0] = 0
        model, mean, spread, step = cls(table, metadata), np.zeros_like(table), np.zeros_like(table), 0
        for _ in range(epochs if rows else 0):
            order = random.permutation(len(rows))
            for at in range(0, len(rows), 256):
                some = [rows[i] for i in order[at : at + 256]]
                bounds = np.concatenate(([0], np.cumsum([len(w) for w, _, _ in some])))
                bins = np.stack([b for _, b, _ in some])
                logit, sums, feature, value = model.parts(np.concatenate([w for w, _, _ in some]), bounds, bins)
                error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - [y for _, _, y in some]) / len(some)
                text = np.concatenate((np.repeat(np.arange(len(some)), np.diff(bounds)), np.repeat(np.arange(len(some)), bins.shape[1])))
                slope = (error[text] * value)[:, None] * np.concatenate((np.ones((len(text), 1)), sums[text, 1:] - table[feature, 1:] * value[:, None]), 1)
                touched, where = np.unique(feature, return_inverse=True)
                grown = np.stack([np.bincount(where, c, len(touched)) for c in slope.T], 1) + decay * table[touched]
                step += 1
                mean[touched] = 0.9 * mean[touched] + 0.1 * grown
                spread[touched] = 0.99 * spread[touched] + 0.01 * grown**2
                table[touched] -= rate * mean[touched] / (1 - 0.9**step) / (np.sqrt(spread[touched] / (1 - 0.99**step)) + 1e-8)
                model.bias -= rate * float(error.sum())
        return model


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for measuring: a third of all, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _numbers(batch: pa.RecordBatch, metadata: Iterable[str]) -> list[np.ndarray]:
    return [batch[m].cast(pa.float64()).fill_null(0).to_numpy(zero_copy_only=False) for m in metadata]


def _inputs(documents: DataFrame, metadata: Iterable[str]) -> list[Column]:
    return [F.col("doc_id").cast("long"), F.col("text").cast("string"), *[F.col(m).cast("double") for m in metadata if m in documents.columns]]


def fit_quality(documents: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = ("n_chars",), sample: int = SAMPLE) -> FactorisationMachine:
    """Fit on at most ``sample`` labelled documents that aren't held out."""
    known = labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").cast("int").alias("_label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).withColumnRenamed("doc_id", "_labelled")
    meta = tuple(m for m in metadata if m in documents.columns)
    rows = documents.select(*_inputs(documents, meta)).join(F.broadcast(chosen), F.col("doc_id") == F.col("_labelled")).drop("_labelled")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for words, bounds, bins in features(batch["text"], _numbers(batch, meta)):
                n = len(bins)
                held = [words[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
                columns = [batch["doc_id"].slice(at, n), batch["_label"].slice(at, n), pa.array(held, pa.list_(pa.int32())), pa.array(list(bins), pa.list_(pa.int32()))]
                at += n
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "label", "words", "bins"])

    table = rows.mapInArrow(extract, "doc_id long, label int, words array<int>, bins array<int>").toArrow().sort_by("doc_id")
    words, bins = (table[c].combine_chunks() for c in ("words", "bins"))
    return FactorisationMachine.fit(
        [(words[i].values.to_numpy(), bins[i].values.to_numpy(), y) for i, y in enumerate(table["label"].to_pylist())], meta
    )


def with_quality(documents: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``documents`` with ``quality_score`` from 0 to 1, higher for better texts; null and empty texts are scored too."""
    names = [c for c in documents.columns if c != "quality_score"]
    number = lambda m: F.col(m).cast("double") if m in documents.columns else F.lit(0.0)
    given = documents.select(*names, *[number(m).alias(f"_meta_{m}") for m in model.metadata])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = _numbers(batch, [f"_meta_{m}" for m in model.metadata])
            scores = [model.score(*x) for x in features(batch["text"], numbers)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), pa.array(np.concatenate([*scores, np.zeros(0)]))], [*names, "quality_score"])

    schema = documents.select(*names).withColumn("quality_score", F.lit(0.0)).schema
    return given.mapInArrow(score, schema)
