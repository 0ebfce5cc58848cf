"""Threshold-scaled sketches: all shingle hashes below a fixed fraction of the hash range.

The fraction is the same for every text, so texts of any two lengths keep the same hashes of
what they share: sketches can be merged by a union and compared for containment.  Estimates
are as exact as the number of hashes kept, about one for each ``SCALE`` bytes of text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import byte_shingles, slices, text_buffers

SHINGLE_BYTES = 16
#: One hash in so many is kept: a text of 250 bytes keeps about 30.
SCALE = 8
_LIMIT = (1 << 32) // SCALE


def sketches(texts: pa.Array) -> list[np.ndarray]:
    """Ascending 32-bit hashes kept of each text; a null or empty text keeps none, one of a few words perhaps none."""
    out = []
    data, offsets = text_buffers(texts)
    for a, b in slices(offsets):
        hashes, bounds = byte_shingles(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], SHINGLE_BYTES)
        hashes = (hashes >> np.uint64(32)).astype(np.uint32)
        low = np.flatnonzero(hashes < _LIMIT)
        cuts = np.searchsorted(low, bounds)
        kept = hashes[low]
        out += [np.unique(kept[i:j]) for i, j in zip(cuts[:-1], cuts[1:])]
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated Jaccard similarity of the texts' shingles; 1 for two empty sketches."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both) if len(a) + len(b) else 1.0


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the first text's shingles that the second has too."""
    return len(np.intersect1d(a, b, assume_unique=True)) / len(a) if len(a) else 1.0


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of both texts' shingles together."""
    return np.union1d(a, b)


def fingerprints(neighbours: DataFrame) -> DataFrame:
    """Fingerprints (hexadecimal sketches) of each ``text`` and its ``edited`` one, and the likeness to it and to ``next_text``.

    Equal texts have equal fingerprints; an empty text's is the empty string.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                some = batch.slice(at, 1000)
                own, edited, following = (sketches(some[c]) for c in ("text", "edited", "next_text"))
                columns = [
                    some["doc_id"],
                    *(pa.array([x.astype(">u4").tobytes().hex() for x in xs], pa.string()) for xs in (own, edited)),
                    *(pa.array([likeness(x, y) for x, y in zip(own, ys)], pa.float64()) for ys in (edited, following)),
                ]
                digests = [some["n_chars"], some["edited_sha256"]]
                yield pa.RecordBatch.from_arrays(
                    [columns[0], *digests, *columns[1:]],
                    ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
                )

    given = neighbours.select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), "text", "edited", "next_text"
    )
    return given.mapInArrow(
        compare,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )
