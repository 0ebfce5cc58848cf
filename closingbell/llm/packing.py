"""Concatenate-and-cut packing: all documents as one token stream, cut into windows of equal length.

Pass one encodes each document and counts the tokens of each task's documents; prefix sums
over those totals give every document its place in the stream.  Pass two cuts documents where
a window ends.  A window that several tasks share needs no exchange of tokens: each piece
names its sequence and its offset there.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .encoding import word_encoder
from .storage import saved, with_running_total

ENCODED = "doc_id long, part int, before long, tokens long, ids binary"
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def encoded(documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Ids of each text and ``end_id``, with the task's number and the tokens before it there."""
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = word_encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                some = batch.slice(at, 1000)
                ids = [x + end for x in encoder.encode(some["text"].to_pylist())]
                tokens = np.array([len(x) // 4 for x in ids], np.int64)
                places = before + np.cumsum(tokens) - tokens
                before += int(tokens.sum())
                yield pa.RecordBatch.from_arrays(
                    [some["doc_id"], pa.array(np.full(len(ids), part, np.int32)), pa.array(places), pa.array(tokens), pa.array(ids, pa.binary())],
                    ["doc_id", "part", "before", "tokens", "ids"],
                )

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, ENCODED)


def pack(documents: DataFrame, tokenizer: str | None = None, length: int = 1024, end_id: int = 0) -> DataFrame:
    """Pieces of documents in sequences of ``length`` tokens; only the last sequence may be shorter.

    ``ids`` holds a piece's tokens as little-endian unsigned 32-bit integers.  A null or empty
    text is its end token alone; repeated rows are packed each; an empty table gives no piece.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    stream = with_running_total(saved(encoded(documents, tokenizer, end_id), "encoded"), "part", "tokens", "base")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch["base"].to_numpy() + batch["before"].to_numpy()
            tokens = batch["tokens"].to_numpy()
            pieces = (at + tokens - 1) // length - at // length + 1
            row = np.repeat(np.arange(len(at)), pieces)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            sequence = at[row] // length + nth
            first = np.maximum(at[row], sequence * length)
            last = np.minimum((at + tokens)[row], (sequence + 1) * length)
            ids = batch["ids"]
            cuts = zip(row.tolist(), (4 * (first - at[row])).tolist(), (4 * (last - at[row])).tolist())
            held, raw, out = -1, b"", []
            for r, a, b in cuts:
                if r != held:
                    held, raw = r, ids[r].as_py()
                out.append(raw[a:b])
            columns = [batch["doc_id"].take(pa.array(row)), *map(pa.array, (first - at[row], last - first, tokens[row], sequence, first % length)), pa.array(out, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    return stream.mapInArrow(cut, PIECES)


def sequences(pieces: DataFrame) -> DataFrame:
    """The token ids of each whole sequence, from its pieces in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda all_, one: F.concat(all_, one["ids"]))
    return pieces.groupBy("sequence_id").agg(F.sum("length").alias("length"), joined.alias("ids"))
