"""Token ids in wavelet matrices: one compressed record per shard that can be read, counted and searched.

A wavelet matrix keeps one bit of every token per plane, the highest bits first, and orders
each plane by the bits above it (zeros before ones).  Counts of ones before each block of a
plane give rank in constant time, and with it access to single tokens, the number of
occurrences of a token, and the place of its n-th occurrence, without decoding the shard.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .encoding import word_encoder
from .storage import with_running_total
from .texts import slices, text_buffers

BLOCK = 512
SHARD_TOKENS = 1 << 20
#: Text encoded at once: the more, the fewer words are encoded again.
ENCODED_BYTES = 6 << 20
SHARDS = "part int, shard int, tokens long, doc_ids array<long>, doc_tokens array<long>, planes array<binary>, blocks array<binary>"


class WaveletMatrix:
    """Planes of packed bits (lowest bit first in a byte) and the ones before each block of 512."""

    def __init__(self, length: int, planes: list[bytes], blocks: list[bytes]):
        self.length = length
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self.blocks = [np.frombuffer(b, "<u4") for b in blocks]
        self.zeros = [length - int(b[-1]) for b in self.blocks]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        planes, blocks = [], []
        ids = ids.astype(np.uint16 if not len(ids) or ids.max() < 1 << 16 else np.uint32)
        for level in reversed(range(int(ids.max()).bit_length() if len(ids) else 0)):
            ones = (ids >> level & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            padded = np.zeros(-(-len(ids) // BLOCK) * BLOCK // 8, np.uint8)
            padded[: len(packed)] = packed
            counts = np.bitwise_count(padded.view(np.uint64)).reshape(-1, BLOCK // 64).sum(1)
            planes.append(packed.tobytes())
            blocks.append(np.concatenate(([0], np.cumsum(counts))).astype("<u4").tobytes())
            ids = np.concatenate((ids[np.flatnonzero(~ones)], ids[np.flatnonzero(ones)]))  # positions: five times as fast as masks
        return cls(len(ids), planes, blocks)

    def _ones(self, level: int, end: int) -> int:
        """Ones of a plane before ``end``."""
        block = end // BLOCK
        bits = np.unpackbits(self.planes[level][block * BLOCK // 8 : -(-end // 8)], bitorder="little")
        return int(self.blocks[level][block]) + int(bits[: end - block * BLOCK].sum())

    def _place(self, level: int, bit: int, nth: int) -> int:
        """Position of the ``nth`` one or zero of a plane, from 0."""
        before = self.blocks[level].astype(np.int64)
        if not bit:
            before = np.minimum(np.arange(len(before)) * BLOCK, self.length) - before
        block = int(np.searchsorted(before, nth, "right")) - 1
        bits = np.unpackbits(self.planes[level][block * BLOCK // 8 : (block + 1) * BLOCK // 8], bitorder="little")
        return block * BLOCK + int(np.flatnonzero(bits == bit)[nth - before[block]])

    def __getitem__(self, at: int) -> int:
        if not 0 <= at < self.length:
            raise IndexError(at)
        token = 0
        for level in range(len(self.planes)):
            bit = self.planes[level][at // 8] >> (at % 8) & 1
            ones = self._ones(level, at)
            at = self.zeros[level] + ones if bit else at - ones
            token = token << 1 | int(bit)
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before ``end`` lie below the last plane."""
        if token < 0 or token >> len(self.planes):
            return 0, 0
        start = 0
        for level in range(len(self.planes)):
            ones = self._ones(level, start), self._ones(level, end)
            if token >> (len(self.planes) - 1 - level) & 1:
                start, end = (self.zeros[level] + x for x in ones)
            else:
                start, end = start - ones[0], end - ones[1]
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of ``token`` before ``end`` (default: in all)."""
        start, end = self._range(token, self.length if end is None else end)
        return end - start

    def find(self, token: int, nth: int) -> int:
        """Position of the ``nth`` occurrence of ``token``, from 0."""
        start, end = self._range(token, self.length)
        if not 0 <= nth < end - start:
            raise IndexError(nth)
        at = start + nth
        for level in reversed(range(len(self.planes))):
            bit = token >> (len(self.planes) - 1 - level) & 1
            at = self._place(level, bit, at - self.zeros[level] if bit else at)
        return at

    def decode(self) -> np.ndarray:
        """All tokens in order, from the lowest plane up."""
        ids = np.zeros(self.length, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for weight, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            ones = np.unpackbits(plane, count=self.length, bitorder="little").astype(bool)
            above = np.empty_like(ids)
            above[np.flatnonzero(~ones)] = ids[:zeros]
            above[np.flatnonzero(ones)] = ids[zeros:] | ids.dtype.type(1 << weight)
            ids = above
        return ids.astype("<u4")


def write_tokens(documents: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 2) -> None:
    """Encode all texts in ascending ``doc_id`` order into shards of about a million tokens under ``path``.

    Documents stay whole.  A null or empty text is its end token alone; null ids come first;
    repeated ids are ordered by their texts' hashes.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    end = np.array([end_id], "<u4").tobytes()

    def shard(part: int, number: int, ids: list, held: list[bytes]) -> pa.RecordBatch:
        matrix = WaveletMatrix.build(np.frombuffer(b"".join(held), "<u4"))
        row = {
            "part": part, "shard": number, "tokens": matrix.length, "doc_ids": ids, "doc_tokens": [len(x) // 4 for x in held],
            "planes": [p.tobytes() for p in matrix.planes], "blocks": [b.tobytes() for b in matrix.blocks],
        }
        kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary()), pa.list_(pa.binary())]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds)], list(row))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_encoder(tokenizer), TaskContext.get().partitionId()
        number, ids, held, size = 0, [], [], 0
        for batch in batches:
            for a, b in slices(text_buffers(batch["text"])[1], ENCODED_BYTES):
                some = batch.slice(a, b - a)
                for doc_id, x in zip(some["doc_id"].to_pylist(), encoder.encode(some["text"].to_pylist())):
                    ids.append(doc_id)
                    held.append(x + end)
                    size += len(x) // 4 + 1
                    if size >= SHARD_TOKENS:
                        yield shard(part, number, ids, held)
                        number, ids, held, size = number + 1, [], [], 0
        if held:
            yield shard(part, number, ids, held)

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = texts.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(build, SHARDS).write.option("compression", "zstd").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the shards under ``path``: ``doc_id``, ``start`` in the whole stream, ``n_tokens``, ``ids``."""
    shards = with_running_total(spark.read.schema(SHARDS).parquet(path), "part", "tokens", "base")
    earlier = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    sizes = shards.select("part", "shard", (F.col("base") + F.coalesce(F.sum("tokens").over(earlier), F.lit(0))).alias("start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                raw = WaveletMatrix(row["tokens"], row["planes"], row["blocks"]).decode().tobytes()
                tokens = np.array(row["doc_tokens"], np.int64)
                ends = np.cumsum(tokens)
                ids = [raw[4 * (e - n) : 4 * e] for n, e in zip(tokens.tolist(), ends.tolist())]
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - tokens), pa.array(tokens), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    table = spark.read.schema(SHARDS).parquet(path).join(F.broadcast(sizes), ["part", "shard"])  # a few bytes a million tokens
    return table.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
