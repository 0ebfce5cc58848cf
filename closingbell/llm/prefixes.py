"""The tree of prefixes that conversations share.

A node is a sequence of first turns; its members are the conversations that start with it.
Most prefixes belong to one conversation, and exact grouping would move them all for nothing.
So a count-min sketch of the prefixes' digests is built first: where it estimates one, the
prefix surely has one member, and all longer ones of that conversation are written on the spot.
Only the others are shuffled and grouped.

A conversation that is a node's smallest member is also the smallest of all longer prefixes of
its own.  One depth for each conversation, where that begins, therefore gives every sum over a
subtree: no level waits for the one below it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import saved

#: The sketch has this many rows of counters, each twice as long as there are prefixes, within bounds.
SKETCH_ROWS, FEWEST, MOST = 3, 1 << 12, 1 << 24
_BLOCK = 1 << 12
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
_NODE = ("depth", "p1", "p2")
_ID_RANGE = 1 << 16


def conversation_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each prefix of each conversation, the empty one (depth 0) included.

    ``p1, p2`` are a digest of the prefix and ``q1, q2`` of the one a turn shorter; ``before``
    and ``total`` count characters ahead of its last turn and in the whole conversation.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    given = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.xxhash64(role, text).alias("h1"), F.xxhash64(F.lit(1), text, role).alias("h2"), F.char_length(text).cast("long").alias("chars")
    )
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
        given = given.join(ids, "conv_id", "full")  # a conversation without turns has one row without digests
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "h1", "h2")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    placed = given.withColumn("depth", F.row_number().over(order))
    for h, p, q in (("h1", "p1", "q1"), ("h2", "p2", "q2")):
        own = F.xxhash64("depth", h)
        placed = placed.withColumn(p, F.bit_xor(own).over(so_far)).withColumn(q, F.col(p).bitwiseXOR(own))
    placed = placed.withColumns({
        "before": F.sum("chars").over(so_far) - F.col("chars"), "total": F.sum("chars").over(whole), "is_end": F.lead("depth").over(order).isNull(),
    })  # the digests of the empty prefix are 0
    columns = ["conv_id", "depth", "p1", "p2", "q1", "q2", "before", "total", "is_end"]
    zero, none, empty = F.lit(0).cast("long"), F.lit(None).cast("long"), F.col("h1").isNull()
    root = F.struct(
        "conv_id", F.lit(0).alias("depth"), zero.alias("p1"), zero.alias("p2"), none.alias("q1"), none.alias("q2"),
        zero.alias("before"), F.coalesce("total", zero).alias("total"), empty.alias("is_end"),
    )
    own = F.struct(*columns)
    return placed.select(F.inline(F.when(empty, F.array(root)).when(F.col("depth") == 1, F.array(root, own)).otherwise(F.array(own))))


def _slots(digests: np.ndarray, size: int) -> np.ndarray:
    """The counter of each digest in every row of the sketch."""
    own = digests.view(np.uint64)[None] * _MIX[:, None] >> np.uint64(65 - size.bit_length())
    return own.astype(np.int64) + size * np.arange(SKETCH_ROWS)[:, None]


def repeated_slots(prefixes: DataFrame, size: int) -> np.ndarray:
    """The count-min sketch of ``p1``, cut down to one bit a counter: whether it counted two or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(SKETCH_ROWS * size, np.uint8)
        for batch in batches:
            slots, counts = np.unique(_slots(batch["p1"].to_numpy(), size), return_counts=True)
            counters[slots] = np.minimum(counters[slots] + counts, 2)
        blocks = counters.reshape(-1, _BLOCK)
        used = np.flatnonzero(blocks.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([b.tobytes() for b in blocks[used]], pa.binary())], ["block", "counters"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counters in zip(batch["block"].to_pylist(), batch["counters"].to_pylist()):
                held[block] = np.minimum(np.frombuffer(counters, np.uint8) + held.get(block, np.uint8(0)), 2)
        bits = [np.packbits(c == 2).tobytes() for c in held.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(held), pa.int64()), pa.array(bits, pa.binary())], ["block", "counters"])

    schema = "block long, counters binary"
    merged = prefixes.select("p1").mapInArrow(count, schema).repartition("block").mapInArrow(add, schema).toArrow()
    bits = np.zeros((SKETCH_ROWS * size // _BLOCK, _BLOCK // 8), np.uint8)
    for block, own in zip(merged["block"].to_pylist(), merged["counters"].to_pylist()):
        bits[block] = np.frombuffer(own, np.uint8)
    return bits.ravel()


def with_estimates(prefixes: DataFrame) -> DataFrame:
    """Add ``single`` and ``parent_single``: the sketch proves that the prefix, or the one before it, has one member."""
    counted = prefixes.where("depth > 0")
    size = min(MOST, max(FEWEST, 1 << (2 * counted.count()).bit_length()))
    shared = prefixes.sparkSession.sparkContext.broadcast(repeated_slots(counted, size))

    @F.pandas_udf("boolean")
    def single(digests: pd.Series) -> pd.Series:
        slots = _slots(digests.to_numpy(np.int64), size)
        return pd.Series(~(shared.value[slots >> 3] >> (7 - (slots & 7)) & 1).astype(bool).all(0))

    return prefixes.select(
        "*", (single("p1") & (F.col("depth") > 0)).alias("single"), (single(F.coalesce("q1", F.lit(0))) & (F.col("depth") > 1)).alias("parent_single")
    )


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ascending ids of the conversations that end in each node.

    Ids are joined in ranges first, at most 65,536 to one, and the ranges hashed as a stream, so
    a node with very many members needs no more memory than others.
    """
    ranges = ends.groupBy(*_NODE, F.floor(F.col("conv_id") / _ID_RANGE).alias("range")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, held = None, None
        for batch in batches:
            done = []
            for *own, ids in zip(*(batch[c].to_pylist() for c in (*_NODE, "ids"))):
                if own != node:
                    done += [(*node, held.hexdigest())] if node else []
                    node, held = own, hashlib.sha256(ids.encode())
                else:
                    held.update(b"," + ids.encode())
            yield from _digests(done)
        yield from _digests([(*node, held.hexdigest())] if node else [])

    ordered = ranges.repartition(*_NODE).sortWithinPartitions(*_NODE, "range")
    return ordered.mapInArrow(digest, "depth int, p1 long, p2 long, ends_sha256 string")


def _digests(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
    if rows:
        types = (pa.int32(), pa.int64(), pa.int64(), pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], [*_NODE, "ends_sha256"])


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct prefix of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, NULL first, equal ones by their content; a NULL role or text is
    empty, and rows without a conv_id are left out.  ``conversations`` may name further ids,
    which have no turns and end at the root.

    ``conv_id`` is the node's smallest member and ``parent_conv_id`` its parent's (NULL for the
    root); ``n_leaves`` counts childless nodes below or at it; ``saved_chars`` is what storing
    each node of the subtree once saves, in characters; ``ends_sha256`` digests the members that
    end here.
    """
    prefixes = with_estimates(saved(conversation_prefixes(turns, conversations), "prefixes"))
    alone = prefixes.where("parent_single").select(
        "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), F.lit(1).cast("long").alias("n_convs"), (~F.col("is_end")).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_chars"),
        F.sha2(F.when(F.col("is_end"), F.col("conv_id").cast("string")).otherwise("").cast("binary"), 256).alias("ends_sha256"),
    )
    open_ = saved(prefixes.where("not parent_single").drop("parent_single"), "open-prefixes")
    # A member whose further turns were written on the spot has a leaf of its own there.
    closed = F.count_if(F.col("is_end") | F.col("single"))
    nodes = saved(open_.groupBy(*_NODE).agg(
        F.min("conv_id").alias("first"), (F.count("*") == closed).alias("leaf"), F.min("before").alias("before"), F.min("q1").alias("q1"), F.min("q2").alias("q2")
    ), "nodes")
    heads = nodes.groupBy(F.col("first").alias("conv_id")).agg(F.min(F.struct("depth", "before", "q1", "q2")).alias("head"), F.max("leaf").alias("leaf"))
    parents = nodes.select((F.col("depth") + 1).alias("from"), F.col("p1").alias("q1"), F.col("p2").alias("q2"), F.col("first").alias("parent"))
    heads = heads.select("conv_id", "leaf", F.col("head.depth").alias("from"), F.col("head.before").alias("own_from"), "head.q1", "head.q2")
    heads = heads.join(parents, ["from", "q1", "q2"], "left").select("conv_id", "leaf", "from", "own_from", "parent")
    # ``from`` is the depth from which on a conversation is the smallest member; NULL if it never is.
    depth, start = F.col("depth"), F.col("from")
    told = open_.join(saved(heads, "heads"), "conv_id", "left").select(
        *_NODE, "conv_id", F.when(depth == start, F.col("parent")).otherwise(F.col("conv_id")).alias("parent"),
        (~F.col("is_end") & F.coalesce(start <= depth + 1, F.lit(False))).cast("long").alias("child"),
        F.coalesce(F.col("leaf"), F.lit(False)).cast("long").alias("leaf"),
        F.when(start.isNull() | (depth < start), F.coalesce("own_from", "total") - F.col("before")).otherwise(0).alias("spared"),
    )
    grouped = told.groupBy(*_NODE).agg(
        F.min(F.struct("conv_id", "parent")).alias("first"), F.count("*").alias("n_convs"), F.sum("child").alias("n_children"),
        F.sum("leaf").alias("n_leaves"), F.sum("spared").alias("saved_chars"),
    )
    ended = end_digests(open_.where("is_end").select(*_NODE, "conv_id"))
    return alone.unionByName(grouped.join(ended, list(_NODE), "left").select(
        "first.conv_id", "depth", F.col("first.parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_chars",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    ))
