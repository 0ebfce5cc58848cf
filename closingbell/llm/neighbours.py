"""Approximate nearest neighbours with balanced posting lists.

Vectors lie in lists around centroids; one near a border lies in several.  Centroids come from
halving a bounded sample at medians, so lists are of like size, and are found by walking an
in-memory graph of near centroids.  A query reads the lists with the nearest centroids: as many as
hold nearly all exact neighbours of a sample of the queries, and at least 64.  Long lists are read in blocks, so no
task meets a whole one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import saved

#: Vectors a list is planned for, vectors the centroids are fitted on at most, and those of a block.
LIST, SAMPLE, BLOCK = 300, 40_000, 4096
#: A vector lies in the lists within this ratio of the nearest centroid's distance, up to so many.
HOLD, HOLD_MOST = 1.1, 4
BEAM, DEGREE = 64, 16
#: Share of the exact neighbours that the lists read must hold, and the queries it is measured on.
RECALL, TRIED = 0.99, 200


@dataclass
class Centroids:
    """Centroids and, for each, the numbers of its nearest others."""

    points: np.ndarray
    graph: np.ndarray

    @classmethod
    def fit(cls, vectors: np.ndarray, lists: int) -> Centroids:
        """Halve the vectors along their direction of spread until there are ``lists`` parts; equal vectors stay together."""
        random, parts = np.random.default_rng(3), [vectors]
        while len(parts) < lists:
            halves = []
            for part in parts:
                a, b = part[random.integers(0, len(part), 2)]
                for _ in range(4):
                    along = (part - (a + b) / 2) @ (b - a)
                    side = along > np.median(along)
                    if side.all() or not side.any():
                        side = along >= np.median(along)
                    if side.all() or not side.any():
                        break
                    a, b = part[~side].mean(0), part[side].mean(0)
                halves += [part] if side.all() or not side.any() else [part[~side], part[side]]
            if len(halves) == len(parts):
                break
            parts = halves
        points = np.array([p.mean(0) for p in parts], np.float32)
        near = [np.argsort(_squares(points[i : i + 1024], points), axis=1)[:, : DEGREE + 1] for i in range(0, len(points), 1024)]
        return cls(points, np.concatenate(near))

    def nearest(self, vectors: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and distances of the nearest centroids found from evenly spread starts, nearest first."""
        beam = min(beam, len(self.points))
        found = np.tile(np.linspace(0, len(self.points) - 1, beam).astype(int), (len(vectors), 1))
        while True:
            reached = np.sort(np.concatenate((found, self.graph[found[:, : max(1, beam // 4)]].reshape(len(found), -1)), 1), axis=1)
            far = np.einsum("nkd,nkd->nk", *[self.points[reached] - vectors[:, None]] * 2)
            far[:, 1:][reached[:, 1:] == reached[:, :-1]] = np.inf
            best = np.argsort(far, axis=1, kind="stable")[:, :beam]
            now, far = np.take_along_axis(reached, best, 1), np.take_along_axis(far, best, 1)
            if np.array_equal(now, found):
                return now, np.sqrt(far)
            found = now


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a**2).sum(1)[:, None] - 2 * a @ b.T + (b**2).sum(1)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` of the rows with an id and a finite vector other than zero, of the most common length."""
    vector = F.col("embedding").cast("array<float>")
    given = vectors.select(F.col("vec_id").cast("long"), vector.alias("vector")).where("vec_id is not null")
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    given = given.where(finite & F.exists("vector", lambda x: x != 0))
    length = given.agg(F.mode(F.size("vector"), True)).first()[0]
    return given.where(F.size("vector") == F.lit(length))


def posted(vectors: DataFrame, centroids: Centroids) -> DataFrame:
    """``list, vec_id, vector``: each vector in every list about as near as its nearest one."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                near, far = centroids.nearest(_matrix(some["vector"]))
                row, rank = np.nonzero(far[:, :HOLD_MOST] <= np.maximum(far[:, :1] * HOLD, 1e-12))
                held = some.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([pa.array(near[row, rank].astype(np.int32)), held["vec_id"], held["vector"]], ["list", "vec_id", "vector"])

    return vectors.mapInArrow(assign, "list int, vec_id long, vector array<float>")


def lists_needed(postings: DataFrame, queries: DataFrame, centroids: Centroids, k: int) -> int:
    """How many lists, nearest first, hold ``RECALL`` of the ``k`` exact neighbours of sampled queries."""
    sample = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(TRIED).toArrow()
    if not sample.num_rows:
        return 1
    ids, points = sample["vec_id"].to_numpy(), _matrix(sample["vector"])
    ranks = np.argsort(np.argsort(_squares(points, centroids.points), axis=1), axis=1).astype(np.int32)
    most = k * HOLD_MOST  # rows, as a vector may lie in several lists

    def closest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros((len(ids), 0), t) for t in (np.float32, np.int64, np.int32)]
        for batch in batches:
            vec = batch["vec_id"].to_numpy()
            far = _squares(points, _matrix(batch["vector"]))
            far[ids[:, None] == vec] = np.inf
            best = [np.concatenate(x, 1) for x in zip(best, (far, np.tile(vec, (len(ids), 1)), ranks[:, batch["list"].to_numpy()]))]
            if best[0].shape[1] > most:
                near = np.argpartition(best[0], most - 1, axis=1)[:, :most]
                best = [np.take_along_axis(x, near, 1) for x in best]
        query = np.repeat(ids, best[0].shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(query), *[pa.array(x.ravel()) for x in best]], ["query_id", "far", "vec_id", "nth"])

    found = postings.mapInArrow(closest, "query_id long, far float, vec_id long, nth int").where(F.col("far") < float("inf"))
    found = found.groupBy("query_id", "vec_id").agg(F.min("far").alias("far"), F.min("nth").alias("nth"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("far", "vec_id"))
    nth = np.sort(found.withColumn("rank", rank).where(F.col("rank") <= k).select("nth").toArrow()["nth"].to_numpy())
    return int(nth[int(np.ceil(RECALL * len(nth))) - 1]) + 1 if len(nth) else 1


def reading(queries: DataFrame, centroids: Centroids, lists: int) -> DataFrame:
    """``list, vec_id, vector``: each query with every one of its ``lists`` nearest lists."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                some = batch.slice(at, 100)
                near = np.argsort(_squares(_matrix(some["vector"]), centroids.points), axis=1)[:, :lists]
                asked = some.take(pa.array(np.repeat(np.arange(len(near)), near.shape[1])))
                yield pa.RecordBatch.from_arrays([pa.array(near.ravel().astype(np.int32)), asked["vec_id"], asked["vector"]], ["list", "vec_id", "vector"])

    return queries.mapInArrow(choose, "list int, vec_id long, vector array<float>")


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest vectors found for each query but itself.

    Score is the Euclidean distance of the original vectors in double precision; ties go to the
    smaller id.  Unusable vectors (null, zero, not finite, of another length) take no part.
    """
    vectors, queries = usable(vectors), usable(queries)
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toArrow()["vector"]
    if not len(sample):
        return vectors.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    centroids = Centroids.fit(_matrix(sample), min(vectors.count() // LIST, SAMPLE // 8))
    postings = saved(posted(vectors, centroids), "postings")
    asked = saved(reading(queries, centroids, max(BEAM, lists_needed(postings, queries, centroids, k))), "asked")
    blocks = lambda df, name: df.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    plan = saved(blocks(postings, "v_blocks").join(blocks(asked, "q_blocks"), "list"), "blocks")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    held = postings.join(plan, "list").withColumn("v", own("v_blocks")).withColumn("q", every("q_blocks"))
    asking = asked.join(plan, "list").withColumn("q", own("q_blocks")).withColumn("v", every("v_blocks"))

    def search(asking: pa.Table, held: pa.Table) -> pa.Table:
        out = []
        if asking.num_rows and held.num_rows:
            ids, points = held["vec_id"].to_numpy(), _matrix(held["vector"]).astype(np.float64)
            for query, point in zip(asking["vec_id"].to_pylist(), _matrix(asking["vector"]).astype(np.float64)):
                far = np.sqrt(((points - point) ** 2).sum(1))
                far[ids == query] = np.inf
                near = np.flatnonzero(far <= np.partition(far, k - 1)[k - 1]) if len(far) > k else np.arange(len(far))
                near = near[np.lexsort((ids[near], far[near]))][:k]
                out += [(query, ids[i], far[i]) for i in near if far[i] < np.inf]
        query, vec, far = zip(*out) if out else ((), (), ())
        return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(vec, pa.int64()), "score": pa.array(far, pa.float64())})

    keys = ["list", "v", "q"]
    columns = [*keys, "vec_id", "vector"]
    found = asking.select(columns).groupBy(*keys).cogroup(held.select(columns).groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.distinct().withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
