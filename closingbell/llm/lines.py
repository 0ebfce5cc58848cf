"""Remove lines that an earlier line resembles: an exact set-similarity join.

A line is its set of words.  Two sets that are alike enough share one of their rarest words,
so only those are looked up; lengths and positions rule out most of what meets there, and the
sets left are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import join_few, rows_of, saved
from .texts import Words, line_runs, mixed, word_slices

SIMILARITY = 0.8
#: Words are counted by this many classes of hashes: an exact count isn't needed to order them alike everywhere.
CLASSES = 1 << 16
#: Sets a task remembers, to look each up once; forgetting some only costs time.
MOST_SEEN = 1_000_000


def class_ranks(documents: DataFrame) -> np.ndarray:
    """The rank of each hash class by the number of words of all texts that fall in it, fewest first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES, np.int64)
        for batch in batches:
            for words in word_slices(batch["text"]):
                total += np.bincount((words.hash >> np.uint64(48)).astype(np.int64), minlength=CLASSES)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["class", "n"])

    counts = documents.select(F.col("text").cast("string")).mapInArrow(count, "class int, n long").groupBy("class").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(CLASSES, np.int64)
    total[counts["class"].to_numpy()] = counts["n"].to_numpy()
    return np.argsort(np.argsort(total, kind="stable"), kind="stable").astype(np.uint32)


def word_sets(words: Words, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text of each line that isn't empty, the bounds of its distinct words, and these words, rarest first.

    A word is its 64-bit hash with the class, its upper 16 bits, replaced by the rank of the class.
    """
    start, _ = line_runs(words)
    line = np.searchsorted(start, words.start, "right") - 1
    rank = ranks[(words.hash >> np.uint64(48)).astype(np.int64)].astype(np.uint64)
    tokens = rank << np.uint64(48) | words.hash & np.uint64((1 << 48) - 1)
    keys = line.astype(np.uint64) << np.uint64(32) | tokens >> np.uint64(32)
    order = np.argsort(keys)
    if ((keys[order[1:]] == keys[order[:-1]]) & (tokens[order[1:]] != tokens[order[:-1]])).any():
        order = np.lexsort((tokens, line))  # slower, and only needed where words of a line differ in the lower half alone
    keys, tokens = keys[order], tokens[order]
    new = np.concatenate(([True], (keys[1:] != keys[:-1]) | (tokens[1:] != tokens[:-1])))[: len(keys)]
    bounds = np.searchsorted(keys[new], np.arange(len(start) + 1, dtype=np.uint64) << np.uint64(32))
    return np.searchsorted(words.offsets, start, "right") - 1, bounds, tokens[new]


def line_sets(documents: DataFrame, ranks: np.ndarray, least: float) -> DataFrame:
    """A row for each line with words: its place, a hash of its set of words, and how the set is found.

    ``quick`` holds three MinHashes, ``prefix`` the words of which a set that is alike has at
    least one, by the upper half of their numbers.  Both are null where the task has met the set before.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for words in word_slices(batch["text"]):
                text, bounds, tokens = word_sets(words, ranks)
                if not len(text):
                    continue
                start, _ = line_runs(words)
                ends = np.concatenate(([0], np.cumsum(words.data == 0x0A)))
                nth = ends[start] - ends[words.offsets[text]]
                n = np.diff(bounds)
                use = np.flatnonzero(n)
                text, nth, n, start = text[use], nth[use], n[use], bounds[:-1][use]
                if not len(use):
                    continue
                wide = mixed(tokens + np.uint64(1))
                whole = mixed(np.add.reduceat(wide, start)).view(np.int64)
                bit = np.uint64(1) << (wide & np.uint64(63))
                half = (wide >> np.uint64(6) & np.uint64(1)).astype(bool)
                bits = [np.bitwise_or.reduceat(np.where(half == h, bit, np.uint64(0)), start).view(np.int64) for h in (False, True)]
                quick = np.stack([np.minimum.reduceat(mixed(wide + np.uint64(i)), start) for i in (1, 2, 3)], 1).view(np.int64)
                fresh = np.zeros(len(use), bool)
                for i, w in enumerate(whole.tolist()):
                    if w not in seen:
                        seen.add(w)
                        fresh[i] = True
                if len(seen) > MOST_SEEN:
                    seen.clear()
                size = np.where(n < least / (1 - least) - 1e-9, 0, n - np.ceil(least * n - 1e-9).astype(np.int64) + 1)
                size[~fresh] = 0
                ends = np.cumsum(size)
                prefix = (tokens[np.repeat(start - ends + size, size) + np.arange(ends[-1])] >> np.uint64(32)).astype(np.uint32).view(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)).astype(np.int32)), pa.array(prefix))
                columns = [ids[words.first + text], nth.astype(np.int32), whole, n.astype(np.int32), *bits]
                quick = pa.array([q if f else None for q, f in zip(quick, size > 0)], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), quick, lists], ["doc_id", "line", "words", "n", "low", "high", "quick", "prefix"])

    return documents.mapInArrow(find, "doc_id long, line int, words long, n int, low long, high long, quick array<long>, prefix array<int>")


def _may_match(least: float, x: str, y: str) -> Column:
    """Whether the sizes of two different sets, and the bits that only one of them has, allow them to be alike."""
    n, m = F.col(f"{x}.n"), F.col(f"{y}.n")
    differ = F.bit_count(F.col(f"{x}.low").bitwiseXOR(F.col(f"{y}.low"))) + F.bit_count(F.col(f"{x}.high").bitwiseXOR(F.col(f"{y}.high")))
    return (F.least(n, m) >= least * F.greatest(n, m) - 1e-9) & ((n + m - differ) / 2 >= least / (1 + least) * (n + m) - 1e-9)


def alike(pairs: DataFrame, documents: DataFrame, ranks: np.ndarray, least: float) -> DataFrame:
    """The pairs of sets ``a, b`` (from documents ``doc_a, doc_b``) that are alike, compared word by word."""
    pairs = saved(pairs.groupBy("a", "b").agg(F.min("doc_a").alias("doc_a"), F.min("doc_b").alias("doc_b")), "pairs")
    wanted = saved(pairs.selectExpr("doc_a doc_id", "a words").union(pairs.select("doc_b", "b")).distinct(), "wanted")

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_slices(batch["text"]):
                text, bounds, held = word_sets(words, ranks)
                use = np.flatnonzero(np.diff(bounds))
                if len(use):
                    whole = mixed(np.add.reduceat(mixed(held + np.uint64(1)), bounds[:-1][use])).view(np.int64)
                    lists = pa.ListArray.from_arrays(pa.array(np.append(bounds[:-1][use], bounds[-1]).astype(np.int32)), pa.array(held.view(np.int64)))
                    yield pa.RecordBatch.from_arrays([pa.array(whole), lists], ["words", "tokens"])

    sets = rows_of(documents, wanted.select("doc_id"), "doc_id").mapInArrow(tokens, "words long, tokens array<long>")
    sets = saved(sets.join(wanted.select("words").distinct(), "words", "left_semi").dropDuplicates(["words"]), "sets")
    both = pairs.join(sets.toDF("a", "tokens_a"), "a").join(sets.toDF("b", "tokens_b"), "b")
    shared = F.size(F.array_intersect("tokens_a", "tokens_b"))
    return saved(both.where(shared >= least * (F.size("tokens_a") + F.size("tokens_b") - shared) - 1e-9).select("a", "b"), "alike")


def with_first(found: DataFrame) -> DataFrame:
    """Add ``y``, the smallest ``x`` of the same ``key``, by a join in which Spark can split a key of very many rows.

    Rows that are alone with their key are left out.
    """
    leaders = found.groupBy("key").agg(F.min("x").alias("y"), F.count("*").alias("n")).where("n > 1").drop("n")
    return found.join(saved(leaders, "leaders"), "key")


def sharing_rare_words(sets: DataFrame, least: float) -> DataFrame:
    """Pairs ``a, b`` of sets that have a prefix word in common and may be alike, where not both are settled.

    There are several rows for each set here, so they are kept narrow, and both sides of the join
    are the same rows: Spark shuffles them once.
    """
    keyed = sets.select(F.explode(F.arrays_zip("prefix", F.sequence(F.lit(0), F.size("prefix") - 1).alias("at"))).alias("p"), "words", "n", "low", "high", "settled")
    keyed = keyed.select(F.col("p.prefix").alias("token"), (2 * F.col("p.at") + F.col("settled").cast("int")).alias("at"), "words", "n", "low", "high")
    n, m, at, to = F.col("x.n"), F.col("y.n"), F.col("x.at"), F.col("y.at")
    rest = F.least(n - F.shiftright(at, 1), m - F.shiftright(to, 1)) >= least / (1 + least) * (n + m) - 1e-9
    open_ = at.bitwiseAND(to).bitwiseAND(1) == 0
    both = (F.col("x.token") == F.col("y.token")) & (F.col("x.words") < F.col("y.words")) & open_ & rest & _may_match(least, "x", "y")
    return keyed.alias("x").join(keyed.alias("y"), both).select(F.col("x.words").alias("a"), F.col("y.words").alias("b")).distinct()


def repeated_lines(documents: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``doc_id, line`` of each line that an earlier one (by document, then place) equals or resembles."""
    ranks = class_ranks(documents)
    lines = saved(line_sets(documents, ranks, least), "lines")
    firsts = saved(lines.groupBy("words").agg(F.min(F.struct("doc_id", "line")).alias("first")), "firsts")
    # One row a set, at the place of its first line: a task may have met a later copy before that one.
    fresh = lines.where("size(prefix) > 0").drop("doc_id", "line").join(firsts, "words").dropDuplicates(["words"])
    fresh = saved(fresh.select("first.*", "words", "n", "low", "high", "quick", "prefix"), "fresh")
    # Copies with few edits share a MinHash: each is compared with the first line that has it.
    found = with_first(fresh.select(F.struct("doc_id", "line", "words", "n", "low", "high").alias("x"), F.explode("quick").alias("key")))
    close = found.where((F.col("x.words") != F.col("y.words")) & _may_match(least, "x", "y"))
    pairs = close.select(F.col("x.words").alias("a"), F.col("y.words").alias("b"), F.col("x.doc_id").alias("doc_a"), F.col("y.doc_id").alias("doc_b"))
    settled = saved(alike(pairs, documents, ranks, least).select(F.col("a").alias("words")).distinct(), "settled")
    # All others are compared with every set that has one of the same rare words.
    known = fresh.join(settled.withColumn("settled", F.lit(True)), "words", "left").withColumn("settled", F.coalesce("settled", F.lit(False)))
    pairs = saved(sharing_rare_words(known, least), "candidates")
    place = lambda name: known.select(F.col("words").alias(name), F.struct("doc_id", "line", "settled", "words").alias(f"at_{name}"))
    placed = pairs.join(place("a"), "a").join(place("b"), "b").select(F.greatest("at_a", "at_b").alias("x"), F.least("at_a", "at_b").alias("y")).where("not x.settled")
    pairs = placed.select(F.col("x.words").alias("a"), F.col("y.words").alias("b"), F.col("x.doc_id").alias("doc_a"), F.col("y.doc_id").alias("doc_b"))
    later = alike(pairs, documents, ranks, least).select(F.col("a").alias("words"))
    removed = settled.union(later).distinct().withColumn("removed", F.lit(True))
    judged = lines.select("doc_id", "line", "words").join(firsts.join(removed, "words", "left"), "words")
    return judged.where(F.col("removed") | (F.struct("doc_id", "line") > F.col("first"))).select("doc_id", "line")


def without_repeated_lines(documents: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``documents`` with later lines that resemble an earlier one taken out of ``text``, and how many: ``lines_removed``.

    Two lines are alike if their sets of words have a Jaccard similarity of ``least`` or more.
    Lines without words, null and empty texts, and rows without an id stay as they are.  Ids
    should be unique: texts that share one are judged line by line as if they were the same.
    """
    given = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    gone = saved(repeated_lines(given, least).groupBy("doc_id").agg(F.collect_set("line").alias("_gone")), "gone")
    both = join_few(documents.drop("lines_removed").withColumn("doc_id", F.col("doc_id").cast("long")), gone, "doc_id")
    numbered = F.filter(F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("i"), line.alias("line"))), lambda x: ~F.array_contains("_gone", x["i"]))
    kept = F.array_join(F.transform(numbered, lambda x: x["line"]), "\n")
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(kept)
    return both.withColumn("text", text).withColumn("lines_removed", F.coalesce(F.size("_gone"), F.lit(0))).drop("_gone")
