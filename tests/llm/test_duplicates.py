"""Duplicate removal against plain versions that compare everything."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from closingbell.llm.bagminhash import near_duplicates, signatures
from closingbell.llm.lines import with_first, without_repeated_lines
from closingbell.llm.repeats import without_repeats
from closingbell.llm.storage import likely_rows
from closingbell.llm.suffixes import ORDER, across_partitions, neighbours, shared_passages
from closingbell.llm.texts import shingle_counts, word_slices

from .corpus import rows, shingles, words

TEXTS = {r[0]: r[1] for r in rows() if r[0] is not None}


def test_near_duplicate_classes_match_all_pairs(documents):
    classes = {i: i for i in TEXTS}
    for a in TEXTS:
        for b in TEXTS:
            x, y = shingles(TEXTS[a]), shingles(TEXTS[b])
            same = (TEXTS[a] or "") == (TEXTS[b] or "")
            if a < b and classes[a] != classes[b] and (same or x and 5 * sum((x & y).values()) >= 4 * sum((x | y).values())):
                low, high = sorted((classes[a], classes[b]))
                classes = {i: low if c == high else c for i, c in classes.items()}
    got = {r.doc_id: r.class_id for r in near_duplicates(documents).collect()}
    assert got == classes and len(set(classes.values())) < len(classes) - 6


def test_signatures_estimate_weighted_similarity():
    a = " ".join(f"w{i % 97}" for i in range(600))
    b = a + " " + " ".join(f"w{i % 97}" for i in range(300)) + " " + " ".join(f"v{i}" for i in range(200))
    part = next(word_slices(pa.array([a, b])))
    agree = np.equal(*signatures(*shingle_counts(part, 5), part.rows, size=4000)).mean()
    x, y = shingles(a), shingles(b)
    assert abs(agree - sum((x & y).values()) / sum((x | y).values())) < 0.04


def test_lines_match_all_earlier_lines(documents):
    earlier, want = [], {}
    for i in sorted(TEXTS):
        kept = []
        lines = (TEXTS[i] or "").split("\n")
        for line in lines:
            own = set(words(line))
            if not any(own and 5 * len(own & e) >= 4 * len(own | e) for e in earlier):
                kept.append(line)
            earlier.append(own)
        gone = len(lines) - len(kept)
        want[i] = ("\n".join(kept) if gone else TEXTS[i], gone)
    result = without_repeated_lines(documents)
    assert result.columns == [*documents.columns, "lines_removed"]
    got = result.collect()
    assert {r.doc_id: (r.text, r.lines_removed) for r in got if r.doc_id is not None} == want
    assert [r.lines_removed for r in got if r.doc_id is None] == [0]


def test_paragraphs_stay_apart(spark):
    table = spark.createDataFrame([(1, "one two three four five six"), (2, "a b c\n\none two three four five six\n\n \nd e f\n")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in without_repeated_lines(table).collect()}[2] == "a b c\n\n\n \nd e f\n"


def test_texts_that_share_an_id_stop_nothing(spark):
    # Made-up words, in passages long enough to be removed.
    passage = " ".join(f"w{i}" for i in range(80))
    table = spark.createDataFrame([(1, passage), (2, f"x y z {passage}"), (2, "short"), (2, None), (2, passage + " end")], "doc_id long, text string")
    for operator in (without_repeats, without_repeated_lines, shared_passages):
        assert operator(table).count() > 0
    assert [r.n_removed for r in without_repeats(table).where("doc_id = 1").collect()] == [0]


def test_lines_of_different_words_stay(spark):
    # Made-up words: of so many, some have hashes with the same upper half.
    made = np.array([f"id{i}" for i in range(400_000)])
    half = np.concatenate([w.hash >> np.uint64(32) for w in word_slices(pa.array([" ".join(made)]))])
    order = np.argsort(half)
    twins = np.flatnonzero(half[order[1:]] == half[order[:-1]])
    lines = [*made[order[twins]], *made[order[twins + 1]]]
    assert len(lines) > 10
    both = " ".join(lines)  # and a line that has all of them
    table = spark.createDataFrame([(i, x) for i, x in enumerate([*lines, both])], "doc_id long, text string")
    assert without_repeated_lines(table).where("lines_removed > 0").count() == 0


def test_lines_are_judged_by_their_first_place_in_any_row_order(spark):
    # Made-up lines: the second and fourth text are the same, the first and third each resemble them but not one another.
    made = []
    for g in range(12):
        line = [f"g{g}w{i}" for i in range(20)]
        one, other = ["a", "b", *line[2:]], [*line[:-2], "c", "d"]
        made += [(100 * g + at, " ".join(x)) for at, x in ((1, one), (5, line), (50, other), (99, line))]
    table = spark.createDataFrame(made, "doc_id long, text string").coalesce(1).sortWithinPartitions(F.desc("doc_id"))
    kept = without_repeated_lines(table).where("lines_removed = 0").collect()
    assert sorted(r.doc_id for r in kept) == [100 * g + 1 for g in range(12)]


def test_first_line_of_a_key_is_joined_without_gathering_the_key(spark):
    found = spark.range(1000).select(F.struct((1000 - F.col("id")).alias("doc_id"), F.lit(0).alias("line")).alias("x"), (F.col("id") % 2).alias("key"))
    both = with_first(found)
    assert {(r.key, r.y.doc_id) for r in both.collect()} == {(0, 2), (1, 1)} and both.count() == 1000
    assert "Window" not in both._jdf.queryExecution().toString()


def test_repeated_windows_are_removed_exactly(documents):
    first: dict = {}
    for i in sorted(TEXTS):
        w = words(TEXTS[i])
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k : k + 50]), i)
    got = {r.doc_id: r for r in without_repeats(documents).collect() if r.doc_id is not None}
    assert got.keys() == TEXTS.keys()
    for i, r in got.items():
        w, gone = words(TEXTS[i]), set()
        for k in range(len(w) - 49):
            if first[tuple(w[k : k + 50])] < i:
                gone |= set(range(k, k + 50))
        assert (r.n_words, r.n_removed) == (len(w), len(gone))
        assert r.text == " ".join(x for k, x in enumerate(w) if k not in gone)


def test_shared_passages_link_every_document_that_repeats_one(documents):
    found = shared_passages(documents).collect()
    for r in found:
        here, there = words(TEXTS[r.doc_id]), words(TEXTS[r.earlier_id])
        assert r.length >= 50 and r.earlier_id < r.doc_id
        assert here[r.start : r.start + r.length] == there[r.earlier_start : r.earlier_start + r.length]
    removed = {r.doc_id for r in without_repeats(documents).where("n_removed > 0").collect()}
    assert removed == {r.doc_id for r in found} and len(removed) > 8


def test_passages_around_a_piece_that_all_documents_have(spark):
    # Made-up texts: all have the same 30 words, and each two of them also the 22 words before.
    piece = [f"all{i}" for i in range(30)]
    made = {}
    for i in range(80):
        made[i] = [*(f"a{i}x{k}" for k in range(40)), *(f"pair{i % 40}x{k}" for k in range(22)), *piece, *(f"b{i}x{k}" for k in range(40))]
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in made.items()], "doc_id long, text string")
    assert sorted(map(tuple, shared_passages(table).collect())) == [(i + 40, 40, 52, i, 40) for i in range(40)]


def test_empty_tables(no_documents):
    for operator in (near_duplicates, without_repeated_lines, without_repeats, shared_passages):
        assert operator(no_documents).count() == 0


def test_suffix_neighbours_are_paired_across_partitions(spark):
    # Made-up suffixes: one start that many documents share, dealt over several partitions.
    made = [(7 if i < 40 else i, i % 3, i // 2, i) for i in range(60)]
    table = spark.createDataFrame(made, "head long, rest long, doc_id long, at long")
    pairs = neighbours(table.repartitionByRange(5, *ORDER).sortWithinPartitions(*ORDER))
    assert pairs.where("opens").count() > 2
    got = pairs.where("b is not null").select("a", "at_a", "b", "at_b").union(across_partitions(pairs)).collect()
    rows = sorted(made)
    assert sorted(map(tuple, got)) == sorted((*y[2:], *x[2:]) for x, y in zip(rows, rows[1:]) if x[0] == y[0] and x[2] != y[2])


def test_likely_rows_hold_all_wanted_ones_where_they_lie(spark):
    table = spark.range(0, 20_000, 1, 4).selectExpr("id doc_id", "concat('text ', id) text", "spark_partition_id() part")
    wanted = spark.range(0, 20_000, 50).union(spark.range(100)).toDF("doc_id")  # some ids are asked for twice
    got = likely_rows(table, wanted, "doc_id")
    ids = [r.doc_id for r in got.collect()]
    assert len(set(ids)) == len(ids) < 600 and set(ids) >= {r.doc_id for r in wanted.collect()}
    # No shuffle has mixed the rows: each file holds those of one partition.
    assert got.groupBy(F.input_file_name()).agg(F.count_distinct("part").alias("n")).where("n > 1").count() == 0
