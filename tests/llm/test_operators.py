"""Mixing, quality scores, fingerprints, vector search and the pipeline."""

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from closingbell.llm import neighbours, quality, queries
from closingbell.llm.mixing import copies, mix
from closingbell.llm.neighbours import nearest
from closingbell.llm.quality import fit_quality, held_out, with_quality
from closingbell.llm.sketch import containment, fingerprints, likeness, merged, sketches
from closingbell.llm.texts import SLICE_BYTES

from .corpus import words


def filled(sizes: dict, weights: dict, most: int = 3) -> dict:
    """Share all words by weight; what a source can't take goes to the others, again and again."""
    target, left, open_ = dict.fromkeys(sizes, 0.0), float(sum(sizes.values())), set(sizes)
    while left > 1e-6 and open_:
        total, share = sum(weights[s] for s in open_), left
        for s in list(open_):
            target[s] += share * weights[s] / total
            left -= share * weights[s] / total
            if target[s] >= most * sizes[s]:
                left += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                open_.discard(s)
    return target


def test_mix_meets_the_targets(spark, documents, no_documents):
    given = [(i, " ".join("w" * (i % 37))[: i % 70], "abcd"[min(i % 40, 3)] if i % 9 else None) for i in range(800)]
    table = spark.createDataFrame(given, "doc_id long, text string, source string")
    taken = copies(table).toPandas()
    taken["size"] = taken.text.map(lambda t: len(words(t)))
    taken["source"] = taken.source.fillna("~")
    sizes = taken.groupby("source")["size"].sum().to_dict()
    want = filled(sizes, dict(zip(sorted(sizes), [5, 2, 1] * 2)))
    for source, own in taken.groupby("source"):
        assert own._target.iloc[0] == pytest.approx(want[source])
        assert (own["size"] * own._copies).sum() == pytest.approx(want[source], abs=40)
        assert own._copies.max() <= 3
    assert mix(table).count() == taken._copies.sum()
    assert mix(documents).columns == documents.columns and mix(no_documents).count() == 0


def test_score_is_the_sum_over_all_pairs_of_features():
    table = np.random.default_rng(1).normal(0, 0.3, (quality.WORD_BUCKETS + quality.BINS * quality.STATISTICS, 1 + quality.RANK)).astype(np.float32)
    model = quality.FactorisationMachine(table, (), 0.25)
    given = pa.array(["some words and some more", "", "ONE!! two\nthree"])
    for words_, bounds, bins in quality.features(given, []):
        for i, got in enumerate(model.parts(words_, bounds, bins)[0]):
            own = words_[bounds[i] : bounds[i + 1]]
            held = [(table[w], len(own) ** -0.5) for w in own] + [(table[b], 1.0) for b in bins[i]]
            pairs = sum(v * x * float(a[1:] @ b[1:]) for k, (a, v) in enumerate(held) for b, x in held[:k])
            assert got == pytest.approx(0.25 + sum(v * a[0] for a, v in held) + pairs, abs=1e-4)


def test_quality_features_take_bounded_memory():
    texts = pa.array([" ".join(["many words of one long text."] * 30)] * 1200)
    list(quality.features(texts, []))  # tables kept between calls
    tracemalloc.start()
    try:
        for _ in quality.features(texts, []):
            pass
        assert tracemalloc.get_traced_memory()[1] < 50 * SLICE_BYTES
    finally:
        tracemalloc.stop()


def test_quality_is_learnt_from_structure(spark, documents, no_documents):
    draw, given = random.Random(2), []
    for i in range(400):
        text = [draw.choice(["stone", "river", "walks", "under", "green", "light", "of", "the"]) for _ in range(60)]
        given.append((i, " ".join(text) + "." if i % 3 else " ".join(w.upper() + "!!" for w in text), int(i % 3 > 0)))
    table = spark.createDataFrame(given, "doc_id long, text string, quality int")
    model = fit_quality(table.drop("quality"), table.select("doc_id", "quality"))
    scored = with_quality(table, model).where(held_out(F.col("doc_id"))).collect()
    assert len(scored) > 80 and np.mean([(r.quality_score >= 0.5) == r.quality for r in scored]) > 0.95
    odd = with_quality(documents, model)
    assert odd.columns == [*documents.columns, "quality_score"]
    assert odd.where("quality_score between 0 and 1").count() == documents.count()
    untaught = fit_quality(documents, table.select("doc_id", "quality").limit(0))
    assert {r.quality_score for r in with_quality(documents, untaught).collect()} == {0.5}
    assert with_quality(no_documents, model).count() == 0


def test_fingerprints_tell_edited_texts_from_others(spark, documents):
    # The first half of each text with its own start behind it; its neighbour is the text backwards.
    half = F.floor(F.char_length("text") / 2).cast("int")
    table = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    table = table.select("*", F.concat(F.left("text", half), F.left("text", half)).alias("edited"), F.reverse("text").alias("next_text"))
    prints = fingerprints(table).toPandas()
    long = prints[prints.n_chars > 300]
    assert len(prints) == documents.count() and (long.near_edited - long.near_next).median() > 0.4
    assert (prints[prints.n_chars == 0].fingerprint == "").all()
    same = prints.merge(table.toPandas(), on="doc_id").groupby("text").fingerprint.nunique()
    assert (same == 1).all()


def test_sketches_estimate_containment_of_unequal_texts():
    draw = random.Random(4)
    text = "".join(draw.choices("abcdefgh ", k=90_000))
    part, whole, rest, empty = sketches(pa.array([text[:9000], text, text[9000:], None]))
    assert containment(part, whole) == 1 and 0.05 < containment(whole, part) < 0.16
    assert likeness(merged(part, rest), whole) > 0.98 and likeness(part, rest) < 0.02
    assert likeness(empty, empty) == 1 and likeness(empty, part) == 0


def test_likeness_is_near_the_exact_overlap_of_shingles():
    draw = random.Random(6)
    for length, error in ((400, 0.25), (4000, 0.1), (40_000, 0.04)):
        for share in (0, 0.2, 0.5, 0.9, 1):
            common = "".join(draw.choices("abcdefgh ", k=int(length * share)))
            a, b = (common + "".join(draw.choices("abcdefgh ", k=length - len(common))) for _ in range(2))
            x, y = ({t[i : i + 16] for i in range(length - 15)} for t in (a, b))
            first, second = sketches(pa.array([a, b]))
            assert likeness(first, second) == pytest.approx(len(x & y) / len(x | y), abs=error)
            assert containment(first, second) == pytest.approx(len(x & y) / len(x), abs=error)


def test_nearest_vectors(spark):
    random_ = np.random.default_rng(1)
    points = (random_.normal(size=(40, 8))[random_.integers(0, 40, 3000)] + random_.normal(size=(3000, 8)) * 0.2).astype(np.float32)
    points[100:160] = points[100]  # ties
    given = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    odd = [(None, [1.0] * 8), (9001, None), (9002, [0.0] * 8), (9003, [float("nan")] * 8), (9004, [1.0, None] * 4), (9005, [1.0]), (9006, [float("inf")] * 8)]
    table = spark.createDataFrame(given + odd, "vec_id long, embedding array<float>")
    found = nearest(table, table.where("vec_id % 100 = 0")).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        far = np.sqrt(((points.astype(float) - points[query].astype(float)) ** 2).sum(1))
        far[query] = np.inf
        best = np.lexsort((np.arange(3000), far))[:10]
        own = own.sort_values("rank")
        assert own.score.tolist() == pytest.approx(far[own.vec_id].tolist()) and own["rank"].tolist() == list(range(1, 11))
        hits += len(set(best) & set(own.vec_id))
    assert hits >= 0.9 * 300
    assert nearest(table.limit(0), table.limit(0)).count() == 0


def test_nearest_vectors_are_found_among_many_lists(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST", 10)
    points = np.random.default_rng(2).normal(size=(6000, 24)).astype(np.float32)
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<float>")
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest(table, table.where("vec_id % 100 = 0")).collect()}
    far = ((points[::100, None] - points) ** 2).sum(2)
    best = {(100 * q, int(v)) for q, row in enumerate(np.argsort(far, axis=1)[:, 1:11]) for v in row}
    assert len(best & found) >= 0.9 * len(best)


def test_pipeline_keeps_clean_documents(spark, sf0001):
    documents = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    kept = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept.count(), stage(spark, kept, sf0001)
        assert kept.columns == documents.columns and kept.count() > before / 2, name
    assert corpus_pipeline.run(spark, sf0001).count() > 0


def test_queries_return_a_row_for_each_document(spark, odd):
    count = spark.read.parquet(os.path.join(odd, "documents.parquet")).count()
    for query in (queries.scored_documents, queries.mixed_sources, queries.stored_tokens, queries.documents_by_rules):
        assert query(spark, odd).count() == count
