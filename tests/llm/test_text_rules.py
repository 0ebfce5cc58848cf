"""Quality rules and periodic runs against plain versions."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from closingbell.llm import texts as text_tools
from closingbell.llm.likelihood import THRESHOLD, best_threshold, count_ratios, judged, scores, statistics
from closingbell.llm.periodic import without_runs

from .corpus import texts, words


def plain_statistics(text: str | None) -> tuple:
    w, lines = words(text), [x for x in (text or "").split("\n") if words(x)]
    windows = Counter(tuple(w[i : i + 3]) for i in range(len(w) - 2))
    repeated = {i + j for i in range(len(w) - 2) if windows[tuple(w[i : i + 3])] > 1 for j in range(3)}
    return len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated)


def test_statistics_equal_plain_counts():
    odd = [*texts(), "a b c a b c\n\n a b c\na b c \n a b c", "é#ß$\n<é>|\né#ß$\n", "a a a a", "\n\n"]
    assert [tuple(x) for x in statistics(pa.array(odd)).T.tolist()] == [plain_statistics(t) for t in odd]
    assert statistics(pa.array([], pa.string())).shape == (5, 0)


def grams(text: str | None) -> list[bytes]:
    data = (text or "").encode()
    return [data[i : i + 4] for i in range(len(data) - 3)]


def test_score_is_the_mean_log_ratio(spark, documents, monkeypatch):
    good = {3 * i for i in range(0, 25, 2)}
    labels = spark.createDataFrame([(i, 1) for i in good] + [(3, 0), (9, None)], "doc_id long, quality int")
    rows = documents.select("doc_id", "text").collect()
    corpus, trusted = Counter(), Counter()
    for r in rows:
        corpus.update(grams(r.text))
        trusted.update(grams(r.text) if r.doc_id in good else ())
    size = 1 << 16
    ratio = {
        g: math.log((trusted[g] + 1) / (trusted.total() + size)) - math.log((n + 1) / (corpus.total() + size)) for g, n in corpus.items()
    }
    monkeypatch.setattr("closingbell.llm.likelihood.SLICE_BYTES", 1000)
    got = scores(pa.array([r.text for r in rows]), count_ratios(documents, labels))
    want = [sum(map(ratio.get, grams(r.text))) / max(len(grams(r.text)), 1) for r in rows]
    # Few of the runs share a bucket in so small a corpus.
    assert np.abs(got - want).max() < 0.1 and np.median(np.abs(got - want)) < 0.02


def test_rules_keep_good_texts(spark, documents, no_documents):
    draw, given = random.Random(4), []
    for i in range(300):
        text = ["".join(draw.choices("aeinorst", k=5)) for _ in range(80)]
        given.append((i, " ".join(text) if i % 3 else " ".join(w.upper() + "!!" for w in text), int(i % 3 > 0)))
    table = spark.createDataFrame([*given, (300, "few words", 1), (301, "a b c " * 40, 1)], "doc_id long, text string, quality int")
    labels = table.where("doc_id < 150").select("doc_id", "quality")
    result = {r.doc_id: r for r in judged(table, labels).collect()}
    assert all(result[i].kept == bool(good) for i, _, good in given)
    assert result[300].base_failed and result[301].base_failed and not result[301].kept
    assert judged(documents, labels).count() == documents.count() and judged(no_documents, labels).count() == 0
    assert {r.kept for r in judged(table, labels.limit(0)).where("not base_failed").collect()} == {True}


def test_every_label_counts(spark):
    draw = random.Random(6)
    text = lambda letters: " ".join("".join(draw.choices(letters, k=5)) for _ in range(60))
    given = [(i, text("aeinorst" if i % 2 else "aeinorstuvwxyz"), i % 2) for i in range(200)]
    table = spark.createDataFrame(given, "doc_id long, text string, quality int")
    few = table.select("doc_id", "quality")
    many = few.union(spark.range(1000, 101_000).selectExpr("id", "int(id % 2)"))  # labels of documents that aren't in the table
    assert np.any(count_ratios(table, few)) and (count_ratios(table, few) == count_ratios(table, many)).all()
    assert sorted(judged(table, few).collect()) == sorted(judged(table, many).collect())


def test_threshold_counts_documents_and_parts_no_equal_scores():
    assert best_threshold([(0.0, False), (1.0, True), (2.0, False), (4.0, True)], [1, 1, 3, 5]) == pytest.approx(3)
    assert best_threshold([(0.0, False), (1.0, True), (2.0, False), (4.0, True)], [1, 5, 3, 5]) == pytest.approx(0.5)
    assert best_threshold([(0.0, False), (1.0, False), (1.0, True), (3.0, True)], [9, 2, 1, 9]) == pytest.approx(2)


def test_threshold_has_fewest_errors():
    assert best_threshold([(0.1, True), (-1.0, False), (0.3, True), (-0.5, False)]) == pytest.approx(-0.2)
    assert best_threshold([(0.1, True), (0.2, False), (0.5, True), (-2.0, False)]) == pytest.approx(-0.95)
    assert best_threshold([]) == best_threshold([(1.0, True)]) == THRESHOLD


def plain_runs(w: list[str]) -> list[tuple[int, int, int]]:
    """Every run by trying all periods at every place."""
    found = {}
    for q in range(1, len(w) // 4 + 1):
        i = q
        while i < len(w):
            j = i
            while j < len(w) and w[j] == w[j - q]:
                j += 1
            if j > i and j - i + q >= max(6, 4 * q):
                found.setdefault((i - q, j - i + q), q)
            i = j + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def looping_texts() -> list[str]:
    draw, out = random.Random(8), []
    for _ in range(400):
        parts = []
        for _ in range(draw.randint(0, 5)):
            parts += (draw.choices("abcé", k=draw.randint(1, 9)) * draw.randint(1, 9))[: draw.randint(0, 60)]
        out.append(draw.choice([" ", "\n", "  "]).join(parts))
    return [*out, "a " * 5, "a " * 6, "a b " * 4, "a b " * 3 + "a", " ".join(map(str, range(70))) * 5]


def test_runs_equal_plain_search(spark, documents, no_documents):
    given = [*looping_texts(), *texts()]
    table = spark.createDataFrame(list(enumerate(given)), "doc_id long, text string").repartition(3)
    result = {r.doc_id: r for r in without_runs(table).collect()}
    for i, text in enumerate(given):
        w = words(text)
        runs = plain_runs(w) if len(w) < 2000 else [tuple(r) for r in result[i].runs]
        dropped = {k for s, n, q in runs for k in range(s + q, s + n)}
        assert [tuple(r) for r in result[i].runs] == runs
        assert result[i].text == " ".join(x for k, x in enumerate(w) if k not in dropped)
    assert without_runs(documents).count() == documents.count() and without_runs(no_documents).count() == 0


def test_long_texts_are_hashed_in_pieces(monkeypatch):
    text = pa.array([" ".join(hashlib.sha256(bytes([i])).hexdigest()[: i % 40 + 1] for i in range(250))])
    (whole,) = text_tools.word_slices(text)
    monkeypatch.setattr(text_tools, "SLICE_BYTES", 50)
    (pieces,) = text_tools.word_slices(text)
    assert (whole.hash == pieces.hash).all()
