"""The prefix tree against a tree built in plain Python.  All chat turns here are made up for the test."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from closingbell.llm import prefixes
from closingbell.llm.prefixes import prefix_tree

SCHEMA = "conv_id long, turn int, role string, text string, depth int, first string"


def plain_tree(conversations: dict[int, list[tuple]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for c in sorted(conversations):
        for i in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:i])].append(c)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    out = set()
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        ends = ",".join(str(c) for c in own if len(conversations[c]) == len(node))
        out.add((
            own[0], len(node), members[node[:-1]][0] if node else None, len(own), len(children[node]), sum(not children[n] for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return out


def invented_conversations() -> dict[int, list[tuple]]:
    """Made-up turns of which many conversations share the first few, some all."""
    draw, out = random.Random(3), {}
    for c in draw.sample(range(-5, 200_000), 300):
        depth = draw.choice([0, 1, 1, 2, 3, 6])
        out[c] = [(draw.choice(["user", ""]), draw.choice(["hé", "no", "yes " * i])) for i in range(depth)]
    for c in range(300_000, 300_100):
        out[c] = [("user", "hé"), ("bot", "copied"), ("user", "to the end")]
    return out


@pytest.mark.parametrize("slots", [None, 1])
def test_tree_equals_plain_tree(spark, monkeypatch, slots):
    if slots:  # a sketch that proves nothing: all prefixes are grouped
        monkeypatch.setattr(prefixes, "repeated_slots", lambda counted, size: np.full(prefixes.SKETCH_ROWS * size // 8, 255, np.uint8))
    conversations = invented_conversations()
    rows = [(c, i or None, role or None, text or None, 7, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 1, "user", "lost", 7, "x")], SCHEMA).repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations] * 2, "conv_id long")
    got = [tuple(r) for r in prefix_tree(table, ids).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_tree(conversations)


def test_most_prefixes_stay_where_they_are(spark):
    turns = spark.range(2000).select(F.col("id").alias("conv_id"), F.explode(F.array(*map(F.lit, range(4)))).alias("turn"))
    turns = turns.select("conv_id", "turn", F.lit("user").alias("role"), F.concat_ws(" ", F.when(F.col("turn") > 0, F.col("conv_id")), "turn").alias("text"))
    marked = prefixes.with_estimates(prefixes.conversation_prefixes(turns))
    # Depths 3 and 4 follow a prefix of one member; the sketch proves it for nearly all.
    assert 3600 < marked.where("parent_single").count() <= 4000


def test_repeated_and_missing_turns(spark):
    table = spark.createDataFrame([(1, None, None, None, 0, "")] * 2 + [(2, 1, "", "", 0, "")], SCHEMA)
    assert {tuple(r) for r in prefix_tree(table).collect()} == plain_tree({1: [("", ""), ("", "")], 2: [("", "")]})
    assert prefix_tree(table.limit(0)).count() == 0
