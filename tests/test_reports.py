"""Registered reports on schemas, declared suites and approximate counts, with plain expectations."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from closingbell.plans.bars import bar_schema_compare, legacy_column_types, stored_column_sets
from closingbell.plans.landed import raw_repeat_estimate, raw_symbol_cardinality
from closingbell.plans.validate import suites_from_table
from closingbell.schema import EOD_COLUMNS

ARROW_NAMES = {"double": "double", "int64": "bigint", "string": "string", "date32[day]": "date", "timestamp[us, tz=UTC]": "timestamp"}


def stored(base, table):
    """Column names and types as the file itself states them."""
    return {f.name: ARROW_NAMES[str(f.type)] for f in pq.read_schema(f"{base}/{table}.parquet")}


def test_column_sets(spark, sf0001):
    got = {r[0]: r.asDict() for r in stored_column_sets(spark, sf0001).collect()}
    assert {t: r["success"] for t, r in got.items()} == {t: set(stored(sf0001, t)) == set(EOD_COLUMNS) for t in ("eod_bars", "eod_bars_legacy", "raw_eod")}
    assert got["eod_bars"]["success"] and not got["raw_eod"]["success"]


def test_schemas_side_by_side(spark, sf0001):
    new, old = stored(sf0001, "eod_bars"), stored(sf0001, "eod_bars_legacy")
    rows = [tuple(r) for r in bar_schema_compare(spark, sf0001).collect()]
    assert {r[:3] for r in rows} == {(c, new.get(c), old.get(c)) for c in {*new, *old}}
    assert {r[0] for r in rows if not r[3]} == {c for c in {*new, *old} if new.get(c) != old.get(c)} == {"date", "volume"}


def test_column_types(spark, sf0001):
    expected = dict.fromkeys(EOD_COLUMNS, "double") | {"date": "timestamp", "symbol": "string"}
    own = stored(sf0001, "eod_bars_legacy")
    got = {r.column_name: r.asDict() for r in legacy_column_types(spark, sf0001).collect()}
    assert {c: r["success"] for c, r in got.items()} == {c: own[c] == t for c, t in expected.items()}


def test_declared_suites(spark, sf0001):
    """One result for each distinct declaration, under its lowest id, in order."""
    declared = {}
    for r in spark.read.parquet(f"{sf0001}/check_suites.parquet").orderBy("check_id").collect():
        declared.setdefault((r.suite_name, r.target_table, r.check_type, json.dumps(json.loads(r.kwargs), sort_keys=True)), r.check_id)
    rows = suites_from_table(spark, sf0001).collect()
    assert [(r.suite_name, r.target_table, r.check_type, r.check_id) for r in rows] == sorted(((*k[:3], i) for k, i in declared.items()), key=lambda r: (r[0], r[3]))
    bars = [r for r in spark.read.parquet(f"{sf0001}/eod_bars.parquet").collect()]
    by_id = {r.check_id: r for r in rows if r.suite_name == "eod_default"}
    missing = lambda c: sum(x[c] is None or x[c] != x[c] for x in bars)
    assert [by_id[i].unexpected_count for i in range(2, 7)] == [missing(c) for c in ("date", "symbol", "open", "close", "volume")]


def test_approximate_counts(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_eod.parquet").select("date", "symbol").collect()
    (symbols,), (keys,) = raw_symbol_cardinality(spark, sf001).collect(), raw_repeat_estimate(spark, sf001).collect()
    assert (symbols.rows, keys.rows) == (len(raw), len(raw))
    assert symbols.distinct_estimate == pytest.approx(len({r.symbol for r in raw} - {None}), rel=0.05)
    distinct = len({(r.date, r.symbol) for r in raw})
    assert keys.keys_estimate == pytest.approx(distinct, rel=0.05) and keys.repeat_ratio == pytest.approx(1 - distinct / len(raw), abs=0.05)
