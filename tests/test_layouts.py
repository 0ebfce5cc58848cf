"""Stored layouts, the running profile and the stream of repeats, each against a plain computation."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from closingbell.operators.landing import usable_landed_rows
from closingbell.operators.running_profile import SKETCH_DDL, monthly_sketches, profile_by_month
from closingbell.operators.transforms import date_symbol_order, filter_date_range, filter_symbols
from closingbell.plans.landed import raw_running_profile
from closingbell.plans.layouts import bars_for_both_filters, may_hold_dates, may_hold_symbols, numbered_bars, numbered_rows, skipped_share, store_for_both_filters, store_numbered, stored_page
from closingbell.schema import DEFAULT_WINDOW, WATCHLIST
from closingbell.session import checkpoint_root, prepare_session
from closingbell.sources.versions import TableStore
from closingbell.streaming.repeats_stream import run_repeat_stream, streamed_repeats
from tests.conftest import normalize, sort_key


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_positions_are_those_of_a_full_sort(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    expected = normalize(spark.read.parquet(f"{base}/eod_bars.parquet").orderBy(*date_symbol_order(full=True)).collect())
    got = normalize(numbered_bars(spark, base).orderBy("position").collect())
    assert [r[0] for r in got] == list(range(len(expected))) and [r[1:] for r in got] == expected


def test_a_deep_page_reads_only_its_parts(spark, sf001, tmp_path):
    prepare_session(spark)
    bars = spark.read.parquet(f"{sf001}/eod_bars.parquet").repartition(6)
    store = TableStore(spark, str(tmp_path))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        store_numbered(bars, store)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    everything, total = normalize(numbered_rows(store, bars.schema).orderBy("position").collect()), bars.count()
    parts = store.read("parts").count()
    for offset, limit in [(0, 5), (total // 2, 40), (total - 3, 10), (total, 5), (7, 0)]:
        page = stored_page(store, bars.schema, limit, offset)
        assert normalize(page.collect()) == everything[offset : offset + limit]
    plan = stored_page(store, bars.schema, 40, total // 2)._jdf.queryExecution().executedPlan().toString()
    assert parts > 4 and re.search(r"PartitionFilters: \[[^\]]*part#\d+ (=|IN)", plan), plan


def test_both_filters_skip_most_of_the_store(spark, sf001, tmp_path):
    prepare_session(spark)
    checkpoint_root(spark)
    bars, store = spark.read.parquet(os.path.join(os.path.dirname(sf001), "sf0.1", "eod_bars.parquet")), TableStore(spark, str(tmp_path))
    store_for_both_filters(bars, store)
    stored = store.read("bars", bars.schema)
    for look in (filter_symbols, lambda df: filter_date_range(df, *DEFAULT_WINDOW)):
        assert sorted(normalize(look(stored).collect()), key=sort_key) == sorted(normalize(look(bars).collect()), key=sort_key)
    assert skipped_share(store, may_hold_symbols(WATCHLIST)) > 0.5 and skipped_share(store, may_hold_dates(*DEFAULT_WINDOW)) > 0.8


def test_stored_rows_stay_as_they_are(spark, odd):
    bars = spark.read.parquet(f"{odd}/eod_bars.parquet")
    got = bars_for_both_filters(spark, odd)
    assert got.schema == bars.schema and sorted(normalize(got.collect()), key=sort_key) == sorted(normalize(bars.collect()), key=sort_key)


def check_profile(profile, raw):
    """Every figure of ``profile`` against the sorted present values of ``raw``."""
    months = sorted({r.landed_at.replace(day=1).date() for r in raw})
    got = {(r.month, r.column_name): r for r in profile}
    assert len(got) == len(profile) == 8 * len(months)
    for month in months[:: max(1, len(months) // 12)] + months[-1:]:
        own = [r for r in raw if r.landed_at.replace(day=1).date() <= month]
        for column in ("date", "symbol", "open", "high", "low", "close", "volume", "adj_close"):
            r, values = got[month, column], sorted(v for v in (x[column] for x in own) if v is not None and v == v)
            assert (r.row_count, r.present_count) == (len(own), len(values))
            assert abs(r.distinct_values - len(set(values))) <= 0.05 * len(set(values))
            if column in ("date", "symbol") or not values:
                assert r.min_value is r.max_value is r.p01 is r.p50 is r.p99 is None
                continue
            assert (r.min_value, r.max_value) == (values[0], values[-1])
            for found, q in ((r.p01, 0.01), (r.p50, 0.5), (r.p99, 0.99)):
                below, upto = sum(v < found for v in values), sum(v <= found for v in values)
                assert below + 1 - 1 - 0.01 * len(values) <= q * len(values) <= upto + 1 + 0.01 * len(values)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_running_profile(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    check_profile(raw_running_profile(spark, base).collect(), spark.read.parquet(f"{base}/raw_eod.parquet").collect())


def test_batches_of_one_month_are_merged(spark, sf0001):
    prepare_session(spark)
    raw = spark.read.parquet(f"{sf0001}/raw_eod.parquet")
    parts = [monthly_sketches(raw.where(F.pmod(F.hash("*"), F.lit(3)) == i)) for i in range(3)]
    merged = spark.createDataFrame([r for p in parts for r in p.collect()], SKETCH_DDL)
    check_profile(profile_by_month(merged).collect(), raw.collect())


def copies(rows) -> Counter:
    """(date, symbol, copy) for the second and each further landing of a bar."""
    counts = Counter((r.date, r.symbol) for r in rows)
    return Counter((*key, i) for key, n in counts.items() for i in range(2, n + 1))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_repeat_is_reported(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = streamed_repeats(spark, base).collect()
    assert Counter((r.date, r.symbol, r.copy) for r in got) == copies(usable_landed_rows(spark.read.parquet(f"{base}/raw_eod.parquet")).collect())


def test_repeats_are_reported_on_arrival_and_after_a_restart(spark, tmp_path):
    prepare_session(spark)
    ddl = "date string, symbol string, open double, high double, low double, close double, volume bigint, adj_close double, batch_id bigint, landed_at timestamp"
    raw, work, draw = str(tmp_path / "raw"), str(tmp_path / "work"), random.Random(2)
    sent, before = [], Counter()
    for batch in range(3):
        rows = [(f"2025-01-0{draw.randint(1, 9)}{draw.choice(['', 'T00:00:00Z'])}", draw.choice(["A", "a", None]), 1.0, 1.0, 1.0, 1.0, 1, 1.0, batch, datetime(2025, 2, 1)) for _ in range(20)]
        spark.createDataFrame(rows, ddl).coalesce(1).write.mode("append").parquet(raw)
        sent += rows
        reports = run_repeat_stream(spark, raw, work).collect()
        now = Counter((r.date, r.symbol, r.copy) for r in reports)
        assert now == copies(usable_landed_rows(spark.createDataFrame(sent, ddl)).collect())
        assert {r.batch_id for r in reports if before[r.date, r.symbol, r.copy] == 0} <= {batch}
        before = now
    assert copies([]) == Counter() and before
