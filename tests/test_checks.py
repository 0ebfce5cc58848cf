"""Check semantics on small hand-made tables: missing values, NaN, keys, schemas."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from closingbell.operators.checks import InSet, NotNull, PairGreater
from closingbell.operators.suite import eod_suite, failed_checks, summarize, unexpected_rows, validate
from closingbell.schema import EOD_SCHEMA
from closingbell.sources.parquet import scan_parquet

NAN = float("nan")


def _ts(day):
    return None if day is None else datetime.fromisoformat(day).replace(tzinfo=timezone.utc)


# Edge rows: (date, symbol, high, low); open, close, volume and adj_close are 1.0.
EDGE_ROWS = [
    ("2025-01-02", "AAPL", 2.0, 1.0),
    ("2025-01-02", "MSFT", 1.0, 1.0),
    ("2025-01-02", "AMZN", 1.0, 2.0),
    ("2025-01-02", "NVDA", None, 1.0),
    ("2025-01-02", "META", NAN, 1.0),
    ("2025-01-02", "TSLA", None, NAN),
    ("2025-01-03", "AAPL", 2.0, 1.0),
    ("2025-01-03", "AAPL", 3.0, 1.0),
    ("2025-01-03", "aapl", 2.0, 1.0),
    ("2025-01-03", None, 2.0, 1.0),
    (None, None, 2.0, 1.0),
    (None, None, 2.0, 1.0),
]


@pytest.fixture(scope="module")
def edge(spark):
    rows = [(_ts(d), s, 1.0, h, lo, 1.0, 1.0, 1.0) for d, s, h, lo in EDGE_ROWS]
    return spark.createDataFrame(rows, EOD_SCHEMA)


def results(df, checks=None):
    return {r["check_id"]: r for r in validate(df, checks or eod_suite()).collect()}


def test_edge_rows_unexpected_counts(edge):
    r = results(edge)
    assert r[2]["unexpected_count"] == 2
    assert r[3]["unexpected_count"] == 3
    assert r[15]["unexpected_count"] == 4 and r[15]["missing_count"] == 1
    assert r[16]["unexpected_count"] == 2 and r[16]["missing_count"] == 2
    assert r[18]["unexpected_count"] == 1 and r[18]["missing_count"] == 3
    assert r[15]["unexpected_percent"] == pytest.approx(100 * 4 / 11)


def test_flat_bar_passes_relaxed_pair(edge):
    r = results(edge, [PairGreater("high", "low", or_equal=True)])
    assert r[1]["unexpected_count"] == 3


def test_unexpected_rows_match_counts(edge):
    counts = {cid: r["unexpected_count"] for cid, r in results(edge).items() if r["unexpected_count"] is not None}
    tagged = unexpected_rows(edge, eod_suite()).groupBy("check_id").count().collect()
    got = {r["check_id"]: r["count"] for r in tagged}
    assert got == {cid: n for cid, n in counts.items() if n}


def test_summary_and_failures(edge):
    res = validate(edge, eod_suite())
    s = summarize(res).first()
    assert (s["passed"], s["total"], s["success"]) == (13, 18, False)
    assert sorted(r["check_id"] for r in failed_checks(res).collect()) == [2, 3, 15, 16, 18]


def test_empty_table_fails_only_row_count(spark):
    empty = spark.createDataFrame([], EOD_SCHEMA)
    r = results(empty)
    assert [cid for cid, row in r.items() if not row["success"]] == [17]
    assert r[2]["unexpected_percent"] is None


def test_column_order_does_not_matter(edge):
    reordered = edge.select(*reversed(edge.columns))
    assert all(row["success"] for cid, row in results(reordered).items() if cid in (1, 7, 8, 9, 10, 11, 12, 13, 14))


def test_extra_column_fails_only_columns_check(spark):
    clean = spark.createDataFrame([(_ts("2025-01-02"), "AAPL", 1.0, 2.0, 1.0, 1.0, 1.0, 1.0)], EOD_SCHEMA)
    r = results(clean.withColumn("exchange", F.lit("XNAS")))
    assert [cid for cid, row in r.items() if not row["success"]] == [1]


def test_dropped_column_fails_its_checks_only(spark):
    clean = spark.createDataFrame([(_ts("2025-01-02"), "AAPL", 1.0, 2.0, 1.0, 1.0, 1.0, 1.0)], EOD_SCHEMA)
    r = results(clean.drop("high"))
    assert [cid for cid, row in r.items() if not row["success"]] == [1, 10, 15]
    assert r[16]["success"] and r[17]["success"]


def test_date_types(spark):
    clean = spark.createDataFrame([(_ts("2025-01-02"), "AAPL", 1.0, 2.0, 1.0, 1.0, 1.0, 1.0)], EOD_SCHEMA)
    for cast in ("date", "timestamp_ntz"):
        r = results(clean.withColumn("date", F.col("date").cast(cast)))
        assert [cid for cid, row in r.items() if not row["success"]] == [7]


def test_notebook_suite_accepts_integer_volume(spark):
    row = [(datetime(2025, 1, 2), "AAPL", 1.0, 2.0, 1.0, 1.0, 10, 1.0)]
    df = spark.createDataFrame(row, "date timestamp_ntz, symbol string, open double, high double, low double, close double, volume bigint, adj_close double")
    r = results(df, eod_suite("timestamp_ntz", "bigint"))
    assert all(row["success"] for row in r.values())


def test_identical_checks_count_once(edge):
    r = validate(edge, [NotNull("symbol"), InSet("symbol", ("AAPL",)), NotNull("symbol")]).collect()
    assert [x["check_id"] for x in r] == [1, 2]


def test_unnormalized_table_fails_only_the_two_type_checks(spark):
    # Invented bars: date as text and integer volume, as an unnormalized export holds them.
    rows = [("2031-05-06", "NVDA", 12.5, 13.75, 12.0, 13.1, 40200, 13.0), ("2031-05-07", "NVDA", 13.2, 13.3, 11.9, 12.4, 38750, 12.3), ("2031-05-07", "META", 0.8, 0.95, 0.75, 0.9, 912, 0.9)]
    df = spark.createDataFrame(rows, "date string, symbol string, open double, high double, low double, close double, volume bigint, adj_close double")
    r = results(df)
    assert [cid for cid, row in r.items() if not row["success"]] == [7, 14]
    from closingbell.operators.transforms import normalize_eod

    assert all(row["success"] for row in results(normalize_eod(df)).values())


def test_nanosecond_parquet_is_readable(spark, tmp_path):
    import pandas as pd
    import pyarrow as pa
    import pyarrow.parquet as pq

    pdf = pd.DataFrame({
        "date": pd.to_datetime(["2025-01-02", "2025-01-03"], utc=True),
        "symbol": ["AAPL", "MSFT"], "open": [1.0, 1.0], "high": [2.0, 2.0], "low": [1.0, 1.0],
        "close": [1.0, 1.0], "volume": [1.0, 1.0], "adj_close": [1.0, 1.0],
    })
    path = str(tmp_path / "nanos.parquet")
    pq.write_table(pa.Table.from_pandas(pdf, preserve_index=False), path, version="2.6", coerce_timestamps=None)
    df = scan_parquet(spark, path)
    assert dict(df.dtypes)["date"] == "timestamp"
    assert df.orderBy("symbol").first()["date"] == datetime(2025, 1, 2)
    assert all(row["success"] for row in results(df).values())


def test_daily_batches(spark, sf001):
    from closingbell.plans.validate import daily_batch_validation

    res = daily_batch_validation(spark, sf001)
    bars = spark.read.parquet(os.path.join(sf001, "eod_bars.parquet"))
    assert res.count() == 18 * bars.select("date").distinct().count()
    assert res.where((F.col("check_id") == 17) & ~F.col("success")).count() == 0
    total = res.where(F.col("check_id") == 2).agg(F.sum("element_count")).first()[0]
    assert total == bars.count()


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_symbol_batches_match_one_run_per_symbol(spark, request, folder):
    """Each symbol batch equals a separate suite run over that symbol's rows alone."""
    from closingbell.operators.suite import RESULT_FIELDS, eod_suite, validate
    from closingbell.plans.validate import symbol_batch_validation

    base = request.getfixturevalue(folder)
    res = symbol_batch_validation(spark, base)
    bars = spark.read.parquet(os.path.join(base, "eod_bars.parquet"))
    symbols = [r["symbol"] for r in bars.select("symbol").distinct().collect()]
    assert res.count() == 18 * len(symbols)
    for sym in symbols:
        rows = bars.where(F.col("symbol").isNull() if sym is None else F.col("symbol") == sym)
        expected = {r["check_id"]: r.asDict() for r in validate(rows, eod_suite()).select(*RESULT_FIELDS).collect()}
        batch = res.where(F.col("batch_symbol").isNull() if sym is None else F.col("batch_symbol") == sym)
        got = {r["check_id"]: r.asDict() for r in batch.select(*RESULT_FIELDS).collect()}
        assert got == expected, sym
