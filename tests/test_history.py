"""Versions of bars, missing sessions and reconciliation, with expectations written by hand."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from closingbell.operators.coverage import missing_windows
from closingbell.operators.history import bar_versions, bars_as_of
from closingbell.operators.reconcile import delivered_bars, unconfirmed_bars
from closingbell.schema import EOD_SCHEMA
from closingbell.session import checkpoint_root, prepare_session
from closingbell.sources.pages import record_schema, records_to_table
from tests.pages_util import body, page, pages_df, record

RAW_DDL = "date string, symbol string, open double, high double, low double, close double, volume bigint, adj_close double, batch_id bigint, landed_at timestamp"


def landed(spark, rows):
    """Landings from (date text, close, adj_close, batch, hour); invented prices."""
    return spark.createDataFrame([(d, "META", 1.0, 2.0, None, c, 5, a, b, datetime(2025, 2, 1, h)) for d, c, a, b, h in rows], RAW_DDL)


def test_old_values_that_return_start_a_version(spark):
    nan = float("nan")
    rows = [
        ("2025-01-02", 1.5, nan, 1, 1), ("2025-01-02T00:00:00+0000", 1.5, nan, 2, 2),  # the same again, NaN and NULL alike
        ("2025-01-02", 1.6, nan, 3, 3), ("2025-01-02", 1.5, nan, 4, 4), ("2025-01-02", 1.5, None, 5, 5),
        ("2025-01-02", 9.0, 9.0, 5, 4), ("2025-01-03", 1.0, 1.0, 1, 1), ("N/A", 1.0, 1.0, 1, 1),
    ]
    versions = bar_versions(landed(spark, rows * 2))
    got = [(r.date.day, r.version, r.close, r.batch_id, r.known_from.hour, r.known_to and r.known_to.hour) for r in versions.collect()]
    assert sorted(got) == [(2, 1, 1.5, 1, 1, 3), (2, 2, 1.6, 3, 3, 4), (2, 3, 9.0, 5, 4, 5), (2, 4, 1.5, 5, 5, None), (3, 1, 1.0, 1, 1, None)]
    as_of = lambda hour: sorted(r.close for r in bars_as_of(versions, datetime(2025, 2, 1, hour)).collect())
    assert (as_of(0), as_of(2), as_of(3), as_of(7)) == ([], [1.0, 1.5], [1.0, 1.6], [1.0, 1.5])


def test_windows_span_weekends_and_end_at_the_listing(spark):
    checkpoint_root(spark)
    day = lambda d: date(2025, 1, d)
    # Sessions: Thursday 2, Friday 3, Monday 6, Tuesday 7, Thursday 9.
    have = [(2, "A"), (7, "A"), (7, "A"), (3, "B"), (6, None), (9, "a"), (9, "C")]
    bars = spark.createDataFrame([(datetime(2025, 1, d, 15), s) for d, s in have] + [(None, "A")], "date timestamp, symbol string")
    listings = spark.createDataFrame(
        [("A", day(1), None), ("B", day(3), day(9)), ("C", day(4), day(9)), ("D", day(1), None), ("E", day(9), day(9)), ("F", day(10), None), ("G", day(8), day(30))],
        "symbol string, listed_on date, delisted_on date",
    )
    got = sorted((r.symbol, r.date_from.day, r.date_to.day, r.sessions) for r in missing_windows(listings, bars).collect())
    assert got == [("A", 3, 6, 2), ("A", 9, 9, 1), ("B", 6, 7, 2), ("C", 6, 7, 2), ("D", 2, 9, 5), ("G", 9, 9, 1)]
    assert missing_windows(listings, bars.limit(0)).count() == 0


def test_reconciliation_outcomes(spark):
    prepare_session(spark)
    days = [record(f"2025-01-0{i}", volume=None) for i in range(2, 8)]
    late = record("2025-01-02", volume=None, close=7.0)
    pages = pages_df(spark, [
        page(1, 1, 0, 9, body([*days, record("2025-01-08", symbol=5), record("soon")]), hour=2), page(2, 1, 0, 9, body([late]), hour=3),
        page(3, 1, 0, 9, body([record("2025-01-02", close=8.0)]), hour=1), page(4, 1, 0, 9, body([late]), status=500, hour=4),
    ])
    same = lambda d, **x: ({"date": datetime(2025, 1, d), "symbol": "AAPL", "open": 41.25, "high": 44.5, "low": 40.75, "close": 43.0, "volume": float("nan"), "adj_close": 42.6} | x)
    stored = [same(2), same(3), same(4, close=1.0), same(4), same(5, close=1.0), same(5, open=None), same(6, symbol="aapl"), same(9)]
    store = spark.createDataFrame([tuple(r[f.name] for f in EOD_SCHEMA) for r in stored], EOD_SCHEMA)
    got = unconfirmed_bars(delivered_bars(pages), store).collect()
    assert sorted((r.date.day, r.outcome, r.stored_rows, r.page_id, r.close) for r in got) == [
        (2, "different", 1, 2, 7.0), (5, "different", 2, 1, 43.0), (6, "absent", 0, 1, 43.0), (7, "absent", 0, 1, 43.0),
    ]


def test_one_value_decides_a_type(spark):
    prepare_session(spark)
    plain = '{"a": 1, "A": 2, "VOID": 3, "VARIANT": 4, "f": 1, "big": 1, "t": true, "mixed": true, "o": {"x": 1}, "none": null, "it\'s": 1}'
    odd = '{"a": null, "f": 2.0, "big": 9223372036854775808, "t": false, "mixed": 1, "o": [1], "b.c": "x"}'
    pages = pages_df(spark, [page(i, i, 0, 2, f'{{"data": [{plain}, 7]}}') for i in range(20)] + [page(99, 99, 0, 2, f'{{"data": [{odd}]}}')])
    expected = {
        "a": "bigint", "A": "bigint", "VOID": "bigint", "VARIANT": "bigint", "f": "double", "big": "double", "t": "boolean", "mixed": "string",
        "o": "string", "none": "string", "it's": "bigint", "b.c": "string",
    }
    assert {r.column_name: r.data_type for r in record_schema(pages).collect()} == expected
    table = records_to_table(pages)
    assert dict(table.dtypes) == expected and table.count() == 41
    row = dict(zip(table.columns, table.where(F.col("VOID") == 3).first()))
    assert (row["a"], row["A"], row["VOID"], row["VARIANT"], row["f"], row["mixed"], row["o"], row["it's"]) == (1, 2, 3, 4, 1.0, "true", '{"x":1}', 1)
