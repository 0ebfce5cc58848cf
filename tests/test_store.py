"""The store of table versions, and the jobs that publish to it."""

from __future__ import annotations

import json
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from closingbell.operators.checks import NotNull, OfType, PairGreater
from closingbell.operators.suite import eod_suite, unexpected_rows, validate
from closingbell.plans.progress import PROGRESS_DDL, RECORDS_DDL, ingest_further, ingest_in_two_runs
from closingbell.plans.publish import PublishError, merge_into_store, publish_validated, published_bars
from closingbell.schema import EOD_SCHEMA
from closingbell.session import prepare_session
from closingbell.sources.versions import StaleVersion, TableStore
from closingbell.streaming.validate_stream import run_validation_stream
from tests.conftest import normalize, sort_key
from tests.pages_util import body, page, pages_df, record


def bars(spark, rows):
    """Bars from (day, symbol, high, low); invented prices."""
    made = [(F.lit(d).cast("timestamp"), s, h, w) for d, s, h, w in rows]
    columns = [F.struct(d.alias("date"), F.lit(s).alias("symbol"), F.lit(2.5).alias("open"), F.lit(h).alias("high"), F.lit(w).alias("low"),
                        F.lit(2.5).alias("close"), F.lit(90.0).alias("volume"), F.lit(2.4).alias("adj_close")) for d, s, h, w in made]
    return spark.range(1).select(F.inline(F.array(*columns))).select(*[F.col(f.name).cast(f.dataType) for f in EOD_SCHEMA])


GOOD = [("2025-01-02", "AAPL", 3.0, 2.0), ("2025-01-03", "AAPL", 3.0, 2.0), ("2025-01-03", "META", 3.5, 2.0)]
BAD = [("2025-01-06", "META", 3.0, 2.0)] * 2 + [("2025-01-06", "aapl", 2.0, 2.0), (None, "TSLA", 3.0, 2.0)]


def rows_of(df):
    return sorted(normalize(df.collect()), key=sort_key)


def test_versions_switch_whole(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert store.current().number == 0 and store.read("t", "n int").count() == 0
    with pytest.raises(LookupError):
        store.read("t")
    first = store.publish(store.current(), {"t": [store.write("t", spark.range(3))], "u": [store.write("u", spark.range(1))]})
    more = store.write("t", spark.range(5))
    assert store.read("t").count() == 3
    second = store.publish(first, {"t": [*first.tables["t"], more]})
    assert (store.read("t").count(), store.read("t", version=first).count(), store.read("u").count()) == (8, 3, 1)
    with pytest.raises(StaleVersion):
        store.publish(first, {"t": [more]})
    assert store.current() == second


def test_faulty_rows_are_quarantined_and_the_rest_published(spark, tmp_path, caplog):
    prepare_session(spark)
    store = TableStore(spark, str(tmp_path))
    with caplog.at_level("INFO"):
        publish_validated(bars(spark, GOOD + BAD), store)
    assert "validation: 14 of 18 checks passed" in caplog.text and "failed check 16 compound_unique on date,symbol: unexpected 2" in caplog.text
    assert rows_of(store.read("bars", EOD_SCHEMA)) == rows_of(bars(spark, GOOD))
    quarantined = store.read("quarantine").collect()
    assert sorted((r.symbol, r.check_ids) for r in quarantined) == [("META", [16]), ("META", [16]), ("TSLA", [2]), ("aapl", [15, 18])]
    publish_validated(store.read("bars", EOD_SCHEMA), store)
    assert store.current().number == 2 and rows_of(store.read("bars", EOD_SCHEMA)) == rows_of(bars(spark, GOOD))
    assert store.read("quarantine", "symbol string").count() == 0


def test_a_failed_run_leaves_the_published_rows(spark, tmp_path):
    prepare_session(spark)
    store = TableStore(spark, str(tmp_path))
    publish_validated(bars(spark, GOOD), store)
    for unfit, said in ((bars(spark, BAD), "17 row_count"), (bars(spark, GOOD).limit(0), "17 row_count"), (bars(spark, GOOD).withColumn("volume", F.lit(1)), "14 of_type")):
        with pytest.raises(PublishError, match=said):
            publish_validated(unfit, store)
        assert store.current().number == 1 and store.read("bars", EOD_SCHEMA).count() == 3


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_published_and_quarantined_rows_are_the_input(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    stored = spark.read.parquet(f"{base}/eod_bars.parquet")
    faulty = unexpected_rows(stored, eod_suite()).drop("check_id").distinct()
    got = published_bars(spark, base)
    assert got.count() > 0 and got.schema == stored.schema
    # No published row is faulty, and every other row is there as often as in the input.
    fit = stored.exceptAll(got)
    assert got.exceptAll(stored).count() == 0 and got.intersect(faulty).count() == 0 and fit.subtract(faulty).count() == 0


def test_merging_replaces_the_current_bars(spark, tmp_path):
    prepare_session(spark)
    store = TableStore(spark, str(tmp_path))
    first = store.publish(store.current(), {"bars": [store.write("bars", bars(spark, GOOD))]})
    landed = [("2025-01-03", "META", 9.0), ("2025-01-06", "META", 8.0), ("N/A", "META", 7.0)]
    raw = spark.createDataFrame([(d, s, 1.0, 1.0, 1.0, c, 5, 1.0, 3, 1) for d, s, c in landed], "date string, symbol string, open double, high double, low double, close double, volume bigint, adj_close double, batch_id bigint, landed int")
    merge_into_store(store, raw.withColumn("landed_at", F.lit("2025-02-01").cast("timestamp")))
    assert sorted(r.close for r in store.read("bars").collect()) == [2.5, 2.5, 8.0, 9.0]
    assert store.read("bars", version=first).count() == 3


def test_checks_that_compare_nothing_stop_no_job(spark, tmp_path):
    odd = spark.createDataFrame([("5", 1.0), (None, 2.0)], "high string, low double")
    checks = [PairGreater("high", "low"), NotNull("high"), OfType("high", "double")]
    assert [(r.check_id, r.low) for r in unexpected_rows(odd, checks).collect()] == [(2, 2.0)]
    odd.write.parquet(str(tmp_path / "odd"))
    streamed = run_validation_stream(spark, str(tmp_path / "odd"), str(tmp_path / "work"), checks)
    assert streamed.collect() == validate(odd, checks).collect()


def recorded_pages():
    """Made-up requests of 0 to 5 pages, with failed, missing and late pages."""
    day = lambda i: record(f"2025-01-{i % 28 + 1:02d}", volume=i)
    rows = []
    for request, (limit, total) in enumerate([(2, 7), (2, 6), (3, 0), (3, 8), (2, 9)], 1):
        for offset in range(0, total + 1, limit):
            text = body([day(i) for i in range(offset, min(offset + limit, total))], total)
            rows += [page(0, request, offset, limit, "", 503, attempt=1)] * ((request + offset) % 3 == 0) + [page(0, request, offset, limit, text, attempt=2)]
    rows = [r for r in rows if (r[2], r[6]) != (4, 3)]  # request 4 lacks its second page
    rows.append(page(0, 5, 4, 2, "{", attempt=3))  # and the last attempt at one page of request 5 is broken
    return [(i, *r[1:]) for i, r in enumerate(rows)]


@pytest.mark.parametrize("stop", [0, 2, 3, 5, 100])
def test_a_stopped_ingest_ends_like_one_never_stopped(spark, tmp_path, stop):
    prepare_session(spark)
    pages = pages_df(spark, recorded_pages())
    whole, halved = TableStore(spark, str(tmp_path / "whole")), TableStore(spark, str(tmp_path / "halved"))
    ingest_further(pages, whole)
    ingest_further(pages, halved, stop_at=stop)
    ingest_further(pages, halved)
    ingest_further(pages, halved)
    expected, got = (s.read("records", RECORDS_DDL) for s in (whole, halved))
    assert rows_of(got.drop("run")) == rows_of(expected.drop("run")) and expected.count() == 7 + 6 + 0 + 3 + 4
    assert {r.run for r in got.where(F.col("page_offset") >= stop).select("run").distinct().collect()} <= {2}
    assert rows_of(halved.read("progress", PROGRESS_DDL)) == rows_of(whole.read("progress", PROGRESS_DDL))


def test_recorded_pages_are_taken_once(spark, sf001):
    """Against a loop over the recorded pages, as a client would read them."""
    pages = defaultdict(dict)
    for p in spark.read.parquet(f"{sf001}/api_pages.parquet").orderBy("attempt", "page_id").toLocalIterator():
        pages[p.request_id, p.page_limit][p.page_offset] = p
    want = set()
    for (request, limit), own in pages.items():
        start = 0
        for run in (1, 2):
            while start in own and (run == 2 or start < 200):
                try:
                    doc = json.loads(own[start].body) if own[start].status == 200 else None
                except (TypeError, ValueError):
                    doc = None
                if not isinstance(doc, dict) or not isinstance(doc.get("data"), list):
                    break
                want |= {(request, start, i, run) for i in range(len(doc["data"]))}
                start += limit if len(doc["data"]) == limit else 10**9
    got = [tuple(r) for r in ingest_in_two_runs(spark, sf001).select("request_id", "page_offset", "position", "run").collect()]
    assert len(got) == len(set(got)) and set(got) == want and len({r for *_, r in want}) == 2
