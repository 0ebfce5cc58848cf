"""The REST source over recorded responses, transforms, and the shape of physical plans."""

from __future__ import annotations

import io
import json
import os
from datetime import date, datetime
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from closingbell.operators import transforms
from closingbell.operators.checks import InSet, NotNull, PairGreater
from closingbell.operators.fetch import fetch_completeness, overlapping_windows
from closingbell.operators.suite import eod_suite, validate
from closingbell.plans.ingest import ingest_pages, ingest_records, resumed_pages
from closingbell.plans.validate import reported_validation
from closingbell.schema import EOD_SCHEMA
from closingbell.session import prepare_session
from closingbell.sources.pages import gate_failures, record_key_profile, records_of, records_to_table
from closingbell.sources.parquet import scan_parquet
from closingbell.sources.rest import EodRestReader, FetchError, Request, fetch_requests, read_pages, split_windows
from tests.pages_util import RecordedReader, RecordedSource, answers, body, page, pages_df, record


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_split_windows_cover_range_without_overlap():
    w = split_windows("2025-01-01", "2025-03-05", 30)
    assert w[0] == ("2025-01-01", "2025-01-30") and w[-1][1] == "2025-03-05"
    assert all(a[1] < b[0] for a, b in zip(w, w[1:]))


def test_source_pages_to_the_total(spark):
    full = [record(f"2025-01-0{i}") for i in (2, 3)]
    rows = [
        page(1, 7, 0, 2, body(full, total=5)), page(2, 7, 2, 2, body(full, total=5)), page(3, 7, 4, 2, body(full[:1], total=5)),
        page(4, 8, 0, 2, "", status=503, attempt=1), page(5, 8, 0, 2, body(full[:1]), attempt=2),
    ]
    reqs = [{"request_id": 7, "symbol": "AAPL", "date_from": "2025-01-01", "date_to": "2025-01-10", "limit": 2},
            {"request_id": 8, "symbol": "AAPL", "date_from": "2025-01-01", "date_to": "2025-01-10", "limit": 2}]
    got = read_pages(spark, RecordedSource, answers=answers(rows), requests=json.dumps(reqs), max_retries="0").collect()
    fetched = sorted((r["request_id"], r["page_offset"], r["status"]) for r in got)
    assert fetched == [(7, 0, 200), (7, 2, 200), (7, 4, 200), (8, 0, 200)]


def test_request_table_fetch_matches_the_source(spark):
    full = [record(f"2025-01-0{i}") for i in (2, 3)]
    rows = [
        page(1, 7, 0, 2, body(full, total=5)), page(2, 7, 2, 2, body(full, total=5)), page(3, 7, 4, 2, body(full[:1], total=5)),
        page(4, 8, 0, 2, "", status=503, attempt=1), page(5, 8, 0, 2, body(full[:1]), attempt=2),
        page(6, 9, 0, 2, body(full, total=6)), page(7, 9, 4, 2, body(full, total=6)),
    ]
    reqs = [{"request_id": r, "symbol": "AAPL", "date_from": "2025-01-01", "date_to": "2025-01-10", "limit": 2} for r in (7, 8, 9)]
    table = spark.createDataFrame(reqs, "request_id bigint, symbol string, date_from string, date_to string, limit int")
    got = fetch_requests(table, RecordedReader, answers=answers(rows), max_retries="0", max_partitions=2, keep_failed="true").collect()
    source = read_pages(spark, RecordedSource, answers=answers(rows), requests=json.dumps(reqs), max_retries="0", keep_failed="true").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, source))
    # Request 9 stops at its missing offset 2, which the recording answers 404.
    assert sorted((r["request_id"], r["page_offset"], r["status"]) for r in got) == [
        (7, 0, 200), (7, 2, 200), (7, 4, 200), (8, 0, 200), (9, 0, 200), (9, 2, 404),
    ]


class Endpoint:
    """Stands in for ``urlopen``: five invented records, at most two a page, whatever was asked for."""

    def __init__(self, failures=()):
        self.failures, self.asked = list(failures), []

    def __call__(self, url, timeout):
        query = {k: v[0] for k, v in parse_qs(urlsplit(url).query).items()}
        self.asked.append(query)
        if self.failures:
            raise HTTPError(url, self.failures.pop(0), "", {}, io.BytesIO(b""))
        at = int(query["offset"])
        reply = io.BytesIO(body([record("2025-01-02")] * len(range(at, min(5, at + 2))), total=5).encode())
        reply.status = 200
        return reply


def fetched(monkeypatch, endpoint, offset=0):
    monkeypatch.setattr("urllib.request.urlopen", endpoint)
    monkeypatch.setenv("SOME_KEY", "invented-key")
    reader = EodRestReader({"api_key_env": "SOME_KEY", "backoff_seconds": "0", "max_retries": "2"}, None)
    pages = reader.follow(reader.transport(), [Request(1, "META", "2025-01-01", "2025-01-10", 1000, offset)])
    return [(p[4], p[6], len(json.loads(p[8])["data"])) for p in pages]


def test_client_reads_on_where_the_server_caps_pages(monkeypatch):
    endpoint = Endpoint(failures=[429])
    assert fetched(monkeypatch, endpoint) == [(0, 2, 2), (2, 1, 2), (4, 1, 1)]
    sent = endpoint.asked[0]
    assert (sent["access_key"], sent["symbols"], sent["date_from"], sent["date_to"], sent["limit"]) == ("invented-key", "META", "2025-01-01", "2025-01-10", "1000")
    assert fetched(monkeypatch, Endpoint(), offset=4) == [(4, 1, 1)]


def test_client_fails_on_a_request_that_ends_badly(monkeypatch):
    with pytest.raises(FetchError, match="offset 0 with status 429") as caught:
        fetched(monkeypatch, Endpoint(failures=[429] * 3))
    assert "invented-key" not in str(caught.value)


def test_landed_records_with_unreadable_dates_go_to_quarantine(spark, tmp_path):
    rows = [("2025-01-03", "B"), ("01/03/2025", "A"), (None, "C"), ("", "D"), ("2025-01-02T00:00:00Z", None)]
    raw = spark.createDataFrame([(d, s, 1.0, 2.0, 1.0, 1.5, 10, 1.5, "x") for d, s in rows], "date string, symbol string, open double, high double, low double, close double, volume bigint, adj_close double, exchange string")
    ingest_records(raw, str(tmp_path / "eod"), str(tmp_path / "bad"))
    assert [r.symbol for r in spark.read.parquet(str(tmp_path / "eod")).collect()] == [None, "B", "C"]
    bad = spark.read.parquet(str(tmp_path / "bad"))
    assert bad.columns == raw.columns and {r.date for r in bad.collect()} == {"01/03/2025", ""}


def test_pages_with_repeated_keys_are_read_and_other_elements_refused(spark):
    prepare_session(spark)
    twice = '{"data": [{"date": "2025-01-02", "symbol": "A", "open": 1.0, "open": 2.0}]}'
    pages = pages_df(spark, [page(1, 1, 0, 2, twice), page(2, 2, 0, 2, '{"data": [7]}'), page(3, 3, 0, 2, body([record("2025-01-02", open="1.5")]))])
    assert {r.page_id: r.reason for r in gate_failures(pages).collect()} == {2: "bad_record", 3: "bad_record"}
    assert [r.open for r in records_of(pages, keep=("page_id",), good_only=True).collect()] == [2.0]
    complete = {r.request_id: r.received for r in fetch_completeness(pages).collect()}
    assert complete == {1: 1, 2: 1, 3: 1}


def test_resumed_ingest_equals_an_uninterrupted_one(spark, tmp_path):
    prepare_session(spark)
    days = [record(f"2025-01-0{i}") for i in range(2, 7)]
    whole = [page(i + 1, r, 2 * i, 2, body(days[2 * i : 2 * i + 2], total=5)) for r in (1, 2) for i in range(3)]
    whole = [(n, *p[1:]) for n, p in enumerate(whole)]
    # Request 1 is complete; request 2 stopped at a failed page.
    stopped = pages_df(spark, [*whole[:4], page(9, 2, 2, 2, "", status=503)])
    pages = resumed_pages(stopped, str(tmp_path / "rest"), client=RecordedReader, answers=answers(whole), max_retries="0")
    fetched = spark.read.parquet(str(tmp_path / "rest")).collect()
    assert sorted((r.request_id, r.page_offset) for r in fetched) == [(2, 2), (2, 4)]
    ingest_pages(pages, str(tmp_path / "resumed"))
    ingest_pages(pages_df(spark, whole), str(tmp_path / "whole"))
    resumed, expected = (spark.read.parquet(str(tmp_path / name)).collect() for name in ("resumed", "whole"))
    assert sorted(resumed) == sorted(expected) and len(expected) == 10


def test_elements_that_are_no_records_leave_the_others_as_they_are(spark):
    prepare_session(spark)
    pages = pages_df(spark, [page(1, 1, 0, 2, '{"data": [{"a": 1, "b": "x"}, 7]}')])
    table = records_to_table(pages)
    assert dict(table.dtypes) == {"a": "bigint", "b": "string"}
    assert {tuple(r) for r in table.collect()} == {(1, "x"), (None, None)}
    assert {r.key_name: r.value_types for r in record_key_profile(pages).collect()} == {"a": "integer", "b": "string"}


def test_a_request_with_two_windows_does_not_overlap_itself(spark):
    rows = [page(1, 5, 0, 2, ""), (2, 1, 5, "AAPL", date(2025, 1, 3), date(2025, 1, 12), *page(2, 5, 0, 2, "")[6:])]
    assert overlapping_windows(pages_df(spark, rows)).count() == 0


def test_validation_reports_counts_and_failures(spark, tmp_path, caplog):
    bars = spark.createDataFrame([(None, "META", 3.5, 4.5, 3.0, 4.0, 70.0, 4.0)], EOD_SCHEMA)
    bars.write.parquet(str(tmp_path / "bars"))
    with caplog.at_level("INFO", logger="closingbell.plans.validate"):
        results = reported_validation(spark, str(tmp_path / "bars"), [NotNull("date"), NotNull("open"), PairGreater("low", "high")])
    assert [r.success for r in results.collect()] == [False, True, False]
    said = [r.getMessage() for r in caplog.records]
    assert said[0] == "validation: 1 of 3 checks passed" and len(said) == 3
    assert "FileScan parquet" not in _plan(results)


def test_checks_on_types_without_a_common_order_fail_alone(spark):
    bars = spark.createDataFrame([("5", 1.0, 3)], "high string, low double, code int")
    checks = [PairGreater("high", "low"), InSet("code", ("a", "b")), NotNull("low")]
    assert [r.success for r in validate(bars, checks).collect()] == [False, False, True]


def test_nanosecond_files_read_alike_twice(spark, tmp_path):
    times = [1_700_000_000_123_000_000 + 7_001_000 * i for i in range(500)] + [-1_500]
    pq.write_table(pa.table({"date": pa.array(times, pa.timestamp("ns", "UTC"))}), tmp_path / "n.parquet")
    for _ in range(2):
        got = scan_parquet(spark, str(tmp_path / "n.parquet")).selectExpr("unix_micros(date) t").collect()
        assert [r.t for r in got] == [t // 1000 for t in times]


def test_sort_puts_nulls_last_and_upper_case_first(spark):
    rows = [(None, "A"), (datetime(2025, 1, 2), "b"), (datetime(2025, 1, 2), "B"), (datetime(2025, 1, 2), None), (datetime(2025, 1, 1), "Z")]
    df = spark.createDataFrame([(d, s, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0) for d, s in rows], EOD_SCHEMA)
    got = [(r["date"], r["symbol"]) for r in transforms.sort_date_symbol(df).collect()]
    assert got == [(datetime(2025, 1, 1), "Z"), (datetime(2025, 1, 2), "B"), (datetime(2025, 1, 2), "b"), (datetime(2025, 1, 2), None), (None, "A")]


def test_date_range_keeps_whole_last_day(spark):
    rows = [datetime(2024, 12, 31, 23, 59), datetime(2025, 1, 1), datetime(2025, 1, 10, 23, 59, 59), datetime(2025, 1, 11)]
    df = spark.createDataFrame([(d, "AAPL", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0) for d in rows], EOD_SCHEMA)
    assert transforms.filter_date_range(df, "2025-01-01", "2025-01-10").count() == 2


def test_project_requires_exact_names(spark):
    df = spark.createDataFrame([(1, 2)], "Date int, symbol int")
    with pytest.raises(ValueError, match="date"):
        transforms.project_eod(df)


def test_suite_scans_twice_and_runs_no_python(spark, sf001):
    bars = spark.read.parquet(os.path.join(sf001, "eod_bars.parquet"))
    res = validate(bars, eod_suite())
    res.collect()
    plan = _plan(res).split("== Initial Plan ==")[0]
    assert plan.count("FileScan parquet") == 2
    assert "Python" not in plan and "ArrowEval" not in plan


def test_filters_reach_the_scan(spark, sf001):
    bars = spark.read.parquet(os.path.join(sf001, "eod_bars.parquet"))
    plan = _plan(transforms.filter_symbols(bars).select("symbol"))
    assert "PushedFilters: [In(symbol" in plan or "PushedFilters: [IsNotNull(symbol), In(symbol" in plan
    assert "ReadSchema: struct<symbol:string>" in plan


def test_page_is_a_top_k(spark, sf001):
    bars = spark.read.parquet(os.path.join(sf001, "eod_bars.parquet"))
    plan = bars.transform(lambda d: transforms.page(d, 1000, 0))._jdf.queryExecution().sparkPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_decoding_stays_in_the_jvm(spark, sf001):
    from closingbell.plans.ingest import page_records

    df = page_records(spark.read.parquet(os.path.join(sf001, "api_pages.parquet")))
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    assert "Python" not in plan and "ArrowEval" not in plan
