"""Response pages: gate reasons, decoding, the ingest's failure rules and paging chains."""

from __future__ import annotations

from datetime import datetime

import pytest

from closingbell.operators import fetch
from closingbell.plans.ingest import IngestError, gate_pages, ingest_pages, page_records
from closingbell.sources import pages as P
from closingbell.sources.parquet import scan_parquet
from tests.pages_util import body, page, pages_df, record


def test_extra_fields_are_dropped_and_numbers_widen(spark):
    recs = [record("2025-01-03", volume=1000000, extra="x"), record("2025-01-03T00:00:00+0000", symbol="MSFT", volume=1000000.0)]
    df = page_records(pages_df(spark, [page(1, 10, 0, 100, body(recs))]))
    rows = sorted(df.collect(), key=lambda r: r["symbol"])
    assert df.columns == ["date", "symbol", "open", "high", "low", "close", "volume", "adj_close"]
    assert rows[0]["volume"] == rows[1]["volume"] == 1000000.0
    assert rows[0]["date"] == rows[1]["date"] == datetime(2025, 1, 3)


def test_null_and_empty_arrays_give_no_rows_but_null_elements_stay(spark):
    rows = [
        page(1, 1, 0, 10, '{"data": [null, {"date": "2025-01-02", "symbol": "AAPL", "close": 1}]}'),
        page(2, 2, 0, 10, '{"data": []}'),
        page(3, 3, 0, 10, '{"data": null}'),
    ]
    got = sorted(
        (r["page_id"], r["position"], r["symbol"]) for r in P.records_of(pages_df(spark, rows), keep=("page_id",)).collect()
    )
    assert got == [(1, 0, None), (1, 1, "AAPL")]


def test_gate_reasons(spark):
    rows = [
        page(1, 10, 0, 100, body([record("2025-01-03")]), status=429),
        page(2, 11, 0, 100, "<html>busy</html>"),
        page(3, 12, 0, 100, ""),
        page(4, 13, 0, 100, '{"error": {"code": "x"}}'),
        page(5, 14, 0, 100, '{"data": {"a": 1}}'),
        page(6, 15, 0, 100, body([record("2025-01-03", open="abc")])),
        page(7, 16, 0, 100, body([record("01/03/2025")])),
        page(8, 17, 0, 100, '{"data": [{"open": 1.0'),
        page(9, 18, 0, 100, body([record("2025-01-03")])),
        page(10, 19, 0, 100, '{"data": []}'),
    ]
    got = {r["page_id"]: r["reason"] for r in P.gate_failures(pages_df(spark, rows)).collect()}
    assert got == {1: "status", 2: "not_json", 3: "not_json", 4: "no_data", 5: "no_data", 6: "bad_record", 7: "bad_record", 8: "not_json"}


def test_record_counts(spark):
    rows = [page(1, 10, 0, 100, body([record("2025-01-03")] * 3)), page(2, 11, 0, 100, "x"), page(3, 12, 0, 100, body([record("2025-01-03")]), status=500)]
    got = {r["page_id"]: r["record_count"] for r in P.record_counts(pages_df(spark, rows)).collect()}
    assert got == {1: 3, 2: 0, 3: 0}


def test_empty_data_gives_no_rows_but_all_empty_fails(spark, tmp_path):
    df = pages_df(spark, [page(1, 10, 0, 100, '{"data": []}')])
    assert P.records_of(df).count() == 0
    with pytest.raises(IngestError, match="empty"):
        ingest_pages(df, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_bad_counted_page_fails_before_writing_and_names_status(spark, tmp_path):
    # A made-up key that must never appear in an error text.
    secret = "k3y-made-up-for-the-test"
    rows = [page(1, 10, 0, 100, body([record("2025-01-03")])), page(2, 11, 0, 100, f'{{"error": "bad key {secret}"}}', status=401)]
    target = tmp_path / "out"
    with pytest.raises(IngestError) as err:
        ingest_pages(pages_df(spark, rows), str(target))
    assert "401" in str(err.value) and secret not in str(err.value)
    assert not target.exists()


def test_retry_that_succeeds_counts(spark, tmp_path):
    rows = [page(1, 10, 0, 100, "", status=503, attempt=1), page(2, 10, 0, 100, body([record("2025-01-03")]), attempt=2)]
    stats = gate_pages(pages_df(spark, rows))
    assert (stats.pages, stats.records) == (1, 1)
    target = str(tmp_path / "out")
    ingest_pages(pages_df(spark, rows), target)
    out = scan_parquet(spark, target)
    assert out.count() == 1 and dict(out.dtypes)["date"] == "timestamp"


def _chain_pages(spark):
    full = [record(f"2025-01-0{i}") for i in range(1, 3)]
    rows = [
        # request 1: full, full, empty -> complete
        page(1, 1, 0, 2, body(full)), page(2, 1, 2, 2, body(full)), page(3, 1, 4, 2, body([])),
        # request 2: full, short -> complete
        page(4, 2, 0, 2, body(full)), page(5, 2, 2, 2, body(full[:1])),
        # request 3: full, then page at offset 2 missing -> resume at 2
        page(6, 3, 0, 2, body(full)), page(7, 3, 4, 2, body(full)),
        # request 4: full, bad, then a good retry is older than a later bad attempt -> resume at 2
        page(8, 4, 0, 2, body(full)), page(9, 4, 2, 2, body(full), attempt=1), page(10, 4, 2, 2, "", status=500, attempt=2),
        # request 5: nothing at offset 0 -> resume at 0
        page(11, 5, 2, 2, body(full)),
    ]
    return pages_df(spark, rows)


def test_resume_points(spark):
    got = {r["request_id"]: r["next_offset"] for r in fetch.resume_points(_chain_pages(spark)).collect()}
    assert got == {3: 2, 4: 2, 5: 0}


def test_paged_replay_follows_chains(spark):
    got = {}
    for r in fetch.paged_replay(_chain_pages(spark)).collect():
        got.setdefault(r["request_id"], set()).add((r["page_offset"], r["position"]))
    assert got == {
        1: {(0, 0), (0, 1), (2, 0), (2, 1)},
        2: {(0, 0), (0, 1), (2, 0)},
        3: {(0, 0), (0, 1)},
        4: {(0, 0), (0, 1)},
    }


def _client_reached(attempts, limit):
    """A paging client by hand: from offset 0, step by limit while the counted page is good and full."""
    counted = {}
    for offset, attempt, good, n in attempts:
        if offset not in counted or attempt > counted[offset][0]:
            counted[offset] = (attempt, good, n)
    reached, offset = set(), 0
    while offset in counted:
        reached.add(offset)
        _, good, n = counted[offset]
        if not (good and n == limit):
            break
        offset += limit
    return reached


def test_reached_pages_match_a_paging_client(spark):
    import random

    rnd = random.Random(7)
    rows, expected, page_id = [], {}, 0
    for request_id in range(1, 41):
        limit = rnd.choice([2, 3])
        # One long request among short ones.
        slots = 60 if request_id == 1 else rnd.randint(0, 6)
        attempts = []
        for slot in range(slots):
            if rnd.random() < 0.1:
                continue
            for attempt in range(1, rnd.choice([1, 1, 2]) + 1):
                good = rnd.random() < 0.85
                n = limit if rnd.random() < 0.85 else rnd.randint(0, limit - 1)
                attempts.append((slot * limit, attempt, good, n))
        if rnd.random() < 0.2:
            attempts.append((1, 1, True, limit))  # an offset off the page grid is never reached
        for offset, attempt, good, n in attempts:
            page_id += 1
            text = body([record("2025-01-02")] * n, limit=limit, offset=offset)
            rows.append(page(page_id, request_id, offset, limit, text, status=200 if good else 500, attempt=attempt))
        if attempts:
            expected[request_id] = _client_reached(attempts, limit)
    got = {}
    for r in fetch.chain_positions(pages_df(spark, rows)).collect():
        got.setdefault(r["request_id"], set())
        if r["reached"]:
            got[r["request_id"]].add(r["page_offset"])
    assert got == expected
    assert len(expected[1]) > 1


def test_completeness(spark):
    rows = [page(1, 1, 0, 2, body([record("2025-01-02")] * 2, total=3)), page(2, 1, 2, 2, body([record("2025-01-03")], total=3)),
            page(3, 2, 0, 2, body([record("2025-01-02")] * 2, total=5))]
    got = {r["request_id"]: (r["declared_total"], r["received"], r["complete"]) for r in fetch.fetch_completeness(pages_df(spark, rows)).collect()}
    assert got == {1: (3, 3, True), 2: (5, 2, False)}


def test_overlapping_windows_meet_on_one_day(spark):
    from datetime import date

    def req(rid, lo, hi, run=1, sym="AAPL"):
        return (rid, run, rid, sym, lo, hi, 0, 100, 1, 200, datetime(2025, 1, 1), "{}")

    rows = [
        req(1, date(2020, 1, 1), date(2020, 6, 30)),
        req(2, date(2020, 6, 30), date(2021, 1, 31)),
        req(3, date(2021, 3, 1), date(2021, 3, 2)),
        req(4, date(2019, 1, 1), date(2022, 1, 1)),
        req(5, date(2020, 1, 1), date(2020, 6, 30), run=2),
        req(6, date(2020, 1, 1), date(2020, 6, 30), sym="MSFT"),
    ]
    df = spark.createDataFrame(rows, "page_id bigint, run_id bigint, request_id bigint, symbol string, date_from date, date_to date, page_offset bigint, page_limit int, attempt int, status int, fetched_at timestamp, body string")
    got = {(r["request_id_a"], r["request_id_b"]): (r["overlap_from"], r["overlap_to"]) for r in fetch.overlapping_windows(df, bucket_days=30).collect()}
    assert got == {
        (1, 2): (date(2020, 6, 30), date(2020, 6, 30)),
        (1, 4): (date(2020, 1, 1), date(2020, 6, 30)),
        (2, 4): (date(2020, 6, 30), date(2021, 1, 31)),
        (3, 4): (date(2021, 3, 1), date(2021, 3, 2)),
    }


def test_record_key_profile_types(spark):
    recs = [{"a": 1, "b": 1.0, "c": "x", "d": None, "e": True, "f": {"g": 1}, "h": [1]}, {"a": 2.5, "b": 1e3}]
    rows = [page(1, 1, 0, 100, body(recs))]
    got = {r["key_name"]: (r["records"], r["null_records"], r["value_types"]) for r in P.record_key_profile(pages_df(spark, rows)).collect()}
    assert got == {
        "a": (2, 0, "float,integer"), "b": (2, 0, "float"), "c": (1, 0, "string"), "d": (1, 1, ""),
        "e": (1, 0, "boolean"), "f": (1, 0, "object"), "h": (1, 0, "array"),
    }


@pytest.mark.parametrize("bucket_days", [1, 3, 16, 400])
def test_overlapping_windows_match_all_pairs(spark, bucket_days):
    import random
    from datetime import date, timedelta

    rnd = random.Random(11)
    reqs = []
    for request_id in range(1, 61):
        start = date(2025, 1, 1) + timedelta(days=rnd.randint(0, 60))
        # Some windows share a start day, some only touch, one in ten is reversed (empty).
        length = rnd.choice([0, 0, 1, 5, 20, 45]) if rnd.random() > 0.1 else -3
        reqs.append((request_id, rnd.choice([1, 2]), rnd.choice(["AAPL", "MSFT"]), start, start + timedelta(days=length)))
    rows = [
        (i, run, rid, sym, lo, hi, 0, 10, 1, 200, datetime(2025, 3, 1), "{}")
        for i, (rid, run, sym, lo, hi) in enumerate(reqs)
    ]
    pages = spark.createDataFrame(rows, "page_id bigint, run_id bigint, request_id bigint, symbol string, date_from date, "
                                  "date_to date, page_offset bigint, page_limit int, attempt int, status int, "
                                  "fetched_at timestamp, body string")
    expected = set()
    for x in reqs:
        for y in reqs:
            if x[0] < y[0] and x[1] == y[1] and x[2] == y[2] and x[3] <= x[4] and y[3] <= y[4]:
                lo, hi = max(x[3], y[3]), min(x[4], y[4])
                if lo <= hi:
                    expected.add((x[1], x[2], x[0], y[0], lo, hi))
    got = [tuple(r) for r in fetch.overlapping_windows(pages, bucket_days=bucket_days).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected and expected


def test_spread_widens_only_a_narrow_scan(spark):
    cores = spark.sparkContext.defaultParallelism
    narrow = spark.range(0, 100, numPartitions=1)
    assert P.spread(narrow).rdd.getNumPartitions() == cores
    wide = spark.range(0, 100, numPartitions=max(1, cores // 2 + 1))
    assert P.spread(wide) is wide
