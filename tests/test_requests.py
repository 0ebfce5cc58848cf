"""Following the pages of recorded requests, against a client written as a loop."""

from __future__ import annotations

import json
import os
import random
from collections import defaultdict

import pytest

from closingbell.operators.fetch import followed_pages, scanned_pages
from closingbell.plans.fetches import requested_bars, requested_pages
from closingbell.session import prepare_session
from tests.pages_util import body, page, pages_df, record


def client(rows) -> set[tuple]:
    """(request, offset, tries, status, body, records, complete) of every page tried, one call after the other."""
    attempts = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["attempt"], r["page_id"])):
        attempts[r["request_id"], r["page_offset"]].append((r["status"], r["body"]))
    out = set()
    for request in {r for r, _ in attempts}:
        offset, own, complete = 0, [], False
        while (request, offset) in attempts and not complete:
            for tries, (status, text) in enumerate(attempts[request, offset], 1):
                try:
                    doc = json.loads(text) if status == 200 and text else None
                except ValueError:
                    doc = None
                good = isinstance(doc, dict) and isinstance(doc.get("data"), list)
                if good:
                    break
            n = len(doc["data"]) if good else 0
            own.append((request, offset, tries, status, text, n))
            if not good:
                break
            offset += n
            total = (doc.get("pagination") or {}).get("total")
            complete = n == 0 or total is not None and offset >= total
        out |= {(*p, complete) for p in own}
    return out


def chains():
    """Made-up requests whose pages give fewer records than asked for, with failures and gaps."""
    draw, rows = random.Random(6), []
    for request in range(40):
        total, offset = draw.choice([0, 1, 5, 23]), 0
        while True:
            n = min(draw.randint(1, 4), total - offset)
            for attempt in range(1, draw.choice([1, 1, 3]) + 1):
                rows.append(page(len(rows), request, offset, 4, draw.choice(["", "<html>", "{}"]), draw.choice([200, 429, 500]), attempt))
            if draw.random() < 0.95:
                rows.append(page(len(rows), request, offset, 4, body([record("2025-01-02")] * n, total), attempt=draw.choice([2, 4])))
            offset += n
            if offset >= total or draw.random() < 0.03:
                break
        rows.append(page(len(rows), request, offset + 2, 4, body([record("2025-01-03")], 99)))  # reached from nowhere
    return draw.sample(rows, len(rows))


def test_chains_are_followed_like_a_client_does(spark):
    prepare_session(spark)
    pages = pages_df(spark, chains()).repartition(5)
    got = [tuple(r) for r in scanned_pages(pages, followed_pages(pages)).collect()]
    want = client([r.asDict() for r in pages.collect()])
    assert len(got) == len(want) and set(got) == want
    assert {r[-1] for r in want} == {True, False} and max(r[2] for r in want) > 2


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recorded_requests(spark, folder, caplog):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    with caplog.at_level("ERROR"):
        got = [tuple(r) for r in requested_pages(spark, base).collect()]
    want = client([r.asDict() for r in spark.read.parquet(f"{base}/api_pages.parquet").collect()])
    assert len(got) == len(want) and set(got) == want
    assert f"{len({r[0] for r in want if not r[-1]})} request(s) failed" in caplog.text
    if folder != "odd":
        bars = requested_bars(spark, base).groupBy("request_id", "request_complete").count().collect()
        received = defaultdict(int)
        for r in want:
            received[r[0], r[-1]] += r[5]
        assert {(r[0], r[1]): r[2] for r in bars} == {k: n for k, n in received.items() if n}
