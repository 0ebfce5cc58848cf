"""Building small recorded page tables for tests."""

from __future__ import annotations

import json
import sys
from datetime import date, datetime, timezone

from pyspark import cloudpickle

from closingbell.sources.rest import EodRestDataSource, EodRestReader

# The executors' Python processes don't have the tests on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGE_DDL = (
    "page_id bigint, run_id bigint, request_id bigint, symbol string, date_from date, date_to date, "
    "page_offset bigint, page_limit int, attempt int, status int, fetched_at timestamp, body string"
)


def record(day: str, symbol: str = "AAPL", **fields) -> dict:
    rec = {"date": day, "symbol": symbol, "open": 41.25, "high": 44.5, "low": 40.75, "close": 43.0, "volume": 73100, "adj_close": 42.6}
    rec.update(fields)
    return rec


def body(records=None, total=None, limit=100, offset=0, raw=None) -> str:
    if raw is not None:
        return raw
    recs = records or []
    return json.dumps({"pagination": {"limit": limit, "offset": offset, "count": len(recs), "total": total if total is not None else len(recs)}, "data": recs})


def page(page_id, request_id, offset, limit, text, status=200, attempt=1, symbol="AAPL", run_id=1, hour=0):
    return (
        page_id, run_id, request_id, symbol, date(2025, 1, 1), date(2025, 1, 10), offset, limit, attempt, status,
        datetime(2025, 1, 11, hour, tzinfo=timezone.utc), text,
    )


def pages_df(spark, rows):
    return spark.createDataFrame(rows, PAGE_DDL)


def answers(rows) -> str:
    """The last attempt at each page of ``rows`` as the option that RecordedReader takes."""
    last = {f"{r[2]} {r[6]}": (r[9], r[11]) for r in sorted(rows, key=lambda r: r[8])}
    return json.dumps(last)


class RecordedReader(EodRestReader):
    """The client in front of made-up answers; pages without one are not found."""

    def transport(self):
        return self

    def get(self, req, offset):
        return tuple(json.loads(self.options["answers"]).get(f"{req.request_id} {offset}", (404, "")))


class RecordedSource(EodRestDataSource):
    @classmethod
    def name(cls):
        return "recorded_rest"

    def reader(self, schema):
        return RecordedReader(self.options, schema)
