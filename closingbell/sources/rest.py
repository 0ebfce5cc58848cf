"""The paged REST endpoint of end-of-day bars as a partitioned Spark data source.

``spark.read.format("eod_rest")`` plans one input partition per (symbol,
date window) request.  Each task follows its request's pages from offset 0,
advancing by the records received until all are there, and yields
one row per page with its HTTP status and raw body.  Gating, decoding and
normalizing then run as ordinary DataFrame expressions
(``closingbell.sources.pages``), so the source itself stays a thin fetcher.

When the requests are themselves a table (say, the windows an earlier run
left unfinished), ``fetch_requests`` runs the same client over that
DataFrame's partitions, so the request list never goes through the driver.

Task retries repeat requests and all tasks share the API's rate limit, so
``max_partitions`` caps the number of windows fetched in parallel.  The API
key is read from the environment of the worker (option ``api_key_env``) and
never appears in rows, options or error texts.
"""

from __future__ import annotations

import json
import os
import time
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

PAGE_SCHEMA = (
    "request_id bigint, symbol string, date_from date, date_to date, page_offset bigint, "
    "page_limit int, attempt int, status int, body string"
)


@dataclass(frozen=True)
class Request:
    request_id: int
    symbol: str
    date_from: str
    date_to: str
    limit: int
    offset: int = 0


class RequestPartition(InputPartition):
    def __init__(self, requests: list[Request]):
        super().__init__(None)
        self.requests = requests


def split_windows(start: str, end: str, window_days: int) -> list[tuple[str, str]]:
    """Consecutive, non-overlapping inclusive windows covering [start, end]."""
    lo, hi = date.fromisoformat(start), date.fromisoformat(end)
    out = []
    while lo <= hi:
        top = min(hi, lo + timedelta(days=window_days - 1))
        out.append((lo.isoformat(), top.isoformat()))
        lo = top + timedelta(days=1)
    return out


class HttpTransport:
    """GET one page over HTTPS with a timeout; the key comes from the worker's environment."""

    def __init__(self, base_url: str, api_key_env: str, timeout: float):
        self.base_url = base_url
        self.api_key_env = api_key_env
        self.timeout = timeout

    def get(self, req: Request, offset: int) -> tuple[int, str]:
        import urllib.error
        import urllib.parse
        import urllib.request

        params = {
            "access_key": os.environ.get(self.api_key_env, ""),
            "symbols": req.symbol,
            "date_from": req.date_from,
            "date_to": req.date_to,
            "limit": req.limit,
            "offset": offset,
            "sort": "ASC",
        }
        url = f"{self.base_url}?{urllib.parse.urlencode(params)}"
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")
        except OSError:
            return 0, ""


def _received(body: str) -> tuple[int | None, int | None]:
    """Records in a page (None without a data array) and the total that it announces, if any."""
    try:
        doc = json.loads(body)
    except ValueError:
        return None, None
    if not isinstance(doc, dict) or not isinstance(doc.get("data"), list):
        return None, None
    paging = doc.get("pagination")
    total = paging.get("total") if isinstance(paging, dict) else None
    return len(doc["data"]), total if type(total) is int else None


class FetchError(RuntimeError):
    """A request could not be fetched to its end."""


class EodRestReader(DataSourceReader):
    def __init__(self, options: dict, schema):
        self.options = options
        self.max_retries = int(options.get("max_retries", "3"))
        self.backoff = float(options.get("backoff_seconds", "1.0"))

    def _requests(self) -> list[Request]:
        o = self.options
        if "requests" in o:
            return [Request(int(r["request_id"]), r["symbol"], r["date_from"], r["date_to"], int(r["limit"]), int(r.get("offset", 0))) for r in json.loads(o["requests"])]
        symbols = [s for s in o.get("symbols", "").split(",") if s]
        windows = split_windows(o["date_from"], o["date_to"], int(o.get("window_days", "366")))
        limit = int(o.get("limit", "1000"))
        reqs = []
        for s in symbols:
            for lo, hi in windows:
                reqs.append(Request(len(reqs), s, lo, hi, limit))
        return reqs

    def partitions(self):
        reqs = self._requests()
        n = max(1, min(len(reqs), int(self.options.get("max_partitions", "64"))))
        return [RequestPartition(reqs[i::n]) for i in range(n)]

    def transport(self):
        """What gets a page; a subclass may reach other endpoints."""
        o = self.options
        return HttpTransport(o.get("base_url", "https://api.marketdata.invalid/v2/eod"), o.get("api_key_env", "EOD_API_KEY"), float(o.get("timeout_seconds", "30")))

    def follow(self, transport, requests: list[Request]):
        """The paging client: each request from its offset, retrying 429/5xx, to the announced total or an empty page.

        A server may send fewer records than asked for, so a short page doesn't end a request.
        One that ends in a bad page raises ``FetchError``; with the option ``keep_failed`` that
        page comes back as the request's last row instead.
        """
        for req in requests:
            offset = req.offset
            while True:
                for attempt in range(1, self.max_retries + 2):
                    status, body = transport.get(req, offset)
                    if status == 200 or status not in (0, 429, 500, 502, 503, 504) or attempt > self.max_retries:
                        break
                    time.sleep(self.backoff * attempt)
                n, total = _received(body) if status == 200 else (None, None)
                if n is None and self.options.get("keep_failed", "false").lower() != "true":
                    raise FetchError(f"request {req.request_id} ended at offset {offset} with status {status}")
                yield (req.request_id, req.symbol, date.fromisoformat(req.date_from), date.fromisoformat(req.date_to),
                       offset, req.limit, attempt, status, body)
                offset += n or 0
                if not n or total is not None and offset >= total:
                    break

    def read(self, partition: RequestPartition):
        yield from self.follow(self.transport(), partition.requests)


class EodRestDataSource(DataSource):
    """``spark.read.format("eod_rest")``: pages of the EOD endpoint for symbols and a date range."""

    @classmethod
    def name(cls) -> str:
        return "eod_rest"

    def schema(self) -> str:
        return PAGE_SCHEMA

    def reader(self, schema):
        return EodRestReader(self.options, schema)


def register(spark: SparkSession, source: type[DataSource] = EodRestDataSource) -> None:
    """Register a source; this module is pickled by value so workers need not have the package installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(source)


def _with_page_id(fetched: DataFrame) -> DataFrame:
    """Add the ``page_id`` that ingest jobs tell attempts apart by; it is the same when a task runs again."""
    return fetched.select(F.xxhash64("request_id", "page_offset", "attempt").alias("page_id"), "*")


def read_pages(spark: SparkSession, source: type[DataSource] = EodRestDataSource, **options: str) -> DataFrame:
    """Fetched pages as a DataFrame: one row per page attempt that ended a retry loop."""
    register(spark, source)
    return _with_page_id(spark.read.format(source.name()).options(**{k: str(v) for k, v in options.items()}).load())


_PAGE_FIELDS = (
    ("request_id", "int64"), ("symbol", "string"), ("date_from", "date32"), ("date_to", "date32"),
    ("page_offset", "int64"), ("page_limit", "int32"), ("attempt", "int32"), ("status", "int32"), ("body", "string"),
)
# Pages handed to Arrow at a time: bounds a task's memory however long a request's chain is.
_PAGES_PER_BATCH = 256


def fetch_requests(requests: DataFrame, client: type[EodRestReader] = EodRestReader, **options) -> DataFrame:
    """Fetch the pages of every row of a request table on the executors, one row per page as ``read_pages``.

    ``requests`` holds request_id, symbol, date_from, date_to (dates or ISO
    text), limit and, to go on with a stopped fetch, offset.  Its rows are hash-partitioned on request_id into
    ``max_partitions`` tasks (default: the cluster's cores; lower it to stay
    under the API's rate limit), and each task pages through its requests
    with the same client as the data source.  The request list never passes
    through the driver, and a task holds one small batch of pages at a time;
    a request's pages are fetched in order because each offset depends on the
    page before, so keep date windows short enough that no request is huge.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    opts = {k: str(v) for k, v in options.items()}
    n = int(opts.get("max_partitions", requests.sparkSession.sparkContext.defaultParallelism))
    reqs = requests.select(
        F.col("request_id").cast("bigint"), F.col("symbol").cast("string"), F.col("date_from").cast("string"),
        F.col("date_to").cast("string"), F.col("limit").cast("int"),
        (F.col("offset") if "offset" in requests.columns else F.lit(0)).cast("bigint").alias("offset"),
    ).repartition(n, "request_id")

    def fetch(batches):
        import pyarrow as pa

        schema = pa.schema([(name, getattr(pa, kind)()) for name, kind in _PAGE_FIELDS])
        reader = client(opts, None)
        transport = reader.transport()

        def to_batch(rows):
            return pa.RecordBatch.from_arrays([pa.array(col, type=f.type) for col, f in zip(zip(*rows), schema)], schema=schema)

        for batch in batches:
            todo = [Request(r["request_id"], r["symbol"], r["date_from"], r["date_to"], r["limit"], r["offset"]) for r in batch.to_pylist()]
            chunk = []
            for row in reader.follow(transport, todo):
                chunk.append(row)
                if len(chunk) >= _PAGES_PER_BATCH:
                    yield to_batch(chunk)
                    chunk = []
            if chunk:
                yield to_batch(chunk)

    return _with_page_id(reqs.mapInArrow(fetch, PAGE_SCHEMA))
