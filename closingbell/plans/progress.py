"""An ingest that can stop anywhere and go on later, storing every page's records once.

Each run adds its records to the store together with the progress of every request, as one
version: either both count or neither does.  The next run starts from that progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.functions.dates import parse_instant
from closingbell.operators.fetch import chain_positions
from closingbell.schema import EOD_COLUMNS
from closingbell.session import prepare_session, run_dir
from closingbell.sources.pages import records_of, spread
from closingbell.sources.tables import read_table
from closingbell.sources.versions import TableStore, Version

PROGRESS_DDL = "request_id bigint, next_offset bigint, complete boolean"
RECORDS_DDL = (
    "request_id bigint, page_offset bigint, position int, run int, date timestamp, symbol string, "
    "open double, high double, low double, close double, volume double, adj_close double"
)


def ingest_further(pages: DataFrame, store: TableStore, stop_at: int | None = None) -> Version:
    """One run: read every unfinished request of ``pages`` on from its next offset, and store what it gives.

    A request's pages follow each other ``page_limit`` apart while they are good and full; a good
    page with fewer records completes it.  With ``stop_at`` the run ends before pages at that
    offset or beyond.  Runs are numbered by the version that they publish.
    """
    base = store.current()
    before = store.read("progress", PROGRESS_DDL, base)
    todo = pages.join(before.where("complete").select("request_id"), "request_id", "left_anti")
    offered = todo if stop_at is None else todo.where(F.col("page_offset") < stop_at)
    chain = chain_positions(offered, before.select("request_id", F.col("next_offset").alias("start")))
    taken = chain.where("reached and good").select("request_id", "page_offset", "page_id", "page_limit", "full")
    bodies = offered.join(taken.select("page_id"), "page_id", "left_semi")
    records = records_of(bodies, keep=("request_id", "page_offset")).select(
        "request_id", "page_offset", "position", F.lit(base.number + 1).alias("run"), parse_instant(F.col("date")).alias("date"), *EOD_COLUMNS[1:]
    )
    moved = taken.groupBy("request_id").agg(
        F.max(F.when(F.col("full"), F.col("page_offset") + F.col("page_limit")).otherwise(F.col("page_offset"))).alias("to"), F.max(~F.col("full")).alias("done")
    )
    known = before.join(moved, "request_id", "full")
    progress = known.select(
        "request_id", F.coalesce("to", "next_offset").alias("next_offset"), (F.coalesce("done", F.lit(False)) | F.coalesce("complete", F.lit(False))).alias("complete")
    )
    stored = store.write("records", records)
    return store.publish(base, {"records": [*base.tables.get("records", []), stored], "progress": [store.write("progress", progress)]})


def ingest_in_two_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """api_pages ingested by a run that stops before offset 200 and one that goes on from there; all stored records."""
    prepare_session(spark)
    pages, store = spread(read_table(spark, base_dir, "api_pages")), TableStore(spark, run_dir(spark, "resumed-ingest"))
    ingest_further(pages, store, stop_at=200)
    ingest_further(pages, store)
    return store.read("records", RECORDS_DDL)
