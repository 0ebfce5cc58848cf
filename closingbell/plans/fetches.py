"""Jobs over the recorded API response pages (api_pages)."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.functions.dates import calendar_day, parse_instant
from closingbell.operators import fetch, reconcile, transforms
from closingbell.plans.ingest import ingest_pages
from closingbell.plans.validate import reported_validation
from closingbell.session import prepare_session, run_dir
from closingbell.sources import pages as P
from closingbell.sources.parquet import scan_parquet
from closingbell.sources.tables import read_table

log = logging.getLogger(__name__)


def _pages(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, base_dir, "api_pages")


def _decoded_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """api_pages for jobs that decode bodies: a narrow scan is spread over the cores first."""
    return P.spread(_pages(spark, base_dir))


def pages_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest api_pages into the sorted EOD table, write it, and read it back in order."""
    target = os.path.join(run_dir(spark, "eod_ingest"), "eod")
    ingest_pages(_decoded_pages(spark, base_dir), target)
    return transforms.sort_date_symbol(scan_parquet(spark, target))


def pages_ingest_validated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest api_pages, then run the 18-check EOD suite on the stored result."""
    target = os.path.join(run_dir(spark, "ingest_then_validate"), "eod")
    ingest_pages(_decoded_pages(spark, base_dir), target)
    return reported_validation(spark, target)


def gate_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every api_pages attempt that fails the gate, with the reason."""
    return P.gate_failures(_decoded_pages(spark, base_dir))


def envelope_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of every good attempt, one row each, under the declared record schema."""
    return P.records_of(_decoded_pages(spark, base_dir), keep=("page_id",), good_only=False)


def inferred_record_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records as a table with the union of their keys as columns and inferred types."""
    return P.records_to_table(_decoded_pages(spark, base_dir))


def record_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date text of every record and its UTC instant; other text fails the job."""
    r = P.records_of(_decoded_pages(spark, base_dir), keep=("page_id",))
    return r.select("page_id", "position", F.col("date").alias("date_text"), parse_instant(F.col("date")).alias("date"))


def record_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date text of every record and the calendar date written in it."""
    r = P.records_of(_decoded_pages(spark, base_dir), keep=("page_id",))
    return r.select("page_id", "position", F.col("date").alias("date_text"), calendar_day(F.col("date")).alias("day"))


def attempt_record_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records each attempt delivered."""
    return P.record_counts(_decoded_pages(spark, base_dir))


def record_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys found in records, with counts and JSON value types."""
    return P.record_key_profile(_decoded_pages(spark, base_dir))


def status_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attempts, distinct pages and fetch times per (run_id, status)."""
    return fetch.fetch_status_summary(_pages(spark, base_dir))


def request_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Announced against received record totals per request."""
    return fetch.fetch_completeness(_decoded_pages(spark, base_dir))


def request_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of requests of one run and symbol with overlapping windows."""
    return fetch.overlapping_windows(_pages(spark, base_dir))


def replayed_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records a paging client reaches by following each request from offset 0."""
    return fetch.paged_replay(_decoded_pages(spark, base_dir))


def resume_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each unfinished request, the offset from which fetching must resume."""
    return fetch.resume_points(_decoded_pages(spark, base_dir))


def _followed(pages: DataFrame) -> DataFrame:
    """The pages that a client reaches; requests that it can't finish are reported as failed."""
    followed = fetch.followed_pages(pages)
    failed = followed.where("not request_complete").select("request_id").distinct()
    examples = [r["request_id"] for r in failed.orderBy("request_id").take(5)]
    if examples:
        log.error("%d request(s) failed: fetched in part only, such as %s", failed.count(), examples)
    return followed


def requested_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every request of api_pages fetched to its end, one row a page, incomplete requests marked."""
    pages = _decoded_pages(spark, base_dir)
    return fetch.scanned_pages(pages, _followed(pages))


def requested_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """The bars that a client gets for every request of api_pages, those of incomplete requests marked."""
    pages = _decoded_pages(spark, base_dir)
    return fetch.scanned_bars(pages, _followed(pages))


def delivered_not_stored(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bars delivered in api_pages that eod_bars lacks or holds with other values."""
    delivered = reconcile.delivered_bars(_decoded_pages(spark, base_dir))
    return reconcile.unconfirmed_bars(delivered, read_table(spark, base_dir, "eod_bars"))


def inferred_record_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns and types of the table that holds all delivered records."""
    return P.record_schema(_decoded_pages(spark, base_dir))
