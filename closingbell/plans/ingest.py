"""Ingest jobs: response pages or landed raw records into the stored EOD table.

Every job checks its input with a cheap action before it writes, because an
overwrite clears the target as soon as the writing job starts: a failed fetch
or a bad date must never replace good data.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.functions.dates import try_parse_instant
from closingbell.operators.fetch import completed_pages, resume_points
from closingbell.operators.landing import rejected_rows, usable_landed_rows
from closingbell.operators.transforms import normalize_eod, sort_date_symbol
from closingbell.schema import EOD_COLUMNS
from closingbell.sources.pages import counted_attempts, page_summaries, records_of
from closingbell.sources.parquet import write_parquet
from closingbell.sources.rest import fetch_requests

log = logging.getLogger(__name__)


class IngestError(RuntimeError):
    """The fetched input cannot be ingested; nothing was written."""


@dataclass
class IngestStats:
    pages: int
    records: int


def gate_pages(pages: DataFrame) -> IngestStats:
    """Check every counted page before anything is written.

    One aggregation over the counted attempts' summaries returns a single
    row.  A bad page raises an error naming its HTTP status (never a key or
    body); so does a fetch whose pages are all empty.
    """
    s = page_summaries(counted_attempts(pages))
    row = s.agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(~F.col("good")).alias("bad"),
        F.min_by(F.struct("status", "reason"), F.when(~F.col("good"), F.col("page_id"))).alias("first_bad"),
        F.coalesce(F.sum("n_records"), F.lit(0)).alias("records"),
    ).first()
    if row["bad"]:
        fb = row["first_bad"]
        raise IngestError(f"API request failed: status {fb['status']} ({fb['reason']}) on {row['bad']} page(s)")
    if row["records"] == 0:
        raise IngestError("no records fetched: every counted page is empty")
    log.info("Successfully fetched %d records in %d pages", row["records"], row["pages"])
    return IngestStats(int(row["pages"]), int(row["records"]))


def page_records(pages: DataFrame, gated: bool = False) -> DataFrame:
    """The normalized EOD rows of the counted attempts, unsorted; records repeated across requests stay.

    Pages that fail the gate contribute nothing; with ``gated`` the caller has
    already checked that every counted page is good, and the check is skipped.
    """
    return normalize_eod(records_of(counted_attempts(pages), keep=(), good_only=not gated))


def ingest_pages(pages: DataFrame, target: str) -> IngestStats:
    """Gate, decode, normalize and sort the counted pages, then write them as Parquet at ``target``.

    The decoded rows are persisted while they are sorted and written: the
    range partitioning of a global sort samples its input first, and the
    bodies are then decoded once instead of twice.
    """
    stats = gate_pages(pages)
    rows = page_records(pages, gated=True).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_parquet(sort_date_symbol(rows), target)
    finally:
        rows.unpersist()
    return stats


def resumed_pages(pages: DataFrame, folder: str, **fetch_options) -> DataFrame:
    """All pages of an ingest that stopped midway, ready for ``ingest_pages``.

    Completed pages come from ``pages``, the record of what was fetched; only the rest is
    fetched, from each unfinished request's next offset on, and kept in ``folder``, so that
    later steps don't fetch it again.
    """
    todo = resume_points(pages).withColumnsRenamed({"page_limit": "limit", "next_offset": "offset"})
    write_parquet(fetch_requests(todo, **fetch_options), folder)
    fetched = pages.sparkSession.read.parquet(folder)
    done = pages.join(completed_pages(pages).select("page_id"), "page_id", "left_semi")
    return done.select(fetched.columns).unionByName(fetched)


def ingest_records(raw: DataFrame, target: str, quarantine: str) -> None:
    """Write landed raw records as the sorted, typed EOD table, and those with unreadable date text, unchanged, to ``quarantine``.

    Each row goes to exactly one of the two; a NULL date is readable.
    """
    readable = F.lit(True)
    if dict(raw.dtypes).get("date") == "string":
        readable = F.col("date").isNull() | try_parse_instant(F.col("date")).isNotNull()
    write_parquet(raw.where(~readable), quarantine)
    write_parquet(sort_date_symbol(normalize_eod(raw.where(readable))), target)


def quarantine_records(raw: DataFrame, accepted_target: str, rejected_target: str) -> None:
    """Write keyable raw rows, normalized, to the EOD table and the others, with reasons, to a quarantine.

    The two outputs partition the input: a row is rejected exactly when it
    has no usable key, so every input row lands in exactly one of them.
    """
    write_parquet(usable_landed_rows(raw).select(*EOD_COLUMNS), accepted_target)
    write_parquet(rejected_rows(raw), rejected_target)
