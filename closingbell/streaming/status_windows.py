"""Fetch attempts per hour and status, counted while pages arrive as a stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.session import prepare_session, run_dir
from closingbell.sources.tables import table_path
from closingbell.streaming.runner import latest_by_epoch, read_epochs, read_stream, run_until_caught_up, write_epoch

WINDOW_DDL = "window_start timestamp, status int, attempts bigint"


def hourly_status_counts(pages: DataFrame) -> DataFrame:
    """Attempts per one-hour tumbling window of fetched_at (UTC, aligned to the hour) and status.

    No watermark is set: a page arriving days late still counts in its own
    hour.  The state is one counter per (hour, status), which grows with the
    time span covered, not with the number of pages.
    """
    return (
        pages.groupBy(F.window("fetched_at", "1 hour").alias("w"), "status")
        .agg(F.count(F.lit(1)).alias("attempts"))
        .select(F.col("w.start").alias("window_start"), "status", "attempts")
    )


def run_status_windows(spark: SparkSession, pages_path: str, work: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) the windowed count over the pages at ``pages_path``; return the final counts.

    Updated counters of each micro-batch are appended to a change log by
    epoch; the final table is each counter's latest value.
    """
    prepare_session(spark)
    changes = os.path.join(work, "changes")
    counts = hourly_status_counts(read_stream(spark, pages_path, max_files_per_trigger))
    writer = counts.writeStream.outputMode("update").foreachBatch(lambda df, e: write_epoch(df, changes, e))
    run_until_caught_up(writer, os.path.join(work, "checkpoint"))
    return latest_by_epoch(read_epochs(spark, changes, WINDOW_DDL), ["window_start", "status"], ["attempts"])


def streamed_status_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly attempt counts per status of api_pages, computed as a stream."""
    return run_status_windows(spark, table_path(base_dir, "api_pages"), run_dir(spark, "fetch_status_windows"))
