"""Streaming jobs: several micro-batches, arrival order, and restarts from the checkpoint."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from closingbell.operators.landing import latest_bar_per_key
from closingbell.operators.suite import eod_suite, validate
from closingbell.streaming.status_windows import hourly_status_counts, run_status_windows
from closingbell.streaming.upsert_stream import run_upsert
from closingbell.streaming.validate_stream import run_validation_stream
from tests.conftest import normalize, sort_key
from tests.pages_util import body, page, pages_df


def _write_parts(df, folder, parts):
    """Write ``df`` as ``parts`` files, one after another, so the stream sees them in this order."""
    for i, part in enumerate(parts):
        part.coalesce(1).write.mode("append").parquet(folder)
    return folder


def _split(df, n, column):
    return [df.where(F.abs(F.hash(column)) % n == i) for i in range(n)]


def _same(a, b):
    assert sorted(normalize(a.collect()), key=sort_key) == sorted(normalize(b.collect()), key=sort_key)


def test_stream_validation_equals_batch_across_batches_and_restart(spark, sf001, tmp_path):
    bars = spark.read.parquet(os.path.join(sf001, "eod_bars.parquet"))
    src = _write_parts(bars, str(tmp_path / "src"), _split(bars, 4, "adj_close"))
    work = str(tmp_path / "work")
    streamed = run_validation_stream(spark, src, work, max_files_per_trigger=1)
    batch = validate(spark.read.parquet(src), eod_suite())
    _same(streamed, batch)
    assert len([d for d in os.listdir(os.path.join(work, "partials")) if d.startswith("epoch=")]) == 4
    _same(run_validation_stream(spark, src, work, max_files_per_trigger=1), batch)


def test_stream_upsert_late_batch_never_wins(spark, sf001, tmp_path):
    raw = spark.read.parquet(os.path.join(sf001, "raw_eod.parquet"))
    newest_first = [raw.where(F.col("landed_at") >= F.lit("2022-01-01")), raw.where(F.col("landed_at") < F.lit("2022-01-01"))]
    src = _write_parts(raw, str(tmp_path / "src"), newest_first)
    work = str(tmp_path / "work")
    expected = latest_bar_per_key(raw).drop("copies")
    _same(run_upsert(spark, src, work, max_files_per_trigger=1), expected)
    _same(run_upsert(spark, src, work, max_files_per_trigger=1), expected)
    quarantine = spark.read.parquet(os.path.join(work, "quarantine"))
    usable = raw.where(F.col("symbol").isNotNull()).count()
    assert quarantine.count() + latest_bar_per_key(raw).agg(F.sum("copies")).first()[0] == raw.count() and usable > 0


def test_status_windows_count_late_pages(spark, tmp_path):
    rows_late = [page(1, 1, 0, 100, "{}", hour=0)]
    rows_early = [page(2, 1, 0, 100, "{}", hour=5), page(3, 1, 0, 100, "{}", status=429, hour=5)]
    src = str(tmp_path / "src")
    _write_parts(None, src, [pages_df(spark, rows_early), pages_df(spark, rows_late)])
    work = str(tmp_path / "work")
    got = run_status_windows(spark, src, work, max_files_per_trigger=1)
    _same(got, hourly_status_counts(spark.read.parquet(src)))
    _same(run_status_windows(spark, src, work, max_files_per_trigger=1), got)
