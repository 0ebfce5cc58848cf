"""Jobs over the landed raw records (raw_eod)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.operators import adjusting, as_known, history, landing, profiling, running_profile, transforms
from closingbell.plans.ingest import ingest_records, quarantine_records
from closingbell.session import prepare_session, run_dir
from closingbell.sources.parquet import scan_parquet
from closingbell.sources.tables import read_table
from closingbell.sources.versions import TableStore, Version


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, base_dir, "raw_eod")


def raw_symbol_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and a HyperLogLog++ estimate of distinct symbols of raw_eod."""
    return profiling.approx_distinct(_raw(spark, base_dir), "symbol")


def raw_repeat_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, estimated distinct (date, symbol) keys and the repeat ratio of raw_eod."""
    return profiling.approx_duplicate_keys(_raw(spark, base_dir), ("date", "symbol"))


def raw_heavy_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    """Symbols holding at least one percent of raw_eod rows, with their shares."""
    return profiling.heavy_hitters(_raw(spark, base_dir), "symbol", 0.01)


def raw_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eight EOD columns of raw_eod in fixed order, raw types unchanged."""
    return transforms.project_eod(_raw(spark, base_dir))


def raw_latest_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest landed bar per (date, symbol) among usable raw_eod rows, with copies."""
    return landing.latest_bar_per_key(_raw(spark, base_dir))


def raw_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bars of raw_eod landed with differing values."""
    return landing.conflicting_revisions(_raw(spark, base_dir))


def raw_symbol_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickers of raw_eod spelled several ways (case, surrounding blanks)."""
    return profiling.symbol_variants(_raw(spark, base_dir))


def raw_date_formats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date-text format classes of raw_eod with row and valid-row counts."""
    return profiling.date_text_formats(_raw(spark, base_dir), "date")


def raw_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write raw_eod as the typed EOD table, rows with unreadable dates to a quarantine, and read the table back in order."""
    out = run_dir(spark, "eod_ingest_records")
    target = os.path.join(out, "eod")
    ingest_records(_raw(spark, base_dir), target, os.path.join(out, "quarantine"))
    return transforms.sort_date_symbol(scan_parquet(spark, target))


def raw_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split raw_eod into written normalized rows and a written quarantine; returns the quarantine."""
    out = run_dir(spark, "records_quarantine")
    accepted, rejected = os.path.join(out, "eod"), os.path.join(out, "quarantine")
    quarantine_records(_raw(spark, base_dir), accepted, rejected)
    return scan_parquet(spark, rejected)


def raw_bar_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each bar landed in raw_eod, with the time during which it was the latest known."""
    return history.bar_versions(_raw(spark, base_dir))


def add_to_profile(raw: DataFrame, store: TableStore) -> Version:
    """Add a batch of landed records to the stored profile; earlier records aren't read."""
    base = store.current()
    added = store.write("sketches", running_profile.monthly_sketches(raw).coalesce(1))
    return store.publish(base, {"sketches": [*base.tables.get("sketches", []), added]})


def raw_running_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """The profile of raw_eod month by month: all but the latest month first, then that one added."""
    raw, store = _raw(spark, base_dir), TableStore(spark, run_dir(spark, "profile"))
    latest = F.lit(raw.agg(F.trunc(F.max("landed_at"), "month")).first()[0]).cast("timestamp")
    add_to_profile(raw.where(F.col("landed_at") < latest), store)
    add_to_profile(raw.where(F.col("landed_at") >= latest), store)
    return running_profile.profile_by_month(store.read("sketches", running_profile.SKETCH_DDL))


def raw_adjusted_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adjusted closes recomputed from the splits and dividends of raw_eod, beside the delivered ones."""
    return adjusting.adjusted_history(_raw(spark, base_dir))


def raw_known_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each symbol's latest price and trend as known at the end of every day on which raw_eod brought news of it."""
    return as_known.known_by_day(_raw(spark, base_dir))
