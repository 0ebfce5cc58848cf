"""Jobs over the stored EOD datasets (eod_bars, eod_bars_legacy) and the listings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from closingbell.operators import coverage, profiling, transforms
from closingbell.operators.landing import duplicate_key_groups
from closingbell.schema import DEFAULT_LIMIT, DEFAULT_OFFSET, DEFAULT_WINDOW, EOD_COLUMNS
from closingbell.session import checkpoint_root, prepare_session, run_dir
from closingbell.sources.parquet import scan_parquet, write_parquet
from closingbell.sources.tables import read_table, table_path


def _bars(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, base_dir, "eod_bars")


def watchlist_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """eod_bars rows of the seven watchlist symbols (exact match)."""
    return transforms.filter_symbols(_bars(spark, base_dir))


def default_window_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """eod_bars rows of the default request window, both days whole."""
    return transforms.filter_date_range(_bars(spark, base_dir), *DEFAULT_WINDOW)


def sorted_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """eod_bars sorted by date, then symbol, NULLs last."""
    return transforms.sort_date_symbol(_bars(spark, base_dir))


def first_page(spark: SparkSession, base_dir: str) -> DataFrame:
    """One page (limit 1000, offset 0) of eod_bars in full date/symbol order."""
    return transforms.page(_bars(spark, base_dir), DEFAULT_LIMIT, DEFAULT_OFFSET)


def first_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first five rows of eod_bars in full date/symbol order."""
    return transforms.head(_bars(spark, base_dir), 5)


def bar_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct symbol values of eod_bars, NULL included."""
    return profiling.distinct_values(_bars(spark, base_dir), "symbol")


def bar_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per column of eod_bars: position, type, present values and row count."""
    return profiling.column_profile(_bars(spark, base_dir))


def bar_missing_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULLs and NaNs per column of eod_bars."""
    return profiling.missing_value_profile(_bars(spark, base_dir))


def bar_symbol_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bars, distinct dates and date span per symbol of eod_bars."""
    return profiling.symbol_coverage(_bars(spark, base_dir))


def bar_schema_compare(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored column types of eod_bars and eod_bars_legacy side by side."""
    return profiling.schema_compare(spark, _bars(spark, base_dir), read_table(spark, base_dir, "eod_bars_legacy"))


def stored_column_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each stored EOD table has exactly the eight EOD column names."""
    tables = {n: read_table(spark, base_dir, n) for n in ("eod_bars", "eod_bars_legacy", "raw_eod")}
    return profiling.columns_match_report(spark, tables, EOD_COLUMNS)


# Types the default suite expects, per EOD column.
DEFAULT_TYPES = {
    "date": "timestamp",
    "symbol": "string",
    "open": "double",
    "high": "double",
    "low": "double",
    "close": "double",
    "adj_close": "double",
    "volume": "double",
}


def legacy_column_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """eod_bars_legacy's stored types against the default suite's expected types."""
    return profiling.column_type_report(spark, read_table(spark, base_dir, "eod_bars_legacy"), DEFAULT_TYPES)


def legacy_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """eod_bars_legacy with its stored schema, every row and column, nothing cast."""
    prepare_session(spark)
    return scan_parquet(spark, table_path(base_dir, "eod_bars_legacy"))


def bars_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write eod_bars to a fresh Parquet folder (replacing content) and read it back."""
    bars = _bars(spark, base_dir)
    target = os.path.join(run_dir(spark, "parquet_sink"), "eod_bars")
    write_parquet(bars, target)
    return scan_parquet(spark, target)


def repeated_bar_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated (date, symbol) keys of eod_bars and whether their rows disagree."""
    return duplicate_key_groups(_bars(spark, base_dir))


def unlisted_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    """Symbols of eod_bars that symbol_listings does not know, with row counts."""
    return profiling.symbols_not_listed(_bars(spark, base_dir), read_table(spark, base_dir, "symbol_listings"))


def listings_without_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed symbols with no bar in eod_bars."""
    return profiling.listed_without_bars(read_table(spark, base_dir, "symbol_listings"), _bars(spark, base_dir))


def backfill_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date windows to request again: sessions of eod_bars that lack a listed symbol's bar."""
    checkpoint_root(spark)
    return coverage.missing_windows(read_table(spark, base_dir, "symbol_listings"), _bars(spark, base_dir))
