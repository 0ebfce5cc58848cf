"""Projections, filters, sorts and the EOD normalization."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closingbell.functions.dates import parse_instant
from closingbell.schema import EOD_COLUMNS, WATCHLIST


def project_eod(df: DataFrame, columns: Sequence[str] = EOD_COLUMNS) -> DataFrame:
    """Keep the EOD columns in fixed order, drop the rest; an absent column is an error.

    Names are compared exactly (Spark itself resolves names case-insensitively).
    """
    absent = [c for c in columns if c not in df.columns]
    if absent:
        raise ValueError(f"columns not found: {', '.join(absent)}")
    return df.select(*[F.col(f"`{c}`") for c in columns])


def normalize_eod(df: DataFrame) -> DataFrame:
    """Normalize records to the typed EOD table: date as a UTC instant, numbers as doubles.

    Nothing is filtered, filled, trimmed or deduplicated.  Date text that is
    not ISO date or date-time fails the job when the rows are computed.
    """
    base = project_eod(df)
    dtypes = dict((f.name, f.dataType) for f in base.schema.fields)
    return base.select(
        parse_instant(F.col("date"), dtypes["date"]).alias("date"),
        F.col("symbol").cast("string").alias("symbol"),
        *[F.col(c).cast("double").alias(c) for c in ("open", "high", "low", "close", "volume", "adj_close")],
    )


def filter_symbols(df: DataFrame, symbols: Sequence[str] = WATCHLIST) -> DataFrame:
    """Rows whose symbol is exactly one of ``symbols``; pushed to the Parquet scan as an IN filter."""
    return df.where(F.col("symbol").isin(list(symbols)))


def _utc_midnight(day: str | date) -> datetime:
    d = date.fromisoformat(day) if isinstance(day, str) else day
    return datetime(d.year, d.month, d.day, tzinfo=timezone.utc)


def filter_date_range(df: DataFrame, start: str | date, end: str | date) -> DataFrame:
    """Rows whose date lies in [start 00:00 UTC, end + 1 day 00:00 UTC): both days whole.

    Literal bounds let Catalyst push the range into the Parquet scan
    (row-group skipping on date).
    """
    lo = _utc_midnight(start)
    hi = _utc_midnight(end) + timedelta(days=1)
    return df.where((F.col("date") >= F.lit(lo)) & (F.col("date") < F.lit(hi)))


def date_symbol_order(full: bool = False) -> list[Column]:
    """Date then symbol ascending, NULLs last; ``full`` breaks ties by the six values (NaN above numbers)."""
    keys = [F.asc_nulls_last("date"), F.asc_nulls_last("symbol")]
    if full:
        keys += [F.asc_nulls_last(c) for c in ("open", "high", "low", "close", "volume", "adj_close")]
    return keys


def sort_date_symbol(df: DataFrame) -> DataFrame:
    """A global sort by date, then symbol (code point order), NULLs last: a range shuffle."""
    return df.orderBy(*date_symbol_order())


def page(df: DataFrame, limit: int = 1000, offset: int = 0) -> DataFrame:
    """Rows offset+1 .. offset+limit in the full date/symbol order (a top-k, not a full sort)."""
    ordered = df.orderBy(*date_symbol_order(full=True))
    if offset:
        ordered = ordered.offset(offset)
    return ordered.limit(limit)


def head(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in the full date/symbol order."""
    return page(df, limit=n, offset=0)
