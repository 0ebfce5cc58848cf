"""Stored layouts of a dataset that let a reader skip most of it: by position, and by symbol or date."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closingbell.operators.transforms import date_symbol_order, filter_date_range, filter_symbols
from closingbell.schema import DEFAULT_WINDOW, WATCHLIST
from closingbell.session import checkpoint_root, prepare_session, run_dir
from closingbell.sources.tables import read_table
from closingbell.sources.versions import TableStore, Version

log = logging.getLogger(__name__)

# monotonically_increasing_id holds the partition above this bit, and the row's number in it below.
_PART_BIT = 33


def store_numbered(bars: DataFrame, store: TableStore) -> Version:
    """Store ``bars`` in full date/symbol order so that any page can be read by its position.

    One sort deals the rows into ordered parts, each a folder; ``parts`` says how many rows lie
    ahead of each.  No task sees more than its part, and only the parts' counts, one row each,
    are put in order in one place.
    """
    base = store.current()
    place = F.monotonically_increasing_id()
    rows = bars.orderBy(*date_symbol_order(full=True)).select(place.alias("place"), "*")
    rows = rows.select(F.shiftright("place", _PART_BIT).cast("int").alias("part"), F.expr(f"place & {(1 << _PART_BIT) - 1}").alias("row"), *bars.columns)
    folder = store.write("rows", rows, partition_by="part")
    counts = bars.sparkSession.read.schema(rows.schema).parquet(f"{store.root}/{folder}").groupBy("part").agg(F.count("*").alias("rows"))
    ahead = F.sum("rows").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = counts.select("part", "rows", F.coalesce(ahead, F.lit(0)).alias("first"))
    return store.publish(base, {"rows": [folder], "parts": [store.write("parts", parts.coalesce(1))]})


def _stored_rows(store: TableStore, schema) -> DataFrame:
    ddl = ", ".join(["part int", "row bigint", *[f"`{f.name}` {f.dataType.simpleString()}" for f in schema]])
    return store.read("rows", ddl)


def numbered_rows(store: TableStore, schema) -> DataFrame:
    """All stored rows with their ``position``, from 0 without gaps."""
    parts = F.broadcast(store.read("parts", "part int, rows bigint, first bigint").select("part", "first"))
    return _stored_rows(store, schema).join(parts, "part").select((F.col("first") + F.col("row")).alias("position"), *schema.fieldNames())


def stored_page(store: TableStore, schema, limit: int, offset: int) -> DataFrame:
    """The rows at positions ``offset`` to ``offset + limit - 1``, in order; only the parts that hold them are read."""
    parts = store.read("parts", "part int, rows bigint, first bigint")
    held = parts.where((F.col("first") < offset + limit) & (F.col("first") + F.col("rows") > offset)).collect()
    rows = _stored_rows(store, schema)
    position = F.col("row") + F.coalesce(*[F.when(F.col("part") == p["part"], p["first"]) for p in held], F.lit(0))
    pages = rows.where(F.col("part").isin([p["part"] for p in held])).select(position.alias("position"), *schema.fieldNames())
    return pages.where(F.col("position").between(offset, offset + limit - 1)).orderBy("position")


def numbered_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """eod_bars stored in its sorted order, each row with its position."""
    prepare_session(spark)
    bars, store = read_table(spark, base_dir, "eod_bars"), TableStore(spark, run_dir(spark, "numbered"))
    store_numbered(bars, store)
    return numbered_rows(store, bars.schema)


# Bits of each coordinate on the curve.
_BITS = 10


def _coordinate(df: DataFrame, key: Column, name: str) -> DataFrame:
    """A number below 2**_BITS for each value of ``key``, in its order, so that each number has a like share of the rows."""
    counts = df.where(key.isNotNull()).groupBy(key.alias("__key")).agg(F.count("*").alias("__n"))
    everything = Window.orderBy("__key").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ahead = F.coalesce(F.sum("__n").over(Window.orderBy("__key").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return counts.select("__key", F.floor(ahead * (1 << _BITS) / F.sum("__n").over(everything)).alias(name))


def on_curve(bars: DataFrame) -> DataFrame:
    """Add ``curve``: the place of a row's symbol and day on a curve that keeps both close together.

    The bits of the two ranks alternate, so rows near each other on the curve are near in both.
    Ranks are by rows, not by values: a crowded stretch of symbols gets finer steps.  Ordered in
    one place are only the distinct symbols and days.
    """
    day = F.to_date("date")
    by_symbol, by_day = _coordinate(bars, F.col("symbol"), "__s"), _coordinate(bars, day, "__d")
    placed = bars.join(by_symbol.withColumnRenamed("__key", "__symbol"), F.col("symbol") == F.col("__symbol"), "left")
    placed = placed.join(by_day.withColumnRenamed("__key", "__day"), day == F.col("__day"), "left")
    bits = [F.shiftleft(F.shiftright(F.coalesce(c, F.lit(0)), i).bitwiseAND(1), 2 * i + at) for i in range(_BITS) for at, c in enumerate((F.col("__d"), F.col("__s")))]
    return placed.select(*bars.columns, sum(bits[1:], bits[0]).alias("curve"))


def store_for_both_filters(bars: DataFrame, store: TableStore, rows_per_file: int = 1_000_000, least_files: int = 128) -> Version:
    """Store ``bars`` along the curve, so that Parquet's statistics let both a symbol and a date filter skip most files.

    ``extents`` keeps the range of symbols and dates of each file.
    """
    base = store.current()
    files = max(least_files, -(-bars.count() // rows_per_file))
    order = ("curve", "symbol", "date")
    folder = store.write("bars", on_curve(bars).repartitionByRange(files, *order).sortWithinPartitions(*order).drop("curve"))
    stored = bars.sparkSession.read.schema(bars.schema).parquet(f"{store.root}/{folder}")
    extents = stored.groupBy(F.col("_metadata.file_name").alias("file")).agg(
        F.count("*").alias("rows"), F.min("symbol").alias("first_symbol"), F.max("symbol").alias("last_symbol"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    return store.publish(base, {"bars": [folder], "extents": [store.write("extents", extents.coalesce(1))]})


def skipped_share(store: TableStore, may_match: Column) -> float:
    """The share of the stored rows in files whose extent rules out a match."""
    rows = F.col("rows")
    share = store.read("extents").agg(F.sum(F.when(F.coalesce(may_match, F.lit(False)), 0).otherwise(rows)) / F.sum(rows)).first()[0]
    return float(share or 0)


def may_hold_symbols(symbols: Sequence[str]) -> Column:
    return F.exists(F.array(*map(F.lit, symbols)), lambda s: s.between(F.col("first_symbol"), F.col("last_symbol")))


def may_hold_dates(start: str, end: str) -> Column:
    return (F.to_date("last_date") >= F.lit(start).cast("date")) & (F.to_date("first_date") <= F.lit(end).cast("date"))


def bars_for_both_filters(spark: SparkSession, base_dir: str) -> DataFrame:
    """eod_bars stored for lookups by symbol and by date; both are tried, and what they skip is reported."""
    prepare_session(spark)
    checkpoint_root(spark)
    source, store = read_table(spark, base_dir, "eod_bars"), TableStore(spark, run_dir(spark, "both-filters"))
    store_for_both_filters(source, store)
    bars = store.read("bars", source.schema)
    lookups = {
        "symbols": (filter_symbols(bars), may_hold_symbols(WATCHLIST)), "dates": (filter_date_range(bars, *DEFAULT_WINDOW), may_hold_dates(*DEFAULT_WINDOW)),
    }
    for name, (found, may_match) in lookups.items():
        log.info("lookup by %s: %d rows, %.0f %% of the store skipped", name, found.count(), 100 * skipped_share(store, may_match))
    return bars
