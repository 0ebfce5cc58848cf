"""Profiles and reports over EOD tables: columns, symbols, keys and schemas.

Each report is one aggregation (partial per task, then a small merge) or a
join on symbol; none collects rows on the driver except schema reports, which
read only ``df.schema``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.functions.dates import date_format_class, names_real_date
from closingbell.functions.missing import missing
from closingbell.schema import EOD_COLUMNS, is_float_type, type_name


def distinct_values(df: DataFrame, column: str = "symbol") -> DataFrame:
    """Distinct values of a column, compared exactly, NULL included once."""
    return df.select(F.col(f"`{column}`")).distinct()


def _unpivot(agg: DataFrame, rows: Sequence[Column]) -> DataFrame:
    return agg.select(F.inline(F.array(*rows)))


def column_profile(df: DataFrame) -> DataFrame:
    """Per stored column: position, name, type, non-missing values and the table's row count.

    One aggregation computes all counts, then the single result row is unpivoted.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__n")]
    aggs += [F.count_if(~missing(F.col(f"`{f.name}`"), f.dataType)).alias(f"__p{i}") for i, f in enumerate(fields)]
    rows = [
        F.struct(
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(type_name(f.dataType)).alias("data_type"),
            F.col(f"__p{i}").alias("non_missing"),
            F.col("__n").alias("row_count"),
        )
        for i, f in enumerate(fields)
    ]
    return _unpivot(df.agg(*aggs), rows)


def missing_value_profile(df: DataFrame) -> DataFrame:
    """Per column: NULLs and NaNs counted separately (NaN only in floating-point columns)."""
    fields = df.schema.fields
    aggs = []
    rows = []
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"__z{i}"))
        nan = F.count_if(F.isnan(c)) if is_float_type(f.dataType) else F.lit(0).cast("bigint")
        aggs.append(nan.alias(f"__q{i}"))
        rows.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"__z{i}").alias("null_count"),
                F.col(f"__q{i}").alias("nan_count"),
                (F.col(f"__z{i}") + F.col(f"__q{i}")).alias("missing_count"),
            )
        )
    return _unpivot(df.agg(*aggs), rows)


def symbol_coverage(df: DataFrame) -> DataFrame:
    """Per non-NULL symbol: bars, distinct non-NULL dates, first and last date."""
    return (
        df.where(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("bars"),
            F.count_distinct("date").alias("dates"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def _schema_rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def columns_match_report(spark: SparkSession, tables: Mapping[str, DataFrame], column_set: Sequence[str] = EOD_COLUMNS) -> DataFrame:
    """Per table: do its column names equal ``column_set`` (exact, any order); absent and extra names."""
    wanted = set(column_set)
    rows = []
    for name, df in tables.items():
        have = set(df.columns)
        absent = sorted(wanted - have)
        extra = sorted(have - wanted)
        rows.append((name, not absent and not extra, ",".join(absent), ",".join(extra)))
    return _schema_rows(spark, rows, "table_name string, success boolean, missing_columns string, extra_columns string")


def column_type_report(spark: SparkSession, df: DataFrame, expected: Mapping[str, str]) -> DataFrame:
    """Per expected column: expected and stored type names, success when equal (no widening)."""
    stored = {f.name: type_name(f.dataType) for f in df.schema.fields}
    rows = [(c, t, stored.get(c), stored.get(c) == t) for c, t in expected.items()]
    return _schema_rows(spark, rows, "column_name string, expected_type string, observed_type string, success boolean")


def schema_compare(spark: SparkSession, current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Per column name in either schema: the two stored types and whether they are the same."""
    a = {f.name: type_name(f.dataType) for f in current.schema.fields}
    b = {f.name: type_name(f.dataType) for f in legacy.schema.fields}
    names = list(a) + [n for n in b if n not in a]
    rows = [(n, a.get(n), b.get(n), n in a and n in b and a[n] == b[n]) for n in names]
    return _schema_rows(spark, rows, "column_name string, current_type string, legacy_type string, same boolean")


# Relative standard deviation for HyperLogLog++ estimates: 0.01 puts 5% at five sigma,
# well inside a 95% bound for any input.
APPROX_RSD = 0.01


def approx_distinct(df: DataFrame, column: str = "symbol", rsd: float = APPROX_RSD) -> DataFrame:
    """Exact row count and a HyperLogLog++ estimate of distinct non-NULL values: one pass, fixed memory."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.col(f"`{column}`"), rsd).cast("double").alias("distinct_estimate"),
    )


def _key_hash(columns: Sequence[str]) -> Column:
    """A 64-bit hash of a key tuple in which NULL is a value of its own."""
    parts = []
    for c in columns:
        col = F.col(f"`{c}`")
        parts += [col.isNull(), F.coalesce(col.cast("string"), F.lit(""))]
    return F.xxhash64(*parts)


def approx_duplicate_keys(df: DataFrame, keys: Sequence[str] = ("date", "symbol"), rsd: float = APPROX_RSD) -> DataFrame:
    """Exact rows, estimated distinct keys (NULLs count as values) and the repeat ratio."""
    agg = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(_key_hash(keys), rsd).cast("double").alias("keys_estimate"),
    )
    return agg.select("rows", "keys_estimate", (F.lit(1.0) - F.try_divide(F.col("keys_estimate"), F.col("rows"))).alias("repeat_ratio"))


def heavy_hitters(df: DataFrame, column: str = "symbol", min_share: float = 0.01) -> DataFrame:
    """Values holding at least ``min_share`` of all rows, with their shares.

    Counts are exact: a grouped count pre-aggregates in every task, so a hot
    value costs one counter per task, and the per-value table is only as large
    as the number of distinct values.  The row total is one counting scan whose
    scalar result becomes a literal of the plan.
    """
    c = F.col(f"`{column}`")
    total = df.count()
    counts = df.where(c.isNotNull()).groupBy(c.alias(column)).agg(F.count(F.lit(1)).alias("__n"))
    shares = counts.select(column, (F.col("__n") / F.lit(float(max(total, 1)))).alias("share_estimate"))
    return shares.where(F.col("share_estimate") >= F.lit(min_share))


# Leading or trailing white space, Unicode-aware.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def canonical_symbol(col: Column) -> Column:
    """Ticker text with surrounding white space removed and letters upper-cased (Unicode mapping)."""
    return F.upper(F.regexp_replace(col, _EDGE_SPACE, ""))


def symbol_variants(df: DataFrame) -> DataFrame:
    """Canonical tickers spelled two or more ways: distinct raw spellings and rows.

    Two-level aggregation: count per raw spelling first (pre-aggregated per
    task, so a hot symbol does not hot-spot), then per canonical form.
    """
    per_spelling = df.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(F.count(F.lit(1)).alias("__n"))
    return (
        per_spelling.groupBy(canonical_symbol(F.col("symbol")).alias("canonical"))
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("__n").alias("rows"))
        .where(F.col("spellings") >= 2)
    )


def date_text_formats(df: DataFrame, column: str = "date") -> DataFrame:
    """Rows per date-text format class, and how many of them name a real date and time."""
    t = F.col(f"`{column}`")
    fmt = date_format_class(t)
    valid = F.when(fmt.isin("null", "other"), F.lit(False)).otherwise(names_real_date(t))
    return df.groupBy(fmt.alias("format")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(valid).alias("valid_rows")
    )


def symbols_not_listed(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Non-NULL bar symbols absent from the listings (exact match), with their row counts.

    Bars are counted per symbol first, so the anti-join sees one row per
    symbol; Spark broadcasts the listings side when its size allows.
    """
    counts = bars.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(F.count(F.lit(1)).alias("rows"))
    return counts.join(listings.select("symbol"), on="symbol", how="left_anti")


def listed_without_bars(listings: DataFrame, bars: DataFrame) -> DataFrame:
    """Listings whose symbol has no bar at all (exact match)."""
    seen = bars.select("symbol").where(F.col("symbol").isNotNull()).distinct()
    return listings.join(seen, on="symbol", how="left_anti").select("symbol", "exchange", "listed_on", "delisted_on")


