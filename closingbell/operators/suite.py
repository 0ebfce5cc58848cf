"""Running check suites: one fused aggregation per scan, one result row per check.

``validate`` plans a suite as at most ``1 + k`` scans of the input, where k is
the number of compound-unique checks:

* one aggregation computes the row count and, for every row-level check, its
  ignored and unexpected counts (partial aggregation per task, then a single
  tiny final merge: no shuffle of data rows);
* each compound-unique check groups the key columns only (a hash shuffle of
  the key with map-side pre-counting), then sums the group sizes;
* schema-level checks are settled from ``df.schema`` and ride along as
  literal rows.

With ``by`` the same plan runs per batch (for example per trading day): every
aggregation is grouped by the batch columns instead of global.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closingbell.functions.missing import missing
from closingbell.operators.checks import (
    Check,
    ColumnsMatchSet,
    CompoundUnique,
    InSet,
    NotNull,
    OfType,
    PairGreater,
    RowCountBetween,
)
from closingbell.schema import EOD_COLUMNS, WATCHLIST

RESULT_FIELDS: tuple[str, ...] = (
    "check_id",
    "check_type",
    "check_columns",
    "success",
    "element_count",
    "missing_count",
    "unexpected_count",
    "unexpected_percent",
    "observed_value",
)

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("check_id", T.IntegerType()),
        T.StructField("check_type", T.StringType()),
        T.StructField("check_columns", T.StringType()),
        T.StructField("success", T.BooleanType()),
        T.StructField("element_count", T.LongType()),
        T.StructField("missing_count", T.LongType()),
        T.StructField("unexpected_count", T.LongType()),
        T.StructField("unexpected_percent", T.DoubleType()),
        T.StructField("observed_value", T.StringType()),
    ]
)


def eod_suite(
    date_type: str = "timestamp",
    volume_type: str = "double",
    symbols: Sequence[str] = WATCHLIST,
    or_equal: bool = False,
) -> list[Check]:
    """The 18-check EOD suite.

    The default expects zoned timestamps and double volume; the notebook
    variant is ``eod_suite("timestamp_ntz", "bigint")``.  ``or_equal`` relaxes
    check 15 to high >= low so that flat bars pass.
    """
    return [
        ColumnsMatchSet(EOD_COLUMNS),
        NotNull("date"),
        NotNull("symbol"),
        NotNull("open"),
        NotNull("close"),
        NotNull("volume"),
        OfType("date", date_type),
        OfType("symbol", "string"),
        OfType("open", "double"),
        OfType("high", "double"),
        OfType("low", "double"),
        OfType("close", "double"),
        OfType("adj_close", "double"),
        OfType("volume", volume_type),
        PairGreater("high", "low", or_equal),
        CompoundUnique(("date", "symbol")),
        RowCountBetween(1, None),
        InSet("symbol", tuple(symbols)),
    ]


def number_checks(checks: Iterable[Check] | Iterable[tuple[int, Check]]) -> list[tuple[int, Check]]:
    """Give checks ids 1..n (or keep given ids) and drop repeats, keeping the lowest id."""
    items = list(checks)
    if items and isinstance(items[0], Check):
        pairs = list(enumerate(items, start=1))
    else:
        pairs = [(int(i), c) for i, c in items]
    seen: set[Check] = set()
    kept = []
    for cid, chk in sorted(pairs, key=lambda p: p[0]):
        if chk in seen:
            continue
        seen.add(chk)
        kept.append((cid, chk))
    return kept


def _result_struct(
    cid: int,
    chk: Check,
    success: Column,
    element: Column | None = None,
    missing_: Column | None = None,
    unexpected: Column | None = None,
    observed: Column | None = None,
) -> Column:
    null_long = F.lit(None).cast("bigint")
    if element is None:
        pct = F.lit(None).cast("double")
        element = missing_ = unexpected = null_long
    else:
        pct = F.try_divide(F.lit(100.0) * unexpected.cast("double"), (element - missing_).cast("double"))
    return F.struct(
        F.lit(cid).cast("int").alias("check_id"),
        F.lit(chk.check_type).alias("check_type"),
        F.lit(chk.check_columns()).cast("string").alias("check_columns"),
        success.cast("boolean").alias("success"),
        element.cast("bigint").alias("element_count"),
        missing_.cast("bigint").alias("missing_count"),
        unexpected.cast("bigint").alias("unexpected_count"),
        pct.alias("unexpected_percent"),
        (observed if observed is not None else F.lit(None)).cast("string").alias("observed_value"),
    )


def _absent_struct(cid: int, chk: Check, absent: list[str]) -> Column:
    return _result_struct(cid, chk, F.lit(False), observed=F.lit("absent column: " + ",".join(absent)))


def incomparable_result(cid: int, chk: Check, schema: T.StructType) -> Column:
    """The failed result of a check whose values have no common order; it judges no rows."""
    types = ",".join(schema[c].dataType.simpleString() for c in chk.columns())
    return _result_struct(cid, chk, F.lit(False), observed=F.lit("types that can't be compared: " + types))


def validate(
    df: DataFrame,
    checks: Iterable[Check] | Iterable[tuple[int, Check]],
    by: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run checks on ``df``; one row per check (per batch with ``by``), no early stop.

    ``by`` maps output column names to the columns that define batches, e.g.
    ``{"batch_date": "date"}``.  A check on an absent column becomes a failed
    row and does not stop the others.
    """
    schema = df.schema
    numbered = number_checks(checks)
    by = dict(by or {})
    by_alias = {out: f"__by{i}" for i, out in enumerate(by)}
    data = df.select("*", *[F.col(f"`{src}`").alias(by_alias[out]) for out, src in by.items()]) if by else df
    group_cols = [F.col(a) for a in by_alias.values()]

    aggs: list[Column] = [F.count(F.lit(1)).alias("__n")]
    structs: list[Column] = []
    n = F.col("__n")
    unique_checks: list[tuple[int, CompoundUnique]] = []
    for cid, chk in numbered:
        absent = chk.absent(schema)
        if absent:
            structs.append(_absent_struct(cid, chk, absent))
        elif chk.level == "schema":
            ok, observed = chk.evaluate(schema)
            structs.append(_result_struct(cid, chk, F.lit(ok), observed=F.lit(observed)))
        elif chk.level == "table":
            structs.append(_result_struct(cid, chk, chk.success(n), observed=n.cast("string")))
        elif chk.incomparable(schema):
            structs.append(incomparable_result(cid, chk, schema))
        elif chk.level == "row":
            ignored, unexpected = chk.predicates(schema)
            aggs.append(F.count_if(ignored).alias(f"__m{cid}"))
            aggs.append(F.count_if(~ignored & F.coalesce(unexpected, F.lit(False))).alias(f"__u{cid}"))
            u = F.col(f"__u{cid}")
            structs.append(_result_struct(cid, chk, u == 0, n, F.col(f"__m{cid}"), u))
        elif chk.level == "group":
            unique_checks.append((cid, chk))
        else:
            raise ValueError(f"unsupported check: {chk!r}")

    out_by = [F.col(a).alias(out) for out, a in by_alias.items()]
    parts: list[DataFrame] = []
    if structs:
        agg = data.groupBy(*group_cols).agg(*aggs) if by else data.agg(*aggs)
        parts.append(agg.select(*out_by, F.inline(F.array(*structs))))
    for cid, chk in unique_checks:
        parts.append(_unique_result(data, schema, cid, chk, list(by_alias.values()), out_by))
    result = reduce(lambda a, b: a.unionByName(b), parts)
    return result.orderBy(*[F.asc_nulls_last(o) for o in by], "check_id")


def _all_key_parts_missing(schema: T.StructType, keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [missing(F.col(f"`{k}`"), schema[k].dataType) for k in keys])


def _unique_result(
    data: DataFrame,
    schema: T.StructType,
    cid: int,
    chk: CompoundUnique,
    batch_aliases: list[str],
    out_by: list[Column],
) -> DataFrame:
    keys = list(chk.columns())
    counts = data.groupBy(*batch_aliases, *[F.col(f"`{k}`") for k in keys]).agg(
        F.count(F.lit(1)).alias("__c")
    )
    ignored = _all_key_parts_missing(schema, keys)
    c = F.col("__c")
    sums = [
        F.sum(c).alias("__n"),
        F.sum(F.when(ignored, c).otherwise(0)).alias("__m"),
        F.sum(F.when(~ignored & (c > 1), c).otherwise(0)).alias("__u"),
    ]
    agg = counts.groupBy(*batch_aliases).agg(*sums) if batch_aliases else counts.agg(*sums)
    zero = F.lit(0).cast("bigint")
    n, m, u = (F.coalesce(F.col(x), zero) for x in ("__n", "__m", "__u"))
    return agg.select(*out_by, F.inline(F.array(_result_struct(cid, chk, u == 0, n, m, u))))


def summarize(results: DataFrame) -> DataFrame:
    """passed = checks that succeeded, total = checks run, success = every check succeeded."""
    return results.agg(
        F.count_if(F.col("success")).alias("passed"),
        F.count(F.lit(1)).alias("total"),
        F.coalesce(F.bool_and(F.col("success")), F.lit(True)).alias("success"),
    )


def failed_checks(results: DataFrame) -> DataFrame:
    """The result rows of failed checks, columns unchanged."""
    return results.where(~F.col("success"))


def with_failed_checks(df: DataFrame, checks: Iterable[Check] | Iterable[tuple[int, Check]]) -> DataFrame:
    """``df`` with ``check_ids``: the row- and group-level checks that find each row unexpected, ascending.

    One scan judges the row-level checks; compound-unique checks first find
    their repeated keys by an aggregation of the key columns and join them
    back with NULL-safe equality.  Checks on absent columns, or on types that
    can't be compared, name no rows.
    """
    schema = df.schema
    data = df
    flags: list[Column] = []
    for cid, chk in number_checks(checks):
        if chk.level in ("schema", "table") or chk.absent(schema) or chk.incomparable(schema):
            continue
        if chk.level == "row":
            ignored, unexpected = chk.predicates(schema)
            flags.append(F.when(~ignored & F.coalesce(unexpected, F.lit(False)), F.lit(cid)))
        elif chk.level == "group":
            keys = list(chk.columns())
            aliases = [f"__k{cid}_{i}" for i in range(len(keys))]
            ignored = _all_key_parts_missing(schema, keys)
            repeated = (
                df.groupBy(*[F.col(f"`{k}`") for k in keys])
                .agg(F.count(F.lit(1)).alias("__c"))
                .where((F.col("__c") > 1) & ~ignored)
                .select(*[F.col(f"`{k}`").alias(a) for k, a in zip(keys, aliases)], F.lit(True).alias(f"__dup{cid}"))
            )
            cond = [data[f"`{k}`"].eqNullSafe(repeated[a]) for k, a in zip(keys, aliases)]
            data = data.join(repeated, on=cond, how="left").drop(*aliases)
            flags.append(F.when(F.coalesce(F.col(f"__dup{cid}"), F.lit(False)), F.lit(cid)))
    failed = F.filter(F.array(*flags), lambda x: x.isNotNull()) if flags else F.array().cast("array<int>")
    return data.select(*[F.col(f"`{c}`") for c in df.columns], failed.alias("check_ids"))


def unexpected_rows(df: DataFrame, checks: Iterable[Check] | Iterable[tuple[int, Check]]) -> DataFrame:
    """The offending input rows of every row- and group-level check, tagged by check_id.

    Repeated input rows give repeated output rows.
    """
    return with_failed_checks(df, checks).select(F.explode("check_ids").alias("check_id"), *[F.col(f"`{c}`") for c in df.columns])


__all__ = [
    "RESULT_FIELDS",
    "RESULT_SCHEMA",
    "eod_suite",
    "failed_checks",
    "number_checks",
    "summarize",
    "unexpected_rows",
    "validate",
    "with_failed_checks",
]
