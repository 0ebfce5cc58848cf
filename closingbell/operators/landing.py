"""Landed raw records: usability, latest landing per key, revisions, merge into stored bars.

Raw records arrive in batches and the same (date, symbol) bar lands many
times.  Every operator here is a grouped aggregation on that key (map-side
pre-aggregation, then one hash shuffle of partial results) or a join on it;
a hot symbol spreads over its many dates, so no single key is hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closingbell.functions.dates import try_parse_instant
from closingbell.functions.missing import missing
from closingbell.schema import EOD_COLUMNS, PRICE_FIELDS

KEY = ("date", "symbol")

# Tie-break order of landings of one bar: the latest landing wins, then the
# greatest batch, then the greatest values in this order (NULL lowest, NaN highest).
LANDING_ORDER = ("landed_at", "batch_id", "close", "adj_close", "open", "high", "low", "volume")


def landed_rows(raw: DataFrame) -> DataFrame:
    """Raw rows typed as EOD bars plus landing info; date text that is not accepted ISO becomes NULL."""
    return raw.select(
        try_parse_instant(F.col("date")).alias("date"),
        F.col("symbol"),
        *[F.col(c).cast("double").alias(c) for c in PRICE_FIELDS],
        F.col("landed_at"),
        F.col("batch_id"),
    )


def usable_landed_rows(raw: DataFrame) -> DataFrame:
    """Landed rows that can be keyed: a non-NULL symbol and a date naming a real instant."""
    return landed_rows(raw).where(F.col("date").isNotNull() & F.col("symbol").isNotNull())


def rejection_reason(raw: DataFrame) -> Column:
    """Why a raw row cannot be keyed, the first that applies; NULL when it can."""
    d = F.col("date")
    return (
        F.when(d.isNull(), F.lit("date_null"))
        .when(try_parse_instant(d).isNull(), F.lit("date_unparseable"))
        .when(F.col("symbol").isNull(), F.lit("symbol_null"))
    )


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Raw rows that cannot be keyed, with the reason; repeated rows stay repeated."""
    return raw.select(
        rejection_reason(raw).alias("reason"), "date", "symbol", "batch_id", "landed_at"
    ).where(F.col("reason").isNotNull())


def latest_landing(rows: DataFrame, with_copies: bool = True) -> DataFrame:
    """One row per (date, symbol): the winning landing by LANDING_ORDER, plus how many copies landed.

    ``max`` over a struct orders field by field with NULL lowest and NaN
    highest, which is exactly the tie-break rule; it is a partial aggregate, so
    repeated landings collapse inside each task before the shuffle.
    """
    win = F.max(F.struct(*[F.col(c) for c in LANDING_ORDER])).alias("__w")
    aggs = [win] + ([F.count(F.lit(1)).alias("copies")] if with_copies else [])
    out = rows.groupBy(*KEY).agg(*aggs)
    cols = [F.col("date"), F.col("symbol")] + [F.col(f"__w.{c}").alias(c) for c in PRICE_FIELDS]
    cols += [F.col("__w.landed_at").alias("landed_at"), F.col("__w.batch_id").alias("batch_id")]
    if with_copies:
        cols.append(F.col("copies"))
    return out.select(*cols)


def latest_bar_per_key(raw: DataFrame) -> DataFrame:
    """Usable landed rows deduplicated to the latest landing per (date, symbol), with copies."""
    return latest_landing(usable_landed_rows(raw))


def conflicting_revisions(raw: DataFrame) -> DataFrame:
    """Keys landed with two or more distinct value tuples (NULL = NULL, NaN = NaN).

    First level groups by key and value tuple (Spark's grouping treats NULLs
    as equal and normalizes NaN); the second counts versions per key.
    """
    rows = usable_landed_rows(raw)
    adj = F.col("adj_close")
    present_adj = F.when(~missing(adj, rows.schema["adj_close"].dataType), adj)
    versions = rows.groupBy(*KEY, *PRICE_FIELDS).agg(
        F.count(F.lit(1)).alias("__n"),
        F.min("landed_at").alias("__first"),
        F.max("landed_at").alias("__last"),
        F.min(present_adj).alias("__amin"),
        F.max(present_adj).alias("__amax"),
    )
    return (
        versions.groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.sum("__n").alias("copies"),
            F.min("__first").alias("first_landed_at"),
            F.max("__last").alias("last_landed_at"),
            F.min("__amin").alias("min_adj_close"),
            F.max("__amax").alias("max_adj_close"),
        )
        .where(F.col("versions") >= 2)
    )


def duplicate_key_groups(bars: DataFrame) -> DataFrame:
    """Repeated (date, symbol) keys of stored bars (NULLs grouping, the all-NULL key left out).

    versions = distinct rows over the eight columns, counted by a first
    grouping on all eight, then per key.
    """
    keyed = bars.where(F.col("date").isNotNull() | F.col("symbol").isNotNull())
    rows = keyed.groupBy(*EOD_COLUMNS).agg(F.count(F.lit(1)).alias("__n"))
    return (
        rows.groupBy(*KEY)
        .agg(F.sum("__n").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("rows") >= 2)
        .select(*KEY, "rows", "versions", (F.col("versions") > 1).alias("conflicting"))
    )


def merge_landed(bars: DataFrame, raw: DataFrame) -> DataFrame:
    """Upsert landed records into stored bars by exact (date, symbol); the latest landing wins.

    Bars of keys that landed are replaced by one landed row; all other bars
    (repeats and NULL keys included) stay.  Keys new to the bars are added.
    Both sides shuffle once on the key (sort-merge anti-join), or the landed
    keys are broadcast when Spark measures them small.
    """
    latest = latest_landing(usable_landed_rows(raw), with_copies=False).select(*EOD_COLUMNS)
    kept = bars.select(*EOD_COLUMNS).join(latest.select(*KEY), on=list(KEY), how="left_anti")
    return kept.unionByName(latest)
