"""What was known about each bar, and when: versions with the time during which they were current."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closingbell.operators.landing import KEY, LANDING_ORDER, usable_landed_rows
from closingbell.schema import PRICE_FIELDS


def landings(raw: DataFrame) -> DataFrame:
    """One row for each (date, symbol, landed_at): of rows that landed together the one that LANDING_ORDER puts last."""
    last = F.max(F.struct(*[c for c in LANDING_ORDER if c != "landed_at"])).alias("__w")
    return usable_landed_rows(raw).groupBy(*KEY, "landed_at").agg(last).select(*KEY, "landed_at", "__w.*")


def bar_versions(raw: DataFrame) -> DataFrame:
    """Every version of each bar, with the interval from ``known_from`` up to ``known_to`` (NULL for the last).

    A landing starts a version if any of its six values differs from the landing before it,
    also when old values return; NULL equals NULL and NaN equals NaN.  The intervals of a bar
    leave no gap.  Repeated landings collapse before the one shuffle on (date, symbol), which
    the grouping and both windows share, so a symbol with many landings is spread over its dates.
    """
    order = Window.partitionBy(*KEY).orderBy("landed_at")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lag(c).over(order)) for c in PRICE_FIELDS])
    starts = landings(raw).repartition(*KEY).withColumn("__new", (F.row_number().over(order) == 1) | ~same).where("__new")
    return starts.select(
        *KEY, F.row_number().over(order).alias("version"), *PRICE_FIELDS, "batch_id",
        F.col("landed_at").alias("known_from"), F.lead("landed_at").over(order).alias("known_to"),
    )


def bars_as_of(versions: DataFrame, instant) -> DataFrame:
    """The bars as they were known at ``instant``: at most one version of each."""
    at = F.lit(instant).cast("timestamp")
    return versions.where((F.col("known_from") <= at) & (F.col("known_to").isNull() | (F.col("known_to") > at)))
