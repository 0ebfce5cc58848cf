"""Adjusted closes from splits and dividends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closingbell.functions.dates import try_parse_instant
from closingbell.operators.landing import KEY, LANDING_ORDER


def _positive(c: str) -> Column:
    """The value where it is finite and above 0, else NULL."""
    return F.when((F.col(c) > 0) & (F.col(c) < float("inf")), F.col(c))


def adjusted_history(raw: DataFrame) -> DataFrame:
    """``factor`` and ``adjusted`` close of each landed bar, beside the close and adj_close as landed.

    A bar's split and dividend scale all earlier closes of its symbol: by 1 / split_factor, and by
    the share of the previous close that the dividend leaves.  Values that can't be right count as
    no event.  A symbol's bars, one a session, are one window, multiplied up from the latest.
    """
    events = ("split_factor", "dividend")
    typed = raw.select(try_parse_instant("date").alias("date"), "symbol", *[F.col(c).cast("double") if c == "volume" else F.col(c) for c in (*LANDING_ORDER, *events)])
    last = F.max(F.struct(*LANDING_ORDER, *events)).alias("w")
    bars = typed.where("date is not null and symbol is not null").groupBy(*KEY).agg(last).select(*KEY, "w.close", "w.adj_close", "w.split_factor", "w.dividend")
    order = Window.partitionBy("symbol").orderBy("date")
    previous = F.last(_positive("close"), ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    left = F.when(_positive("dividend") < F.col("previous"), 1 - F.col("dividend") / F.col("previous"))
    factors = bars.withColumn("previous", previous).withColumn("event", F.coalesce(1 / _positive("split_factor"), F.lit(1.0)) * F.coalesce(left, F.lit(1.0)))
    later = Window.partitionBy("symbol").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    factor = F.coalesce(F.product("event").over(later), F.lit(1.0))
    return factors.withColumn("factor", factor).select(*KEY, "close", "adj_close", "factor", (F.col("close") * F.col("factor")).alias("adjusted"))
