"""A profile of landed records that grows with each batch, from stored sketches alone.

Counts, extremes and two kinds of mergeable sketches are kept for every month and column:
HyperLogLog for distinct values and KLL for quantiles.  A new batch adds its own and reads no
earlier record; the profile up to any month merges what is stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closingbell.schema import EOD_COLUMNS, PRICE_FIELDS

# With 2**14 registers a distinct count is off by 0.8 % (one standard error), with 800 items a rank by 0.4 %.
HLL_BITS, KLL_SIZE = 14, 800
QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
SKETCH_DDL = (
    "month date, column_name string, row_count bigint, present_count bigint, "
    "min_value double, max_value double, distinct_sketch binary, quantile_sketch binary"
)


def monthly_sketches(raw: DataFrame) -> DataFrame:
    """One row for each month of ``landed_at`` and each EOD column of a batch of landed records.

    All columns are sketched in one pass, which sends one row for each month and task.
    """
    null = F.lit(None).cast("double")
    aggs: list[Column] = [F.count("*").alias("row_count")]
    parts = []
    for c in EOD_COLUMNS:
        number = c in PRICE_FIELDS
        value = F.nanvl(F.col(c).cast("double"), null) if number else F.col(c)
        # Adding 0.0 makes the negative zero equal to the other.
        distinct = F.xxhash64(F.when(value.isNotNull(), value + 0.0)) if number else value
        aggs += [F.count(value).alias(f"n_{c}"), F.hll_sketch_agg(F.when(value.isNotNull(), distinct), F.lit(HLL_BITS)).alias(f"d_{c}")]
        if number:
            aggs += [F.min(value).alias(f"lo_{c}"), F.max(value).alias(f"hi_{c}"), F.kll_sketch_agg_double(value, F.lit(KLL_SIZE)).alias(f"q_{c}")]
        parts.append(F.struct(
            F.lit(c).alias("column_name"), F.col("row_count"), F.col(f"n_{c}").alias("present_count"), (F.col(f"lo_{c}") if number else null).alias("min_value"),
            (F.col(f"hi_{c}") if number else null).alias("max_value"), F.col(f"d_{c}").alias("distinct_sketch"),
            (F.col(f"q_{c}") if number else F.lit(None).cast("binary")).alias("quantile_sketch"),
        ))
    months = raw.groupBy(F.trunc("landed_at", "month").alias("month")).agg(*aggs)
    return months.select("month", F.inline(F.array(*parts)))


def profile_by_month(sketches: DataFrame) -> DataFrame:
    """The profile of all records landed up to the end of each month, from stored sketches.

    Batches of one month are merged first.  What then runs through a column's months is one row a month.
    """
    merge = lambda over: {
        "row_count": over(F.sum("row_count")), "present_count": over(F.sum("present_count")), "min_value": over(F.min("min_value")), "max_value": over(F.max("max_value")),
        "distinct_sketch": over(F.hll_union_agg("distinct_sketch")), "quantile_sketch": over(F.kll_merge_agg_double("quantile_sketch")),
    }
    named = lambda over: [c.alias(name) for name, c in merge(over).items()]
    months = sketches.groupBy("month", "column_name").agg(*named(lambda c: c))
    so_far = Window.partitionBy("column_name").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    merged = months.select("month", "column_name", *named(lambda c: c.over(so_far)))
    has_numbers = F.col("min_value").isNotNull()
    quantiles = [F.when(has_numbers, F.kll_sketch_get_quantile_double("quantile_sketch", F.lit(q))).alias(name) for name, q in QUANTILES.items()]
    return merged.select(
        "month", "column_name", "row_count", "present_count", "min_value", "max_value", F.hll_sketch_estimate("distinct_sketch").alias("distinct_values"), *quantiles
    )
