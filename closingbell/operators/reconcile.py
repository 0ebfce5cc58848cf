"""Delivered bars against the stored dataset: what the store lacks or holds with other values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.functions.dates import try_parse_instant
from closingbell.operators.landing import KEY
from closingbell.schema import PRICE_FIELDS
from closingbell.sources.pages import records_of


def delivered_bars(pages: DataFrame) -> DataFrame:
    """The last delivered record of each (date, symbol): by fetched_at, then page_id, then place in the page.

    Records whose symbol isn't text, or whose date isn't ISO text naming an instant, have no key and are left out.
    """
    records = records_of(pages, keep=("page_id", "fetched_at"), text_keys=True)
    keyed = records.withColumn("date", try_parse_instant("date")).where("date is not null and symbol is not null")
    last = F.max(F.struct("fetched_at", "page_id", "position", *PRICE_FIELDS)).alias("__w")
    return keyed.groupBy(*KEY).agg(last).select(*KEY, "__w.page_id", *[f"__w.{c}" for c in PRICE_FIELDS])


def unconfirmed_bars(delivered: DataFrame, stored: DataFrame) -> DataFrame:
    """Delivered bars that no stored row confirms: ``absent`` keys, and ``different`` values.

    A stored row confirms a bar if all six values are the same, NULL and NaN counting as the
    same.  A key may be stored many times: the rows are counted and compared one by one, and the
    grouping needs no further shuffle, since the join has brought each key together.
    """
    present = lambda c: F.nanvl(F.col(c), F.lit(None).cast("double"))
    rows = stored.select(*KEY, F.lit(1).alias("__stored"), *[present(c).alias(f"__{c}") for c in PRICE_FIELDS])
    same = reduce(lambda a, b: a & b, [present(c).eqNullSafe(F.col(f"__{c}")) for c in PRICE_FIELDS])
    compared = delivered.join(rows, list(KEY), "left").withColumn("__same", F.col("__stored").isNotNull() & same)
    judged = compared.groupBy(*KEY).agg(
        F.count("__stored").alias("stored_rows"), F.max("__same").alias("__confirmed"), F.first(F.struct("page_id", *PRICE_FIELDS)).alias("__bar")
    )
    outcome = F.when(F.col("stored_rows") == 0, "absent").otherwise("different")
    return judged.where("not __confirmed").select(*KEY, outcome.alias("outcome"), "stored_rows", "__bar.*")
