"""Classes of linked ids: connected components by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import saved


def _stars(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours, then each node itself, to the smallest neighbour."""
    both = links.union(links.select("b", "a")).toDF("u", "v")
    least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v").distinct()
    least = large.groupBy("u").agg(F.min("v").alias("m"))
    small = large.join(least, "u")
    return small.select("u", "m").union(small.where("v > m").select("v", "m")).toDF("a", "b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``id, class_id`` of every linked id; ``links`` has columns ``a`` and ``b``, the class is its smallest id.

    Each round writes its links, so neither rows nor plans pile up; the number of rounds
    grows with the logarithm of the longest chain.
    """
    now, state = links.toDF("a", "b").where("a != b"), None
    while True:
        now = saved(_stars(now), "links")
        found = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            return now.toDF("id", "class_id")
        state = found
