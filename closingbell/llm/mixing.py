"""Mix sources to target weights by repeating documents.

A source's target is its share of all words; its repetition rate is target over size.  Each
document is taken floor(rate) times, and once more with a probability equal to the fraction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import saved

WORD = "[^\\x20\\x09-\\x0D]+"
SEEDS = 32


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def _chance(key: Column, seed: int | Column) -> Column:
    """A number from 0 to 1, below 1, that depends on the document and the seed alone."""
    return F.shiftrightunsigned(F.xxhash64(key, seed if isinstance(seed, Column) else F.lit(seed)), 11) / F.lit(float(1 << 53))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """``source, source_size, target``: words to take of each source.

    Sources in code-point order, null last, get ``weights`` in turn and share the words of all.
    A target stops at ``most`` times the source's size; what is over goes to the others by weight.
    The windows order one row for each source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sources.withColumn("weight", F.element_at(F.lit([float(w) for w in weights]), (nth % len(weights) + 1).cast("int")))
    weighed = weighed.withColumn("cap", F.col("source_size") * float(most))
    filled = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    rest = filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    level = weighed.withColumn("level", left / F.sum("weight").over(rest))
    # The words a unit of weight gets once every source that fills up below that level is full.
    unit = F.min(F.when(F.col("cap") >= F.col("level") * F.col("weight"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(everything)
    return level.select("source", "source_size", F.least("cap", unit["level"] * F.col("weight")).alias("target"))


def source_rates(documents: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """``source_targets`` with each source's repetition ``rate`` and the ``seed`` of its draw.

    Of 32 seeds a source uses the one whose extra copies come nearest its target, so small
    sources are met as well and reruns agree.
    """
    sizes = saved(documents.select("doc_id", F.col("source").cast("string"), word_count(F.col("text")).alias("size")), "sizes")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = saved(source_targets(sizes, weights, most).withColumn("rate", rate), "targets").withColumnRenamed("source", "_source")
    rated = sizes.join(targets, F.col("source").eqNullSafe(F.col("_source")))
    part = F.col("rate") - F.floor("rate")
    drawn = [F.sum(F.when(_chance(F.col("doc_id"), s) < part, F.col("size")).otherwise(0)) for s in range(SEEDS)]
    aim = F.first(part * F.col("source_size"))
    best = F.array_min(F.array(*[F.struct(F.abs(d - aim).alias("off"), F.lit(s).alias("seed")) for s, d in enumerate(drawn)]))["seed"]
    return rated.groupBy("_source", "source_size", "target", "rate").agg(best.alias("seed"))


def copies(documents: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """The documents with ``_source_size``, ``_target`` and ``_copies``, how often the mix takes the row.

    A null or empty text has size 0; rows that repeat an id are drawn alike.
    """
    # Written first: Spark then sees how few rows these are and broadcasts them, and no text is shuffled.
    rates = saved(source_rates(documents, weights, most), "rates").select(
        F.col("_source"), *[F.col(c).alias(f"_{c}") for c in ("source_size", "target", "rate", "seed")]
    )
    extra = F.when(_chance(F.col("doc_id"), F.col("_seed")) < F.col("_rate") - F.floor("_rate"), 1).otherwise(0)
    both = documents.join(rates, F.col("source").cast("string").eqNullSafe(F.col("_source")))
    return both.withColumn("_copies", (F.floor("_rate") + extra).cast("int")).drop("_source", "_rate", "_seed")


def mix(documents: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """The documents, each row as often as the mix takes it; columns unchanged."""
    taken = copies(documents, weights, most).where("_copies > 0")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*documents.columns)
