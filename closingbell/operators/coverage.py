"""Which sessions a stored dataset lacks for each listed symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def session_calendar(bars: DataFrame) -> DataFrame:
    """Every calendar day from the first session to the day after the last, with the number of sessions before it.

    A session is a UTC day on which ``bars`` has a row.  A session's number is thus the count
    of its own day, and successive sessions have successive numbers whatever lies between them.
    The table has 365 rows a year, so it is ordered in one task and joined by broadcast.
    """
    sessions = bars.where("date is not null").select(F.to_date("date").alias("day")).distinct()
    span = sessions.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    days = span.select(F.explode(F.sequence("first", F.date_add("last", 1))).alias("day"))
    marked = days.join(sessions.withColumn("is_session", F.lit(True)), "day", "left")
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return marked.select("day", F.coalesce("is_session", F.lit(False)).alias("is_session"), F.coalesce(F.count("is_session").over(before), F.lit(0)).alias("number"))


def missing_windows(listings: DataFrame, bars: DataFrame) -> DataFrame:
    """The longest runs of successive sessions for which a listed symbol has no bar.

    A symbol needs a bar from ``listed_on`` up to but excluding ``delisted_on``.  Only the
    sessions that are there are looked at: a gap lies between two of them, or before the first or
    after the last.  So work follows the bars, not symbols times sessions.
    """
    calendar = session_calendar(bars).checkpoint()
    first, last = (F.lit(day) for day in calendar.agg(F.min("day"), F.max("day")).first())
    within = lambda day: F.greatest(F.least(day, last), first)
    number = lambda name: calendar.select(F.col("day").alias(f"{name}_day"), F.col("number").alias(name))
    needed = (
        listings.select("symbol", within(F.col("listed_on")).alias("from_day"), within(F.coalesce("delisted_on", last)).alias("to_day"))
        .join(F.broadcast(number("from")), "from_day").join(F.broadcast(number("to")), "to_day")
        .where(F.col("from") < F.col("to")).select("symbol", "from", "to")
    )
    days = bars.select("symbol", F.to_date("date").alias("at_day")).distinct()
    present = days.join(F.broadcast(number("at")), "at_day").select("symbol", "at")
    kept = needed.join(present, "symbol", "left").withColumn("at", F.when((F.col("at") >= F.col("from")) & (F.col("at") < F.col("to")), F.col("at")))
    order = Window.partitionBy("symbol").orderBy(F.asc_nulls_first("at"))
    # Sessions outside the listing count as one row without a session, ahead of the others.
    before = F.struct((F.coalesce(F.lag("at").over(order), F.col("from") - 1) + 1).alias("a"), (F.col("at") - 1).alias("b"))
    after = F.struct((F.coalesce("at", F.col("from") - 1) + 1).alias("a"), (F.col("to") - 1).alias("b"))
    gaps = kept.distinct().select("symbol", F.array(before, F.when(F.lead("symbol").over(order).isNull(), after)).alias("gaps"))
    gaps = gaps.select("symbol", F.inline(F.filter("gaps", lambda g: g["a"] <= g["b"])))
    session = lambda name, at: F.broadcast(calendar.where("is_session").select(F.col("number").alias(at), F.col("day").alias(name)))
    dated = gaps.join(session("date_from", "a"), "a").join(session("date_to", "b"), "b")
    return dated.select("symbol", "date_from", "date_to", (F.col("b") - F.col("a") + 1).alias("sessions"))
