"""Prices and trends as they were known at the end of each day."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closingbell.operators.history import landings

KNOWN_DDL = "as_of date, symbol string, sessions bigint, last_at bigint, adj_close double, mean_20 double, final_mean_20 double"


def _mean(values: list[float]) -> float | None:
    present = [v for v in values if v == v]
    return float(np.mean(present)) if present else None


def known_by_day(raw: DataFrame, span: int = 20) -> DataFrame:
    """For each symbol and day on which it landed: known sessions, the latest price, and the mean of the latest ``span``.

    ``final_mean_20`` is the mean over the same sessions of the values known in the end.  A session
    that newer ones push out of the latest ``span`` never returns, so a pass over a symbol's
    landings in order needs to remember that many and no more.
    """
    session = Window.partitionBy("date", "symbol").orderBy("landed_at")
    whole = session.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = landings(raw).select(
        "symbol", F.to_date("landed_at").alias("as_of"), F.unix_micros("landed_at").alias("landed"), F.unix_micros("date").alias("at"), "adj_close",
        F.last("adj_close").over(whole).alias("final"), (F.row_number().over(session) == 1).alias("first"), F.col("adj_close").isNull().alias("is_null"),
    )

    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        symbol, day, sessions, null, known = None, None, 0, False, {}

        def told() -> tuple:
            last = max(known)
            value = known[last][0]
            return day, symbol, sessions, last, None if known[last][2] else value, _mean([v[0] for v in known.values()]), _mean([v[1] for v in known.values()])

        for batch in batches:
            out = []
            columns = (batch[c].tolist() for c in ("symbol", "as_of", "at", "adj_close", "final", "first", "is_null"))
            for own, as_of, at, value, final, first, null in zip(*columns):
                if known and (own != symbol or as_of != day):
                    out.append(told())
                if own != symbol:
                    symbol, sessions, known = own, 0, {}
                day, sessions = as_of, sessions + first
                if at in known or len(known) < span or at > min(known):
                    known[at] = (np.nan if null else value, np.nan if final is None else final, null)
                    if len(known) > span:
                        del known[min(known)]
            yield _known(out)
        if known:
            yield _known([told()])

    ordered = rows.repartition("symbol").sortWithinPartitions("symbol", "landed", "at")
    return ordered.mapInPandas(follow, KNOWN_DDL).select(
        "as_of", "symbol", "sessions", F.timestamp_micros("last_at").alias("last_date"), "adj_close", *[F.nanvl(c, F.lit(None)).alias(c) for c in ("mean_20", "final_mean_20")]
    )


def _known(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["as_of", "symbol", "sessions", "last_at", "adj_close", "mean_20", "final_mean_20"])
