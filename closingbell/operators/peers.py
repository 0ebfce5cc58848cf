"""Stocks whose daily returns move alike."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PEER_DDL = "symbol string, peer string, shared_dates bigint, correlation double"


def _pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shared dates and correlation of every row of ``a`` with every row of ``b``; NaN marks a missing return."""
    have_a, have_b = (~np.isnan(m) for m in (a, b))
    # Taken from its own mean, a return leaves more digits to the sums.
    a, b = (np.where(h, m - np.nanmean(m, 1, keepdims=True), 0) for m, h in ((a, have_a), (b, have_b)))
    have_a, have_b = have_a.astype(float), have_b.astype(float)
    n, x, y = have_a @ have_b.T, a @ have_b.T, have_a @ b.T
    xx, yy, xy = a**2 @ have_b.T, have_a @ (b**2).T, a @ b.T
    spread_x, spread_y = n * xx - x**2, n * yy - y**2
    varied = (spread_x > 1e-9 * n * xx) & (spread_y > 1e-9 * n * yy)
    return n, np.where(varied, (n * xy - x * y) / np.sqrt(np.where(varied, spread_x * spread_y, 1)), np.nan)


def closest_peers(returns: DataFrame, most: int = 10, least_dates: int = 60, block: int = 500) -> DataFrame:
    """The ``most`` symbols whose ``return_1`` correlates best with each symbol's, over the dates that both have.

    All pairs are considered, as products of matrices: symbols are dealt into blocks, and a task
    takes two blocks of ``block`` symbols each, whatever their number.  It hands on only its best
    for each symbol, so what is ranked in the end is a few rows a symbol and block.
    """
    given = returns.where("return_1 is not null").select("symbol", F.unix_micros("date").alias("at"), "return_1")
    series = given.groupBy("symbol").agg(F.sort_array(F.collect_list(F.struct("at", "return_1"))).alias("series"))  # one entry a session
    blocks = max(1, -(-series.count() // block))
    own = F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int")
    numbers = F.sequence(F.lit(0), F.lit(blocks - 1))
    place = lambda left, right, is_left: F.struct(left.alias("left"), right.alias("right"), F.lit(is_left).alias("is_left"))
    places = F.concat(F.transform(numbers, lambda i: place(own, i, True)), F.transform(numbers, lambda i: place(i, own, False)))
    dealt = series.select("symbol", F.col("series.at").alias("at"), F.col("series.return_1").alias("r"), F.inline(places))

    def best(rows: pd.DataFrame) -> pd.DataFrame:
        dates = np.unique(np.concatenate(rows["at"].to_list()))
        table = np.full((len(rows), len(dates)), np.nan)
        for i, (at, r) in enumerate(zip(rows["at"], rows["r"])):
            table[i, np.searchsorted(dates, at)] = r
        is_left, names = rows["is_left"].to_numpy(bool), rows["symbol"].to_numpy()
        a, b = names[is_left], names[~is_left]
        if not len(a) or not len(b):
            return pd.DataFrame([], columns=["symbol", "peer", "shared_dates", "correlation"])
        n, correlation = _pairs(table[is_left], table[~is_left])
        found = []
        for i, symbol in enumerate(a):
            fit = np.flatnonzero((n[i] >= least_dates) & ~np.isnan(correlation[i]) & (b != symbol))
            order = fit[np.lexsort((b[fit].astype(str), -correlation[i][fit]))][:most]
            found += [(symbol, b[j], int(n[i, j]), float(correlation[i, j])) for j in order]
        return pd.DataFrame(found, columns=["symbol", "peer", "shared_dates", "correlation"])

    pairs = dealt.groupBy("left", "right").applyInPandas(best, PEER_DDL)
    rank = F.row_number().over(Window.partitionBy("symbol").orderBy(F.desc("correlation"), "peer"))
    return pairs.select("symbol", "peer", rank.alias("rank"), "shared_dates", "correlation").where(F.col("rank") <= most)
