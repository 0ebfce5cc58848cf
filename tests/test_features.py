"""Features, signals, forecasts, peers and adjusted histories against plain pandas and loops."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from closingbell.operators.adjusting import adjusted_history
from closingbell.operators.as_known import known_by_day
from closingbell.operators.landing import usable_landed_rows
from closingbell.operators.peers import closest_peers
from closingbell.schema import EOD_SCHEMA
from closingbell.session import prepare_session


@pytest.fixture(scope="module")
def bars(spark):
    """Invented bars of 12 symbols over 260 sessions, some missing, moving in two groups."""
    prepare_session(spark)
    draw, days = np.random.default_rng(3), pd.bdate_range("2023-06-01", periods=260)
    shared, rows = draw.normal(0, 0.02, (2, len(days))), []
    for i in range(12):
        price = 50 * np.exp(np.cumsum(shared[i % 2] + draw.normal(0, 0.01 + i / 1000, len(days))))
        for day, p in zip(days, price.tolist()):
            if draw.random() > 0.05:
                rows.append((day.to_pydatetime(), f"S{i:02d}", p, p + 1, p - 1, p, float(draw.integers(0, 3) * 100), p))
    return spark.createDataFrame(rows, EOD_SCHEMA).repartition(4).cache()


def plain_features(bars: pd.DataFrame) -> pd.DataFrame:
    out = []
    for _, own in bars.sort_values("date").groupby("symbol"):
        own = own.copy()
        for n in (1, 5, 20):
            own[f"return_{n}"] = own.adj_close / own.adj_close.shift(n) - 1
        own["volatility_20"] = own.return_1.rolling(20).std()
        own["volume_ratio"] = own.volume / own.volume.shift(1).rolling(20).mean()
        own["next_return"], own["next_date"] = own.return_1.shift(-1), own.date.shift(-1)
        out.append(own)
    out = pd.concat(out)
    out["market_return"] = out.groupby("date").return_1.transform("mean")
    return out.sort_values(["symbol", "date"]).reset_index(drop=True)


def test_flat_and_short_series_have_no_peers(spark):
    days = [datetime(2024, 1, 1) + pd.Timedelta(days=i) for i in range(80)]
    rows = [(d, s, v) for i, d in enumerate(days) for s, v in (("A", i % 7 / 100), ("B", i % 5 / 100), ("flat", 0.01), ("short", i / 100 if i < 59 else None))]
    got = closest_peers(spark.createDataFrame(rows, "date timestamp, symbol string, return_1 double")).collect()
    assert {(r.symbol, r.peer, r.shared_dates) for r in got} == {("A", "B", 80), ("B", "A", 80)}


ORDER = ("landed_at", "batch_id", "close", "adj_close", "open", "high", "low", "volume")
rank = lambda v: (0, 0) if v is None else (2, 0) if v != v else (1, v)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_known_prices_equal_a_replay_of_each_day(spark, folder):
    prepare_session(spark)
    raw = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, "raw_eod.parquet"))
    landed = defaultdict(dict)
    for r in sorted(usable_landed_rows(raw).collect(), key=lambda r: [rank(r[c]) if c != "landed_at" else (1, r[c]) for c in ORDER]):
        landed[r.symbol][r.date, r.landed_at] = r.adj_close
    want = {}
    for symbol, own in landed.items():
        final = {d: v for (d, _), v in own.items()}
        for day in sorted({at.date() for _, at in own})[:: 1 if folder == "sf0.001" else 5]:
            known = {d: v for (d, at), v in own.items() if at.date() <= day}
            latest = sorted(known)[-20:]
            mean = lambda values: (lambda p: float(np.mean(p)) if p else None)([v for v in values if v is not None and v == v])
            want[day, symbol] = (len(known), latest[-1], known[latest[-1]], mean([known[d] for d in latest]), mean([final[d] for d in latest]))
    got = {(r.as_of, r.symbol): tuple(r)[2:] for r in known_by_day(raw).collect()}
    assert set(want) <= set(got) and (folder == "odd" or len(want) == len(got))
    for key, expected in want.items():
        assert got[key][:2] == expected[:2] and got[key][2:] == pytest.approx(expected[2:], nan_ok=True), key


def test_adjusted_closes_by_hand(spark):
    nan = float("nan")
    # (day, close, split_factor, dividend) of one symbol; day 4 splits in two, day 6 pays a tenth of the close before.
    rows = [(2, 100.0, 1.0, 0.0), (3, nan, None, 5.0), (4, 40.0, 2.0, 0.0), (5, 50.0, -1.0, nan), (6, 45.0, 1.0, 5.0), (7, None, 1.0, 900.0)]
    ddl = "date string, symbol string, open double, high double, low double, close double, volume bigint, adj_close double, split_factor double, dividend double, batch_id bigint, landed_at timestamp"
    table = spark.createDataFrame([(f"2025-01-0{d}", "A", 1.0, 1.0, 1.0, c, 1, 1.0, s, v, 1, datetime(2025, 2, 1)) for d, c, s, v in rows] * 2, ddl)
    got = {r.date.day: (r.factor, r.adjusted) for r in adjusted_history(table).collect()}
    paid = 1 - 5 / 50
    assert {d: f for d, (f, _) in got.items()} == pytest.approx({2: 0.95 * 0.5 * paid, 3: 0.5 * paid, 4: paid, 5: paid, 6: 1.0, 7: 1.0})
    assert got[2][1] == pytest.approx(100 * 0.95 * 0.5 * paid) and got[7][1] is None
