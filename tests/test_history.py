"""Candle gaps and signal replay on small hand-worked series."""

from datetime import datetime, timedelta

import pytest

from ohlcspark.plans.history import find_gaps, replay_signals
from ohlcspark.sources.klines import DAY, day_index

START = datetime(2026, 3, 2, 23, 50)


def at(minute, second=0):
    return START + timedelta(minutes=minute, seconds=second)


def test_gaps_tell_outages_from_lost_minutes(spark):
    rows = [("A", at(m)) for m in (0, 1, 5, 6, 20)] + [("B", at(m)) for m in (0, 2, 3, 21)]
    c = spark.createDataFrame(rows, "symbol string, date timestamp_ntz").withColumn(DAY, day_index("date"))
    trades = [(1, "A", at(2, 5)), (1, "A", at(2, 5)), (2, "A", at(4, 59)), (3, "A", at(5)), (4, "B", at(19)), (5, "B", at(30)), (6, "A", at(12))]
    found = find_gaps(c, spark.createDataFrame(trades, "trade_id long, symbol string, ts timestamp_ntz"), block=2).collect()
    assert sorted(map(tuple, found)) == [
        ("A", at(2), at(4), 3, 1, 2), ("A", at(7), at(19), 13, 13, 1),
        ("B", at(1), at(1), 1, 0, 0), ("B", at(4), at(20), 17, 14, 1)]


def test_replay_carries_totals_and_drawdown_over_days(spark):
    # Gains in bps before the fee of 10: two trades share the first date.
    rows = [(0, 30), (0, 10), (5, -20), (20, 15), (21, -40)]
    signals = spark.createDataFrame([("m", at(m), 100.0, 100.0 * (1 + g / 1e4)) for m, g in rows], "model_id string, date timestamp_ntz, close double, next_close double")
    first, second = replay_signals(signals).orderBy("day").collect()
    assert (first.n_trades, first.n_wins, second.n_trades, second.n_wins) == (3, 1, 2, 1)
    assert [first.profit_bps, first.total_bps, first.max_drawdown_bps] == pytest.approx([-20, -20, 30])
    assert [second.profit_bps, second.total_bps, second.max_drawdown_bps] == pytest.approx([-45, -65, 75])
