"""The parabolic stop on a worked example, and over blocks against a single pass."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ohlcspark.operators.reversal import parabolic_stop, trail
from ohlcspark.plans import candles as plans


def candle_rows(spark, series):
    rows = [(symbol, k, float(h), float(x)) for symbol, prices in series.items() for k, (h, x) in enumerate(prices)]
    return spark.createDataFrame(rows[::-1], "symbol string, k long, high double, low double").withColumn(
        "date", F.timestamp_seconds("k").cast("timestamp_ntz")).drop("k")


def found(df, symbol):
    return [(r.psar, r.rising) for r in df.filter(F.col("symbol") == symbol).orderBy("date").collect()]


def test_stop_reverses_twice(spark):
    prices = list(zip([10.0, 11, 12, 12, 9, 8, 13], [9.0, 10, 11, 10.5, 7, 6, 9]))
    # Earlier lows hold the stop at 9, then it gains 6% of the way from 9 to 12. The fifth low breaks it,
    # so it jumps to the highest high; the last high breaks it again.
    stops, rises = zip(*found(parabolic_stop(candle_rows(spark, {"A": prices})), "A"))
    assert list(rises) == [True, True, True, True, False, False, True]
    assert np.allclose(stops, [9.0, 9.0, 9.0, 9.18, 12.0, 12.0, 6.0])


@pytest.mark.parametrize("drift", [0.0, 0.6])
def test_blocks_agree_with_a_single_pass(spark, drift):
    # With a strong drift no reversal comes for several blocks, so their first guesses are wrong.
    draw = np.random.default_rng(5)
    middle = 1000 + np.cumsum(draw.normal(drift, 0.2, 2600))
    series = {"A": list(zip(middle + 0.5, middle - 0.5)), "B": [(5.0, 4.0)]}
    df = parabolic_stop(candle_rows(spark, series), block_rows=600).cache()
    for symbol, prices in series.items():
        states = trail([(float(h), float(x)) for h, x in prices], 0.02, 0.2)
        assert found(df, symbol) == [(s[0] * s[1], s[0] > 0) for s in states]


def test_no_candles(spark):
    assert parabolic_stop(candle_rows(spark, {"A": [(1.0, 1.0)]}).limit(0)).count() == 0


def test_every_candle_has_a_stop(spark, sf0001, small_blocks):
    rows = plans.psar(spark, sf0001).cache()
    assert rows.count() == plans.candles(spark, sf0001).count() and rows.filter("psar is null").isEmpty()
