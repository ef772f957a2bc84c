"""Longer candles and replayed strategies on small series and against pandas."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from ohlcspark.functions.series import positioned
from ohlcspark.operators import strategies as st
from ohlcspark.operators.timeframes import resample
from ohlcspark.plans import history


def test_longer_candles_keep_order_and_totals(spark):
    rows = [("A", 0, 5.0, 6.0, 4.0, 5.5, 1.0), ("A", 4, 7.0, 9.0, 7.0, 8.0, 2.0), ("A", 5, 1.0, 2.0, 1.0, 2.0, 4.0),
            ("A", 1439, 3.0, 3.0, 3.0, 3.0, 8.0), ("A", 1440, 6.0, 6.0, 6.0, 6.0, 16.0)]
    df = spark.createDataFrame(rows[::-1], "symbol string, m long, open double, high double, low double, close double, volume double")
    found = resample(df.withColumn("date", F.expr("timestampadd(MINUTE, m, timestamp_ntz'2026-03-02 00:00:00')")).drop("m"))
    got = {(r.timeframe, r.date.isoformat()[8:16]): tuple(r)[3:] for r in found.collect()}
    assert len(got) == 4 + 3 + 2
    assert got["5m", "02T00:00"] == (5.0, 9.0, 4.0, 8.0, 3.0, 2)
    assert got["1h", "02T00:00"] == (5.0, 9.0, 1.0, 2.0, 7.0, 3)
    assert got["1d", "02T00:00"] == (5.0, 9.0, 1.0, 3.0, 15.0, 4) and got["1d", "03T00:00"][-1] == 1


def test_replay_pays_for_changes_and_earns_when_held(spark):
    close = [100.0, 110.0, 99.0, 99.0, 198.0]
    wanted = [True, True, None, False, True]
    df = spark.createDataFrame([("A", k, c, w) for k, (c, w) in enumerate(zip(close, wanted))], "symbol string, k long, close double, w boolean")
    laid, lay = positioned(df.withColumn("date", F.timestamp_seconds("k").cast("timestamp_ntz")), before=2, block_rows=2)
    row = st.replay(laid, lay, {"s": F.col("w")}).first()
    # +10% and -10% while held, then three changes at 5 each; the last rise comes before the buy.
    assert (row.n_held, row.n_buys) == (3, 2) and np.isclose(row.profit_bps, 1000 - 1000 - 15)


def test_strategies_of_real_candles(spark, sf0001, small_blocks):
    found = history.strategy_backtest(spark, sf0001).toPandas()
    candles = history.candles(spark, sf0001).filter("symbol = 'BTC_USDT'").select("date", "close").toPandas().sort_values("date")
    close = candles["close"].reset_index(drop=True)
    gain = (10000 * (close / close.shift() - 1)).fillna(0)
    macd = close.ewm(span=12).mean() - close.ewm(span=26).mean()
    middle, width = close.rolling(20).mean(), close.rolling(20).std()
    margins = {"trend": close.rolling(50).mean() - close.rolling(200).mean(), "macd": macd - macd.ewm(span=9).mean(),
               "bollinger": middle - 2 * width - close}
    for name, margin in margins.items():
        held = (margin >= 1e-9 * close).astype(int)
        was = held.shift(fill_value=0)
        days = pd.DataFrame({"day": candles["date"].dt.date.to_numpy(), "held": held, "buys": held > was, "profit": was * gain - 5 * (held != was)})
        want = days.groupby("day").sum()
        got = found[(found.symbol == "BTC_USDT") & (found.strategy == name)].set_index("day").loc[want.index]
        assert (got.n_held == want.held).all() and (got.n_buys == want.buys).all() and np.allclose(got.profit_bps, want.profit)
