"""Columns made block by block: right on hand-made series, and no heavier on disk than the candles."""

from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from ohlcspark.functions.blockwise import rolling, rolling_std
from ohlcspark.functions.series import positioned
from ohlcspark.operators import features as feat
from ohlcspark.operators import indicators as ind
from ohlcspark.plans import pairs


def _candles(spark, symbols, n):
    """Made-up minute candles."""
    wave = 100 + 10 * F.sin(F.col("id") / 7) + F.pmod(F.xxhash64("id", "symbol"), F.lit(100)) / 50
    return (spark.range(n).crossJoin(spark.createDataFrame([(s,) for s in symbols], "symbol string"))
            .select("symbol", F.timestamp_seconds(F.col("id") * 60).cast("timestamp_ntz").alias("date"), wave.alias("close"))
            .selectExpr("symbol", "date", "close - 0.5 open", "close + 1 high", "close - 1 low", "close", "close * 3 volume",
                        "datediff(date, date'1970-01-01') _day"))


def _kept(spark) -> int:
    """Bytes in the checkpoint folder."""
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    return sum(f.stat().st_size for f in folder.rglob("part-*"))


def _added(spark, build) -> int:
    before = _kept(spark)
    build().write.format("noop").mode("overwrite").save()
    return _kept(spark) - before


def test_rolling_values_equal_their_definition():
    x = np.random.default_rng(1).normal(size=400)
    x[[5, 200]] = np.nan
    x[250:300] = 0.1
    for n in (1, 2, 3, 14, 50, 128, 150):
        for found, want in ((rolling(x, n), np.sum), (rolling(x, n, np.maximum), np.max)):
            assert np.allclose(found, [want(x[k - n + 1 : k + 1]) if k >= n - 1 else np.nan for k in range(len(x))], equal_nan=True)
    found = rolling_std(x, 14)
    assert np.allclose(found[13:], [np.std(x[k - 13 : k + 1], ddof=1) for k in range(13, len(x))], equal_nan=True)
    assert (found[263:300] == 0).all()


def test_sixty_features_keep_no_more_on_disk_than_one_mean(spark):
    rows, lay = positioned(_candles(spark, ["A_USDT"], 4000), before=feat.HALO_MULTITIMEFRAME, block_rows=1500)
    one = _added(spark, lambda: ind.add_ema(rows, lay, [5]))
    assert _added(spark, lambda: feat.add_multitimeframe(rows, lay)) < 1.5 * one


def test_pair_table_keeps_no_wide_rows_on_disk(spark):
    c = _candles(spark, ["BTC_USDT", "A_USDT"], 4000)

    def table(**how):
        return pairs.pair_table(c, pairs.pair_spans(c), halo=feat.HALO_MULTITIMEFRAME, block=1500, **how)

    one = _added(spark, lambda: table(add=lambda df, lay: ind.add_ema(df, lay, [5]), feature_cols=["ema_5"]))
    assert _added(spark, table) < 1.5 * one
