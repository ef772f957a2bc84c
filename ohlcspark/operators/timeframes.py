"""Longer candles from shorter ones."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ohlcspark.functions.series import materialize

TIMEFRAMES = {"5m": "5 minutes", "1h": "1 hour", "1d": "1 day"}


def roll_up(c: DataFrame, span: str) -> DataFrame:
    """One candle per symbol and span that holds any, starting at whole multiples of the span after midnight."""
    return c.groupBy("symbol", F.window("date", span).start.alias("start")).agg(
        F.min_by("open", "date").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "date").alias("close"), F.sum("volume").alias("volume"), F.sum("n_candles").alias("n_candles"),
    ).withColumnRenamed("start", "date")


def resample(c: DataFrame, timeframes: dict[str, str] = TIMEFRAMES) -> DataFrame:
    """Candles of every timeframe, each rolled up from the one before, so the input is read once.

    ``timeframes`` names spans in ascending order, each a multiple of the one before. ``n_candles``
    counts the input's candles, so that incomplete spans show.
    """
    rolled, c = [], c.withColumn("n_candles", F.lit(1).cast("long"))
    for name, span in timeframes.items():
        c = materialize(roll_up(c, span))
        rolled.append(c.withColumn("timeframe", F.lit(name)))
    return reduce(DataFrame.unionByName, rolled).select(
        "symbol", "timeframe", "date", "open", "high", "low", "close", "volume", "n_candles")
