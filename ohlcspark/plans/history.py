"""Holes in the candle history, longer candles, and what signals and strategies would have earned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ohlcspark.functions.numeric import div
from ohlcspark.functions.series import DEFAULT_BLOCK_ROWS, POS, finish, lag, layout, with_position
from ohlcspark.operators import strategies as st
from ohlcspark.operators.timeframes import resample
from ohlcspark.plans import forecasts
from ohlcspark.plans.common import OHLCV, block_rows, candles, laid_out
from ohlcspark.sources.klines import DAY
from ohlcspark.sources.tables import table_path

EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"
ROUND_TRIP_BPS = 10.0


def _minute(column: str):
    return F.expr(f"timestampdiff(MINUTE, {EPOCH}, {column})")


def find_gaps(c: DataFrame, trades: DataFrame, block: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Runs of minutes without a candle between a symbol's first and last one.

    ``n_exchange_wide`` counts a gap's minutes in which no symbol has a candle, and ``n_trades`` the
    symbol's trades inside the gap, each trade_id once. Trades are counted per minute before they
    meet the gaps, hour by hour.
    """
    df, lay = layout(with_position(c.select("symbol", "date", DAY)), ("symbol",), 1, 0, block)
    steps = finish(df.withColumn("before", lag("date", lay))).select("symbol", _minute("before").alias("low"), _minute("date").alias("high"))
    gaps = steps.filter("high - low > 1")
    active = c.select(F.lit("all").alias("exchange"), _minute("date").alias("minute")).distinct()
    active = with_position(active.withColumn(DAY, F.floor(F.col("minute") / 1440)), ("exchange",), "minute").select("minute", POS)
    for end in ("low", "high"):
        gaps = gaps.join(active.select(F.col("minute").alias(end), F.col(POS).alias(f"{end}_rank")), end)
    traded = (trades.select("trade_id", "symbol", "ts").dropDuplicates(["trade_id"])
              .groupBy("symbol", _minute("ts").alias("minute")).agg(F.count("*").alias("n"))
              .withColumn("hour", F.floor(F.col("minute") / 60)))
    hours = gaps.select("symbol", "low", "high", F.explode(F.sequence(F.floor((F.col("low") + 1) / 60), F.floor((F.col("high") - 1) / 60))).alias("hour"))
    inside = (hours.join(traded, ["symbol", "hour"]).filter("minute > low and minute < high")
              .groupBy("symbol", "low").agg(F.sum("n").alias("n_trades")))
    missing = F.col("high") - F.col("low") - 1
    return gaps.join(inside, ["symbol", "low"], "left").select(
        "symbol", F.expr(f"timestampadd(MINUTE, low + 1, {EPOCH})").alias("gap_start"),
        F.expr(f"timestampadd(MINUTE, high - 1, {EPOCH})").alias("gap_end"), missing.alias("n_minutes"),
        (missing - (F.col("high_rank") - F.col("low_rank") - 1)).alias("n_exchange_wide"),
        F.coalesce("n_trades", F.lit(0)).cast("long").alias("n_trades"))


def candle_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holes in every symbol's history, with what else happened in those minutes."""
    return find_gaps(candles(spark, base_dir), spark.read.parquet(table_path(base_dir, "trades")), block_rows(spark))


def replay_signals(signals: DataFrame) -> DataFrame:
    """Earnings per model and day of buying at ``close`` and selling at ``next_close``.

    ``signals`` has model_id, date, close and next_close. At each date one unit is split equally over
    the model's trades. Running totals are taken inside each day and carried over from a table of one
    row per day.
    """
    gain = div(F.col("next_close"), F.col("close")) - 1
    dates = signals.groupBy("model_id", F.to_date("date").alias("day"), "date").agg(
        F.avg(10000 * gain - ROUND_TRIP_BPS).alias("earned"), F.count("*").alias("n"), F.count_if(gain > ROUND_TRIP_BPS / 10000).alias("wins"))
    so_far = Window.partitionBy("model_id", "day").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    dates = dates.withColumn("total", F.sum("earned").over(so_far)).withColumn("peak", F.max("total").over(so_far))
    days = dates.groupBy("model_id", "day").agg(
        F.sum("n").alias("n_trades"), F.sum("wins").alias("n_wins"), F.sum("earned").alias("profit_bps"), F.max("total").alias("day_peak"))
    earlier = Window.partitionBy("model_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("carried", F.coalesce(F.sum("profit_bps").over(earlier), F.lit(0.0)))
    days = days.withColumn("high", F.greatest(F.lit(0.0), F.max(F.col("carried") + F.col("day_peak")).over(earlier)))
    below = F.greatest("high", F.col("carried") + F.col("peak")) - F.col("carried") - F.col("total")
    worst = dates.join(days.select("model_id", "day", "carried", "high"), ["model_id", "day"]).groupBy("model_id", "day").agg(F.max(below).alias("max_drawdown_bps"))
    return days.join(worst, ["model_id", "day"]).select(
        "model_id", "day", "n_trades", "n_wins", "profit_bps", (F.col("carried") + F.col("profit_bps")).alias("total_bps"), "max_drawdown_bps")


def signal_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each logged model's buy signals would have earned per day."""
    bought = forecasts.probability_rows(spark, base_dir).filter("signal = 1").select("model_id", "symbol", "date")
    return replay_signals(bought.join(forecasts.outcomes(spark, base_dir), ["symbol", "date"]))


def resample_candles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-minute, hourly and daily candles of every symbol."""
    return resample(candles(spark, base_dir).select("symbol", "date", *OHLCV))


def strategy_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """What four technical-analysis strategies would have earned per USDT pair and day, after fees."""
    pairs = candles(spark, base_dir).filter(F.col("symbol").endswith("_USDT"))
    df, lay = laid_out(spark, base_dir, st.HALO_STRATEGIES, 0, ["close"], pairs)
    return st.replay(st.add_strategy_inputs(df, lay), lay, st.strategies())
