"""Trade ingest and one-minute candles built from the trade record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ohlcspark.functions.numeric import nan_to_null
from ohlcspark.sources.tables import TRADE_SCHEMA, check_schema

CANDLE_FROM_TRADES_COLUMNS = [
    "symbol", "date", "open", "high", "low", "close", "volume", "quote_volume", "n_trades",
]


def read_raw_trades(spark: SparkSession, path: str) -> DataFrame:
    raw = check_schema(spark.read.parquet(path), TRADE_SCHEMA, path)
    doubles = {"price", "qty", "quote_qty"}
    return raw.select(*[nan_to_null(c).alias(c) if c in doubles else F.col(c) for c in raw.columns])


def micros_between(start: str, end: str):
    """Microseconds from ``start`` to ``end`` for wall-clock timestamps."""
    return F.expr(f"timestampdiff(MICROSECOND, {start}, {end})")


def ingest_trades(raw: DataFrame) -> DataFrame:
    """One row per trade_id (repeated deliveries are identical) with the arrival lag in seconds."""
    once = raw.dropDuplicates(["trade_id"])
    return once.withColumn("late_s", micros_between("ts", "received_at").cast("double") / 1e6)


def write_trade_table(trades: DataFrame, path: str) -> None:
    """Publish the trade table partitioned by symbol and day; an overwrite makes reruns identical."""
    # A pair's day is one file unless it is large: Spark splits only partitions that grow beyond its advisory size.
    (trades.withColumn("day", F.to_date("ts")).hint("rebalance", F.col("symbol"), F.col("day"))
     .sortWithinPartitions("symbol", "day", "ts", "trade_id")
     .write.mode("overwrite").partitionBy("symbol", "day").parquet(path))


def minute_of(ts: str = "ts"):
    """Start of the one-minute window holding ``ts`` (keeps the wall-clock type)."""
    return F.window(ts, "1 minute").start


def candles_from_trades(trades: DataFrame) -> DataFrame:
    """OHLCV per symbol and minute; open/close by (ts, trade_id); quote volume is price x qty.

    Repeated deliveries are collapsed first (partial aggregation removes most of them before
    the shuffle), then one aggregate per (symbol, minute). A hot symbol spreads over its
    minutes, so no group is larger than one minute of trades.
    """
    once = trades.select("trade_id", "symbol", "price", "qty", "ts").dropDuplicates(["trade_id"])
    order = F.struct("ts", "trade_id")
    return (
        once.groupBy("symbol", minute_of("ts").alias("date"))
        .agg(
            F.min_by("price", order).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", order).alias("close"),
            F.sum("qty").alias("volume"),
            F.sum(F.col("price") * F.col("qty")).alias("quote_volume"),
            F.count("*").alias("n_trades"),
        )
        .select(*CANDLE_FROM_TRADES_COLUMNS)
    )
