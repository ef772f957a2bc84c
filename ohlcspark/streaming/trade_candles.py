"""One-minute candles from the trade stream.

Trades arrive in ``received_at`` order. A trade counts only if it arrives at most
``allowed_lateness`` after the end of its minute; the rule is applied to each row, so the
result does not depend on how the stream is cut into micro-batches. Because arrival order
bounds event time (a trade is received after it happens), once a trade with time T has been
seen no counted trade can still come for a minute ending before T - lateness. That is the
watermark: state for a minute is dropped and its candle appended to the sink once the
watermark passes the minute's end. Repeated deliveries are removed by (trade_id, ts), whose
state expires with the same watermark.

The sink is an append-only Parquet table; the checkpoint folder records progress and state,
so a stopped job restarts where it left off without losing or repeating a candle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ohlcspark.sources.tables import TRADE_SCHEMA
from ohlcspark.sources.trades import CANDLE_FROM_TRADES_COLUMNS

ALLOWED_LATENESS = "10 minutes"


EVENT = "_event"


def counted_trades(stream: DataFrame, lateness: str = ALLOWED_LATENESS) -> DataFrame:
    """Trades that arrive in time for their minute, each trade once.

    Watermarks need a zoned timestamp; with the session in UTC the wall-clock ``ts`` converts
    exactly, and candle times are converted back at the end. A trade at the start of its minute may
    arrive a minute and the lateness after its own time, so the watermark trails by more than that.
    """
    ev = F.col("ts").cast("timestamp")
    minute = F.window(EVENT, "1 minute")
    on_time = F.col("received_at").cast("timestamp") <= minute.end + F.expr(f"INTERVAL {lateness}")
    return (stream.withColumn(EVENT, ev)
            .withWatermark(EVENT, f"{lateness} 61 seconds")
            .filter(on_time)
            .dropDuplicates(["trade_id", EVENT]))


def stream_candles(stream: DataFrame, lateness: str = ALLOWED_LATENESS) -> DataFrame:
    """Streaming aggregate of counted trades into one row per symbol and minute."""
    order = F.struct("ts", "trade_id")
    agg = counted_trades(stream, lateness).groupBy("symbol", F.window(EVENT, "1 minute").alias("w")).agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("qty").alias("volume"),
        F.sum(F.col("price") * F.col("qty")).alias("quote_volume"),
        F.count(F.lit(1)).alias("n_trades"),
    )
    return agg.withColumn("date", F.col("w.start").cast("timestamp_ntz")).select(*CANDLE_FROM_TRADES_COLUMNS)


def read_trade_stream(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """The trade files of a landing folder as a stream, in file (arrival) order."""
    r = spark.readStream.schema(TRADE_SCHEMA)
    if max_files:
        r = r.option("maxFilesPerTrigger", str(max_files))
    return r.parquet(landing)


def run_trade_candles(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                      max_files: int | None = None) -> None:
    """Process everything that has landed so far, append final candles, and stop.

    Run it again (after a stop, or when more files have landed) to continue from the
    checkpoint.
    """
    q = (stream_candles(read_trade_stream(spark, landing, max_files))
         .writeStream.outputMode("append").format("parquet")
         .option("path", sink).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def read_sink(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.schema(
        "symbol string, date timestamp_ntz, open double, high double, low double, close double, "
        "volume double, quote_volume double, n_trades bigint").parquet(sink)
