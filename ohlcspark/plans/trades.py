"""Trade jobs: publish the clean trade table and build one-minute candles from trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ohlcspark.plans.common import output_dir
from ohlcspark.sources import trades as tr
from ohlcspark.sources.tables import table_path

TRADE_COLUMNS = ["trade_id", "symbol", "price", "qty", "quote_qty", "ts", "is_buyer_maker", "received_at", "late_s"]


def ingest_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check the raw trade schema, keep each trade_id once, add the arrival lag and publish the
    table partitioned by symbol and day (an overwrite, so reruns give the same table)."""
    raw = tr.read_raw_trades(spark, table_path(base_dir, "trades"))
    path = output_dir(spark, base_dir, "trades")
    clean = tr.ingest_trades(raw)
    tr.write_trade_table(clean, path)
    return spark.read.schema(clean.schema).parquet(path).select(*TRADE_COLUMNS)


def build_candles_from_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-minute OHLCV candles per pair from the trade record."""
    return tr.candles_from_trades(tr.read_raw_trades(spark, table_path(base_dir, "trades")))
