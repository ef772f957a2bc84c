"""Shared building blocks of the jobs: clean candles, layouts and settings."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ohlcspark.functions.series import DEFAULT_BLOCK_ROWS, finish, layout, with_position
from ohlcspark.session import shared_dir
from ohlcspark.sources.klines import DAY, load_candles

BENCHMARK = "BTC_USDT"
OHLCV = ["open", "high", "low", "close", "volume"]


def block_rows(spark: SparkSession) -> int:
    """Rows per series block; ``ohlcspark.block_rows`` overrides the default."""
    return int(spark.conf.get("ohlcspark.block_rows", str(DEFAULT_BLOCK_ROWS)))


def candles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean candles, still partitioned by (symbol, day) for the position step."""
    return load_candles(spark, base_dir, keep_day=True)


def laid_out(spark: SparkSession, base_dir: str, before: int = 0, after: int = 0, cols=OHLCV,
             df: DataFrame | None = None):
    """Clean candles with positions, cut into blocks with the given halos."""
    c = df if df is not None else candles(spark, base_dir)
    keep = ["symbol", "date", *cols] + ([DAY] if DAY in c.columns else [])
    return layout(with_position(c.select(*keep)), ("symbol",), before, after, block_rows(spark))


def indicator_job(spark: SparkSession, base_dir: str, before: int, add, cols, after: int = 0,
                  inputs=OHLCV) -> DataFrame:
    df, lay = laid_out(spark, base_dir, before, after, inputs)
    return finish(add(df, lay)).select("symbol", "date", *cols)


def output_dir(spark: SparkSession, base_dir: str, name: str) -> str:
    """Where a job publishes a table: the shared checkpoint folder, one subfolder per input."""
    tag = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:10]
    return shared_dir(spark, "ohlcspark", tag, name)


def cast_ts(c: str):
    return F.col(c).cast("timestamp_ntz")
