"""Kline ingest: validate raw one-minute klines, quarantine bad rows, keep the final version.

Raw klines arrive once per fetch: a candle fetched while its minute was still open comes
with partial values and an earlier ``fetched_at``, and batches are sometimes loaded twice.
The clean candle table holds, per ``(symbol, open_time)``, the valid row fetched last.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ohlcspark.functions.numeric import nan_to_null
from ohlcspark.sources.tables import CANDLE_COLUMNS, KLINE_SCHEMA, check_schema, table_path

DOUBLE_COLUMNS = [f.name for f in KLINE_SCHEMA.fields if f.dataType.typeName() == "double"]
DAY = "_day"


def read_raw_klines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Union of raw kline files, checked against the declared schema, NaN read as NULL."""
    frames = [check_schema(spark.read.parquet(p), KLINE_SCHEMA, p) for p in paths]
    raw = reduce(lambda a, b: a.unionByName(b), frames)
    return raw.select(*[nan_to_null(c).alias(c) if c in DOUBLE_COLUMNS else F.col(c) for c in raw.columns])


def raw_kline_paths(base_dir: str) -> list[str]:
    """The traded pairs' klines and the benchmark's klines in one folder."""
    return [table_path(base_dir, "klines"), table_path(base_dir, "bench_klines")]


def reject_reason() -> Column:
    """First validation rule a raw kline breaks, or NULL for a valid row."""
    o, h, l, c, v = (F.col(x) for x in ("open", "high", "low", "close", "volume"))
    return (
        F.when(o.isNull() | h.isNull() | l.isNull() | c.isNull(), F.lit("null_price"))
        .when(v.isNull() | (v < 0), F.lit("bad_volume"))
        .when((l <= 0) | (l > F.least(o, c)) | (h < F.greatest(o, c)), F.lit("bad_range"))
    )


def kline_rejects(raw: DataFrame) -> DataFrame:
    """Every raw row that fails validation, as often as it occurs, with its first broken rule."""
    cols = ["symbol", "open_time", "open", "high", "low", "close", "volume", "fetched_at"]
    return raw.withColumn("reason", reject_reason()).filter(F.col("reason").isNotNull()).select(*cols, "reason")


def day_index(c: str | Column) -> Column:
    """Whole days since 1970-01-01 of a wall-clock timestamp (time-zone independent)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date"))


def clean_candles(raw: DataFrame, keep_day: bool = False) -> DataFrame:
    """Valid rows only, one per (symbol, open_time): the one fetched last.

    The rows are shuffled once by (symbol, day). A day holds at most 1,440 one-minute
    candles per symbol, so no task ever holds an unbounded group, and the later position
    and layout steps reuse this partitioning. With ``keep_day`` the day column stays for them.
    """
    valid = raw.filter(reject_reason().isNull()).withColumn(DAY, day_index("open_time"))
    valid = valid.repartition("symbol", DAY)
    latest = Window.partitionBy("symbol", DAY, "open_time").orderBy(F.col("fetched_at").desc())
    out = (
        valid.withColumn("_rn", F.row_number().over(latest))
        .filter(F.col("_rn") == 1)
        .withColumnRenamed("open_time", "date")
    )
    return out.select(*CANDLE_COLUMNS, *([DAY] if keep_day else []))


def load_candles(spark: SparkSession, base_dir: str, keep_day: bool = False) -> DataFrame:
    """Clean candles of all pairs and the benchmark, read from the raw kline tables."""
    return clean_candles(read_raw_klines(spark, raw_kline_paths(base_dir)), keep_day=keep_day)


def write_candle_table(candles: DataFrame, path: str) -> None:
    """Publish the candle table partitioned by symbol.

    The write overwrites the target as a whole, so a rerun or a restart after a failure
    leaves exactly the same table.
    """
    (candles.select(*CANDLE_COLUMNS).repartition("symbol", day_index("date")).sortWithinPartitions("symbol", "date")
     .write.mode("overwrite").partitionBy("symbol").parquet(path))


def write_rejects(rejects: DataFrame, path: str) -> None:
    """Write rejected rows to the quarantine table, partitioned by reason."""
    rejects.write.mode("overwrite").partitionBy("reason").parquet(path)


def read_candle_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The published table; the stated ``schema`` also serves one without rows, and keeps symbols text."""
    return spark.read.schema(schema).parquet(path).select(*CANDLE_COLUMNS)


def read_candles(raw: DataFrame, quote: str = "USDT") -> DataFrame:
    """Raw candle panel of every pair quoted in ``quote``: no validation, no de-duplication.

    ``fetched_at`` stays so that versions of one candle can be told apart.
    """
    return raw.filter(F.col("symbol").endswith(f"_{quote}")).select(
        "symbol", F.col("open_time").alias("date"), "open", "high", "low", "close", "volume", "fetched_at"
    )
