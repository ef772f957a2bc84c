"""Keep the candle table current from a stream of raw klines.

Each micro-batch is validated with the ingest rules; invalid rows go to the quarantine table
and valid rows, reduced to the latest fetch per candle within the batch, are written to the
table's version log under a folder named by the batch id. A replayed batch (after a crash
between the write and the checkpoint commit) overwrites its own folder, so no row is applied
twice, and the checkpoint makes a restart continue after the last committed batch.

The rule "a row replaces the stored candle only if its fetch is later" does not depend on
arrival order, so the current table is read by keeping, per (symbol, date), the version with
the latest ``fetched_at`` over the log (:func:`read_current`); :func:`compact` writes that view
as a snapshot when the log grows long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ohlcspark.functions.numeric import nan_to_null
from ohlcspark.sources.klines import DOUBLE_COLUMNS, kline_rejects, reject_reason
from ohlcspark.sources.tables import CANDLE_COLUMNS, KLINE_SCHEMA


def _normalise(df: DataFrame) -> DataFrame:
    return df.select(*[nan_to_null(c).alias(c) if c in DOUBLE_COLUMNS else F.col(c) for c in df.columns])


def apply_batch(batch: DataFrame, batch_id: int, table: str, quarantine: str) -> None:
    """Write one micro-batch: rejects to quarantine, the newest valid versions to the log."""
    batch = _normalise(batch)
    kline_rejects(batch).write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
    valid = batch.filter(reject_reason().isNull())
    latest = Window.partitionBy("symbol", "open_time").orderBy(F.col("fetched_at").desc())
    newest = valid.withColumn("_rn", F.row_number().over(latest)).filter("_rn = 1").drop("_rn")
    (newest.withColumnRenamed("open_time", "date").select(*CANDLE_COLUMNS, "fetched_at")
     .write.mode("overwrite").parquet(f"{table}/log/batch={batch_id}"))


def run_upsert(spark: SparkSession, landing: str, table: str, quarantine: str, checkpoint: str,
               max_files: int | None = None) -> None:
    """Merge everything that has landed so far into the candle table, then stop."""
    r = spark.readStream.schema(KLINE_SCHEMA)
    if max_files:
        r = r.option("maxFilesPerTrigger", str(max_files))
    q = (r.parquet(landing).writeStream
         .foreachBatch(lambda df, i: apply_batch(df, i, table, quarantine))
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The current candle table: per candle, the version fetched last."""
    log = spark.read.parquet(f"{table}/log")
    newest = log.groupBy("symbol", "date").agg(
        F.max_by(F.struct(*[c for c in CANDLE_COLUMNS if c not in ("symbol", "date")]), "fetched_at").alias("r"))
    return newest.select("symbol", "date", *[F.col(f"r.{c}").alias(c) for c in CANDLE_COLUMNS[2:]])


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    return spark.read.parquet(quarantine).drop("batch")


def compact(spark: SparkSession, table: str, snapshot: str) -> None:
    """Write the current view as a snapshot partitioned by symbol."""
    read_current(spark, table).write.mode("overwrite").partitionBy("symbol").parquet(snapshot)
