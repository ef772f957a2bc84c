from pathlib import Path

from pyspark.sql import functions as F

from ohlcspark.sources.trades import write_trade_table


def test_a_quiet_day_of_a_pair_is_one_file(spark, tmp_path):
    # Made-up trades: two pairs, two days, one trade a minute.
    trades = spark.range(2 * 2880).select(
        F.col("id").alias("trade_id"), F.when(F.col("id") % 2 == 0, "A_USDT").otherwise("B_USDT").alias("symbol"),
        F.timestamp_seconds(F.floor(F.col("id") / 2) * 60).cast("timestamp_ntz").alias("ts"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_trade_table(trades, str(tmp_path / "trades"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = [f.parent for f in Path(tmp_path).rglob("*.parquet")]
    assert len(files) == len(set(files)) == 4
    assert spark.read.parquet(str(tmp_path / "trades")).select("trade_id").distinct().count() == 2 * 2880
