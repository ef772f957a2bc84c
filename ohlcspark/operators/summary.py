"""Per-series summaries: coverage, shared span, big-move frequency, histograms, shares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def coverage(df: DataFrame, keys=("symbol",), date: str = "date") -> DataFrame:
    """First and last timestamp and row count per key."""
    return df.groupBy(*keys).agg(
        F.min(date).alias("first_date"), F.max(date).alias("last_date"), F.count(F.lit(1)).alias("n_candles")
    )


def common_span(df: DataFrame, keys=("symbol",), date: str = "date") -> DataFrame:
    """Latest first timestamp and earliest last timestamp over all keys, in one row."""
    cov = coverage(df, keys, date)
    return cov.agg(
        F.max("first_date").alias("span_start"), F.min("last_date").alias("span_end"),
        F.count(F.lit(1)).alias("n_symbols"),
    )


def big_move_share(flags: DataFrame, fees_bps=(1, 8, 10), keys=("symbol",)) -> DataFrame:
    """Percentage of rows whose next ratio beats 1 + 4 x fee (the fee doubled twice).

    ``flags`` holds one row per kept candle with ``ratio`` (next close / close, NULL on the
    last kept row). The cut is reported as ``threshold_bps``.
    """
    fees = F.array(*[F.lit(int(f)) for f in fees_bps])
    ex = flags.withColumn("fee_bps", F.explode(fees))
    big = F.coalesce(F.col("ratio") > 1 + 4 * F.col("fee_bps") / 10000.0, F.lit(False))
    return ex.groupBy(*keys, "fee_bps").agg(
        (4 * F.first("fee_bps")).cast("int").alias("threshold_bps"),
        F.count(F.lit(1)).alias("n_rows"),
        (100.0 * F.sum(big.cast("long")) / F.count(F.lit(1))).alias("share_pct"),
    ).withColumn("fee_bps", F.col("fee_bps").cast("int"))


def histogram(df: DataFrame, value: str, bins: int = 30, keys=("symbol",)) -> DataFrame:
    """Equal-width counts over each key's own range; the last bin is closed; empty bins omitted.

    The per-key range table has one row per key; the join lets adaptive execution broadcast it
    when its measured size allows and otherwise splits skewed keys.
    """
    keys = list(keys)
    x = df.filter(F.col(value).isNotNull())
    rng = x.groupBy(*keys).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    j = x.join(rng, keys)
    w = (F.col("_hi") - F.col("_lo")) / bins
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col(value) - F.col("_lo")) / w).cast("int") + 1, F.lit(bins))
    )
    counted = j.withColumn("bin", b).groupBy(*keys, "bin").agg(
        F.count(F.lit(1)).alias("n"), F.first("_lo").alias("_lo"), F.first("_hi").alias("_hi")
    )
    w2 = (F.col("_hi") - F.col("_lo")) / bins
    return counted.select(
        *keys, F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + (F.col("bin") - 1) * w2).alias("lower"),
        F.when(F.col("_hi") == F.col("_lo"), F.col("_lo")).otherwise(F.col("_lo") + F.col("bin") * w2).alias("upper"),
        "n",
    )


def positive_share(df: DataFrame, value: str = "value", keys=("model_id", "symbol")) -> DataFrame:
    """Share of values above zero (zero is not positive), with the sample size."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col(value) > 0).cast("double")).alias("share_positive")
    )
