"""Forecast jobs: attach realised outcomes to logged forecasts and evaluate them.

The scorer logs one record per model, pair and minute, sometimes re-scored later and with the
pair written in several notations. :func:`scored` normalises the pair, keeps the latest record
of each forecast and joins the candle it was made at, where the next candle gives the outcome.
Every evaluation below groups by (model_id, symbol), so one job covers all models and pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ohlcspark.functions.numeric import div, nan_to_null
from ohlcspark.functions.series import finish
from ohlcspark.operators import labels as lab
from ohlcspark.operators import metrics as m
from ohlcspark.operators import summary as summ
from ohlcspark.plans.common import laid_out
from ohlcspark.sources.tables import FORECAST_SCHEMA, check_schema, table_path

PROBABILITY_KINDS = ("p_up", "p_fee")
VALUE_KINDS = ("ratio", "close", "bps")
FEE_BPS = 5.0
# Threshold grids in percent: the F0.5 sweep and the precision search.
SWEEP_GRID = m.grid(10, 95)
PRECISION_GRID = m.grid(30, 90)
FIXED_POLICY_THRESHOLD = 0.7


def normalise_pair(c: str = "pair"):
    """'btc/usdt ', 'BTC_USDT' and ' BTC/USDT' all become 'BTC_USDT'."""
    return F.upper(F.regexp_replace(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""), "/", "_"))


def models(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, "models")).select("model_id", "kind", "threshold")


def forecast_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest record of each (model_id, symbol, open_time) with a non-null value, and its model's kind.

    Re-scores are collapsed by one aggregate on the forecast key; partial aggregation merges
    most repeats before the shuffle and no key holds more than a few records.
    """
    raw = check_schema(spark.read.parquet(table_path(base_dir, "forecasts")), FORECAST_SCHEMA, "forecasts")
    f = raw.select("model_id", normalise_pair().alias("symbol"), "open_time", nan_to_null("value").alias("value"),
                   "fold", "made_at")
    latest = f.groupBy("model_id", "symbol", "open_time").agg(
        F.max_by(F.struct("value", "fold"), "made_at").alias("r")
    ).select("model_id", "symbol", F.col("open_time").alias("date"), "r.value", "r.fold")
    return latest.filter(F.col("value").isNotNull()).join(models(spark, base_dir), "model_id")


def outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every candle but the last of its series, with the next candle's close."""
    df, lay = laid_out(spark, base_dir, 0, 1, ["close"])
    out = finish(df.withColumn("next_close", lab.next_close(lay)))
    return out.filter(F.col("next_close").isNotNull()).select("symbol", "date", "close", "next_close")


def actual_for_kind():
    """The realised label each forecast kind predicts, as a double."""
    c, n = F.col("close"), F.col("next_close")
    ratio = div(n, c)
    return (
        F.when(F.col("kind") == "p_up", (n > c).cast("double"))
        .when(F.col("kind") == "p_fee", ((ratio - 1) > 2 * FEE_BPS / 10000).cast("double"))
        .when(F.col("kind") == "ratio", ratio)
        .when(F.col("kind") == "close", n)
        .when(F.col("kind") == "bps", 10000 * (ratio - 1))
    )


def scored(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept forecasts joined to their candle's outcome (model threshold kept for later steps)."""
    j = forecast_set(spark, base_dir).join(outcomes(spark, base_dir), ["symbol", "date"])
    return j.withColumn("actual", actual_for_kind()).select(
        "model_id", "symbol", "date", "kind", "fold", "value", "actual", "threshold"
    )


def scored_forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest forecast of each model, pair and minute with the outcome it predicted."""
    return scored(spark, base_dir).drop("threshold")


def value_rows(spark, base_dir):
    return scored(spark, base_dir).filter(F.col("kind").isin(*VALUE_KINDS))


def probability_rows(spark: SparkSession, base_dir: str, kinds=PROBABILITY_KINDS) -> DataFrame:
    """Probability forecasts with an int target and a signal at the model's threshold (0.5 if none)."""
    s = scored(spark, base_dir).filter(F.col("kind").isin(*kinds))
    s = s.select("model_id", "symbol", "date", F.col("value").alias("score"),
                 F.col("actual").cast("int").alias("target"), "threshold")
    return m.apply_threshold(s, F.coalesce(F.col("threshold"), F.lit(0.5)))


# ---------------------------------------------------------------- value forecasts


def regression_error(spark, base_dir):
    """MSE and RMSE of value forecasts per model and pair."""
    return m.regression_error(value_rows(spark, base_dir))


def mean_fold_error(spark, base_dir):
    """Plain mean of per-fold RMSE of walk-forward value forecasts."""
    return m.mean_fold_error(value_rows(spark, base_dir))


def positive_share(spark, base_dir):
    """Share of return forecasts (bps models) above zero, per model and pair."""
    f = forecast_set(spark, base_dir).filter(F.col("kind") == "bps")
    return summ.positive_share(f, "value", ("model_id", "symbol"))


# ---------------------------------------------------------------- probability forecasts


def apply_threshold(spark, base_dir):
    """Buy signals at each model's fixed threshold, or 0.5."""
    return probability_rows(spark, base_dir).select(
        "model_id", "symbol", "date", "score", "target", "threshold", "signal")


def accuracy(spark, base_dir):
    return m.accuracy(probability_rows(spark, base_dir))


def classification_report(spark, base_dir):
    return m.classification_report(probability_rows(spark, base_dir))


def signal_quality(spark, base_dir):
    return m.signal_quality(probability_rows(spark, base_dir))


def _counts(spark, base_dir, kinds=PROBABILITY_KINDS):
    return m.score_counts(probability_rows(spark, base_dir, kinds))


def roc_curve(spark, base_dir):
    return m.roc_curve(_counts(spark, base_dir))


def roc_auc(spark, base_dir):
    return m.roc_auc(_counts(spark, base_dir))


def youden_threshold(spark, base_dir):
    return m.youden_threshold(_counts(spark, base_dir))


def pr_curve(spark, base_dir):
    return m.pr_curve(_counts(spark, base_dir))


def threshold_at_recall(spark, base_dir):
    return m.threshold_at_recall(m.pr_curve(_counts(spark, base_dir)), 0.85)


def precision_at_recall_floor(spark, base_dir):
    return m.precision_at_recall_floor(m.pr_curve(_counts(spark, base_dir)), 0.30)


def threshold_sweep(spark, base_dir):
    return m.threshold_sweep(probability_rows(spark, base_dir), SWEEP_GRID, 0.5)


def _groups(rows: DataFrame) -> DataFrame:
    return rows.select(*m.GROUP).distinct()


def best_fbeta(rows: DataFrame) -> DataFrame:
    return m.best_threshold(m.threshold_sweep(rows, SWEEP_GRID, 0.5), _groups(rows), "fbeta")


def best_precision(rows: DataFrame) -> DataFrame:
    return m.best_threshold(m.threshold_sweep(rows, PRECISION_GRID, 0.5), _groups(rows), "precision")


def best_fbeta_threshold(spark, base_dir):
    return best_fbeta(probability_rows(spark, base_dir))


def best_precision_threshold(spark, base_dir):
    return best_precision(probability_rows(spark, base_dir))


def signal_threshold_policies(spark, base_dir):
    """Signal quality of the fee-aware models under four threshold policies."""
    rows = probability_rows(spark, base_dir, ("p_fee",))
    counts = m.score_counts(rows)
    pols = (
        m.youden_threshold(counts).select(*m.GROUP, F.lit("youden").alias("policy"), "threshold")
        .unionByName(_groups(rows).select(*m.GROUP, F.lit("fixed").alias("policy"),
                                          F.lit(FIXED_POLICY_THRESHOLD).alias("threshold")))
        .unionByName(best_fbeta(rows).select(*m.GROUP, F.lit("best_f05").alias("policy"), "threshold"))
        .unionByName(best_precision(rows).select(*m.GROUP, F.lit("best_precision").alias("policy"), "threshold"))
    )
    return m.quality_at_thresholds(counts, pols)


def forecast_scorecard(spark, base_dir):
    """One figure per model and pair: ROC AUC for probabilities, RMSE for values."""
    s = scored(spark, base_dir)
    kinds = s.select("model_id", "kind").distinct()
    prob = s.filter(F.col("kind").isin(*PROBABILITY_KINDS)).select(
        "model_id", "symbol", F.col("value").alias("score"), F.col("actual").cast("int").alias("target"))
    auc = m.roc_auc(m.score_counts(prob)).withColumn("rmse", F.lit(None).cast("double"))
    err = m.regression_error(s.filter(F.col("kind").isin(*VALUE_KINDS))).select(
        "model_id", "symbol", "n", F.lit(None).cast("double").alias("auc"), "rmse")
    return auc.unionByName(err).join(kinds, "model_id").select(
        "model_id", "symbol", "kind", F.col("n").cast("long").alias("n"), "auc", "rmse")


# ---------------------------------------------------------------- return distribution


def histogram(spark, base_dir, bins: int = 30):
    """Equal-width histogram of next-candle returns in basis points per pair."""
    df, lay = laid_out(spark, base_dir, 0, 1, ["close"])
    bps = finish(lab.add_next_bps(df, lay)).select("symbol", "target")
    return summ.histogram(bps, "target", bins, ("symbol",)).withColumn("n", F.col("n").cast("long"))
