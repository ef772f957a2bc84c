"""Jobs that prepare model inputs from the candle table: scaling, class weights, oversampling,
sequence samples, correlation pruning, naive baselines and caller-supplied features.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ohlcspark.functions.series import NROWS, POS, Layout, finish
from ohlcspark.operators import labels as lab
from ohlcspark.operators import prep
from ohlcspark.operators import selection as sel
from ohlcspark.operators import splits as spl
from ohlcspark.plans import pairs
from ohlcspark.plans.common import candles, laid_out

SCALED = ("close", "volume")
# Candle columns whose pairwise correlation is inspected, in this order.
CANDLE_FEATURES = ["open", "high", "low", "close", "volume", "quote_volume", "trade_count", "taker_buy_volume"]
CORRELATION_CUT = 0.99
FEE_CLASS_WEIGHTS = (1.0, 0.75)


def _labelled(spark, base_dir, add, cols=("close",), after: int = 1) -> DataFrame:
    """Candles with positions kept and a label added by ``add(df, layout)``."""
    df, lay = laid_out(spark, base_dir, 0, after, list(cols))
    return finish(add(df, lay), keep_position=True)


def _with_holdout(df: DataFrame) -> DataFrame:
    return df.withColumn("split", spl.holdout_split_column())


# ---------------------------------------------------------------- scaling


def minmax_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Close and volume scaled to the training range of each pair (first 80% of candles)."""
    c = _with_holdout(_labelled(spark, base_dir, lambda d, l: d, ("close", "volume"), after=0))
    return prep.minmax_scale(c, SCALED).select("symbol", "date", *[f"{x}_scaled" for x in SCALED])


def standard_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Close and volume standardised with the training rows' mean and population deviation."""
    c = _with_holdout(_labelled(spark, base_dir, lambda d, l: d, ("close", "volume"), after=0))
    return prep.standard_scale(c, SCALED).select("symbol", "date", *[f"{x}_z" for x in SCALED])


# ---------------------------------------------------------------- class weights and balance


def _direction_train(spark, base_dir) -> DataFrame:
    c = _with_holdout(_labelled(spark, base_dir, lambda d, l: lab.add_direction(d, l)))
    return c.filter((F.col("split") == "train") & F.col("target").isNotNull())


def balanced_class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balanced weights N / (k n_c) per pair and direction class over training rows."""
    w = prep.balanced_class_weights(_direction_train(spark, base_dir))
    return w.select("symbol", F.col("target").cast("int").alias("target"), "n_rows", "weight")


def custom_class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fixed weights for the fee-aware label: 1 for class 0, 0.75 for class 1."""
    c = _labelled(spark, base_dir, lambda d, l: lab.add_fee_aware(d, l, 5.0))
    c = c.filter(F.col("target").isNotNull())
    return prep.fixed_class_weights(c, FEE_CLASS_WEIGHTS).select("symbol", "date", "target", "weight")


def oversample_positives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training rows balanced by drawing rises with replacement up to the number of non-rises."""
    t = _direction_train(spark, base_dir).select("symbol", "date", "target")
    return prep.oversample_positives(t, seed=42)


# ---------------------------------------------------------------- sequences


SEQUENCE_LENGTH = 1


def sequence_windows(spark: SparkSession, base_dir: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Windows of (close, volume) rows and the bps return label one row past the window."""
    df, lay = laid_out(spark, base_dir, 0, length + 1, ["close", "volume"])
    df = lab.add_next_bps(df, lay)
    df = prep.sequence_windows(df, lay, ["close", "volume"], length)
    # Sample i needs the label of row i + length, which exists while i + length <= N - 2.
    out = finish(df, keep_position=True).filter(F.col(POS) + length <= F.col(NROWS) - 2)
    return out.select("symbol", "date", "x", "y")


# ---------------------------------------------------------------- correlation


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every pair of candle columns per pair, complete rows only."""
    c = candles(spark, base_dir).select("symbol", *[F.col(x).cast("double").alias(x) for x in CANDLE_FEATURES])
    return sel.correlation_matrix(c, CANDLE_FEATURES)


def correlated_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candle column pairs with a signed correlation above 0.99."""
    return sel.correlated_pairs(correlation_matrix(spark, base_dir), CORRELATION_CUT)


def decorrelated_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """One kept column per group of strongly correlated candle columns, per pair."""
    corr = correlation_matrix(spark, base_dir)
    feats = corr.select("symbol").distinct().withColumn(
        "feature", F.explode(F.array(*[F.lit(f) for f in CANDLE_FEATURES])))
    edges = sel.correlated_pairs(corr, CORRELATION_CUT)
    return sel.components(feats, edges).select(
        "symbol", "feature", "component", "kept")


# ---------------------------------------------------------------- naive baselines


def _labelled_folds(spark, base_dir, add) -> DataFrame:
    """Labelled candles (the last one dropped) with walk-forward folds over those rows."""
    c = _labelled(spark, base_dir, add)
    c = c.withColumn(NROWS, F.col(NROWS) - 1).filter(F.col(POS) < F.col(NROWS))
    return spl.walk_forward_folds(c)


def _fold_rmse(folds: DataFrame, err) -> DataFrame:
    """rmse of ``err`` over each fold's validation rows except the first, and their count."""
    valid = folds.filter(F.col("role") == "valid")
    v = F.floor(F.col(NROWS) / 7)
    first = F.col(POS) == (F.col("fold") + 4) * v
    return valid.groupBy("symbol", "fold").agg(
        F.count_if(~first).alias("n"),
        F.sqrt(F.avg(F.when(~first, F.pow(err, 2)))).alias("rmse"),
    ).select("symbol", F.col("fold").cast("int").alias("fold"), F.col("n").cast("long").alias("n"), "rmse")


def constant_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Walk-forward error of predicting an unchanged price (ratio 1.0)."""
    f = _labelled_folds(spark, base_dir, lambda d, l: lab.add_next_ratio(d, l))
    return _fold_rmse(f, F.col("target") - 1.0)


def persistence_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Walk-forward error of predicting the next close by the previous row's target.

    Validation rows of a fold are consecutive, so the previous row's target is this row's close.
    """
    f = _labelled_folds(spark, base_dir, lambda d, l: lab.add_next_close(d, l))
    return _fold_rmse(f, F.col("target") - F.col("close"))


# ---------------------------------------------------------------- caller-supplied features


def pandas_features(fn: Callable[[pd.DataFrame], pd.DataFrame], new_cols: dict[str, str], lookback: int):
    """Adapt a pandas feature function to laid-out series.

    ``fn`` receives one block of one series in time order (the ``lookback`` earlier rows
    first) and returns the frame with ``new_cols`` added; it must only look back at most
    ``lookback`` rows. It runs with Arrow batches on executors, block by block, so the
    frame handed to it never holds more than one block plus its halo.
    """
    def add(df: DataFrame, lay: Layout) -> DataFrame:
        if lay.before < lookback:
            raise ValueError(f"layout halo {lay.before} is shorter than the lookback {lookback}")
        schema = T.StructType(list(df.schema.fields) + [T.StructField(n, T._parse_datatype_string(t))
                                                       for n, t in new_cols.items()])
        names = [f.name for f in schema.fields]

        def run(pdf: pd.DataFrame) -> pd.DataFrame:
            pdf = pdf.sort_values(POS).reset_index(drop=True)
            return fn(pdf)[names]

        return df.groupBy(*lay.block_keys).applyInPandas(run, schema)
    return add


def zscore_and_log_volume(pdf: pd.DataFrame) -> pd.DataFrame:
    """Example caller function: 30-row z-score of close and log volume."""
    c = pdf["close"]
    m, s = c.rolling(30).mean(), c.rolling(30).std(ddof=1)
    pdf["close_z30"] = ((c - m) / s.where(s > 0)).astype("float64")
    pdf["log_volume"] = np.log1p(pdf["volume"].clip(lower=0))
    return pdf


CUSTOM_COLUMNS = {"close_z30": "double", "log_volume": "double"}


def custom_features(spark: SparkSession, base_dir: str, fn=zscore_and_log_volume,
                    new_cols=CUSTOM_COLUMNS, lookback: int = 29) -> DataFrame:
    """Pair tables of every listed pair with a caller-supplied pandas feature function per leg."""
    c = candles(spark, base_dir)
    add = pandas_features(fn, new_cols, lookback)
    spans = pairs.pair_spans(c, pairs=pairs.listed_pairs(spark, base_dir))
    return pairs.pair_table(c, spans, add=add, feature_cols=list(new_cols), halo=lookback)


def select_features(spark: SparkSession, base_dir: str, family=("MOM", "OSC"), horizon="ST") -> DataFrame:
    """The pair dataset of every listed pair restricted to the chosen feature families and horizon."""
    panel = pairs.benchmark_panel(spark, base_dir)
    return panel.select("symbol", "date", "split", *sel.select_features(panel.columns, family=family, horizon=horizon))

