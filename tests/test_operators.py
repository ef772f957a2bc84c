import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from ohlcspark.operators import metrics as m
from ohlcspark.operators import prep
from ohlcspark.operators import splits as spl
from ohlcspark.operators import summary as summ


def scored(spark, scores, targets, model="m", symbol="S"):
    rows = [(model, symbol, float(s), int(t)) for s, t in zip(scores, targets)]
    return spark.createDataFrame(rows, "model_id string, symbol string, score double, target int")


def test_roc_auc_and_youden_on_ties_example(spark):
    df = scored(spark, [0.9, 0.8, 0.7, 0.6], [1, 0, 1, 0])
    counts = m.score_counts(df)
    auc = m.roc_auc(counts).collect()[0]
    assert auc.n == 4 and math.isclose(auc.auc, 0.75)
    y = m.youden_threshold(counts).collect()[0]
    assert y.threshold == 0.9 and math.isclose(y.j, 0.5)
    roc = m.roc_curve(counts).orderBy(F.col("threshold").desc()).collect()
    assert (roc[0].fpr, roc[0].tpr) == (0.0, 0.0) and math.isinf(roc[0].threshold)
    assert (roc[-1].fpr, roc[-1].tpr) == (1.0, 1.0)


def test_auc_counts_tied_scores_half_and_matches_pairwise_definition(spark):
    rng = np.random.default_rng(7)
    s = np.round(rng.random(300), 2)
    t = (rng.random(300) < s).astype(int)
    got = m.roc_auc(m.score_counts(scored(spark, s, t))).collect()[0].auc
    pos, neg = s[t == 1], s[t == 0]
    brute = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    assert math.isclose(got, brute, rel_tol=1e-12)


def test_single_class_group_has_null_auc_and_no_youden_row(spark):
    counts = m.score_counts(scored(spark, [0.2, 0.4], [1, 1]))
    assert m.roc_auc(counts).collect()[0].auc is None
    assert m.youden_threshold(counts).count() == 0


def test_best_threshold_falls_back_when_no_score_reaches_the_grid(spark):
    df = scored(spark, [0.01, 0.02, 0.05], [1, 0, 1])
    sweep = m.threshold_sweep(df, m.grid(10, 95))
    assert sweep.count() == 0
    best = m.best_threshold(sweep, df.select("model_id", "symbol").distinct(), "fbeta").collect()[0]
    assert best.threshold == 0.5 and best.fbeta is None


def test_classification_report_zero_division_is_zero(spark):
    df = scored(spark, [0.9, 0.8], [1, 1]).withColumn("signal", F.lit(1))
    rep = {r.label: r for r in m.classification_report(df).collect()}
    assert rep["0"].precision == 0.0 and rep["0"].support == 0
    assert rep["1"].recall == 1.0 and rep["macro avg"].support == 2


def test_balanced_class_weights_example(spark):
    df = spark.createDataFrame([("S", 0), ("S", 0), ("S", 0), ("S", 1)], "symbol string, target int")
    w = {r.target: r.weight for r in prep.balanced_class_weights(df).collect()}
    assert math.isclose(w[0], 2 / 3) and math.isclose(w[1], 2.0)


def test_oversample_balances_exactly_with_training_rows_only(spark):
    rows = [("S", i, 0) for i in range(37)] + [("S", 100 + i, 1) for i in range(5)] + [("T", i, 0) for i in range(4)]
    df = spark.createDataFrame(rows, "symbol string, minute long, target int").withColumn(
        "date", F.timestamp_seconds(F.col("minute") * 60).cast("timestamp_ntz"))
    out = prep.oversample_positives(df).toPandas()
    s = out[out.symbol == "S"].target.value_counts()
    assert s[0] == 37 and s[1] == 37
    assert set(out[out.target == 1].minute) <= {100 + i for i in range(5)}
    assert (out[out.symbol == "T"].target == 0).all() and len(out[out.symbol == "T"]) == 4


def test_scalers_invert(spark):
    pdf = pd.DataFrame({"symbol": "S", "x": [1.0, 2.0, 4.0, 8.0, 16.0], "split": ["train"] * 3 + ["test"] * 2})
    df = spark.createDataFrame(pdf)
    mm = prep.minmax_scale(df, ["x"]).withColumn("back", prep.minmax_inverse(F.col("x_scaled"), "x")).toPandas()
    assert np.allclose(mm.sort_values("x").x_scaled, [0, 1 / 3, 1, 7 / 3, 5])
    assert np.allclose(mm.back, mm.x)
    z = prep.standard_scale(df, ["x"]).withColumn("back", prep.standard_inverse(F.col("x_z"), "x")).toPandas()
    assert np.allclose(z.back, z.x)
    sd = np.std([1.0, 2.0, 4.0])
    assert np.allclose(z.sort_values("x").x_z.iloc[0], (1 - 7 / 3) / sd)


def test_split_sizes(spark):
    for n, want in ((100, (68, 17, 15)), (101, (68, 17, 16)), (1000, (680, 170, 150))):
        df = spark.range(n).select(F.col("id").alias("_pos"), F.lit(n).alias("_nrows"))
        got = {r.split: r["count"] for r in spl.time_split(df).groupBy("split").count().collect()}
        assert (got["train"], got["valid"], got["test"]) == want


def test_walk_forward_example(spark):
    df = spark.range(100).select(F.col("id").alias("_pos"), F.lit(100).alias("_nrows"))
    f = spl.walk_forward_folds(df).toPandas()
    for fold, lo in ((0, 56), (1, 70), (2, 84)):
        v = f[(f.fold == fold) & (f.role == "valid")]._pos
        assert (v.min(), v.max() + 1) == (lo, lo + 14)
        assert ((f.fold == fold) & (f.role == "train")).sum() == 56


def forecasts(spark, rows):
    return spark.createDataFrame([("m", "S", *r) for r in rows], "model_id string, symbol string, fold int, actual double, value double")


def test_errors_pooled_and_by_fold(spark):
    df = forecasts(spark, [(0, 1.0, 1.0), (0, 2.0, 4.0), (1, 5.0, 2.0), (None, 0.0, 9.0)])
    pooled = m.regression_error(df.filter("fold is not null")).first()
    assert (pooled.n, pooled.mse) == (3, 13 / 3) and math.isclose(pooled.rmse, math.sqrt(13 / 3))
    by_fold = m.mean_fold_error(df).first()
    assert by_fold.n_folds == 2 and math.isclose(by_fold.mean_rmse, (math.sqrt(2) + 3) / 2)


def test_signals_at_a_threshold(spark):
    df = m.apply_threshold(scored(spark, [0.5, 0.49, 0.9, 0.2, 0.6], [1, 1, 0, 0, 1]), 0.5)
    assert sorted((r.score, r.signal) for r in df.collect()) == [(0.2, 0), (0.49, 0), (0.5, 1), (0.6, 1), (0.9, 1)]
    right = m.accuracy(df).first()
    assert (right.n, right.accuracy) == (5, 0.6)
    quality = m.signal_quality(df).first()
    assert (quality.tp, quality.fp) == (2, 1)
    assert math.isclose(quality.false_signal_pct, 100 / 3) and math.isclose(quality.caught_pct, 200 / 3)
    none = m.signal_quality(m.apply_threshold(scored(spark, [0.1], [0]), 0.5)).first()
    assert (none.tp, none.fp, none.false_signal_pct, none.caught_pct) == (0, 0, None, None)


def test_precision_recall_points_and_their_choices(spark):
    # Two rises share the score 0.7; a later miss lowers precision at the same recall.
    pr = m.pr_curve(m.score_counts(scored(spark, [0.9, 0.7, 0.7, 0.5, 0.4], [1, 1, 1, 0, 1])))
    points = {r.threshold: (r.precision, r.recall) for r in pr.collect()}
    assert points == {0.9: (1.0, 0.25), 0.7: (1.0, 0.75), 0.5: (0.75, 0.75), 0.4: (0.8, 1.0)}
    assert m.threshold_at_recall(pr, 0.7).first().threshold == 0.7
    assert m.threshold_at_recall(pr, 0.85).first().threshold == 0.4
    best = m.precision_at_recall_floor(pr, 0.2).first()
    assert (best.threshold, best.precision, best.recall) == (0.7, 1.0, 0.75)
    only_falls = m.pr_curve(m.score_counts(scored(spark, [0.9], [0])))
    assert m.threshold_at_recall(only_falls).count() == 0 and only_falls.first().recall is None


def test_histogram_closes_its_last_bin_and_leaves_out_empty_ones(spark):
    df = spark.createDataFrame([("S", v) for v in (0.0, 1.0, 1.9, 9.0, 10.0, None)] + [("T", 3.0), ("T", 3.0)], "symbol string, x double")
    found = summ.histogram(df, "x", 5).orderBy("symbol", "bin").collect()
    assert [tuple(r) for r in found] == [("S", 1, 0.0, 2.0, 3), ("S", 5, 8.0, 10.0, 2), ("T", 1, 3.0, 3.0, 2)]


def test_positive_share_does_not_count_zero(spark):
    found = summ.positive_share(forecasts(spark, [(None, 0.0, v) for v in (-1.0, 0.0, 2.0, 3.0)])).first()
    assert (found.n, found.share_positive) == (4, 0.5)


def test_fixed_class_weights(spark):
    df = spark.createDataFrame([(0,), (1,), (None,)], "target int")
    assert {r.target: r.weight for r in prep.fixed_class_weights(df).collect()} == {0: 1.0, 1: 0.75, None: None}


def test_most_important_features_break_ties_by_name(spark):
    df = spark.createDataFrame([("S", "b", 30.0), ("S", "a", 30.0), ("S", "c", 40.0), ("T", "z", 100.0)], "symbol string, feature string, importance double")
    found = [tuple(r) for r in m.top_k(df, 2).orderBy("symbol", "rank").collect()]
    assert found == [("S", 1, "c", 40.0), ("S", 2, "a", 30.0), ("T", 1, "z", 100.0)]
