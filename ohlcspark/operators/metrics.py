"""Evaluation of scored rows: regression errors, class reports, ROC/PR curves and thresholds.

Every function takes a DataFrame with group keys (for example ``model_id, symbol``), a
``score`` or ``value`` and a ``target``, so one job evaluates every model and pair at once.
Curves need running counts over descending scores; they are computed per (group, score
bucket) with offsets from a small per-bucket table, so no task holds a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUP = ("model_id", "symbol")
SCORE_BUCKETS = 1024


def _g(keys) -> list[str]:
    return list(keys)


# ---------------------------------------------------------------- regression


def regression_error(df: DataFrame, keys=GROUP, actual: str = "actual", pred: str = "value") -> DataFrame:
    """n, mean squared error and its root per group."""
    se = F.pow(F.col(actual) - F.col(pred), 2)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg(se).alias("mse")).withColumn(
        "rmse", F.sqrt("mse")
    )


def mean_fold_error(df: DataFrame, keys=GROUP, fold: str = "fold", actual: str = "actual", pred: str = "value") -> DataFrame:
    """Plain mean of per-fold RMSE (each fold weighs the same), with the number of folds."""
    per = regression_error(df.filter(F.col(fold).isNotNull()), [*keys, fold], actual, pred)
    return per.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_folds"), F.avg("rmse").alias("mean_rmse"))


# ---------------------------------------------------------------- thresholded classes


def apply_threshold(df: DataFrame, threshold: Column | float = 0.5, score: str = "score") -> DataFrame:
    """signal = 1 where score >= threshold (a score equal to the threshold signals)."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return df.withColumn("threshold", t.cast("double")).withColumn(
        "signal", (F.col(score) >= F.col("threshold")).cast("int")
    )


def accuracy(df: DataFrame, keys=GROUP, pred: str = "signal", target: str = "target") -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col(pred) == F.col(target)).cast("double")).alias("accuracy")
    )


def _ratio0(a: Column, b: Column) -> Column:
    """a / b with 0/0 taken as 0."""
    return F.when(b != 0, a / b).otherwise(F.lit(0.0))


def confusion_counts(df: DataFrame, keys=GROUP, pred: str = "signal", target: str = "target") -> DataFrame:
    p, t = F.col(pred), F.col(target)
    return df.groupBy(*keys).agg(
        F.count_if((p == 1) & (t == 1)).alias("tp"),
        F.count_if((p == 1) & (t == 0)).alias("fp"),
        F.count_if((p == 0) & (t == 0)).alias("tn"),
        F.count_if((p == 0) & (t == 1)).alias("fn"),
    )


def classification_report(df: DataFrame, keys=GROUP, pred: str = "signal", target: str = "target") -> DataFrame:
    """Precision, recall, F1 and support for classes 0 and 1, plus macro and weighted means."""
    cc = confusion_counts(df, keys, pred, target)
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    p1, r1 = _ratio0(tp, tp + fp), _ratio0(tp, tp + fn)
    p0, r0 = _ratio0(tn, tn + fn), _ratio0(tn, tn + fp)
    cc = cc.withColumns({"p0": p0, "r0": r0, "p1": p1, "r1": r1, "s0": tn + fp, "s1": tp + fn})
    cc = cc.withColumns({
        "f0": _ratio0(2 * F.col("p0") * F.col("r0"), F.col("p0") + F.col("r0")),
        "f1": _ratio0(2 * F.col("p1") * F.col("r1"), F.col("p1") + F.col("r1")),
    })
    s0, s1 = F.col("s0"), F.col("s1")
    tot = s0 + s1

    def wavg(a, b):
        return _ratio0(F.col(a) * s0 + F.col(b) * s1, tot)

    rows = F.array(
        F.struct(F.lit("0").alias("label"), F.col("p0").alias("precision"), F.col("r0").alias("recall"),
                 F.col("f0").alias("f1"), s0.alias("support")),
        F.struct(F.lit("1").alias("label"), F.col("p1").alias("precision"), F.col("r1").alias("recall"),
                 F.col("f1").alias("f1"), s1.alias("support")),
        F.struct(F.lit("macro avg").alias("label"), ((F.col("p0") + F.col("p1")) / 2).alias("precision"),
                 ((F.col("r0") + F.col("r1")) / 2).alias("recall"), ((F.col("f0") + F.col("f1")) / 2).alias("f1"),
                 tot.alias("support")),
        F.struct(F.lit("weighted avg").alias("label"), wavg("p0", "p1").alias("precision"),
                 wavg("r0", "r1").alias("recall"), wavg("f0", "f1").alias("f1"), tot.alias("support")),
    )
    return cc.select(*keys, F.inline(rows)).withColumn("support", F.col("support").cast("long"))


def signal_quality(df: DataFrame, keys=GROUP, pred: str = "signal", target: str = "target") -> DataFrame:
    """True and false signals, percentage of signals that are wrong, percentage of rises caught."""
    p, t = F.col(pred), F.col(target)
    agg = df.groupBy(*keys).agg(
        F.count_if((p == 1) & (t == 1)).alias("tp"),
        F.count_if((p == 1) & (t == 0)).alias("fp"),
        F.count_if(t == 1).alias("_pos"),
    )
    tp, fp = F.col("tp"), F.col("fp")
    return agg.select(
        *keys, "tp", "fp",
        F.when(tp + fp > 0, 100.0 * fp / (tp + fp)).alias("false_signal_pct"),
        F.when(F.col("_pos") > 0, 100.0 * tp / F.col("_pos")).alias("caught_pct"),
    )


# ---------------------------------------------------------------- curves


def score_counts(df: DataFrame, keys=GROUP, score: str = "score", target: str = "target",
                 buckets: int = SCORE_BUCKETS) -> DataFrame:
    """One row per group and distinct score with running counts over scores >= it.

    Columns: keys, score, pos, neg (rows at this score), tp, fp (rows at or above it),
    P, N (class totals of the group).
    """
    keys = _g(keys)
    per = df.groupBy(*keys, F.col(score).alias("score")).agg(
        F.count_if(F.col(target) == 1).alias("pos"), F.count_if(F.col(target) == 0).alias("neg")
    )
    per = per.withColumn("_bk", F.floor(F.col("score") * buckets).cast("long"))
    bt = per.groupBy(*keys, "_bk").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    above = Window.partitionBy(*keys).orderBy(F.col("_bk").desc()).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offs = bt.select(
        *keys, "_bk",
        F.coalesce(F.sum("_bp").over(above), F.lit(0)).alias("_op"),
        F.coalesce(F.sum("_bn").over(above), F.lit(0)).alias("_on"),
        F.sum("_bp").over(whole).alias("P"),
        F.sum("_bn").over(whole).alias("N"),
    )
    within = Window.partitionBy(*keys, "_bk").orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, 0)
    out = per.join(offs, [*keys, "_bk"]).withColumns({
        "tp": F.col("_op") + F.sum("pos").over(within),
        "fp": F.col("_on") + F.sum("neg").over(within),
    })
    return out.select(*keys, "score", "pos", "neg", "tp", "fp", "P", "N")


def roc_curve(counts: DataFrame, keys=GROUP) -> DataFrame:
    """(threshold, fpr, tpr): the origin at +Infinity, then one point per distinct score."""
    keys = _g(keys)
    tpr = F.when(F.col("P") > 0, F.col("tp") / F.col("P"))
    fpr = F.when(F.col("N") > 0, F.col("fp") / F.col("N"))
    pts = counts.select(*keys, F.col("score").alias("threshold"), fpr.alias("fpr"), tpr.alias("tpr"))
    origin = counts.groupBy(*keys).agg(F.first("P").alias("P"), F.first("N").alias("N")).select(
        *keys, F.lit(float("inf")).alias("threshold"),
        F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"), F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr"),
    )
    return origin.unionByName(pts)


def roc_auc(counts: DataFrame, keys=GROUP) -> DataFrame:
    """Exact trapezoid area under the ROC curve; tied scores count half. NULL with one class."""
    contrib = F.col("neg") * (2 * F.col("tp") - F.col("pos"))
    agg = counts.groupBy(*keys).agg(
        F.sum(F.col("pos") + F.col("neg")).alias("_rows"), F.sum(contrib).alias("_c"),
        F.first("P").alias("_P"), F.first("N").alias("_N"),
    )
    auc = F.when((F.col("_P") > 0) & (F.col("_N") > 0), F.col("_c") / (2.0 * F.col("_P") * F.col("_N")))
    return agg.select(*keys, F.col("_rows").cast("long").alias("n"), auc.alias("auc"))


def youden_threshold(counts: DataFrame, keys=GROUP) -> DataFrame:
    """Score maximising tpr - fpr; exact ties (compared as tp N - fp P) go to the highest score."""
    ok = counts.filter((F.col("P") > 0) & (F.col("N") > 0))
    best = ok.groupBy(*keys).agg(
        F.max(F.struct((F.col("tp") * F.col("N") - F.col("fp") * F.col("P")).alias("j"),
                       F.col("score").alias("s"), "tp", "fp", "P", "N")).alias("b")
    )
    tpr, fpr = F.col("b.tp") / F.col("b.P"), F.col("b.fp") / F.col("b.N")
    return best.select(*keys, F.col("b.s").alias("threshold"), tpr.alias("tpr"), fpr.alias("fpr"),
                       (tpr - fpr).alias("j"))


def pr_curve(counts: DataFrame, keys=GROUP) -> DataFrame:
    """Precision and recall at each distinct score (signals are scores >= it)."""
    return counts.select(
        *keys, F.col("score").alias("threshold"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.when(F.col("P") > 0, F.col("tp") / F.col("P")).alias("recall"),
    )


def threshold_at_recall(pr: DataFrame, target: float = 0.85, keys=GROUP) -> DataFrame:
    """Highest threshold whose recall is at least ``target`` (groups with positives only)."""
    ok = pr.filter(F.col("recall").isNotNull() & (F.col("recall") >= target))
    best = ok.groupBy(*keys).agg(F.max(F.struct("threshold", "precision", "recall")).alias("b"))
    return best.select(*keys, "b.threshold", "b.precision", "b.recall")


def precision_at_recall_floor(pr: DataFrame, floor: float = 0.30, keys=GROUP) -> DataFrame:
    """Best precision among points with recall >= floor; ties go to the lowest threshold."""
    ok = pr.filter(F.col("recall").isNotNull() & (F.col("recall") >= floor))
    best = ok.groupBy(*keys).agg(
        F.max(F.struct("precision", (-F.col("threshold")).alias("nt"), "threshold", "recall")).alias("b")
    )
    return best.select(*keys, "b.threshold", "b.precision", "b.recall")


# ---------------------------------------------------------------- threshold grids


def grid(lo_pct: int, hi_pct: int, step_pct: int = 5) -> list[int]:
    """Integer percentages lo..hi inclusive; thresholds are k / 100 exactly."""
    return list(range(lo_pct, hi_pct + 1, step_pct))


def threshold_sweep(df: DataFrame, grid_pct, beta: float = 0.5, keys=GROUP, score: str = "score",
                    target: str = "target") -> DataFrame:
    """Precision, recall and F-beta per grid threshold in one aggregate; thresholds with no
    signal give no row."""
    s, t = F.col(score), F.col(target)
    aggs = [F.count_if(t == 1).alias("_P")]
    for k in grid_pct:
        th = F.lit(k) / 100.0
        aggs += [F.count_if(s >= th).alias(f"_n{k}"), F.count_if((s >= th) & (t == 1)).alias(f"_t{k}")]
    wide = df.groupBy(*keys).agg(*aggs)
    rows = F.array(*[
        F.struct((F.lit(k) / 100.0).alias("threshold"), F.col(f"_n{k}").alias("n_signals"), F.col(f"_t{k}").alias("_tp"))
        for k in grid_pct
    ])
    long = wide.select(*keys, "_P", F.inline(rows)).filter(F.col("n_signals") > 0)
    prec = F.col("_tp") / F.col("n_signals")
    rec = F.when(F.col("_P") > 0, F.col("_tp") / F.col("_P"))
    b2 = beta * beta
    long = long.withColumns({"precision": prec, "recall": rec})
    fb = F.when(F.col("precision") + F.col("recall") == 0, F.lit(0.0)).otherwise(
        (1 + b2) * F.col("precision") * F.col("recall") / (b2 * F.col("precision") + F.col("recall"))
    )
    return long.withColumn("fbeta", fb).select(*keys, "threshold", "n_signals", "precision", "recall", "fbeta")


def best_threshold(candidates: DataFrame, groups: DataFrame, metric: str, keys=GROUP, fallback: float = 0.5) -> DataFrame:
    """Per group the threshold with the largest ``metric``, ties to the lowest threshold;
    groups without a candidate get ``fallback`` and a NULL metric."""
    ok = candidates.filter(F.col(metric).isNotNull())
    best = ok.groupBy(*keys).agg(F.max(F.struct(metric, (-F.col("threshold")).alias("nt"), "threshold")).alias("b"))
    best = best.select(*keys, F.col("b.threshold").alias("threshold"), F.col(f"b.{metric}").alias(metric))
    return groups.join(best, list(keys), "left").select(
        *keys, F.coalesce("threshold", F.lit(fallback)).alias("threshold"), metric
    )


def quality_at(df: DataFrame, thresholds: DataFrame, keys=GROUP, score: str = "score", target: str = "target",
               label: str = "policy") -> DataFrame:
    """Signals, precision and recall at per-group thresholds (one row per group and ``label``).

    The threshold table has a few rows per group; adaptive execution broadcasts it when its
    measured size allows.
    """
    j = df.join(thresholds, list(keys))
    sig = F.col(score) >= F.col("threshold")
    agg = j.groupBy(*keys, label, "threshold").agg(
        F.count_if(sig).alias("n_signals"), F.count_if(sig & (F.col(target) == 1)).alias("_tp"),
        F.count_if(F.col(target) == 1).alias("_P"),
    )
    return agg.select(
        *keys, label, "threshold", "n_signals",
        F.when(F.col("n_signals") > 0, F.col("_tp") / F.col("n_signals")).alias("precision"),
        F.when(F.col("_P") > 0, F.col("_tp") / F.col("_P")).alias("recall"),
    )


def quality_at_thresholds(counts: DataFrame, thresholds: DataFrame, keys=GROUP, label: str = "policy") -> DataFrame:
    """Signals, precision and recall at per-group thresholds, read from per-score counts.

    ``counts`` is :func:`score_counts` output (one row per group and distinct score) and
    ``thresholds`` a few rows per group; neither grows with the scored rows, so the range
    join stays small. A threshold above every score gives 0 signals and a NULL precision.
    """
    keys = _g(keys)
    totals = counts.groupBy(*keys).agg(F.first("P").alias("_P"))
    c = counts.select(*[F.col(k).alias(f"_c_{k}") for k in keys], F.col("score"), "pos", "neg")
    cond = [thresholds[k] == c[f"_c_{k}"] for k in keys] + [c["score"] >= thresholds["threshold"]]
    j = thresholds.join(c, cond, "left")
    agg = j.groupBy(*keys, label, "threshold").agg(
        F.coalesce(F.sum("pos"), F.lit(0)).alias("_tp"), F.coalesce(F.sum("neg"), F.lit(0)).alias("_fp"))
    agg = agg.join(totals, keys)
    n = F.col("_tp") + F.col("_fp")
    return agg.select(
        *keys, label, "threshold", n.cast("long").alias("n_signals"),
        F.when(n > 0, F.col("_tp") / n).alias("precision"),
        F.when(F.col("_P") > 0, F.col("_tp") / F.col("_P")).alias("recall"),
    )


def top_k(importance: DataFrame, k: int = 20, keys=("symbol",)) -> DataFrame:
    """The k most important features per group, most important first, ties by name.

    The input has one row per group and feature, so each window partition holds only as many
    rows as the model has inputs.
    """
    w = Window.partitionBy(*keys).orderBy(F.col("importance").desc(), F.col("feature"))
    ranked = importance.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k).select(*keys, "rank", "feature", "importance")
