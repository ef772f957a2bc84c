"""Model jobs over the pair tables of every USDT pair against the benchmark.

The rows of all pairs are built in one job, labelled with the next close inside their split and
written once, and the models of all pairs are fitted together. Fitted models, the rows they
scored and their summaries are written too, so jobs of one application that need the same models
share them. A pair without a row to fit or to hold out gets no model.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ohlcspark.functions.numeric import div
from ohlcspark.functions.series import NROWS, POS, finish, layout, lead, materialize, with_position
from ohlcspark.operators import boosting
from ohlcspark.operators import metrics as m
from ohlcspark.operators import models as mdl
from ohlcspark.operators import prep
from ohlcspark.operators import selection as sel
from ohlcspark.operators import splits as spl
from ohlcspark.operators import summary as summ
from ohlcspark.plans import pairs
from ohlcspark.plans.common import OHLCV, block_rows, candles, output_dir
from ohlcspark.session import brief_shuffles, brief_steps
from ohlcspark.sources.klines import DAY
from ohlcspark.sources.tables import table_path

QUOTE = "_USDT"
NOT_FEATURES = ("symbol", "date", "split", "part", "next_close", "target", "weight", "fold", POS, NROWS)
MODEL_COLUMNS = ("model int, symbol string, features array<string>, fold int, feature_set string, n_features int, "
                 "run string, path string")
FEE_RETURN = 0.001
MIN_ACCURACY = 0.30
MAX_CORRELATION = 0.99
CLASS_1_FACTORS = (0.5, 1.0, 1.1)
# Candles whose pair rows are made at a time, unless one pair has more; disk for the steps is needed for these only.
BUILT_ROWS = 1 << 20
# Features hardly repeat a value, so dictionaries of them only take time and room.
UNLIKE_VALUES = {"compression": "zstd", "parquet.enable.dictionary": "false"}


class Fit(NamedTuple):
    """One model to fit: its pair, its inputs and, where there are several, its fold and feature set."""

    symbol: str
    features: list[str]
    fold: int | None = None
    feature_set: str | None = None


class Fitted(NamedTuple):
    """Rows that the models scored (everything but their fit rows) and one row for each model."""

    scored: DataFrame
    models: DataFrame


# ---------------------------------------------------------------- shared tables


def run_dir(spark: SparkSession, base_dir: str, name: str) -> str:
    """Where jobs of this application keep what they share about the candles as they are now."""
    files = [spark.read.parquet(table_path(base_dir, t)).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
             for t in ("klines", "bench_klines")]
    state = files[0].unionByName(files[1]).distinct().agg(F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()[0]
    return output_dir(spark, base_dir, f"{spark.sparkContext.applicationId}/{state}/{name}")


def stored(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table at ``path``, built and written first if it is not there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        with brief_shuffles(spark), brief_steps(spark):
            build().write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)


def pair_rows(spark: SparkSession, base_dir: str, whole: bool = False) -> DataFrame:
    """Dataset rows of every USDT pair with ``next_close`` inside their split and ``part``.

    These are the 'train' rows, which all models learn from and most are judged by, or the ``whole`` dataset.

    The last row of each split has no next close and is left out. ``part`` is 'fit' for the first
    80% of a pair's 'train' rows and 'holdout' for the others; 'valid' and 'test' rows keep that name.
    Models learn from features in single precision, so these are kept so; closes stay exact.

    Some pairs are built after the other, in the order of their names, and each of these parts has files of its own.
    """
    folder = run_dir(spark, base_dir, f"pair_rows/{'whole' if whole else 'train'}")

    def label(placed: DataFrame) -> DataFrame:
        keys = ("symbol", "split")
        placed = placed if whole else placed.filter(F.col("split") == "train")
        laid, lay = layout(with_position(placed, keys), keys, 0, 1, block_rows(spark))
        rows = finish(laid.withColumn("next_close", lead("close_y", lay)), keep_position=True)
        rows = rows.filter(F.col(POS) < F.col(NROWS) - 1).withColumn(NROWS, F.col(NROWS) - 1).drop("_cnt")
        part = F.when(spl.holdout_split_column() == "train", "fit").otherwise("holdout")
        return rows.withColumn("part", F.when(F.col("split") == "train", part).otherwise(F.col("split")))

    def build() -> DataFrame:
        c = materialize(candles(spark, base_dir).select("symbol", "date", *OHLCV, DAY))
        spans = materialize(pairs.pair_spans(c, pairs=c.filter(F.col("symbol").endswith(QUOTE)).select("symbol")))
        sizes = c.join(F.broadcast(spans), "symbol", "left_semi").groupBy("symbol").agg(F.count("*")).collect()
        run, paths = f"{folder}/{uuid.uuid4().hex}", []
        for turn in boosting.stretches(sorted(map(tuple, sizes)), BUILT_ROWS) or [[("", 0)]]:
            paths.append(f"{run}/{len(paths)}")
            with brief_steps(spark):
                mine = spans.filter(F.col("symbol").between(turn[0][0], turn[-1][0]))
                made = pairs.pair_table(c, mine, block=block_rows(spark), label=label, compact=True)
                made.write.options(**UNLIKE_VALUES).parquet(paths[-1])
        return spark.createDataFrame([(path,) for path in paths], "path string")

    return spark.read.parquet(*[row.path for row in stored(spark, f"{folder}/parts", build).collect()])


def feature_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in NOT_FEATURES]


def rising() -> Column:
    return (F.col("next_close") > F.col("close_y")).cast("int")


def beats_fee() -> Column:
    return (div(F.col("next_close"), F.col("close_y")) - 1 > FEE_RETURN).cast("int")


def return_bps() -> Column:
    return 10000 * (div(F.col("next_close"), F.col("close_y")) - 1)


# ---------------------------------------------------------------- fitting


def pairs_to_fit(rows: DataFrame) -> list[str]:
    """Pairs with rows to fit and to hold out; one short name for each comes to the driver."""
    parts = rows.groupBy("symbol").agg(F.count_if(F.col("part") == "fit").alias("f"), F.count_if(F.col("part") == "holdout").alias("h"))
    return sorted(r.symbol for r in parts.filter("f > 0 and h > 0").collect())


def fit_models(spark: SparkSession, folder: str, rows: DataFrame, fits: Callable[[], list[Fit]], preset: Preset,
               classifier: bool) -> Fitted:
    """Fit ``target`` for each entry of ``fits``, save the models and score all rows but the fit ones.

    All models are fitted in the same jobs. 'holdout' rows stop the boosting where the preset says so. A
    ``weight`` column is used if there is one. If ``folder`` already holds the finished models, they are
    read instead. Each saved model is a table of trees at its ``path``. What the models see of ``rows`` is
    picked from them again for each step, for it would take as much room as the rows do for every model.
    """

    def build() -> DataFrame:
        run = f"{folder}/{uuid.uuid4().hex}"
        listed = [(k, *f, len(f.features), run, f"{run}/saved/model={k}") for k, f in enumerate(fits())]
        if not listed:
            return spark.createDataFrame([], f"{MODEL_COLUMNS}, n_trees int, importance map<string,double>")
        models = spark.createDataFrame(listed, MODEL_COLUMNS)
        seen = mdl.samples(rows, models)
        # The folds of a pair share most rows, and models are numbered by fold first.
        folds = len({row[3] for row in listed})
        boosting.boost(seen, preset, classifier, run, folds).repartition("model").write.partitionBy("model").parquet(f"{run}/saved")
        trees = saved_trees(spark, f"{run}/saved")
        others = ("holdout", "valid", "test")
        for part, sizes in zip(others, boosting.model_sizes(seen, *others)):
            for mine, known in boosting.in_turns(seen.filter(F.col("part") == part), sizes):
                boosting.predict(mine, trees.filter(known), classifier).write.mode("append").parquet(f"{run}/scored")
        return models.join(boosting.importances(trees, models), "model").select(*models.columns, "n_trees", "importance")

    models = stored(spark, f"{folder}/models", build)
    kind = dict(rows.dtypes)["target"]
    run = models.select("run").first()
    if run is None:
        columns = f"symbol string, fold int, feature_set string, date timestamp_ntz, part string, target {kind}, score double"
        return Fitted(spark.createDataFrame([], columns), models)
    scored = spark.read.parquet(f"{run[0]}/scored").join(models.select("model", "symbol", "fold", "feature_set"), "model")
    return Fitted(scored.select("symbol", "fold", "feature_set", "date", "part", F.col("target").cast(kind), "score"), models)


def saved_trees(spark: SparkSession, *paths: str) -> DataFrame:
    """Trees of saved models: of one ``path``, or of the folder that holds several."""
    base = {"basePath": paths[0].rsplit("/model=", 1)[0]} if "/model=" in paths[0] else {}
    return spark.read.options(**base).schema(boosting.TREE).parquet(*paths)


def weighted(rows: DataFrame, factor: float = 1.0) -> DataFrame:
    """Balanced class weights of each pair's fit rows, that of class 1 times ``factor``."""
    w = prep.balanced_class_weights(rows.filter(F.col("part") == "fit")).select("symbol", "target", "weight")
    known = rows.join(F.broadcast(materialize(w)), ["symbol", "target"], "left")
    return known.withColumn("weight", F.coalesce("weight", F.lit(1.0)) * F.when(F.col("target") == 1, factor).otherwise(1.0))


def direction_models(spark: SparkSession, base_dir: str, factor: float = 1.0, whole: bool = False) -> Fitted:
    """The weighted direction classifier of every pair; with ``whole``, 'valid' and 'test' rows are scored too."""
    rows = pair_rows(spark, base_dir, whole).withColumn("target", rising())
    return fit_models(spark, run_dir(spark, base_dir, f"direction/{'whole' if whole else 'train'}/{factor}"), weighted(rows, factor),
                      lambda: [Fit(s, feature_columns(rows)) for s in pairs_to_fit(rows)], mdl.DIRECTION_MAIN, True)


def held_out(fitted: Fitted) -> DataFrame:
    return fitted.scored.filter(F.col("part") == "holdout")


def _sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    return pair_rows(spark, base_dir).filter(F.col("split") == "train").groupBy("symbol").agg(
        F.count_if(F.col("part") == "fit").alias("n_fit"), F.count_if(F.col("part") == "holdout").alias("n_holdout"))


# ---------------------------------------------------------------- direction models


def score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class-1 probability and predicted class of each held-out row, per pair's direction model."""
    return held_out(direction_models(spark, base_dir)).select(
        "symbol", "date", "target", F.col("score").alias("probability"), (F.col("score") >= 0.5).cast("int").alias("predicted"))


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Importance of each input of every pair's direction model, scaled to sum to 100."""
    return direction_models(spark, base_dir).models.select("symbol", F.explode("importance").alias("feature", "importance"))


def top_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 most important inputs per pair, ties by name."""
    return m.top_k(feature_importance(spark, base_dir), 20)


def save_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reload each pair's saved direction model and count the held-out rows it scores as before."""
    fitted = direction_models(spark, base_dir)
    paths = [r.path for r in fitted.models.select("path").collect()]
    again = held_out(fitted).select("symbol", "date", F.col("score").alias("again")).limit(0)
    if paths:
        rows = pair_rows(spark, base_dir).filter(F.col("part") == "holdout").withColumn("target", rising())
        scored = boosting.predict(mdl.samples(rows, fitted.models), saved_trees(spark, *paths), True)
        again = scored.join(fitted.models, "model").select("symbol", "date", F.col("score").alias("again"))
    same = held_out(fitted).join(again, ["symbol", "date"], "left").groupBy("symbol").agg(
        F.count("*").alias("n_rows"), F.count_if(F.col("score") == F.col("again")).alias("n_identical"))
    return fitted.models.select("symbol", "path", "n_trees").join(same, "symbol")


def fit_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary of every pair's weighted direction classifier: rows, trees kept and held-out AUC."""
    fitted = direction_models(spark, base_dir)
    auc = m.roc_auc(m.score_counts(held_out(fitted), ("symbol",)), ("symbol",)).select("symbol", "auc")
    return _sizes(spark, base_dir).join(fitted.models.select("symbol", "n_trees"), "symbol").join(auc, "symbol")


def per_symbol_direction_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per pair: saved direction model, its Youden threshold, and class-1 precision and recall there.

    The class report and the top features of each pair are written beside the models.
    """
    one = ("symbol",)
    scored = held_out(direction_models(spark, base_dir))
    counts = m.score_counts(scored, one)
    best = m.youden_threshold(counts, one).select("symbol", "threshold")
    known = m.roc_auc(counts, one).select("symbol", "auc").join(best, "symbol", "left").fillna({"threshold": 0.5})
    report = stored(spark, run_dir(spark, base_dir, "direction/report"), lambda: m.classification_report(
        m.apply_threshold(scored.join(known.select("symbol", "threshold"), "symbol"), F.col("threshold")), one))
    stored(spark, run_dir(spark, base_dir, "direction/top_features"), lambda: top_features(spark, base_dir))
    rises = report.filter("label = '1'").select("symbol", F.col("precision").alias("precision_1"), F.col("recall").alias("recall_1"))
    return (_sizes(spark, base_dir).join(known, "symbol", "left").join(rises, "symbol", "left")
            .select("symbol", "n_fit", "n_holdout", "auc", "threshold", "precision_1", "recall_1"))


def direction_classifier_holdout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unweighted direction classifier per pair at threshold 0.5: report, accuracy, share of rises."""
    rows = pair_rows(spark, base_dir).withColumn("target", rising())
    fitted = fit_models(spark, run_dir(spark, base_dir, "direction/unweighted"), rows,
                        lambda: [Fit(s, feature_columns(rows)) for s in pairs_to_fit(rows)], mdl.DIRECTION_PLAIN, True)
    marked = m.apply_threshold(held_out(fitted), 0.5)
    share = m.accuracy(marked, ("symbol",)).drop("n").join(
        marked.groupBy("symbol").agg(F.avg("signal").alias("share_up")), "symbol")
    return m.classification_report(marked, ("symbol",)).join(share, "symbol")


def choose_factor(scored: DataFrame) -> DataFrame:
    """Class weighting of each pair that catches most rises at acceptable accuracy.

    ``scored`` has symbol, factor, part, target and score. Thresholds come from 'holdout' rows and
    the choice from 'valid' rows; 'test' rows play no part. Returns symbol, factor and threshold.
    """
    keys = ("symbol", "factor")
    best = m.youden_threshold(m.score_counts(scored.filter("part = 'holdout'"), keys), keys).select(*keys, "threshold")
    marks = scored.select(*keys).distinct().join(best, list(keys), "left").fillna({"threshold": 0.5})
    valid = m.apply_threshold(scored.filter("part = 'valid'").join(marks, list(keys)), F.col("threshold"))
    hits = F.count_if((F.col("signal") == 1) & (F.col("target") == 1))
    rated = valid.groupBy(*keys).agg(F.avg((F.col("signal") == F.col("target")).cast("double")).alias("accuracy"), hits.alias("caught"))
    good = F.coalesce(F.col("accuracy") >= MIN_ACCURACY, F.lit(False))
    order = F.struct(good, F.when(good, F.col("caught").cast("double")).otherwise(F.col("accuracy")), -F.col("factor"))
    chosen = marks.join(rated, list(keys), "left").groupBy("symbol").agg(F.max_by(F.struct("factor", "threshold"), order).alias("c"))
    return chosen.select("symbol", "c.factor", "c.threshold")


def chosen_trees(spark: SparkSession, families: dict[float, Fitted], chosen: DataFrame) -> DataFrame:
    """Trees of each pair's chosen model, with its symbol, factor and threshold."""
    trees = []
    for factor, fitted in families.items():
        run = fitted.models.select("run").first()
        if run is None:
            return spark.createDataFrame([], f"symbol string, factor double, threshold double, {boosting.TREE}")
        known = fitted.models.select("model", "symbol", F.lit(factor).alias("factor"))
        trees.append(saved_trees(spark, f"{run[0]}/saved").join(known, "model"))
    return reduce(DataFrame.unionByName, trees).join(chosen, ["symbol", "factor"])


def final_direction_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per pair, the chosen class weighting, reported on test rows that nothing else has used."""
    families = {f: direction_models(spark, base_dir, f, True) for f in CLASS_1_FACTORS}
    scored = reduce(DataFrame.unionByName, [x.scored.withColumn("factor", F.lit(f)) for f, x in families.items()])
    chosen = stored(spark, run_dir(spark, base_dir, "direction/final/choice"), lambda: choose_factor(scored))
    stored(spark, run_dir(spark, base_dir, "direction/final/saved"), lambda: chosen_trees(spark, families, chosen))
    mine = m.apply_threshold(scored.join(chosen, ["symbol", "factor"]), F.col("threshold"))
    report = m.classification_report(mine.filter("part = 'test'"), ("symbol",))
    rates = {f"{rate}_{c}": F.max(F.when(F.col("label") == c, F.col(rate))) for c in "01" for rate in ("precision", "recall")}
    n = mine.groupBy("symbol").agg(F.count_if(F.col("part") == "valid").alias("n_valid"), F.count_if(F.col("part") == "test").alias("n_test"))
    return (chosen.join(n, "symbol").join(report.groupBy("symbol").agg(*[v.alias(k) for k, v in rates.items()]), "symbol", "left")
            .fillna(0.0, list(rates)).select("symbol", "factor", "threshold", "n_valid", "n_test", *rates))


# Preset, weights of classes 0 and 1 (balanced if None) and threshold rule of each policy.
FEE_POLICIES = {
    "balanced": (mdl.FEE_BALANCED, None, "youden"),
    "fixed": (mdl.FEE_FIXED, (1.0, 0.75), 0.7),
    "f05": (mdl.FEE_F05, (1.0, 0.5), "fbeta"),
    "precision": (mdl.FEE_PRECISION, (1.0, 0.3), "precision"),
}
FEE_GRIDS = {"fbeta": m.grid(10, 95), "precision": m.grid(30, 90)}


def fee_aware_signal_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fee-aware buy-signal classifiers per pair under four weight and threshold policies."""
    one = ("symbol",)
    base = pair_rows(spark, base_dir).withColumn("target", beats_fee())
    out = []
    for policy, (preset, weights, rule) in FEE_POLICIES.items():
        rows = prep.fixed_class_weights(base, weights) if weights else weighted(base)
        scored = held_out(fit_models(spark, run_dir(spark, base_dir, f"fee/{policy}"), rows,
                                     lambda: [Fit(s, feature_columns(base)) for s in pairs_to_fit(base)], preset, True))
        groups = scored.select("symbol").distinct()
        if rule == "youden":
            best = groups.join(m.youden_threshold(m.score_counts(scored, one), one).select("symbol", "threshold"), "symbol", "left")
        elif rule in FEE_GRIDS:
            best = m.best_threshold(m.threshold_sweep(scored, FEE_GRIDS[rule], keys=one), groups, rule, one).select("symbol", "threshold")
        else:
            best = groups.withColumn("threshold", F.lit(rule))
        best = best.fillna({"threshold": 0.5})
        quality = m.signal_quality(m.apply_threshold(scored.join(best, "symbol"), F.col("threshold")), one)
        out.append(quality.join(best, "symbol").select(
            "symbol", F.lit(policy).alias("policy"), "threshold", "tp", "fp", "false_signal_pct", "caught_pct"))
    return reduce(DataFrame.unionByName, out)


# ---------------------------------------------------------------- regressions


def _rmse(error: Column) -> Column:
    return F.sqrt(F.avg(error * error))


def fold_rows(rows: DataFrame) -> DataFrame:
    """Walk-forward folds of the 'train' rows; ``part`` tells a fold's fit rows from its held-out ones."""
    folds = spl.walk_forward_folds(rows.filter(F.col("split") == "train"))
    return folds.withColumn("part", F.when(F.col("role") == "train", "fit").otherwise("holdout")).drop("role")


def fold_baseline(folds: DataFrame, error: Column) -> DataFrame:
    """Rows of each fold and the error of a rule without a model, a fold's first held-out row skipped."""
    held = F.col("part") == "holdout"
    first = F.col(POS) == (F.col("fold") + 4) * F.floor(F.col(NROWS) / 7)
    return folds.groupBy("symbol", "fold").agg(
        F.count_if(~held).alias("n_train"), F.count_if(held).alias("n_valid"), _rmse(F.when(held & ~first, error)).alias("baseline_rmse"))


def _fold_models(spark: SparkSession, base_dir: str, name: str, folds: DataFrame, sets: Callable[[list[str]], dict]) -> Fitted:
    """One regression for each pair, fold and feature set; ``sets`` gives {set: {pair: features}}."""

    def fits() -> list[Fit]:
        symbols = pairs_to_fit(folds)
        return [Fit(s, features, fold, kind) for kind, of in sets(symbols).items() for s, features in of.items() for fold in range(3)]

    return fit_models(spark, run_dir(spark, base_dir, name), folds, fits, mdl.REGRESSION_BASE, False)


def _walk_forward(spark: SparkSession, base_dir: str, name: str, target: Column, naive: Column, unit: float) -> DataFrame:
    folds = fold_rows(pair_rows(spark, base_dir)).withColumn("target", target)
    features = feature_columns(folds)
    fitted = _fold_models(spark, base_dir, name, folds, lambda symbols: {"all": {s: features for s in symbols}})
    error = fitted.scored.groupBy("symbol", "fold").agg((_rmse(F.col("target") - F.col("score")) / unit).alias("rmse"))
    out = fold_baseline(folds, naive).join(error, ["symbol", "fold"]).withColumn("baseline_rmse", F.col("baseline_rmse") / unit)
    stored(spark, run_dir(spark, base_dir, f"{name}/mean_fold_error"), lambda: out.groupBy("symbol").agg(F.avg("rmse").alias("mean_rmse")))
    return out.select("symbol", "fold", "n_train", "n_valid", "rmse", "baseline_rmse")


def walk_forward_ratio_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Walk-forward regression of the next-close ratio per pair, beside predicting 1.0.

    Models learn the return in basis points; errors are those of the ratio.
    """
    return _walk_forward(spark, base_dir, "walk_forward/ratio", return_bps(), return_bps(), 10000.0)


def walk_forward_close_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Walk-forward regression of the next close per pair, beside repeating the latest close."""
    return _walk_forward(spark, base_dir, "walk_forward/close", F.col("next_close"), F.col("next_close") - F.col("close_y"), 1.0)


def fit_regressor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trees kept and held-out error, as a ratio, of each pair's and fold's return regression."""
    errors = walk_forward_ratio_regression(spark, base_dir)
    models = spark.read.parquet(f"{run_dir(spark, base_dir, 'walk_forward/ratio')}/models")
    return errors.select("symbol", "fold", "n_train", "n_valid", "rmse").join(models.select("symbol", "fold", "n_trees"), ["symbol", "fold"])


def feature_set_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Walk-forward ratio error with all features, those left after pruning correlated ones, and the
    traded close alone, beside the unchanged price. Pruning looks at 'train' rows only."""
    rows = pair_rows(spark, base_dir).filter(F.col("split") == "train")
    folds = fold_rows(rows).withColumn("target", return_bps())
    features = feature_columns(rows)

    def sets(symbols: list[str]) -> dict:
        edges = mdl.correlated(rows, features, MAX_CORRELATION)
        nodes = spark.createDataFrame([(s, f) for s in symbols for f in features], "symbol string, feature string")
        kept = sel.components(nodes, edges).filter("kept").groupBy("symbol").agg(F.sort_array(F.collect_list("feature")).alias("f"))
        pruned = {r.symbol: r.f for r in kept.collect()}
        return {"all": {s: features for s in symbols}, "decorrelated": {s: pruned[s] for s in symbols}, "close_only": {s: ["close_y"] for s in symbols}}

    fitted = _fold_models(spark, base_dir, "walk_forward/sets", folds, sets)
    error = fitted.scored.groupBy("symbol", "feature_set", "fold").agg((_rmse(F.col("target") - F.col("score")) / 10000).alias("rmse"))
    sizes = fitted.models.select("symbol", "feature_set", "fold", "n_features")
    naive = fold_baseline(folds, F.col("target")).select(
        "symbol", F.lit("baseline").alias("feature_set"), "fold", F.lit(0).alias("n_features"), (F.col("baseline_rmse") / 10000).alias("rmse"))
    return sizes.join(error, ["symbol", "feature_set", "fold"]).unionByName(naive)


def holdout_return_regression(spark: SparkSession, base_dir: str, bins: int = 500) -> DataFrame:
    """Histograms of predicted and actual returns on the held-out rows, with the error of the ratio."""
    rows = pair_rows(spark, base_dir).filter(F.col("split") == "train").withColumn("target", return_bps())
    fitted = fit_models(spark, run_dir(spark, base_dir, "holdout_return"), rows,
                        lambda: [Fit(s, feature_columns(rows)) for s in pairs_to_fit(rows)], mdl.REGRESSION_HOLDOUT, False)
    series = F.explode(F.create_map(F.lit("actual"), F.col("target"), F.lit("predicted"), F.col("score"))).alias("series", "bps")
    error = fitted.scored.groupBy("symbol").agg((_rmse(F.col("target") - F.col("score")) / 10000).alias("rmse"))
    counted = summ.histogram(fitted.scored.select("symbol", series), "bps", bins, ("symbol", "series"))
    return counted.join(error, "symbol").select("symbol", "series", "bin", "lower", "upper", "n", "rmse")


def sequence_return_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next-return regression on scaled samples, each labelled with the return one row past its window.

    Scaling bounds come from the first 80% of a pair's samples; predictions are unscaled again. Only labels and
    bounds are written. Samples are scaled when they are read, for they take as much room as the pair rows.
    """

    def sampled(df: DataFrame) -> DataFrame:
        return df.filter(F.col(POS) < F.col(NROWS) - 1).withColumn(NROWS, F.col(NROWS) - 1).withColumn("split", spl.holdout_split_column())

    rows = pair_rows(spark, base_dir).filter(F.col("split") == "train").withColumn("bps", return_bps())
    features = [c for c in feature_columns(rows) if c != "bps"]
    laid, lay = layout(rows.select("symbol", "date", "bps", POS, NROWS), ("symbol",), 0, 1, block_rows(spark))
    labels = stored(spark, run_dir(spark, base_dir, "sequence/labels"), lambda: sampled(
        finish(laid.withColumn("y", lead("bps", lay)), keep_position=True)).select("symbol", "date", "split", "y"))
    samples = sampled(rows).withColumns({c: F.col(c).cast("double") for c in features})
    bounds = stored(spark, run_dir(spark, base_dir, "sequence/bounds"), lambda: prep.minmax_bounds(samples, features).join(
        prep.minmax_bounds(labels, ["y"]), "symbol"))
    scaled = prep.minmax_scale(samples.join(labels.drop("split"), ["symbol", "date"]), [*features, "y"], bounds=F.broadcast(bounds)).select(
        "symbol", "date", "y", "_lo_y", "_hi_y", *[F.col(f"{c}_scaled").cast("float") for c in features], F.col("y_scaled").alias("target"),
        F.when(F.col("split") == "train", "fit").otherwise("holdout").alias("part"))
    inputs = [f"{c}_scaled" for c in features]
    fitted = fit_models(spark, run_dir(spark, base_dir, "sequence/fitted"), scaled,
                        lambda: [Fit(s, inputs) for s in pairs_to_fit(scaled)], mdl.REGRESSION_HOLDOUT, False)
    tested = fitted.scored.select("symbol", "date", "score").join(scaled.select("symbol", "date", "y", "_lo_y", "_hi_y"), ["symbol", "date"])
    tested = tested.withColumn("found", prep.minmax_inverse(F.col("score"), "y"))
    error = tested.groupBy("symbol").agg(F.count("*").alias("n_test"), _rmse(F.col("y") - F.col("found")).alias("rmse"),
                                         F.avg((F.col("found") > 0).cast("double")).alias("share_positive"))
    return scaled.groupBy("symbol").agg(F.count_if(F.col("part") == "fit").alias("n_train")).join(error, "symbol")
