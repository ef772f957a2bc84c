"""Model jobs on small planted tables, and the trailing stop on a hand-worked series."""

import math
import time
import uuid
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from ohlcspark.functions.series import materialize
from ohlcspark.operators import boosting
from ohlcspark.operators import models as mdl
from ohlcspark.plans import models as plans
from ohlcspark.session import shared_dir


def _planted(spark):
    """Two pairs whose target follows ``x``; a third has no held-out rows."""
    rows = spark.range(600).select(
        F.when(F.col("id") % 2 == 0, "A_USDT").otherwise("B_USDT").alias("symbol"),
        F.timestamp_seconds("id").cast("timestamp_ntz").alias("date"),
        (F.xxhash64("id") % 1000 / 1000.0).alias("x"), (F.xxhash64("id", F.lit(1)) % 1000 / 1000.0).alias("y"),
        F.when(F.col("id") < 480, "fit").otherwise("holdout").alias("part"))
    short = rows.limit(1).withColumns({"symbol": F.lit("C_USDT"), "part": F.lit("fit")})
    return rows.unionByName(short).withColumn("target", (F.col("x") > 0).cast("int"))


def test_planted_signal_is_learned_and_survives_saving(spark):
    folder = shared_dir(spark, uuid.uuid4().hex)
    rows = _planted(spark)
    fits = [plans.Fit(s, ["x", "y"]) for s in plans.pairs_to_fit(rows)]
    assert [f.symbol for f in fits] == ["A_USDT", "B_USDT"]
    fitted = plans.fit_models(spark, folder, plans.weighted(rows), lambda: fits, boosting.Preset(5, 3, 0.1), True)
    scored = {(r.symbol, r.date): r for r in fitted.scored.collect()}
    assert len(scored) == 120
    assert np.mean([(r.score >= 0.5) == (r.target == 1) for r in scored.values()]) > 0.95
    for model in fitted.models.collect():
        assert abs(sum(model.importance.values()) - 100) < 1e-9 and model.importance["x"] > model.importance["y"]
        mine = mdl.samples(rows.filter(F.col("part") == "holdout"), fitted.models.filter(F.col("symbol") == model.symbol))
        again = boosting.predict(mine, plans.saved_trees(spark, model.path), True).collect()
        assert len(again) == 60 and all(r.score == scored[model.symbol, r.date].score for r in again)


def _slow(spark, models=2, n=2000):
    """Samples whose target depends on many features a little each, so that one tree learns little."""
    draw = np.random.default_rng(3)
    x = draw.normal(size=(models * n, 12)).astype("float32")
    chance = 1 / (1 + np.exp(-x.sum(axis=1)))
    rows = [(k % models, "fit" if k < 0.7 * models * n else "holdout", k, float(draw.random() < p), 1.0, v.tolist()) for k, (v, p) in enumerate(zip(x, chance))]
    made = spark.createDataFrame(rows, "model int, part string, at long, target double, weight double, x array<float>")
    return made.withColumn("date", F.timestamp_seconds("at").cast("timestamp_ntz")).drop("at")


@pytest.mark.parametrize("metric", ["auc", "accuracy", "logloss"])
def test_a_slow_signal_keeps_many_trees_and_stops_by_patience(spark, metric):
    samples = boosting.deal(_slow(spark), ["model", "part"])
    folder = shared_dir(spark, uuid.uuid4().hex)
    trees = boosting.boost(samples, boosting.Preset(2000, 3, 0.3, metric, 40), True, folder)
    kept = {r.model: r.n for r in trees.groupBy("model").agg(F.max("tree").alias("n")).collect()}
    tried = spark.read.parquet(f"{folder}/rated/after=0").count() / 2
    assert tried == 50 and all(20 < kept[k] < 1000 for k in (0, 1))
    values = {}
    for r in spark.read.parquet(*[f"{folder}/rated/after={k}" for k in range(0, 50 * len(kept) * 20, 50) if k <= max(kept.values())]).collect():
        values.setdefault(r.model, {})[r.tree] = r.value
    for model, seen in values.items():
        best = 1
        for tree in sorted(seen):
            if tree - best > 40:
                break
            best = tree if seen[tree] > seen[best] else best
        assert kept[model] == best
    right = boosting.predict(samples.filter("part = 'holdout'"), trees, True).agg(F.avg(((F.col("score") >= 0.5) == (F.col("target") == 1)).cast("int"))).first()[0]
    assert right > 0.75


def test_shares_of_one_model_are_put_together(spark):
    samples = _slow(spark, models=1)
    folder = shared_dir(spark, uuid.uuid4().hex)
    dealt = boosting.deal(samples, ["model", "part"], 300)
    assert dealt.filter("part = 'fit'").select("share").distinct().count() == 5
    trees = boosting.boost(dealt, boosting.Preset(30, 3, 0.3), False, folder)
    assert trees.count() == 5 * 31
    found = boosting.predict(dealt.filter("part = 'holdout'"), trees, False).toPandas()
    assert len(found) == 600 and np.corrcoef(found.score, found.target)[0, 1] > 0.5


def test_first_cut_is_the_best_of_all_cuts():
    draw = np.random.default_rng(4)
    x = draw.integers(0, 9, (3, 200)).astype("float32")
    target = (x[1] > 5) * 2.0 + draw.normal(size=200) / 9
    cells = x.astype(int) + np.arange(3)[:, None] * boosting.BINS
    feature, place, gain = boosting._split(cells, np.zeros(200, int), 1, target - target.mean(), np.ones(200))
    assert (feature, place) == (1, 5) and gain > 0


def test_auc_counts_ties_half():
    assert boosting._ranked(np.array([0.1, 0.5, 0.5, 0.9]), np.array([0, 1, 0, 1])) == 0.875
    assert boosting._ranked(np.array([0.1, 0.5]), np.array([1, 1])) == 0.5


def test_correlated_inputs_match_numpy(spark, monkeypatch):
    monkeypatch.setattr(boosting.deal, "__defaults__", (40,))
    draw = np.random.default_rng(5)
    a = draw.normal(size=(200, 3)) + 1e4
    table = np.c_[a, a[:, 0] + draw.normal(size=200) / 50, np.ones(200)]
    rows = [("A" if k % 2 else "B", k, *map(float, v)) for k, v in enumerate(table)]
    df = spark.createDataFrame(rows, "symbol string, k long, a double, b double, c double, d double, e double")
    df = df.withColumn("date", F.timestamp_seconds("k").cast("timestamp_ntz"))
    found = mdl.correlated(df, list("abcde"), 0.99).collect()
    assert sorted(map(tuple, found)) == [("A", "a", "d"), ("B", "a", "d")]


def test_finished_models_are_read_instead_of_fitted(spark):
    folder = shared_dir(spark, uuid.uuid4().hex)
    rows, preset = _planted(spark), boosting.Preset(1, 2, 0.1)
    plans.fit_models(spark, folder, rows, lambda: [plans.Fit("A_USDT", ["x"])], preset, True)
    again = plans.fit_models(spark, folder, rows, lambda: 1 / 0, preset, True)
    assert again.models.count() == 1


def test_no_pair_to_fit_gives_empty_tables(spark):
    fitted = plans.fit_models(spark, shared_dir(spark, uuid.uuid4().hex), _planted(spark), list, boosting.Preset(1, 2, 0.1), True)
    assert fitted.models.isEmpty() and fitted.scored.isEmpty()


@pytest.fixture(scope="module")
def pair_table(spark):
    """Two pairs whose next close rises with feature ``a``; ``b`` repeats it and ``c`` is noise."""
    draw = np.random.default_rng(8)
    rows = []
    for symbol in ("A_USDT", "B_USDT"):
        signal = draw.integers(0, 2, 700)
        for k, up in enumerate(signal):
            rows.append((symbol, k, float(up), float(up + 1), float(draw.random()), 100.0, 101.0 if up else 99.0))
    df = spark.createDataFrame(rows, "symbol string, _pos long, a double, b double, c double, close_y double, next_close double")
    part = F.when(F.col("_pos") < 560, "fit").otherwise("holdout")
    return df.withColumns({"date": F.timestamp_seconds("_pos").cast("timestamp_ntz"), "_nrows": F.lit(700), "split": F.lit("train"), "part": part}).persist()


@pytest.fixture
def planted_jobs(spark, pair_table, monkeypatch):
    folder = shared_dir(spark, uuid.uuid4().hex)
    monkeypatch.setattr(plans, "pair_rows", lambda *_: pair_table)
    monkeypatch.setattr(plans, "run_dir", lambda _, __, name: f"{folder}/{name}")


def test_feature_sets_are_compared_on_each_fold(spark, planted_jobs):
    rows = plans.feature_set_comparison(spark, "").collect()
    found = {(r.symbol, r.feature_set, r.fold): r for r in rows}
    assert len(rows) == len(found) == 2 * 4 * 3
    for symbol in ("A_USDT", "B_USDT"):
        for fold in range(3):
            every, pruned, close, naive = (found[symbol, kind, fold] for kind in ("all", "decorrelated", "close_only", "baseline"))
            assert (every.n_features, pruned.n_features, close.n_features, naive.n_features) == (4, 3, 1, 0)
            assert math.isclose(naive.rmse, 0.01) and max(every.rmse, pruned.rmse) < 0.002 < close.rmse


def test_walk_forward_errors_are_those_of_the_ratio(spark, planted_jobs):
    rows = plans.walk_forward_ratio_regression(spark, "").collect()
    assert len(rows) == 6 and all((r.n_train, r.n_valid) == (400, 100) and r.rmse < 0.002 and math.isclose(r.baseline_rmse, 0.01) for r in rows)
    trees = plans.fit_regressor(spark, "").select("n_trees").collect()
    assert len(trees) == 6 and min(trees)[0] > 20


def test_sequences_predict_the_row_after_their_window(spark, planted_jobs, pair_table):
    rows = plans.sequence_return_regression(spark, "").collect()
    # The label lies one row past the window, so nothing in it tells the direction.
    assert [(r.n_train, r.n_test) for r in rows] == [(559, 140)] * 2
    assert all(80 < r.rmse < 160 for r in rows)


def test_direction_models_of_all_pairs(spark, planted_jobs):
    rows = plans.per_symbol_direction_models(spark, "").collect()
    assert [(r.n_fit, r.n_holdout, r.auc, r.precision_1, r.recall_1) for r in rows] == [(560, 140, 1.0, 1.0, 1.0)] * 2
    again = plans.save_model(spark, "").collect()
    assert [(r.n_rows, r.n_identical) for r in again] == [(140, 140)] * 2


def test_choice_of_weighting_ignores_test_rows(spark):
    held = [("A", f, "holdout", t, s) for f in (0.5, 1.0) for t, s in ((1, 0.9), (0, 0.1))]
    valid = [("A", 0.5, "valid", 1, 0.95), ("A", 0.5, "valid", 1, 0.2), ("A", 1.0, "valid", 1, 0.95), ("A", 1.0, "valid", 1, 0.9)]
    for test_target in (0, 1):
        test = [("A", f, "test", test_target, 0.95) for f in (0.5, 1.0)]
        scored = spark.createDataFrame(held + valid + test, "symbol string, factor double, part string, target int, score double")
        assert [tuple(r) for r in plans.choose_factor(scored).collect()] == [("A", 1.0, 0.9)]


def test_fold_baseline_skips_the_first_held_out_row(spark):
    rows = spark.range(14).select(F.lit("A").alias("symbol"), F.col("id").alias("_pos"), F.lit(14).alias("_nrows"), F.lit("train").alias("split"))
    found = plans.fold_baseline(plans.fold_rows(rows), F.col("_pos").cast("double")).orderBy("fold").collect()
    assert [(r.n_train, r.n_valid, r.baseline_rmse) for r in found] == [(8, 2, 9.0), (8, 2, 11.0), (8, 2, 13.0)]


def test_sums_of_halves_are_those_of_their_rows():
    draw = np.random.default_rng(6)
    cells = draw.integers(0, boosting.BINS, (5, 300)) + np.arange(5)[:, None] * boosting.BINS
    leaf, above, pull, mass = draw.integers(0, 4, 300), draw.random(300) < 0.3, draw.normal(size=300), draw.random(300)
    above[leaf == 2] = True
    whole = boosting._sums(cells, slice(None), leaf, 4, pull, mass)
    halves = boosting._halves(whole, cells, leaf, above, pull, mass)
    assert np.allclose(halves, boosting._sums(cells, slice(None), 2 * leaf + above, 8, pull, mass))


def test_sums_over_all_rows_are_those_of_one_leaf():
    draw = np.random.default_rng(7)
    bins, pull, mass = draw.integers(0, boosting.BINS, (5, 300)), draw.normal(size=300), draw.random(300)
    cells = bins + np.arange(5)[:, None] * boosting.BINS
    assert np.array_equal(boosting._whole_sums(bins, pull, mass), boosting._sums(cells, slice(None), np.zeros(300, int), 1, pull, mass))


def test_models_that_take_turns_get_the_same_trees(spark):
    samples = boosting.deal(_slow(spark, models=3, n=300), ["model", "part"])
    found = [boosting.boost(samples, boosting.Preset(40, 3, 0.3, "auc", 10), True, shared_dir(spark, uuid.uuid4().hex), parts)
             .orderBy("model", "share", "tree").collect() for parts in (1, 2)]
    assert found[0] == found[1] and {r.model for r in found[0]} == {0, 1, 2}


def test_correlated_inputs_of_both_precisions(spark):
    draw = np.random.default_rng(9)
    a, b = draw.normal(size=(2, 100))
    df = spark.createDataFrame([("A", k, *map(float, v)) for k, v in enumerate(zip(a, b, a, b))], "symbol string, k long, a double, b float, c float, d double")
    found = mdl.correlated(df.withColumn("date", F.timestamp_seconds("k").cast("timestamp_ntz")), list("abcd"), 0.99).collect()
    assert sorted(map(tuple, found)) == [("A", "a", "c"), ("A", "b", "d")]


def _shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in (files.apply(k).getName() for k in range(files.size())) if name.startswith("shuffle_")}


def test_stored_tables_leave_no_shuffle_files(spark):
    before = _shuffle_files(spark)
    plans.stored(spark, shared_dir(spark, uuid.uuid4().hex), lambda: spark.range(1000).repartition(3, "id"))
    for _ in range(50):
        if not (left := _shuffle_files(spark) - before):
            break
        time.sleep(0.1)
    assert not left


def test_steps_of_a_stored_table_are_removed(spark):
    def files() -> set:
        return {path for path in Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).rglob("part-*")}

    kept, before = materialize(spark.range(5)), files()
    assert before
    assert plans.stored(spark, shared_dir(spark, uuid.uuid4().hex), lambda: materialize(spark.range(1000))).count() == 1000
    assert files() == before and kept.count() == 5


def test_models_move_a_bounded_number_of_rows(spark, monkeypatch):
    samples = boosting.deal(_slow(spark, models=3, n=300).withColumn("symbol", F.concat(F.lit("S"), 9 - F.col("model"))), ["model", "part"])
    preset, found = boosting.Preset(40, 3, 0.3, "auc", 10), []
    for room in (boosting.MOVED_ROWS, 450):
        monkeypatch.setattr(boosting, "MOVED_ROWS", room)
        found.append(boosting.boost(samples, preset, True, shared_dir(spark, uuid.uuid4().hex)).orderBy("model", "share", "tree").collect())
    assert found[0] == found[1] and {r.model for r in found[0]} == {0, 1, 2}
    turns = [part.groupBy("model").count().collect() for part, _ in boosting.in_turns(samples, *boosting.model_sizes(samples, "fit"))]
    assert sorted(r.model for turn in turns for r in turn) == [0, 1, 2] and len(turns) > 1


def test_stretches_keep_within_their_room():
    assert boosting.stretches([("a", 3), ("b", 4), ("c", 9), ("d", 1), ("e", 7)], 8) == [[("a", 3), ("b", 4)], [("c", 9)], [("d", 1), ("e", 7)]]
    assert boosting.stretches([], 8) == []


def test_pairs_built_in_turns_are_all_there(spark, monkeypatch):
    c = spark.range(400).select(F.element_at(F.array(*map(F.lit, ("A_USDT", "B_USDT", "C_BTC", "BTC_USDT"))), (F.col("id") % 4 + 1).cast("int")).alias("symbol"),
                                F.timestamp_seconds("id").cast("timestamp_ntz").alias("date"), *[F.lit(1.0).alias(k) for k in plans.OHLCV], F.lit(0).alias("_day"))
    folder, built = shared_dir(spark, uuid.uuid4().hex), []

    def pair_table(_, spans, **__):
        built.append([r.symbol for r in spans.collect()])
        return spans

    monkeypatch.setattr(plans, "candles", lambda *_: c)
    monkeypatch.setattr(plans, "run_dir", lambda _, __, name: f"{folder}/{name}")
    monkeypatch.setattr(plans.pairs, "pair_table", pair_table)
    monkeypatch.setattr(plans, "BUILT_ROWS", 150)
    assert sorted(r.symbol for r in plans.pair_rows(spark, "").collect()) == ["A_USDT", "B_USDT"]
    assert built == [["A_USDT"], ["B_USDT"]]
