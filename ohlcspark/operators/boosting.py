"""Boosted trees for many models at once, with patience on a chosen metric.

All models grow together: a Spark job adds a batch of trees to every model that is still learning,
and a second one rates each new tree count on held-out rows. The number of jobs depends on how many
trees are needed, not on how many models there are. Growing tree levels as jobs of their own would
need thousands of them in a row, one after the other.

The rows of a model are dealt into shares of bounded size, so that no task holds a long history as a
whole. Each share boosts its own trees, and a model predicts the mean over its shares. Trees are
symmetric: one feature and one cut for each level, chosen from histograms over all leaves of that
level. They are kept as rows of a table, so a saved model is a table that any session can read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ohlcspark.functions.series import materialize

SHARE_ROWS = 16_384
# Rows that are moved to their shares at a time, unless one model has more; disk is needed for these only.
MOVED_ROWS = 1 << 19
BINS = 16
SMOOTHING = 3.0
# Numbers that a step over many features handles at once, so that they stay in the processor's cache.
CACHED = 16_384

TREE = "model int, share int, tree int, feature array<int>, cut array<float>, gain array<double>, leaf array<double>"
RATING = "model int, tree int, value double, n long"
_TREE = pa.schema([("model", pa.int32()), ("share", pa.int32()), ("tree", pa.int32()), ("feature", pa.list_(pa.int32())),
                   ("cut", pa.list_(pa.float32())), ("gain", pa.list_(pa.float64())), ("leaf", pa.list_(pa.float64()))])


@dataclass(frozen=True)
class Preset:
    """Size and shape of the boosting.

    With ``patience``, a model stops after so many trees without a better ``metric`` on its held-out
    rows, and keeps the trees up to the best one. Metrics are 'rmse', 'logloss', 'accuracy' and 'auc'.
    """

    iterations: int
    depth: int
    rate: float
    metric: str = "rmse"
    patience: int | None = None


def deal(rows: DataFrame, keys: list[str], size: int = SHARE_ROWS) -> DataFrame:
    """Add ``share``: the rows of each group are dealt by their date into shares of about ``size`` rows.

    There is one count for each group, so the counts go to the rows, which stay where they are. They are
    kept, for every batch of trees reads the shares again.
    """
    shares = rows.groupBy(*keys).agg(F.ceil(F.count("*") / size).alias("_shares"))
    return rows.join(F.broadcast(materialize(shares)), keys).withColumn("share", F.pmod(F.xxhash64("date"), F.col("_shares")).cast("int")).drop("_shares")


# ---------------------------------------------------------------- one share, inside a task


def _inputs(rows: pa.Table) -> np.ndarray:
    """Features of the rows, one array for each; a missing value lies below every cut."""
    values = rows["x"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float32)
    return np.nan_to_num(values.reshape(rows.num_rows, -1).T, nan=-np.inf, posinf=np.inf, neginf=-np.inf)


def _outputs(trees: pa.Table, x: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """What each tree number adds to the prediction, as the mean over the shares."""
    trees = trees.sort_by([("tree", "ascending"), ("share", "ascending")])
    number = trees["tree"].to_numpy()
    shares = np.count_nonzero(number == 0)
    total = 0.0
    for k, (features, cuts, leaves) in enumerate(zip(*(trees[c].to_pylist() for c in ("feature", "cut", "leaf")))):
        place = np.zeros(x.shape[1], np.int64)
        for feature, cut in zip(features, np.array(cuts, np.float32)):
            place = 2 * place + (x[feature] > cut)
        total = total + np.array(leaves)[place]
        if k + 1 == len(number) or number[k + 1] != number[k]:
            yield int(number[k]), total / shares
            total = 0.0


def _plain(mass: np.ndarray) -> bool:
    """Whether the sums of ``mass`` are counts, which are faster to make."""
    return bool((mass == 1).all())


def _sums(cells: np.ndarray, rows: np.ndarray | slice, leaf: np.ndarray, n_leaves: int, pull: np.ndarray, mass: np.ndarray) -> np.ndarray:
    """Sums of pull and mass over some of the rows, for each leaf, feature and bin.

    Rows are taken leaf by leaf, so that the sums they add to stay in the processor's cache. This is fastest
    where ``cells`` keeps the values of a row side by side.
    """
    rows, wide = np.arange(len(leaf))[rows], len(cells)
    rows = rows[np.argsort(leaf[rows].astype(np.min_scalar_type(n_leaves)), kind="stable")]
    ends = np.cumsum(np.bincount(leaf[rows], minlength=n_leaves))
    found, plain = np.zeros((2, n_leaves, wide * BINS)), _plain(mass)
    for k, own in enumerate(np.split(rows, ends[:-1])):
        at = cells.T[own].ravel()
        found[0, k] = np.bincount(at, np.repeat(pull[own], wide), wide * BINS)
        found[1, k] = np.bincount(at, None if plain else np.repeat(mass[own], wide), wide * BINS)
    return found.reshape(2, n_leaves, wide, BINS)


def _whole_sums(bins: np.ndarray, pull: np.ndarray, mass: np.ndarray) -> np.ndarray:
    """What :func:`_sums` gives over all rows in one leaf, from the bin of each value."""
    return np.array([[np.bincount(own, values, BINS) for own in bins] for values in (pull, None if _plain(mass) else mass)])[:, None]


def _halves(sums: np.ndarray, cells: np.ndarray, leaf: np.ndarray, above: np.ndarray, pull: np.ndarray, mass: np.ndarray) -> np.ndarray:
    """Sums for the two parts of every leaf: the smaller part is added up, the other is what it leaves of the whole."""
    n_leaves = sums.shape[1]
    upper = 2 * np.bincount(leaf, above, n_leaves) <= np.bincount(leaf, minlength=n_leaves)
    small = _sums(cells, np.flatnonzero(above == upper[leaf]), leaf, n_leaves, pull, mass)
    found = np.empty((2, n_leaves, 2, *sums.shape[2:]))
    each, side = np.arange(n_leaves), upper.astype(int)
    found[:, each, side], found[:, each, 1 - side] = small, sums - small
    return found.reshape(2, 2 * n_leaves, *sums.shape[2:])


def _split(cells: np.ndarray, leaf: np.ndarray, n_leaves: int, pull: np.ndarray, mass: np.ndarray, sums: np.ndarray | None = None) -> tuple[int, int, float]:
    """Feature, bin and gain of the best cut through all leaves; ``cells`` numbers (feature, bin) of each value.

    ``sums`` are those of :func:`_sums` over all rows, where they are known.
    """
    if sums is None:
        sums = _sums(cells, slice(None), leaf, n_leaves, pull, mass)
    gain = np.empty((len(cells), BINS))
    step = max(1, CACHED // (n_leaves * BINS))
    for k in range(0, len(cells), step):
        low, mass_low = np.cumsum(sums[:, :, k : k + step], axis=3)
        total, mass_total = low[:, :, -1:], mass_low[:, :, -1:] + SMOOTHING
        high, mass_high, whole = total - low, mass_total - mass_low, (total**2 / mass_total).sum(axis=0)
        low *= low
        mass_low += SMOOTHING
        low /= mass_low
        high *= high
        high /= mass_high
        low += high
        gain[k : k + step] = low.sum(axis=0) - whole
    best = int(gain.argmax())
    return best // BINS, best % BINS, float(gain.flat[best])


def _grow(preset: Preset, classifier: bool, count: int):
    def run(rows: pa.Table, earlier: pa.Table) -> pa.Table:
        if not rows.num_rows:
            return _TREE.empty_table()
        x, target, weight = _inputs(rows), rows["target"].to_numpy(), rows["weight"].to_numpy()
        model, share = rows["model"][0].as_py(), rows["share"][0].as_py()
        cuts = np.quantile(x, np.arange(1, BINS) / BINS, axis=1, method="lower").T
        bins = np.stack([np.searchsorted(c, v) for c, v in zip(cuts, x)])
        cells = (bins.T + np.arange(len(bins)) * BINS).T
        found = []
        if earlier.num_rows:
            score = sum(step for _, step in _outputs(earlier, x))
            done = int(earlier["tree"].to_numpy().max())
        else:
            start = np.average(target, weights=weight)
            if classifier:
                start = np.log((start * len(x[0]) + 1) / ((1 - start) * len(x[0]) + 1))
            score, done = np.full(len(target), start), 0
            found.append((model, share, 0, [], [], [], [start]))
        for number in range(done + 1, done + 1 + count):
            if classifier:
                chance = 1 / (1 + np.exp(-score))
                pull, mass = weight * (target - chance), weight * chance * (1 - chance)
            else:
                pull, mass = weight * (target - score), weight
            leaf, chosen = np.zeros(len(target), np.int64), []
            sums = _whole_sums(bins, pull, mass)
            for level in range(preset.depth):
                feature, place, gain = _split(cells, leaf, 1 << level, pull, mass, sums)
                # The same cut again parts nothing; what it seems to gain is rounding.
                if place == BINS - 1 or gain <= 0 or (feature, cuts[feature, place]) in [c[:2] for c in chosen]:
                    break
                chosen.append((feature, cuts[feature, place], gain))
                above = x[feature] > cuts[feature, place]
                if level + 1 < preset.depth:
                    sums = _halves(sums, cells, leaf, above, pull, mass)
                leaf = 2 * leaf + above
            sums = [np.bincount(leaf, v, 1 << len(chosen)) for v in (pull, mass)]
            value = preset.rate * sums[0] / (sums[1] + SMOOTHING)
            score = score + value[leaf]
            found.append((model, share, number, *([c[k] for c in chosen] for k in range(3)), value))
        return pa.table(list(map(pa.array, zip(*found), _TREE.types)), schema=_TREE)

    return run


def _ranked(score: np.ndarray, target: np.ndarray) -> float:
    """Area under the ROC curve; 0.5 where only one class is present."""
    _, place, count = np.unique(score, return_inverse=True, return_counts=True)
    rank = (np.cumsum(count) - (count - 1) / 2)[place]
    rises = np.count_nonzero(target)
    pairs = rises * (len(target) - rises)
    return (rank[target > 0].sum() - rises * (rises + 1) / 2) / pairs if pairs else 0.5


#: Metrics of raw scores and targets; the greater, the better.
METRICS = {
    "rmse": lambda score, target: -np.mean((target - score) ** 2),
    "logloss": lambda score, target: -np.mean(np.logaddexp(0, np.where(target > 0, -score, score))),
    "accuracy": lambda score, target: np.mean((score >= 0) == (target > 0)),
    "auc": _ranked,
}


def _rate(metric: str, after: int):
    def run(rows: pa.Table, trees: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and trees.num_rows:
            model, target, score = rows["model"][0].as_py(), rows["target"].to_numpy(), 0.0
            for number, step in _outputs(trees, _inputs(rows)):
                score = score + step
                if number > after:
                    found.append((model, number, float(METRICS[metric](score, target)), rows.num_rows))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*found) if found else [[]] * 4, (pa.int32(), pa.int32(), pa.float64(), pa.int64()))],
                        ["model", "tree", "value", "n"])

    return run


# ---------------------------------------------------------------- all models, as Spark jobs


def stretches(sizes: list[tuple], room: int) -> list[list[tuple]]:
    """``sizes``, each with its number of rows last, in stretches of at most ``room`` rows; a larger one stands alone."""
    found, left = [], 0
    for one in sizes:
        if not found or one[-1] > left:
            found.append([])
            left = room
        found[-1].append(one)
        left -= one[-1]
    return found


def model_sizes(samples: DataFrame, *parts: str) -> list[list[tuple[str, int, int]]]:
    """(symbol, model, number of rows) in this order for each of ``parts``; such short rows come to the driver."""
    symbol = F.col("symbol") if "symbol" in samples.columns else F.lit("")
    found = samples.filter(F.col("part").isin(*parts)).groupBy("part", symbol.alias("symbol"), "model").agg(F.count("*")).collect()
    return [sorted(tuple(row)[1:] for row in found if row.part == part) for part in parts]


def in_turns(samples: DataFrame, sizes: list[tuple[str, int, int]]) -> Iterator[tuple[DataFrame, Column]]:
    """Samples of some models after the other, each with the condition that finds these models elsewhere.

    Where samples name their ``symbol`` and are stored by it, a turn reads its own files only.
    """
    for turn in stretches(sizes, MOVED_ROWS):
        mine = F.col("model").isin([model for _, model, _ in turn])
        near = F.col("symbol").between(turn[0][0], turn[-1][0]) if "symbol" in samples.columns else F.lit(True)
        yield samples.filter(mine & near).drop("symbol"), mine


def _together(rows: DataFrame, trees: DataFrame, run, schema: str) -> DataFrame:
    """Apply ``run`` to each share of rows with all trees of its model."""
    shares = rows.select(F.col("model").alias("_model"), F.col("share").alias("_share")).distinct()
    given = shares.join(trees, F.col("_model") == F.col("model"))
    return rows.groupBy("model", "share").cogroup(given.groupBy("_model", "_share")).applyInArrow(run, schema)


def best_trees(ratings: DataFrame, patience: int) -> DataFrame:
    """How many trees each model keeps, and whether it has run out of patience.

    ``ratings`` has model, tree and value (the greater, the better). Returns model, best, stopped: best is
    the last improvement that came at most ``patience`` trees after the one before it.
    """
    order = Window.partitionBy("model").orderBy("tree")
    before = F.max("value").over(order.rowsBetween(Window.unboundedPreceding, -1))
    better = ratings.withColumn("last", F.max("tree").over(Window.partitionBy("model"))).withColumn("before", before)
    better = better.filter("before is null or value > before").withColumn("late", F.col("tree") - F.lag("tree").over(order) > patience)
    in_time = ~F.coalesce(F.max("late").over(order), F.lit(False))
    found = better.withColumn("in_time", in_time).groupBy("model").agg(F.max(F.when(F.col("in_time"), F.col("tree"))).alias("best"), F.max("last").alias("last"))
    return found.select("model", "best", (F.col("last") - F.col("best") >= patience).alias("stopped"))


def boost(samples: DataFrame, preset: Preset, classifier: bool, folder: str, parts: int = 1) -> DataFrame:
    """Trees of every model in ``samples``, each cut at its best tree count.

    ``samples`` has model, share, part, date, target, weight and x (the features). 'fit' rows are
    learned from and 'holdout' rows decide when to stop. Trees and ratings are written under
    ``folder`` batch by batch, so a lost executor repeats its part of one batch at most. Rows are moved
    once a batch, to their share; those of settled models are left out before. Models take turns at this, so that
    disk is needed for a bounded number of rows. Where several models learn from the same rows, ``parts`` of the
    models never share a turn.
    """
    fit, held = (samples.filter(F.col("part") == part) for part in ("fit", "holdout"))
    spark = samples.sparkSession
    # One batch settles models whose best tree comes early; the others get further ones.
    batch = min(preset.iterations, ceil(1.25 * preset.patience)) if preset.patience else preset.iterations
    own, done, (sizes, judged) = spark.createDataFrame([], TREE), 0, model_sizes(samples, "fit", "holdout")
    # A share takes long for its size, so few of them should meet in one task.
    tasks = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    while True:
        count = min(batch, preset.iterations - done)
        for part in range(parts):
            for rows, mine in in_turns(fit, [size for size in sizes if size[1] % parts == part]):
                known = own.filter(mine).groupBy("model", "share")
                new = rows.repartition(tasks, "model", "share").groupBy("model", "share").cogroup(known).applyInArrow(_grow(preset, classifier, count), TREE)
                new.write.mode("append").parquet(f"{folder}/grown/after={done}")
        trees = spark.read.schema(TREE).parquet(*[f"{folder}/grown/after={k}" for k in range(0, done + 1, batch)])
        if not preset.patience:
            return trees
        for rows, mine in in_turns(held, judged):
            rated = _together(rows, trees.filter(mine), _rate(preset.metric, done), RATING)
            rated.write.mode("append").parquet(f"{folder}/rated/after={done}")
        ratings = spark.read.schema(RATING).parquet(*[f"{folder}/rated/after={k}" for k in range(0, done + 1, batch)])
        mean = ratings.groupBy("model", "tree").agg((F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("value"))
        best = best_trees(mean, preset.patience)
        done += count
        learning = {row.model for row in best.filter(~F.col("stopped")).select("model").collect()} if done < preset.iterations else ()
        if not learning:
            return trees.join(best, "model").filter(F.col("tree") <= F.col("best")).select(trees.columns)
        sizes, judged = ([size for size in of if size[1] in learning] for of in (sizes, judged))
        own = trees


def predict(samples: DataFrame, trees: DataFrame, classifier: bool) -> DataFrame:
    """(model, part, date, target, score) of every sample: the probability of class 1, or the value."""

    def run(rows: pa.Table, known: pa.Table) -> pa.Table:
        if not known.num_rows:
            rows = rows.slice(0, 0)
        score = sum((step for _, step in _outputs(known, _inputs(rows))), np.zeros(rows.num_rows)) if rows.num_rows else np.zeros(0)
        return rows.select(["model", "part", "date", "target"]).append_column("score", pa.array(1 / (1 + np.exp(-score)) if classifier else score))

    return _together(samples, trees, run, "model int, part string, date timestamp_ntz, target double, score double")


def importances(trees: DataFrame, models: DataFrame) -> DataFrame:
    """(model, n_trees, importance): gain of all cuts on each of a model's features, scaled to sum to 100.

    ``models`` has model and features. A model without a cut gives all its features the same share.
    """
    gains = trees.select("model", F.inline(F.arrays_zip("feature", "gain"))).groupBy("model", "feature").agg(F.sum("gain").alias("gain"))
    listed = models.select("model", F.posexplode("features").alias("feature", "name")).join(gains, ["model", "feature"], "left")
    named = listed.groupBy("model").agg(F.map_from_entries(F.collect_list(F.struct("name", F.coalesce("gain", F.lit(0.0))))).alias("gains"),
                                        F.sum("gain").alias("total"))
    share = F.transform_values("gains", lambda _, gain: F.coalesce(100 * gain / F.col("total"), 100.0 / F.size("gains")))
    return named.select("model", share.alias("importance")).join(trees.groupBy("model").agg(F.max("tree").alias("n_trees")), "model")
