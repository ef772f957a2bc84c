"""Models on pair tables: training presets, the rows each model learns from, and correlated inputs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ohlcspark.operators.boosting import Preset, deal

# Training presets: tree count, depth, step size, and the metric and patience of the early stop.
REGRESSION_BASE = Preset(100, 7, 0.08, "rmse", 50)
REGRESSION_HOLDOUT = Preset(100, 7, 0.08)
DIRECTION_PLAIN = Preset(1000, 6, 0.01, "accuracy", 500)
DIRECTION_MAIN = Preset(6000, 8, 0.008, "auc", 200)
FEE_BALANCED = Preset(1000, 6, 0.01, "auc", 100)
FEE_FIXED = Preset(1000, 6, 0.005, "auc", 100)
FEE_F05 = Preset(500, 6, 0.005, "auc", 50)
FEE_PRECISION = Preset(1000, 8, 0.005, "auc", 100)


def samples(rows: DataFrame, models: DataFrame) -> DataFrame:
    """What each model sees of ``rows``: (model, share, symbol, part, date, target, weight, x).

    ``models`` has model, symbol, features (column names) and, where rows have one, fold. A model gets
    the rows of its pair and fold, with its features in its own order. There is one row for each model, so
    the models go to the rows, which stay where they are.
    """
    lists = sorted((row.features for row in models.select("features").distinct().collect()), key=lambda f: (-len(f), f))
    names = list(dict.fromkeys(name for features in lists for name in features))
    keys = ["symbol"] + ["fold"] * ("fold" in rows.columns)
    known = F.array(*[F.lit(name) for name in names])
    places = F.transform("features", lambda name: F.array_position(known, name).cast("int"))
    mine = models.select("model", *keys, places.alias("places")).withColumn("whole", F.col("places") == F.array(*[F.lit(k + 1) for k in range(len(names))]))
    weight = F.col("weight").cast("double") if "weight" in rows.columns else F.lit(1.0)
    values = F.array(*[F.col(f"`{name}`").cast("float") for name in names]).alias("values")
    given = rows.select(*keys, "part", "date", F.col("target").cast("double").alias("target"), weight.alias("weight"), values)
    picked = F.transform("places", lambda place: F.element_at("values", place))
    seen = given.join(F.broadcast(mine), keys).withColumn("x", F.when(F.col("whole"), F.col("values")).otherwise(picked))
    return deal(seen.select("model", "symbol", "part", "date", "target", "weight", "x"), ["model", "part"])


def correlated(df: DataFrame, features: list[str], threshold: float) -> DataFrame:
    """Pairs of features whose Pearson correlation over a symbol's rows exceeds ``threshold``.

    Each share of a symbol's rows gives its count, means and co-moments; those of all its shares are
    put together in one small group. Returns symbol, feature_a and feature_b.
    """
    wide, types = len(features), dict(df.dtypes)
    # Features in single precision are moved so, which halves what has to be moved.
    single, other = ([c for c in features if (types[c] == "float") == short] for short in (True, False))
    places = np.argsort([features.index(c) for c in single + other])

    def moments(rows: pa.Table) -> pa.Table:
        kinds = (rows[c].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(rows.num_rows, -1) for c, of in (("x", single), ("y", other)) if of)
        x = np.hstack([np.asarray(kind, "float64") for kind in kinds])[:, places]
        mean = x.mean(axis=0)
        return pa.table({"symbol": rows["symbol"][:1], "n": [len(x)], "mean": [mean], "moments": [((x - mean).T @ (x - mean)).ravel()]})

    def pairs(parts: pa.Table) -> pa.Table:
        n, mean, own = (np.array(parts[c].to_pylist()) for c in ("n", "mean", "moments"))
        away = mean - np.average(mean, axis=0, weights=n)
        total = own.sum(axis=0).reshape(wide, wide) + (away * n[:, None]).T @ away
        scale = np.sqrt(np.diag(total))
        a, b = np.nonzero(np.triu(total > threshold * np.outer(scale, scale), 1))
        return pa.table({"symbol": pa.array(parts["symbol"].to_pylist()[:1] * len(a), pa.string()),
                         "feature_a": pa.array([features[k] for k in a], pa.string()), "feature_b": pa.array([features[k] for k in b], pa.string())})

    values = [F.array(*[F.col(f"`{c}`").cast(kind) for c in of]).alias(name) for name, kind, of in (("x", "float", single), ("y", "double", other))]
    rows = deal(df.select("symbol", "date", *values), ["symbol"])
    parts = rows.groupBy("symbol", "share").applyInArrow(moments, "symbol string, n long, mean array<double>, moments array<double>")
    return parts.groupBy("symbol").applyInArrow(pairs, "symbol string, feature_a string, feature_b string")
