"""Model-input preparation: scaling fitted on training rows, class weights, oversampling and
sequence samples.

Fitted statistics are one row per series; they are joined back on the series key and adaptive
execution broadcasts them when their measured size allows (a sort-merge join with skew
splitting otherwise), so a hot series never funnels through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ohlcspark.functions.series import Layout, lead, with_position


def _fit(df: DataFrame, keys, train: Column, aggs: dict[str, Column]) -> DataFrame:
    return df.filter(train).groupBy(*keys).agg(*[a.alias(n) for n, a in aggs.items()])


def minmax_bounds(df: DataFrame, cols, keys=("symbol",), train: Column | None = None) -> DataFrame:
    """``_lo_{c}`` and ``_hi_{c}``: the extremes of the training rows, one row for each series."""
    train = train if train is not None else F.col("split") == "train"
    return _fit(df, keys, train, {**{f"_lo_{c}": F.min(c) for c in cols}, **{f"_hi_{c}": F.max(c) for c in cols}})


def minmax_scale(df: DataFrame, cols, keys=("symbol",), train: Column | None = None,
                 suffix: str = "_scaled", bounds: DataFrame | None = None) -> DataFrame:
    """(x - lo) / (hi - lo) with lo, hi fitted on the training rows of each series; 0 when hi = lo.

    ``bounds`` of :func:`minmax_bounds` are used where they are known. Columns ``_lo_{c}`` and ``_hi_{c}``
    stay for :func:`minmax_inverse`.
    """
    out = df.join(bounds if bounds is not None else minmax_bounds(df, cols, keys, train), list(keys), "left")
    return out.withColumns({
        f"{c}{suffix}": F.when(F.col(f"_hi_{c}") == F.col(f"_lo_{c}"), F.lit(0.0)).otherwise(
            (F.col(c) - F.col(f"_lo_{c}")) / (F.col(f"_hi_{c}") - F.col(f"_lo_{c}")))
        for c in cols
    })


def minmax_inverse(scaled: Column, c: str) -> Column:
    return F.col(f"_lo_{c}") + scaled * (F.col(f"_hi_{c}") - F.col(f"_lo_{c}"))


def standard_scale(df: DataFrame, cols, keys=("symbol",), train: Column | None = None,
                   suffix: str = "_z") -> DataFrame:
    """(x - mean) / population deviation fitted on training rows; a zero deviation counts as 1.

    Columns ``_mu_{c}`` and ``_sd_{c}`` stay for :func:`standard_inverse`.
    """
    train = train if train is not None else F.col("split") == "train"
    aggs = {**{f"_mu_{c}": F.avg(c) for c in cols},
            **{f"_sd_{c}": F.stddev_pop(c) for c in cols}}
    fit = _fit(df, keys, train, aggs).withColumns({
        f"_sd_{c}": F.when(F.col(f"_sd_{c}") == 0, F.lit(1.0)).otherwise(F.col(f"_sd_{c}")) for c in cols})
    out = df.join(fit, list(keys), "left")
    return out.withColumns({f"{c}{suffix}": (F.col(c) - F.col(f"_mu_{c}")) / F.col(f"_sd_{c}") for c in cols})


def standard_inverse(z: Column, c: str) -> Column:
    return F.col(f"_mu_{c}") + z * F.col(f"_sd_{c}")


def balanced_class_weights(df: DataFrame, keys=("symbol",), target: str = "target") -> DataFrame:
    """N / (k n_c) per series and class present, over the given (training) rows."""
    per = df.filter(F.col(target).isNotNull()).groupBy(*keys, target).agg(F.count(F.lit(1)).alias("n_rows"))
    tot = per.groupBy(*keys).agg(F.sum("n_rows").alias("_N"), F.count(F.lit(1)).alias("_k"))
    return per.join(tot, list(keys)).select(
        *keys, target, "n_rows", (F.col("_N") / (F.col("_k") * F.col("n_rows"))).alias("weight"))


def fixed_class_weights(df: DataFrame, weights=(1.0, 0.75), target: str = "target", out: str = "weight") -> DataFrame:
    """Weight column from a fixed per-class list: ``weights[c]`` for class c, none without a class."""
    w = F.element_at(F.array(*[F.lit(float(x)) for x in weights]), F.col(target) + 1)
    return df.withColumn(out, F.when(F.col(target).isNotNull(), w))


def oversample_positives(df: DataFrame, keys=("symbol",), target: str = "target", seed: int = 42,
                         order: str = "date") -> DataFrame:
    """Every class-0 row plus exactly as many class-1 rows drawn with replacement, per series.

    Each class-0 row makes one draw: a seeded hash of its key picks a class-1 row by its rank
    among the series' positives, so the draws are spread with the negatives, the count is
    exact, and the result is the same on every run. Ranks come from per-day offsets, so no
    task holds a whole series.
    """
    keys = list(keys)
    neg = df.filter(F.col(target) == 0)
    pos = with_position(df.filter(F.col(target) == 1), keys, order)
    n1 = pos.select(*keys, "_nrows").distinct()
    draws = neg.join(n1, keys).select(
        *keys, F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys], F.col(order)), F.col("_nrows")).alias("_pos"))
    drawn = draws.join(pos.drop("_nrows", "_day"), [*keys, "_pos"]).drop("_pos")
    cols = df.columns
    return neg.select(*cols).unionByName(drawn.select(*cols))


def sequence_windows(df: DataFrame, lay: Layout, cols, length: int = 1, label: str = "target") -> DataFrame:
    """x = rows i .. i+length-1 of ``cols``, y = ``label`` of row i+length (NULL past the end).

    Needs a layout with ``after >= length``.
    """
    x = F.array(*[F.array(*[(F.col(c) if j == 0 else lead(c, lay, j)).cast("double") for c in cols])
                  for j in range(length)])
    return df.withColumns({"x": x, "y": lead(label, lay, length)})
