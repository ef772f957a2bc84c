"""Chronological splits over positioned series (``_pos`` and ``_nrows`` from ``with_position``).

Sizes use integer arithmetic, so 15% of 100 rows is exactly 15.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ohlcspark.functions.series import NROWS, POS


def ceil_fraction(n: Column, num: int, den: int) -> Column:
    """ceil(n * num / den) for integer n."""
    return F.floor((n * num + (den - 1)) / den).cast("long")


def time_split_column(test_pct: int = 15, valid_pct: int = 20, pos: str = POS, n: str = NROWS) -> Column:
    """'test' for the last ceil(test% N) rows, 'valid' for the last ceil(valid% R) of the rest R."""
    N = F.col(n)
    t = ceil_fraction(N, test_pct, 100)
    rest = N - t
    v = ceil_fraction(rest, valid_pct, 100)
    p = F.col(pos)
    return F.when(p >= rest, F.lit("test")).when(p >= rest - v, F.lit("valid")).otherwise(F.lit("train"))


def time_split(df: DataFrame, test_pct: int = 15, valid_pct: int = 20) -> DataFrame:
    return df.withColumn("split", time_split_column(test_pct, valid_pct))


def holdout_split_column(train_pct: int = 80, pos: str = POS, n: str = NROWS) -> Column:
    """'train' for the first floor(train% N) rows, else 'test'."""
    cut = F.floor(F.col(n) * train_pct / 100).cast("long")
    return F.when(F.col(pos) < cut, F.lit("train")).otherwise(F.lit("test"))


def holdout_split(df: DataFrame, train_pct: int = 80) -> DataFrame:
    return df.withColumn("split", holdout_split_column(train_pct))


def walk_forward_folds(df: DataFrame, folds: int = 3, ratio: int = 4, pos: str = POS, n: str = NROWS) -> DataFrame:
    """Sliding folds: v = floor(N / (folds + ratio)); fold f trains on [f v, (f + ratio) v) and
    validates on the next v rows. One output row per (row, fold) the row belongs to."""
    v = F.floor(F.col(n) / (folds + ratio)).cast("long")
    p = F.col(pos)
    cand = F.filter(
        F.sequence(F.lit(0), F.lit(folds - 1)),
        lambda f: (p >= f * v) & (p < (f + ratio + 1) * v),
    )
    out = df.filter(v > 0).withColumn("fold", F.explode(F.when(v > 0, cand)))
    role = F.when(p < (F.col("fold") + ratio) * v, F.lit("train")).otherwise(F.lit("valid"))
    return out.withColumn("role", role).withColumn("fold", F.col("fold").cast("int"))
