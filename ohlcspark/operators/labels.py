"""Next-candle labels. "Next" is the next row of the same series, whatever the time gap.

All labels read one row ahead, so the layout needs ``after=1``; the last row of a series has
no successor and gets NULL (or false for the boolean flags).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ohlcspark.functions.numeric import div
from ohlcspark.functions.series import Layout, lead



def next_close(lay: Layout, src: str = "close"):
    return lead(src, lay)


def add_next_close(df: DataFrame, lay: Layout, out: str = "target", src: str = "close") -> DataFrame:
    return df.withColumn(out, next_close(lay, src))


def add_next_ratio(df: DataFrame, lay: Layout, out: str = "target", src: str = "close") -> DataFrame:
    return df.withColumn(out, div(next_close(lay, src), F.col(src)))


def add_next_bps(df: DataFrame, lay: Layout, out: str = "target", src: str = "close") -> DataFrame:
    return df.withColumn(out, 10000 * (div(next_close(lay, src), F.col(src)) - 1))


def add_direction(df: DataFrame, lay: Layout, out: str = "target", src: str = "close",
                  last_label: int | None = None) -> DataFrame:
    """1 if the next close is higher, else 0 (unchanged is 0); NULL on the last row.

    ``last_label=0`` labels the last row 0 instead, as a pandas shift-and-compare would.
    """
    lab = (next_close(lay, src) > F.col(src)).cast("int")
    if last_label is not None:
        lab = F.coalesce(lab, F.lit(last_label))
    return df.withColumn(out, lab)


def add_fee_aware(df: DataFrame, lay: Layout, fee_bps: float = 5.0, out: str = "target", src: str = "close") -> DataFrame:
    """1 if the next return beats the round-trip fee 2 x fee_bps (a tie is 0); NULL on the last row."""
    cut = 2 * fee_bps / 10000
    return df.withColumn(out, ((div(next_close(lay, src), F.col(src)) - 1) > cut).cast("int"))


def add_move_flags(df: DataFrame, lay: Layout, fee: float = 0.001, src: str = "close") -> DataFrame:
    """is_big_increase: next/close > 1 + 2 fee; is_drawdown: next/close < 1; false on the last row."""
    r = div(next_close(lay, src), F.col(src))
    return df.withColumns({
        "is_big_increase": F.coalesce(r > 1 + 2 * fee, F.lit(False)),
        "is_drawdown": F.coalesce(r < 1, F.lit(False)),
    })
