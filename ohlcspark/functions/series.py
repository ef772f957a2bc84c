"""Ordered-series layout that keeps every task bounded.

Indicators look back a fixed number of rows, labels look one row ahead, and a few values run
from the first row of a series. A window partitioned by symbol alone would put a whole
series in one task, and one symbol may hold a large share of all rows. Instead:

1. ``with_position`` numbers each series 0..N-1: rows are counted per (symbol, day), a small
   per-day table gets running offsets, and rows are ranked within their day.
2. ``layout`` cuts each series into blocks of ``block_rows`` positions and copies the last
   ``before`` rows of a block into the next one (and the first ``after`` rows into the
   previous one) as read-only halo rows. All windows then run over (symbol, block).
3. ``finish`` keeps the core rows.

Values that run from the series start (running sums, exponential means) are carried from block to block
by :mod:`ohlcspark.functions.blockwise`.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ohlcspark.session import checkpointed
from ohlcspark.sources.klines import DAY, day_index

POS = "_pos"
NROWS = "_nrows"
BLK = "_blk"
CORE = "_core"

# Windows over a block cost far more than moving it, so blocks are cut small enough to share out.
DEFAULT_BLOCK_ROWS = 1 << 14
# Rows that a window adds up at once; longer windows are put together from such runs.
PIECE = 128


@dataclass(frozen=True)
class Layout:
    """How a frame was cut into blocks: series keys, block length and halo sizes."""

    keys: tuple[str, ...]
    block_rows: int
    before: int
    after: int

    @property
    def window(self):
        return Window.partitionBy(*self.keys, BLK).orderBy(POS)

    @property
    def block_keys(self) -> list[str]:
        return [*self.keys, BLK]


def with_position(df: DataFrame, keys=("symbol",), order: str = "date", tiebreak: str | None = None) -> DataFrame:
    """Add ``_pos`` (0-based rank in time within the series) and ``_nrows`` (series length)."""
    keys = list(keys)
    if DAY not in df.columns:
        df = df.withColumn(DAY, day_index(order))
    counts = df.groupBy(*keys, DAY).agg(F.count(F.lit(1)).alias("_cnt"))
    by_day = Window.partitionBy(*keys).orderBy(DAY)
    offsets = counts.select(
        *keys,
        DAY,
        F.coalesce(F.sum("_cnt").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.sum("_cnt").over(Window.partitionBy(*keys)).alias(NROWS),
    )
    order_cols = [F.col(order)] + ([F.col(tiebreak)] if tiebreak else [])
    within = Window.partitionBy(*keys, DAY).orderBy(*order_cols)
    return (
        df.join(offsets, [*keys, DAY])
        .withColumn(POS, (F.col("_off") + F.row_number().over(within) - 1).cast("long"))
        .drop("_off")
    )


def layout(df: DataFrame, keys=("symbol",), before: int = 0, after: int = 0,
           block_rows: int = DEFAULT_BLOCK_ROWS) -> tuple[DataFrame, Layout]:
    """Cut positioned series into blocks with halo rows; returns the frame and its layout."""
    keys = tuple(keys)
    b = max(int(block_rows), int(before), int(after), 1)
    blk = F.floor(F.col(POS) / b).cast("long")
    off = F.col(POS) - blk * b
    copies = [F.struct(blk.alias("b"), F.lit(True).alias("c"))]
    if before > 0:
        copies.append(F.when(off >= b - before, F.struct((blk + 1).alias("b"), F.lit(False).alias("c"))))
    if after > 0:
        copies.append(F.when((off < after) & (blk > 0), F.struct((blk - 1).alias("b"), F.lit(False).alias("c"))))
    arr = F.filter(F.array(*copies), lambda x: x.isNotNull())
    # A stated number of partitions is kept; by size alone, small tables would end up in a few slow tasks.
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    out = (
        df.withColumn("_copy", F.explode(arr))
        .withColumn(BLK, F.col("_copy.b"))
        .withColumn(CORE, F.col("_copy.c"))
        .drop("_copy")
        .repartition(parts, *keys, BLK)
    )
    return out, Layout(keys, b, int(before), int(after))


def finish(df: DataFrame, keep_position: bool = False) -> DataFrame:
    """Keep core rows and drop the layout's helper columns."""
    helpers = [BLK, CORE, DAY] + ([] if keep_position else [POS, NROWS])
    return df.filter(F.col(CORE)).drop(*[c for c in helpers if c in df.columns])


def positioned(df: DataFrame, keys=("symbol",), before: int = 0, after: int = 0,
               block_rows: int = DEFAULT_BLOCK_ROWS, order: str = "date") -> tuple[DataFrame, Layout]:
    """``with_position`` followed by ``layout``."""
    return layout(with_position(df, keys, order), keys, before, after, block_rows)


def lag(c: str, lay: Layout, k: int = 1) -> Column:
    return F.lag(c, k).over(lay.window)


def lead(c: str, lay: Layout, k: int = 1) -> Column:
    return F.lead(c, k).over(lay.window)


def _frame(lay: Layout, n: int):
    return lay.window.rowsBetween(-(n - 1), 0)


def _in_pieces(total, lay: Layout, n: int) -> Column:
    """``total`` over the last n rows, put together from runs of at most PIECE rows.

    Each row adds up its latest run once and looks the earlier ones up, so a long window costs little
    more than a short one, and nothing is subtracted that could swallow small values.
    """
    if n <= PIECE:
        return total.over(_frame(lay, n))
    latest, rest = total.over(_frame(lay, PIECE)), n % PIECE
    runs = [latest, *[F.lag(latest, k).over(lay.window) for k in range(PIECE, n - rest, PIECE)]]
    if rest:
        runs.append(total.over(lay.window.rowsBetween(1 - n, rest - n)))
    return reduce(add, [F.coalesce(run, F.lit(0)) for run in runs])


def rolling_count(c: str | Column, lay: Layout, n: int) -> Column:
    return _in_pieces(F.count(c), lay, n)


def rolling_sum(c: str | Column, lay: Layout, n: int) -> Column:
    """Sum of the non-null values of the last n rows."""
    return _in_pieces(F.sum(c), lay, n)


def rolling_mean(c: str | Column, lay: Layout, n: int) -> Column:
    """Mean of the last n rows, NULL unless all n values are present."""
    return F.when(rolling_count(c, lay, n) == n, rolling_sum(c, lay, n) / n)


def rolling_min(c: str | Column, lay: Layout, n: int) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.count(c).over(_frame(lay, n)) == n, F.min(c).over(_frame(lay, n)))


def rolling_max(c: str | Column, lay: Layout, n: int) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.count(c).over(_frame(lay, n)) == n, F.max(c).over(_frame(lay, n)))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and continue from the written copy.

    Steps that read their input twice (a per-block summary and the pass that uses it) would
    otherwise recompute the whole upstream plan for each read, and chained steps would
    multiply that work. A reliable checkpoint runs the upstream once, keeps the partitioning,
    and survives the loss of an executor.
    """
    return checkpointed(df)
