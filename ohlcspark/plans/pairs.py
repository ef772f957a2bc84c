"""Pair datasets: each traded pair against the benchmark, aligned, featured, joined and split.

For every traded pair S the steps are, in this order:

1. **align**: clip S and the benchmark to the span both cover, [later first date, earlier
   last date]; gaps stay gaps.
2. **features**: compute a feature set on each leg separately. The benchmark leg is clipped
   per pair, so its warm-up and exponential means start where the pair's span starts, and
   each pair gets its own copy of the benchmark series.
3. **join**: inner-join the legs on candle time; benchmark columns get ``_x``, traded ``_y``.
4. **split**: chronological train / valid / test per pair over the joined rows.

All pairs run in one plan keyed by ``(symbol, leg)``; nothing loops over pairs on the driver.
The benchmark copies are made by an equi-join of the benchmark's candles with one row per
(pair, day) of the pair's span, in buckets of a few pairs, so no step pairs rows without a key and
no day becomes a hot key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ohlcspark.functions.series import Layout, finish, layout, materialize, with_position
from ohlcspark.operators import features as feat
from ohlcspark.operators import splits as spl
from ohlcspark.plans.common import BENCHMARK, OHLCV, block_rows, candles
from ohlcspark.sources.klines import DAY, day_index
from ohlcspark.sources.tables import table_path

LEGS = ("benchmark", "traded")
BUCKET_PAIRS = 8
SUFFIX = {"benchmark": "_x", "traded": "_y"}


# ---------------------------------------------------------------- align


def pair_spans(c: DataFrame, benchmark: str = BENCHMARK, pairs: DataFrame | None = None) -> DataFrame:
    """One row per traded symbol whose span overlaps the benchmark's: (symbol, lo, hi).

    ``pairs`` (a ``symbol`` column) limits the traded symbols. The coverage table has one row
    per symbol, so the benchmark's bounds are spread to it by a window over that small table.
    """
    cov = c.groupBy("symbol").agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    if pairs is not None:
        listed = cov.join(pairs.select("symbol").distinct(), "symbol", "left_semi")
        cov = listed.filter(F.col("symbol") != benchmark).unionByName(cov.filter(F.col("symbol") == benchmark))
    is_b = F.col("symbol") == benchmark
    bench = c.filter(is_b)
    cov = cov.withColumns({"_bfirst": bench.select(F.min("date")).scalar(), "_blast": bench.select(F.max("date")).scalar()})
    spans = cov.filter(~is_b).select(
        "symbol", F.greatest("_first", "_bfirst").alias("lo"), F.least("_last", "_blast").alias("hi"))
    return spans.filter(F.col("lo") <= F.col("hi"))


def align(c: DataFrame, spans: DataFrame, benchmark: str = BENCHMARK, cols=OHLCV) -> DataFrame:
    """Both legs of every pair, clipped to the pair's span: (symbol, leg, date, cols, _day).

    ``c`` holds clean candles with the ``_day`` column. The benchmark leg is the benchmark's
    candles joined to the (pair, day) rows of each span. Pairs are dealt into buckets, and the
    benchmark is repeated for each, so that the join has more keys the more pairs there are.
    """
    c = c.select("symbol", "date", *cols, DAY)
    spans = materialize(spans)
    buckets = max(1, -(-spans.count() // BUCKET_PAIRS))
    in_span = F.col("date").between(F.col("lo"), F.col("hi"))
    traded = (c.filter(F.col("symbol") != benchmark).join(spans, "symbol")
              .filter(in_span).withColumn("leg", F.lit("traded")))
    days = spans.select("symbol", "lo", "hi", F.pmod(F.xxhash64("symbol"), F.lit(buckets)).cast("int").alias("_bucket"),
                        F.explode(F.sequence(day_index("lo"), day_index("hi"))).alias(DAY))
    repeated = c.filter(F.col("symbol") == benchmark).drop("symbol").withColumn(
        "_bucket", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    bench = (repeated.join(days, [DAY, "_bucket"])
             .filter(in_span).withColumn("leg", F.lit("benchmark")))
    out = ["symbol", "leg", "date", *cols, DAY]
    return traded.select(*out).unionByName(bench.select(*out))


# ---------------------------------------------------------------- features per leg


FeatureFn = Callable[[DataFrame, Layout], DataFrame]


def leg_features(legs: DataFrame, add: FeatureFn, halo: int, block: int,
                 keys=("symbol", "leg")) -> DataFrame:
    """Apply a feature function to every (symbol, leg) series, block by block with a halo."""
    lay_df, lay = layout(with_position(legs, keys), keys, halo, 0, block)
    return finish(add(lay_df, lay))


def multitimeframe(df: DataFrame, lay: Layout) -> DataFrame:
    return feat.drop_warmup(feat.add_multitimeframe(df, lay))


# ---------------------------------------------------------------- join and split


def join_legs(sides: dict[str, DataFrame], cols: list[str]) -> DataFrame:
    """Inner join of the two legs on (symbol, date); benchmark columns ``_x``, traded ``_y``."""
    x, y = (sides[leg].select("symbol", "date", *[F.col(c).alias(c + SUFFIX[leg]) for c in cols]) for leg in LEGS)
    return x.join(y, ["symbol", "date"])


def between_ends(sides: dict[str, DataFrame], chosen: DataFrame) -> dict[str, DataFrame]:
    """Rows of both legs from a pair's first to its last row in ``chosen``, so that the join moves no others."""
    ends = materialize(chosen.groupBy("symbol").agg(F.min("date").alias("_lo"), F.max("date").alias("_hi")))
    within = F.col("date").between(F.col("_lo"), F.col("_hi"))
    return {leg: rows.join(F.broadcast(ends), "symbol").filter(within).drop("_lo", "_hi") for leg, rows in sides.items()}


def by_leg(legs: DataFrame) -> dict[str, DataFrame]:
    return {leg: legs.filter(F.col("leg") == leg) for leg in LEGS}


def split_pairs(joined: DataFrame, test_pct: int = 15, valid_pct: int = 20) -> DataFrame:
    """Add ``split`` (train / valid / test) per symbol over the joined rows, in time order."""
    pos = with_position(joined, ("symbol",))
    return spl.time_split(pos, test_pct, valid_pct).drop("_pos", "_nrows", DAY)


def pair_table(c: DataFrame, spans: DataFrame, add: FeatureFn = multitimeframe,
               feature_cols=feat.MULTITIMEFRAME_COLUMNS, halo: int = feat.HALO_MULTITIMEFRAME,
               block: int = 1 << 20, benchmark: str = BENCHMARK,
               label: Callable[[DataFrame], DataFrame] | None = None, compact: bool = False) -> DataFrame:
    """Aligned, featured, joined and split pair table for every span in ``spans``.

    Columns: symbol, date, split, then ``{col}_x`` for the benchmark and ``{col}_y`` for the
    traded pair, for the OHLCV columns and every feature. ``label`` may choose rows and add columns by
    symbol, date, split and close_y.

    Rows are numbered, split and labelled on these few columns alone. The wide rows are made again for
    the result, which is cheaper than to keep or move them once more. With ``compact``, all columns but the
    closes are in single precision, and the join of the legs moves half as much.
    """
    sides = {leg: leg_features(rows, add, halo, block) for leg, rows in by_leg(align(c, spans, benchmark)).items()}
    cols = [*OHLCV, *feature_cols]
    if compact:
        packed = F.array(*[F.col(c).cast("float") for c in cols]).alias("_all")
        sides = {leg: rows.select("symbol", "date", "close", packed) for leg, rows in sides.items()}
    joined = join_legs(sides, ["close", "_all"] if compact else cols)
    placed = split_pairs(materialize(joined.select("symbol", "date", "close_y")))
    if label:
        placed = materialize(label(placed))
        joined = join_legs(between_ends(sides, placed), ["close", "_all"] if compact else cols)
    placed = placed.drop("close_y")
    more = [k for k in placed.columns if k not in ("symbol", "date", "split")]
    values = {k + s: F.col(f"_all{s}")[i].alias(k + s) if compact and k != "close" else F.col(k + s) for s in SUFFIX.values() for i, k in enumerate(cols)}
    return joined.join(placed, ["symbol", "date"]).select("symbol", "date", "split", *values.values(), *more)


# ---------------------------------------------------------------- jobs


def listed_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Symbols of the market registry; the benchmark is paired with each other one."""
    return spark.read.parquet(table_path(base_dir, "markets")).select("symbol")


def align_pair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both legs of every pair clipped to their common span, without filling gaps."""
    c = candles(spark, base_dir)
    return align(c, pair_spans(c), cols=["close", "volume"]).select(
        "symbol", "leg", "date", "close", "volume")


def join_pair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every traded pair inner-joined with the benchmark on candle time."""
    c = candles(spark, base_dir)
    legs = align(c, pair_spans(c), cols=["close", "volume"])
    return join_legs(by_leg(legs), ["close", "volume"]).select(
        "symbol", "date", "close_x", "volume_x", "close_y", "volume_y")


def benchmark_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pair dataset of every listed pair against the benchmark, in one job."""
    c = materialize(candles(spark, base_dir).select("symbol", "date", *OHLCV, DAY))
    return pair_table(c, pair_spans(c, pairs=listed_pairs(spark, base_dir)), block=block_rows(spark))


def longest_pair(c: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """The traded symbol with the most candles (ties by name), as a one-row table."""
    n = c.filter(F.col("symbol") != benchmark).groupBy("symbol").agg(F.count(F.lit(1)).alias("n"))
    return n.orderBy(F.col("n").desc(), "symbol").limit(1).select("symbol")


def pair_dataset(spark: SparkSession, base_dir: str, symbol: str | None = None) -> DataFrame:
    """The dataset of one traded pair against the benchmark (by default the longest series)."""
    c = materialize(candles(spark, base_dir).select("symbol", "date", *OHLCV, DAY))
    pick = spark.createDataFrame([(symbol,)], "symbol string") if symbol else longest_pair(c)
    return pair_table(c, pair_spans(c, pairs=F.broadcast(pick)), block=block_rows(spark))


def legacy_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 38 legacy features on every candle series; warm-up rows keep their NULLs."""
    c = candles(spark, base_dir).select("symbol", "date", *OHLCV, DAY)
    lay_df, lay = layout(with_position(c), ("symbol",), feat.HALO_LEGACY, 0, block_rows(spark))
    return finish(feat.add_legacy(lay_df, lay)).select("symbol", "date", *OHLCV, *feat.LEGACY_COLUMNS)


def multitimeframe_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 60 default features on every candle series, rows with any undefined feature dropped."""
    c = candles(spark, base_dir).select("symbol", "date", *OHLCV, DAY)
    lay_df, lay = layout(with_position(c), ("symbol",), feat.HALO_MULTITIMEFRAME, 0, block_rows(spark))
    return finish(multitimeframe(lay_df, lay)).select("symbol", "date", *OHLCV, *feat.MULTITIMEFRAME_COLUMNS)
