"""Classic technical-analysis strategies: when each would hold a pair, and what that would have earned."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ohlcspark.functions.blockwise import run_plans
from ohlcspark.functions.numeric import div
from ohlcspark.functions.series import Layout, finish, lag
from ohlcspark.operators import indicators as ind

# Rows before a block: the 200-candle mean of the candle before its first one.
HALO_STRATEGIES = 200
SIDE_FEE_BPS = 5.0
# Price differences below this share of the price are rounding, not signals.
LEAST_SHARE = 1e-9


def add_strategy_inputs(df: DataFrame, lay: Layout) -> DataFrame:
    means = {n: f"sma_{n}" for n in (50, 200)}
    plans = [ind.mean_plan(means, "close", means), ind.bollinger_plan((20,)), ind.macd_plan(((12, 26, 9),)), ind.rsi_plan((14,))]
    return run_plans(df, lay, plans, [*means.values(), "bb_lower_20", "macd_12_26", "macd_signal_12_26_9", "rsi_14"])


def _above(high: str, low: str) -> Column:
    return F.col(high) - F.col(low) >= LEAST_SHARE * F.col("close")


def strategies() -> dict[str, Column]:
    """Condition under which each strategy holds the pair."""
    return {
        "trend": _above("sma_50", "sma_200"),
        "macd": _above("macd_12_26", "macd_signal_12_26_9"),
        "rsi": F.col("rsi_14") < 30,
        "bollinger": _above("bb_lower_20", "close"),
    }


def replay(df: DataFrame, lay: Layout, conditions: dict[str, Column], fee_bps: float = SIDE_FEE_BPS) -> DataFrame:
    """Earnings per symbol, strategy and day of holding a pair from each candle where its condition is true.

    A candle earns its return if the pair was held at the one before; each change costs ``fee_bps``.
    A condition that is null is false, and nothing is held before a symbol's first candle.
    """
    held = {name: F.coalesce(condition.cast("int"), F.lit(0)) for name, condition in conditions.items()}
    df = df.withColumns({f"_held_{name}": now for name, now in held.items()})
    df = df.withColumns({"_gain": F.coalesce(10000 * (div(F.col("close"), lag("close", lay)) - 1), F.lit(0.0)),
                         **{f"_was_{name}": F.coalesce(lag(f"_held_{name}", lay), F.lit(0)) for name in held}})
    each = F.explode(F.array(*[
        F.struct(F.lit(name).alias("strategy"), F.col(f"_held_{name}").alias("held"), F.col(f"_was_{name}").alias("was")) for name in held]))
    rows = finish(df).select("symbol", F.to_date("date").alias("day"), "_gain", each.alias("s")).select("symbol", "day", "_gain", "s.*")
    earned = F.col("was") * F.col("_gain") - F.when(F.col("held") != F.col("was"), fee_bps).otherwise(0.0)
    return rows.groupBy("symbol", "strategy", "day").agg(
        F.sum("held").alias("n_held"), F.count_if(F.col("held") > F.col("was")).alias("n_buys"), F.sum(earned).alias("profit_bps"))
