"""Parabolic stop-and-reverse: a trailing stop that speeds up with the trend and flips when touched.

Each value depends on all earlier ones, yet a series need not be followed in one task. A reversal
forgets all but the latest extreme, so a run that starts some hundred candles too early on a guess
soon agrees with the true one. Every block therefore starts on such a guess and reports the state at
which it enters and leaves. Where a block's entry differs from how its predecessor left, the block is
followed again from there, until all of them agree. The result is that of a single pass.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ohlcspark.functions.series import BLK, CORE, DEFAULT_BLOCK_ROWS, POS, materialize, positioned

# Candles before a block on which its guess settles.
LEAD_IN = 500
STATE = "struct<sign: double, stop: double, best: double, speed: double>"


def trail(candles: Iterable[tuple[float, float]], step: float, cap: float, state: tuple | None = None,
          earlier: Iterable[tuple[float, float]] = ()) -> list[tuple[float, float, float, float]]:
    """State (sign, stop, best, speed) after each (high, low); a series starts rising from its first low.

    ``state`` and the two candles in ``earlier`` carry on a series. Falling prices are rising ones
    with the sign turned, so one rule serves both directions; the stop itself is sign * stop.
    """
    seen, states = list(earlier), []
    for high, low in candles:
        if state is None:
            state = 1.0, low, high, step
        else:
            sign, stop, best, speed = state
            ahead, behind = (high, low) if sign > 0 else (-low, -high)
            floor = min(x if sign > 0 else -h for h, x in seen)
            stop = min(stop + speed * (best - stop), floor)
            if behind < stop:
                state = -sign, -best, -behind, step
            elif ahead > best:
                state = sign, stop, ahead, min(speed + step, cap)
            else:
                state = sign, stop, best, speed
        seen = [*seen[-1:], (high, low)]
        states.append(state)
    return states


def parabolic_stop(candles: DataFrame, step: float = 0.02, cap: float = 0.2, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """(symbol, date, psar, rising) of every candle. ``candles`` has symbol, date, high and low without nulls."""
    laid, lay = positioned(candles.select("symbol", "date", "high", "low"), before=LEAD_IN, block_rows=block_rows)
    laid = materialize(laid.select("symbol", "date", "high", "low", POS, BLK, CORE))
    keys = ["symbol", BLK]

    def follow(rows: pd.DataFrame) -> tuple[pd.DataFrame, tuple | None, list]:
        """Core rows of a block, the state in which it is entered, and the state after each of them."""
        rows = rows.sort_values(POS)
        prices = list(zip(rows["high"].tolist(), rows["low"].tolist()))
        start = int((~rows[CORE]).sum())
        given = rows["entry"].iloc[0]
        if given is not None:
            entry = tuple(given[k] for k in ("sign", "stop", "best", "speed"))
        else:
            entry = trail(prices[:start], step, cap)[-1] if start else None
        return rows.iloc[start:], entry, trail(prices[start:], step, cap, entry, prices[max(start - 2, 0) : start])

    def ends(rows: pd.DataFrame) -> pd.DataFrame:
        _, entry, states = follow(rows)
        named = [None if s is None else dict(zip(("sign", "stop", "best", "speed"), s)) for s in (entry, states[-1])]
        return pd.DataFrame({"symbol": rows["symbol"].iloc[:1].tolist(), BLK: rows[BLK].iloc[:1].tolist(), "entry": named[:1], "exit": named[1:]})

    def stops(rows: pd.DataFrame) -> pd.DataFrame:
        core, _, states = follow(rows)
        return core[["symbol", "date"]].assign(psar=[s[0] * s[1] for s in states], rising=[s[0] > 0 for s in states])

    def followed(entries: DataFrame) -> DataFrame:
        return materialize(laid.join(entries, keys).groupBy(*keys).applyInPandas(ends, f"symbol string, {BLK} long, entry {STATE}, exit {STATE}"))

    blocks = followed(laid.filter(CORE).select(*keys).distinct().withColumn("entry", F.lit(None).cast(STATE)))
    before = F.lag("exit").over(Window.partitionBy("symbol").orderBy(BLK))
    while True:
        linked = blocks.withColumn("true", before)
        wrong = materialize(linked.filter(~F.col("true").eqNullSafe(F.col("entry"))).select(*keys, F.col("true").alias("entry")))
        if wrong.isEmpty():
            break
        blocks = materialize(blocks.join(wrong, keys, "left_anti").unionByName(followed(wrong)))
    return laid.join(blocks.select(*keys, "entry"), keys).groupBy(*keys).applyInPandas(
        stops, "symbol string, date timestamp_ntz, psar double, rising boolean")
