"""Feature sets: many indicators on one candle series, built in one pass over its blocks.

:func:`add_multitimeframe` adds the default 60 columns, named ``FAMILY_name_HORIZON`` with the
horizons ST, MT and LT; :func:`add_legacy` adds the older 38-column set. Both run all their indicators
together through :func:`ohlcspark.functions.blockwise.run_plans`. ``HALO_*`` is the number of earlier rows a block needs for exact values.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ohlcspark.functions.blockwise import run_plans
from ohlcspark.functions.series import Layout
from ohlcspark.operators import indicators as ind

HORIZONS = ("ST", "MT", "LT")

# Periods of the default set, short / mid / long term.
SMA_PERIODS = (3, 50, 200)
DAILY = 1440
EMA_PERIODS = (5, 50, 200)
RSI_PERIODS = (7, 14, 50)
MACD_SETTINGS = ((3, 10, 6), (12, 26, 9), (60, 240, 30))
STOCH_PERIODS = (5, 14, 50)
MFI_PERIODS = (14, 28, 50)
MOM_PERIODS = (14, 50, 100)
BB_PERIODS = (10, 20, 50)
VOL_PERIODS = (10, 50, 200)
CCI_PERIODS = (20, 50, 100)

HALO_MULTITIMEFRAME = DAILY - 1

# The 60 default feature names in their published order.
MULTITIMEFRAME_COLUMNS = (
    ["RAW_prev_return"]
    + [f"MA_SMA_{h}" for h in HORIZONS] + ["MA_SMA_daily_LT"]
    + [f"MA_EMA_{h}" for h in HORIZONS] + ["MA_EMA_daily_LT"]
    + [f"OSC_RSI_{h}" for h in HORIZONS]
    + [c for h in HORIZONS for c in (f"OSC_MACD_{h}", f"OSC_MACD_SIGNAL_{h}")]
    + [c for h in HORIZONS for c in (f"OSC_STOCH_K_{h}", f"OSC_STOCH_D_{h}", f"OSC_STOCH_RSI_{h}")]
    + [f"OSC_MFI_{h}" for h in HORIZONS]
    + [f"MOM_ATR_{h}" for h in HORIZONS] + [f"MOM_ADX_{h}" for h in HORIZONS] + [f"MOM_ROC_{h}" for h in HORIZONS]
    + [c for h in HORIZONS for c in (f"BOL_BB_UPPER_{h}", f"BOL_BB_MIDDLE_{h}", f"BOL_BB_LOWER_{h}", f"BOL_width_{h}")]
    + [f"VOL_ADL_{h}" for h in HORIZONS] + [f"VOL_CHAIKIN_{h}" for h in HORIZONS]
    + [f"TREND_CCI_{h}" for h in HORIZONS]
)


def _by_horizon(periods, fmt: str) -> dict:
    return {n: fmt.format(h=h) for n, h in zip(periods, HORIZONS)}


def add_multitimeframe(df: DataFrame, lay: Layout) -> DataFrame:
    """Add the 60 default features to a laid-out OHLCV frame (rows are not dropped here)."""
    # RSI for the oscillator columns and, with period 5, for the short stochastic RSI.
    rsi_names = {**{n: f"_rsi{n}" for n in STOCH_PERIODS}, **_by_horizon(RSI_PERIODS, "OSC_RSI_{h}")}
    plans = [
        ind.prev_return_plan("RAW_prev_return"),
        ind.mean_plan((*SMA_PERIODS, DAILY), "close", {**_by_horizon(SMA_PERIODS, "MA_SMA_{h}"), DAILY: "MA_SMA_daily_LT"}),
        ind.ema_plan((*EMA_PERIODS, DAILY), names={**_by_horizon(EMA_PERIODS, "MA_EMA_{h}"), DAILY: "MA_EMA_daily_LT"}),
        [*ind.rsi_plan(sorted(rsi_names), names=rsi_names),
         *ind.stoch_rsi_steps(STOCH_PERIODS, rsi_names, _by_horizon(STOCH_PERIODS, "OSC_STOCH_RSI_{h}"))],
        ind.macd_plan(MACD_SETTINGS, names={
            s: (f"OSC_MACD_{h}", f"OSC_MACD_SIGNAL_{h}") for s, h in zip(MACD_SETTINGS, HORIZONS)}),
        ind.stoch_plan(STOCH_PERIODS, k_names=_by_horizon(STOCH_PERIODS, "OSC_STOCH_K_{h}"),
                       names=_by_horizon(STOCH_PERIODS, "OSC_STOCH_D_{h}")),
        ind.mfi_plan(MFI_PERIODS, names=_by_horizon(MFI_PERIODS, "OSC_MFI_{h}")),
        ind.atr_plan(MOM_PERIODS, names=_by_horizon(MOM_PERIODS, "MOM_ATR_{h}")),
        ind.adx_plan(MOM_PERIODS, names=_by_horizon(MOM_PERIODS, "MOM_ADX_{h}")),
        ind.roc_plan(MOM_PERIODS, names=_by_horizon(MOM_PERIODS, "MOM_ROC_{h}")),
        ind.bollinger_plan(BB_PERIODS, names={
            n: (f"BOL_BB_UPPER_{h}", f"BOL_BB_MIDDLE_{h}", f"BOL_BB_LOWER_{h}", f"BOL_width_{h}")
            for n, h in zip(BB_PERIODS, HORIZONS)}),
        [*ind.chaikin_plan("_chaikin", "_adl", "_adl_filled"),
         *ind.mean_plan(VOL_PERIODS, "_adl", _by_horizon(VOL_PERIODS, "VOL_ADL_{h}")),
         *ind.mean_plan(VOL_PERIODS, "_chaikin", _by_horizon(VOL_PERIODS, "VOL_CHAIKIN_{h}"))],
        ind.cci_plan(CCI_PERIODS, names=_by_horizon(CCI_PERIODS, "TREND_CCI_{h}")),
    ]
    return run_plans(df, lay, plans, MULTITIMEFRAME_COLUMNS)


def drop_warmup(df: DataFrame, cols=MULTITIMEFRAME_COLUMNS) -> DataFrame:
    """Keep rows where every feature is defined.

    One condition per column: the optimizer copies a single predicate over all columns for every
    mix of old and new names once they are renamed, which never ends for 60 columns.
    """
    return df.filter(reduce(and_, [F.col(c).isNotNull() & ~F.isnan(c) for c in cols]))


# Periods of the legacy set.
LEGACY_SMA = {3: "SMA_3m_st", 10: "SMA_10m_st", 60: "SMA_1h_st"}
LEGACY_EMA = {5: "EMA_5m_st", 60: "EMA_60m_st"}
LEGACY_ATR = {n: f"ATR_{n}" for n in (5, 11, 21, 81)}
LEGACY_MACD = ((3, 10, 6), (12, 26, 9), (21, 45, 16), (98, 180, 30))
LEGACY_RSI = {n: f"RSI_{n}s" for n in (7, 14, 28, 56)}
LEGACY_BB = (15, 30)
LEGACY_STOCH = {n: f"STOCH_{n}" for n in (5, 15, 50)}
LEGACY_CCI = {n: f"CCI_{n}" for n in (50, 100, 200)}
# The legacy ROC_* columns hold a CCI of that period, kept under their historical names.
LEGACY_ROC = {n: f"ROC_{n}" for n in (10, 30, 52, 99)}

HALO_LEGACY = 200

LEGACY_COLUMNS = (
    ["prev_change_st", *LEGACY_SMA.values(), *LEGACY_EMA.values(), *LEGACY_ATR.values()]
    + [c for f, s, _ in LEGACY_MACD for c in (f"MACD_{f}_{s}s", f"SIGNAL_{f}_{s}s")]
    + [*LEGACY_RSI.values()]
    + [c for n in LEGACY_BB for c in (f"BBANDS_{n}_2_upper_diff", f"BBANDS_{n}_2_lower_diff")]
    + [*LEGACY_STOCH.values(), *LEGACY_CCI.values(), *LEGACY_ROC.values(), "ADL", "CHAIKIN"]
)


def add_legacy(df: DataFrame, lay: Layout) -> DataFrame:
    """Add the 38 legacy features; incomplete rows stay.

    The Bollinger differences are upper - middle and middle - lower, both 2 sigma by definition,
    and ADL counts flat candles as 0 while CHAIKIN uses the unfilled line.
    """
    bands = {n: (f"_upper{n}", f"_middle{n}", f"_lower{n}") for n in LEGACY_BB}
    plans = [
        ind.prev_change_plan("prev_change_st"),
        ind.mean_plan(list(LEGACY_SMA), "close", LEGACY_SMA),
        ind.ema_plan(list(LEGACY_EMA), names=LEGACY_EMA),
        ind.atr_plan(list(LEGACY_ATR), names=LEGACY_ATR),
        ind.macd_plan(LEGACY_MACD, names={s: (f"MACD_{s[0]}_{s[1]}s", f"SIGNAL_{s[0]}_{s[1]}s") for s in LEGACY_MACD}),
        ind.rsi_plan(list(LEGACY_RSI), names=LEGACY_RSI),
        [*ind.bollinger_plan(LEGACY_BB, names=bands), lambda c: {
            f"BBANDS_{n}_2_{side}_diff": c[high] - c[low]
            for n, (upper, middle, lower) in bands.items() for side, high, low in (("upper", upper, middle), ("lower", middle, lower))}],
        ind.stoch_plan(list(LEGACY_STOCH), k_names=LEGACY_STOCH)[:1],
        ind.cci_plan([*LEGACY_CCI, *LEGACY_ROC], names={**LEGACY_CCI, **LEGACY_ROC}),
        [*ind.chaikin_plan("CHAIKIN", "_adl", "_adl_filled"), lambda c: {"ADL": np.nan_to_num(c["_adl"], nan=0.0)}],
    ]
    return run_plans(df, lay, plans, LEGACY_COLUMNS)
