"""Technical indicators over block-laid-out candle series.

Each ``*_plan`` function describes indicators for :func:`ohlcspark.functions.blockwise.run_plans`, and each
``add_*`` function adds them to a frame from :func:`ohlcspark.functions.series.layout`. ``halo_*`` functions
state how many earlier rows a block needs so that its core rows are exact. Periods count rows, not elapsed
time. Undefined values are NULL, never NaN or infinity.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ohlcspark.functions.blockwise import Columns, Extremes, Total, lagged, ratio, rolling, rolling_std, run_plans
from ohlcspark.functions.ewm import Ewm, span_alpha, spread
from ohlcspark.functions.series import Layout, rolling_max, rolling_mean, rolling_min


# Rows of history each indicator needs before a block's first core row.
def halo_sma(n): return n - 1
def halo_rsi(n): return 1
def halo_stoch_k(n): return n - 1
def halo_stoch_d(n): return n + 1
def halo_stoch_rsi(n): return n
def halo_mfi(n): return n
def halo_atr(n): return n
def halo_adx(n): return n
def halo_roc(n): return n
def halo_bollinger(n): return n - 1
def halo_cci(n): return n - 1


def prev_return_plan(out: str = "prev_return") -> list:
    """close / previous close - 1."""
    return [lambda c: {out: ratio(c["close"], lagged(c["close"])) - 1}]


def add_prev_return(df: DataFrame, lay: Layout, out: str = "prev_return") -> DataFrame:
    return run_plans(df, lay, [prev_return_plan(out)], [out])


def prev_change_plan(out: str = "prev_change") -> list:
    """(close - previous close) / close: the change divided by the current close."""
    return [lambda c: {out: ratio(c["close"] - lagged(c["close"]), c["close"])}]


def add_prev_change(df: DataFrame, lay: Layout, out: str = "prev_change") -> DataFrame:
    return run_plans(df, lay, [prev_change_plan(out)], [out])


def mean_plan(periods, src: str, names: dict) -> list:
    """Means of ``src`` over n rows, missing unless all n values are there."""
    return [lambda c: {names[n]: rolling(c[src], n) / n for n in periods}]


def add_sma(df: DataFrame, lay: Layout, periods, src: str = "close", names=None) -> DataFrame:
    names = names or {n: f"sma_{n}" for n in periods}
    return run_plans(df, lay, [mean_plan(periods, src, names)], [names[n] for n in periods])


def ema_plan(periods, src: str = "close", names=None) -> list:
    names = names or {n: f"ema_{n}" for n in periods}
    return [[Ewm(src, span_alpha(n), names[n]) for n in periods]]


def add_ema(df: DataFrame, lay: Layout, periods, src: str = "close", names=None) -> DataFrame:
    names = names or {n: f"ema_{n}" for n in periods}
    return run_plans(df, lay, [ema_plan(periods, src, names)], [names[n] for n in periods])


def _macd_names(settings) -> dict:
    return {s: (f"macd_{s[0]}_{s[1]}", f"macd_signal_{s[0]}_{s[1]}_{s[2]}") for s in settings}


def macd_plan(settings, src: str = "close", names=None) -> list:
    """MACD = ewm(span fast) - ewm(span slow); signal = ewm(MACD, span signal)."""
    names = names or _macd_names(settings)
    spans = sorted({s[0] for s in settings} | {s[1] for s in settings})
    return [
        [Ewm(src, span_alpha(n), f"_ema{n}") for n in spans],
        lambda c: {names[s][0]: c[f"_ema{s[0]}"] - c[f"_ema{s[1]}"] for s in settings},
        [Ewm(names[s][0], span_alpha(s[2]), names[s][1]) for s in settings],
    ]


def add_macd(df: DataFrame, lay: Layout, settings, src: str = "close", names=None) -> DataFrame:
    names = names or _macd_names(settings)
    return run_plans(df, lay, [macd_plan(settings, src, names)], [c for s in settings for c in names[s]])


def rsi_plan(periods, src: str = "close", names=None) -> list:
    """100 G / (G + D) with G, D the ewm(1/n) of gains and losses; NULL where G + D = 0."""
    names = names or {n: f"rsi_{n}" for n in periods}

    def moves(c: Columns) -> Columns:
        d = c[src] - lagged(c[src])
        return {"_gain": np.where(d < 0, 0.0, d), "_loss": np.where(d > 0, 0.0, -d)}

    return [
        moves,
        [Ewm(f"_{kind}", 1.0 / n, f"_{kind}{n}", skip=1) for n in periods for kind in ("gain", "loss")],
        lambda c: {names[n]: ratio(100 * c[f"_gain{n}"], c[f"_gain{n}"] + c[f"_loss{n}"]) for n in periods},
    ]


def add_rsi(df: DataFrame, lay: Layout, periods, src: str = "close", names=None) -> DataFrame:
    names = names or {n: f"rsi_{n}" for n in periods}
    return run_plans(df, lay, [rsi_plan(periods, src, names)], [names[n] for n in periods])


def stoch_plan(periods, smooth: int = 3, k_names=None, names=None) -> list:
    """%K = 100 (close - lowest low) / (highest high - lowest low) over n rows; %D, its mean over ``smooth`` rows."""
    k_names = k_names or {n: f"stoch_k_{n}" for n in periods}
    names = names or {n: f"stoch_d_{n}" for n in periods}

    def k(c: Columns) -> Columns:
        low, high = ({n: rolling(c[s], n, f) for n in periods} for s, f in (("low", np.minimum), ("high", np.maximum)))
        return {k_names[n]: ratio(100 * (c["close"] - low[n]), high[n] - low[n]) for n in periods}

    return [k, lambda c: {names[n]: rolling(c[k_names[n]], smooth) / smooth for n in periods}]


def add_stoch_k(df: DataFrame, lay: Layout, periods, names=None) -> DataFrame:
    names = names or {n: f"stoch_k_{n}" for n in periods}
    return run_plans(df, lay, [stoch_plan(periods, k_names=names)[:1]], [names[n] for n in periods])


def add_stoch_d(df: DataFrame, lay: Layout, periods, smooth: int = 3, k_names=None, names=None) -> DataFrame:
    """%K and its ``smooth``-row mean."""
    k_names = k_names or {n: f"stoch_k_{n}" for n in periods}
    names = names or {n: f"stoch_d_{n}" for n in periods}
    return run_plans(df, lay, [stoch_plan(periods, smooth, k_names, names)], [x[n] for x in (k_names, names) for n in periods])


def stoch_rsi_steps(periods, rsi_names=None, names=None) -> list:
    """Steps after an RSI plan: n-row mean of (rsi - m) / (M - m), m and M the extremes of the whole series' rsi_n.

    The extremes include later rows, so this value sees the future by design.
    """
    rsi_names = rsi_names or {n: f"rsi_{n}" for n in periods}
    names = names or {n: f"stoch_rsi_{n}" for n in periods}
    return [
        [Extremes(rsi_names[n], f"_low{n}", f"_high{n}") for n in periods],
        lambda c: {names[n]: rolling(ratio(c[rsi_names[n]] - c[f"_low{n}"], c[f"_high{n}"] - c[f"_low{n}"]), n) / n for n in periods},
    ]


def add_stoch_rsi(df: DataFrame, lay: Layout, periods, names=None) -> DataFrame:
    names = names or {n: f"stoch_rsi_{n}" for n in periods}
    return run_plans(df, lay, [[*rsi_plan(periods), *stoch_rsi_steps(periods, names=names)]], [names[n] for n in periods])


def halo_causal_stoch_rsi(n): return 2 * n - 1


def add_causal_stoch_rsi(df: DataFrame, lay: Layout, periods, names=None, still: float = 1e-6) -> DataFrame:
    """n-row mean of (rsi - m) / (M - m), with m, M the extremes of the last n rows' rsi_n.

    No value sees a later row, unlike :func:`add_stoch_rsi`. Where the RSI moves by less than ``still``
    over the n rows there is no value.
    """
    names = names or {n: f"stoch_rsi_{n}" for n in periods}
    rsi = {n: f"_causal_rsi{n}" for n in periods}
    df = add_rsi(df, lay, periods, names=rsi)
    spread = {n: (rolling_min(rsi[n], lay, n), rolling_max(rsi[n], lay, n)) for n in periods}
    df = df.withColumns({f"_s{n}": F.when(hi - lo >= still, (F.col(rsi[n]) - lo) / (hi - lo)) for n, (lo, hi) in spread.items()})
    df = df.withColumns({names[n]: rolling_mean(f"_s{n}", lay, n) for n in periods})
    return df.drop(*rsi.values(), *[f"_s{n}" for n in periods])


def mfi_plan(periods, names=None) -> list:
    """100 P / (P + N) of typical-price money flow over n rows."""
    names = names or {n: f"mfi_{n}" for n in periods}

    def index(c: Columns) -> Columns:
        price = (c["high"] + c["low"] + c["close"]) / 3
        flow, before = price * c["volume"], lagged(price)
        up, down = np.where(price > before, flow, 0.0), np.where(price < before, flow, 0.0)
        sums = {n: (rolling(up, n), rolling(down, n)) for n in periods}
        return {names[n]: ratio(100 * p, p + m) for n, (p, m) in sums.items()}

    return [index]


def add_mfi(df: DataFrame, lay: Layout, periods, names=None) -> DataFrame:
    names = names or {n: f"mfi_{n}" for n in periods}
    return run_plans(df, lay, [mfi_plan(periods, names)], [names[n] for n in periods])


def true_range(c: Columns) -> np.ndarray:
    """Greatest of the three ranges; the first row's is high - low."""
    before = lagged(c["close"])
    return np.fmax(c["high"] - c["low"], np.fmax(np.abs(c["high"] - before), np.abs(c["low"] - before)))


def atr_plan(periods, names=None) -> list:
    """Simple mean of the true range over n rows."""
    names = names or {n: f"atr_{n}" for n in periods}
    return [lambda c: {"_range": true_range(c)}, *mean_plan(periods, "_range", names)]


def add_atr(df: DataFrame, lay: Layout, periods, names=None) -> DataFrame:
    names = names or {n: f"atr_{n}" for n in periods}
    return run_plans(df, lay, [atr_plan(periods, names)], [names[n] for n in periods])


def adx_plan(periods, names=None) -> list:
    """Average directional index: 100 ewm(|DI+ - DI-| / (DI+ + DI-), 1/n).

    DI+- = ewm(DM+- / ATR_n, 1/n), with ATR_n the simple mean true range.
    """
    names = names or {n: f"adx_{n}" for n in periods}

    def moves(c: Columns) -> Columns:
        up, down, reach = c["high"] - lagged(c["high"]), lagged(c["low"]) - c["low"], true_range(c)
        plus, minus = (np.where(np.isnan(a), np.nan, np.where((a > b) & (a > 0), a, 0.0)) for a, b in ((up, down), (down, up)))
        mean = {n: rolling(reach, n) / n for n in periods}
        return {f"_{kind}{n}": ratio(move, mean[n]) for n in periods for kind, move in (("plus", plus), ("minus", minus))}

    return [
        moves,
        [Ewm(f"_{kind}{n}", 1.0 / n, f"_di_{kind}{n}", skip=n) for n in periods for kind in ("plus", "minus")],
        lambda c: {f"_dx{n}": ratio(np.abs(c[f"_di_plus{n}"] - c[f"_di_minus{n}"]), c[f"_di_plus{n}"] + c[f"_di_minus{n}"]) for n in periods},
        [Ewm(f"_dx{n}", 1.0 / n, f"_adx{n}", skip=n) for n in periods],
        lambda c: {names[n]: 100 * c[f"_adx{n}"] for n in periods},
    ]


def add_adx(df: DataFrame, lay: Layout, periods, names=None) -> DataFrame:
    names = names or {n: f"adx_{n}" for n in periods}
    return run_plans(df, lay, [adx_plan(periods, names)], [names[n] for n in periods])


def roc_plan(periods, names=None) -> list:
    """100 (close - close n rows earlier) / close n rows earlier."""
    names = names or {n: f"roc_{n}" for n in periods}
    return [lambda c: {names[n]: ratio(100 * (c["close"] - lagged(c["close"], n)), lagged(c["close"], n)) for n in periods}]


def add_rate_of_change(df: DataFrame, lay: Layout, periods, names=None) -> DataFrame:
    names = names or {n: f"roc_{n}" for n in periods}
    return run_plans(df, lay, [roc_plan(periods, names)], [names[n] for n in periods])


def _bollinger_names(periods) -> dict:
    return {n: (f"bb_upper_{n}", f"bb_middle_{n}", f"bb_lower_{n}", f"bb_width_{n}") for n in periods}


def bollinger_plan(periods, k: float = 2.0, names=None) -> list:
    """Middle = n-row mean; upper/lower = middle +/- k sample deviations; width = upper - lower."""
    names = names or _bollinger_names(periods)

    def bands(c: Columns) -> Columns:
        out = {}
        for n in periods:
            middle, away = rolling(c["close"], n) / n, k * rolling_std(c["close"], n)
            out |= dict(zip(names[n], (middle + away, middle, middle - away, 2 * away)))
        return out

    return [bands]


def add_bollinger(df: DataFrame, lay: Layout, periods, k: float = 2.0, names=None) -> DataFrame:
    names = names or _bollinger_names(periods)
    return run_plans(df, lay, [bollinger_plan(periods, k, names)], [c for n in periods for c in names[n]])


def adl_plan(out: str = "adl", filled: str = "adl_filled") -> list:
    """Running sum of money-flow volume; NULL on flat candles, where the sum pauses.

    ``filled`` is the same sum with flat candles counted as 0.
    """
    def flow(c: Columns) -> Columns:
        volume = ratio(c["volume"] * ((c["close"] - c["low"]) - (c["high"] - c["close"])), c["high"] - c["low"])
        return {"_flow": volume, "_moved": (~np.isnan(volume)).astype("float64")}

    return [
        flow,
        [Total("_flow", filled), Total("_moved", "_adl_n")],
        lambda c: {out: np.where(c["_moved"] > 0, c[filled], np.nan)},
    ]


def add_adl(df: DataFrame, lay: Layout, out: str = "adl", filled: str = "adl_filled") -> DataFrame:
    return run_plans(df, lay, [adl_plan(out, filled)], [out, filled])


def chaikin_plan(out: str = "chaikin", adl: str = "adl", filled: str = "adl_filled", min_obs: int = 9) -> list:
    """ewm(adl, span 3) - ewm(adl, span 10), defined once 9 non-null adl values have been seen."""
    return [
        *adl_plan(adl, filled),
        [Ewm(adl, span_alpha(n), f"_adl_ema{n}") for n in (3, 10)],
        lambda c: {out: np.where(c["_adl_n"] >= min_obs, c["_adl_ema3"] - c["_adl_ema10"], np.nan)},
    ]


def add_chaikin(df: DataFrame, lay: Layout, out: str = "chaikin", adl: str = "adl", min_obs: int = 9) -> DataFrame:
    """The oscillator and the line it is made from."""
    return run_plans(df, lay, [chaikin_plan(out, adl, min_obs=min_obs)], [adl, out])


def add_rolling_means(df: DataFrame, lay: Layout, src: str, periods, names=None) -> DataFrame:
    names = names or {n: f"{src}_mean_{n}" for n in periods}
    return run_plans(df, lay, [mean_plan(periods, src, names)], [names[n] for n in periods])


def cci_plan(periods, constant: float = 0.015, names=None) -> list:
    """(tp - mean) / (c * mean absolute deviation) over the last n rows (fewer at the start)."""
    names = names or {n: f"cci_{n}" for n in periods}
    return [lambda c: {names[n]: spread((c["high"] + c["low"] + c["close"]) / 3, n) / constant for n in periods}]


def add_cci(df: DataFrame, lay: Layout, periods, constant: float = 0.015, names=None) -> DataFrame:
    names = names or {n: f"cci_{n}" for n in periods}
    return run_plans(df, lay, [cci_plan(periods, constant, names)], [names[n] for n in periods])
