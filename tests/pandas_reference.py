"""Brute-force pandas versions of the indicator and label definitions, one series at a time.

They are written straight from the definitions and serve as the differential oracle.
"""

import numpy as np
import pandas as pd


def ewm(x: pd.Series, alpha: float) -> pd.Series:
    return x.ewm(alpha=alpha, adjust=True, ignore_na=False).mean()


def safe_div(a, b):
    b = pd.Series(b, dtype="float64")
    return pd.Series(np.where(b != 0, a / b.where(b != 0), np.nan), index=b.index)


def true_range(g):
    pc = g.close.shift(1)
    tr = pd.concat([g.high - g.low, (g.high - pc).abs(), (g.low - pc).abs()], axis=1).max(axis=1)
    return tr


def rsi(close, n):
    d = close.diff()
    gain = d.where(d.isna(), d.clip(lower=0))
    loss = d.where(d.isna(), (-d).clip(lower=0))
    G, D = ewm(gain, 1 / n), ewm(loss, 1 / n)
    return safe_div(100 * G, G + D)


def cci(tp, n, c=0.015):
    v = tp.to_numpy()
    out = np.full(len(v), np.nan)
    for i in range(len(v)):
        w = v[max(0, i - n + 1): i + 1]
        m = w.mean()
        mad = np.abs(w - m).mean()
        if mad != 0:
            out[i] = (v[i] - m) / (c * mad)
    return pd.Series(out, index=tp.index)


def indicators(g: pd.DataFrame) -> pd.DataFrame:
    g = g.sort_values("date").reset_index(drop=True)
    c, h, l, v = g.close, g.high, g.low, g.volume
    r = pd.DataFrame({"symbol": g.symbol, "date": g.date})
    r["prev_return"] = c / c.shift(1) - 1
    r["prev_change"] = (c - c.shift(1)) / c
    for n in (3, 50, 200, 1440):
        r[f"sma_{n}"] = c.rolling(n).mean()
    for n in (5, 50, 200, 1440):
        r[f"ema_{n}"] = ewm(c, 2 / (n + 1))
    for f, s, sg in ((3, 10, 6), (12, 26, 9), (60, 240, 30)):
        m = ewm(c, 2 / (f + 1)) - ewm(c, 2 / (s + 1))
        r[f"macd_{f}_{s}"] = m
        r[f"macd_signal_{f}_{s}_{sg}"] = ewm(m, 2 / (sg + 1))
    for n in (5, 7, 14, 50):
        r[f"rsi_{n}"] = rsi(c, n)
    for n in (5, 14, 50):
        lo, hi = l.rolling(n).min(), h.rolling(n).max()
        k = safe_div(100 * (c - lo), hi - lo)
        r[f"stoch_k_{n}"] = k
        r[f"stoch_d_{n}"] = k.rolling(3).mean()
        rs = r[f"rsi_{n}"] if n != 50 else r["rsi_50"]
        m, M = rs.min(), rs.max()
        s = (rs - m) / (M - m) if M != m else rs * np.nan
        r[f"stoch_rsi_{n}"] = s.rolling(n).mean()
    tp = (h + l + c) / 3
    flow = tp * v
    ptp = tp.shift(1)
    pf = pd.Series(np.where(tp > ptp, flow, 0.0))
    nf = pd.Series(np.where(tp < ptp, flow, 0.0))
    for n in (14, 28, 50):
        P, N = pf.rolling(n).sum(), nf.rolling(n).sum()
        r[f"mfi_{n}"] = safe_div(100 * P, P + N)
    tr = true_range(g)
    for n in (5, 14, 50, 100):
        r[f"atr_{n}"] = tr.rolling(n).mean()
    up, down = h.diff(), -l.diff()
    dmp = up.where(up.isna(), np.where((up > down) & (up > 0), up, 0.0))
    dmm = up.where(up.isna(), np.where((down > up) & (down > 0), down, 0.0))
    for n in (14, 50, 100):
        a = tr.rolling(n).mean()
        dip, dim = 100 * ewm(safe_div(dmp, a), 1 / n), 100 * ewm(safe_div(dmm, a), 1 / n)
        dx = safe_div((dip - dim).abs(), dip + dim)
        r[f"adx_{n}"] = 100 * ewm(dx, 1 / n)
    for n in (14, 50, 100):
        p = c.shift(n)
        r[f"roc_{n}"] = 100 * (c - p) / p
    for n in (10, 20, 50):
        mid, sd = c.rolling(n).mean(), c.rolling(n).std(ddof=1)
        r[f"bb_upper_{n}"], r[f"bb_middle_{n}"], r[f"bb_lower_{n}"] = mid + 2 * sd, mid, mid - 2 * sd
        r[f"bb_width_{n}"] = 4 * sd
    mfv = pd.Series(np.where(h != l, v * ((c - l) - (h - c)) / (h - l).where(h != l), np.nan))
    run = mfv.fillna(0).cumsum()
    r["adl"] = run.where(mfv.notna())
    r["adl_filled"] = run
    ch = ewm(r["adl"], 2 / 4) - ewm(r["adl"], 2 / 11)
    r["chaikin"] = ch.where(r["adl"].notna().cumsum() >= 9)
    for n in (10, 50, 200):
        r[f"adl_mean_{n}"] = r["adl"].rolling(n).mean()
        r[f"chaikin_mean_{n}"] = r["chaikin"].rolling(n).mean()
    for n in (20, 50, 100):
        r[f"cci_{n}"] = cci(tp, n)
    return r


def all_indicators(candles: pd.DataFrame) -> pd.DataFrame:
    return pd.concat([indicators(g) for _, g in candles.groupby("symbol")], ignore_index=True)
