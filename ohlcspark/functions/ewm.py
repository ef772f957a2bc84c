"""Exact exponentially weighted means over block-laid-out series.

Definition: ``ewm(x, a)[t] = sum_k (1-a)^k x[t-k] / sum_k (1-a)^k`` over the rows k >= 0 where
x is present; missing rows still age later weights, and the mean is missing until the first
present value. It equals pandas ``ewm(alpha=a, adjust=True, ignore_na=False).mean()``.

Spark has no recursive aggregate, and a prefix sum of ``x * d^-i`` overflows, so each block sums up
its rows from an empty state, and :func:`ohlcspark.functions.blockwise.run_plans` carries the exact
state from block to block. The state is (mean, weight) rather than two sums, so long gaps never
turn into 0/0.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd

# Windows whose deviations are taken at once.
SPREAD_ROWS = 2048


@dataclass(frozen=True)
class Ewm:
    """One exponential mean: ``out = ewm(src, alpha)``.

    ``skip`` is the number of leading halo rows of a block where ``src`` itself is not yet
    valid (for example the warm-up of a rolling input); the recursion starts after them.
    """

    src: str
    alpha: float
    out: str
    skip: int = 0
    size = 4
    start = (float("nan"), 0.0)

    def summary(self, x: np.ndarray) -> tuple[float, ...]:
        return _summary(x, self.alpha)

    def after(self, state, part) -> tuple[float, float]:
        return _combine(*state, (int(part[0]), int(part[1]), part[2], part[3]), 1.0 - self.alpha)

    def values(self, x: np.ndarray, state) -> dict[str, np.ndarray]:
        return {self.out: _seeded(x, self.alpha, *state)}


def span_alpha(n: float) -> float:
    return 2.0 / (n + 1.0)


def _zero_state_sums(x: np.ndarray, a: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weighted sums S and weights W from an empty state, and the mask of present values."""
    obs = ~np.isnan(x)
    xs = np.where(obs, x, 0.0)
    z = obs.astype("float64")
    if len(x) == 0:
        return xs, z, obs
    s = pd.Series(np.concatenate([[0.0], xs])).ewm(alpha=a, adjust=False).mean().to_numpy()[1:] / a
    w = pd.Series(np.concatenate([[0.0], z])).ewm(alpha=a, adjust=False).mean().to_numpy()[1:] / a
    return s, w, obs


def _summary(x: np.ndarray, a: float) -> tuple[int, float, float, int]:
    """(length, index of last present value or -1, mean there, weight there)."""
    n = len(x)
    s, w, obs = _zero_state_sums(x, a)
    idx = np.flatnonzero(obs)
    if len(idx) == 0:
        return n, -1, float("nan"), 0.0
    j = int(idx[-1])
    return n, j, float(s[j] / w[j]), float(w[j])


def _combine(m: float, w: float, seg: tuple[int, int, float, float], d: float) -> tuple[float, float]:
    n, j, mloc, wloc = seg
    if j < 0:
        return m, w * d ** n
    if math.isnan(m) or w == 0.0:
        return mloc, wloc * d ** (n - 1 - j)
    wc = w * d ** (j + 1)
    return (wc * m + wloc * mloc) / (wc + wloc), (wc + wloc) * d ** (n - 1 - j)


def _seeded(x: np.ndarray, a: float, m0: float, w0: float) -> np.ndarray:
    """Exponential means of ``x`` continuing from the state (m0, w0) just before x[0]."""
    d = 1.0 - a
    s, w, obs = _zero_state_sums(x, a)
    out = np.full(len(x), np.nan)
    if len(x) == 0:
        return out
    with np.errstate(divide="ignore", invalid="ignore", under="ignore"):
        if math.isnan(m0) or w0 == 0.0:
            val = s / np.where(w > 0, w, np.nan)
        else:
            carry = w0 * np.power(d, np.arange(1, len(x) + 1, dtype="float64"))
            val = (carry * m0 + s) / (carry + w)
    out[obs] = val[obs]
    filled = pd.Series(out).ffill().to_numpy()
    if not math.isnan(m0):
        filled = np.where(np.isnan(filled), m0, filled)
    return filled


def spread(x: np.ndarray, n: int) -> np.ndarray:
    """How far each value lies from the mean of the last ``n``, in mean absolute deviations.

    Fewer rows at the start count as they are; without any deviation the value is missing. A bounded
    number of windows is taken at a time.
    """
    out = np.full(len(x), np.nan)
    frames = np.lib.stride_tricks.sliding_window_view(np.r_[np.full(n - 1, np.nan), x], n)
    with np.errstate(divide="ignore", invalid="ignore"):
        for first in range(0, len(x), SPREAD_ROWS):
            frame = frames[first : first + SPREAD_ROWS]
            there = ~np.isnan(frame)
            held = there.sum(axis=1)
            middle = np.where(there, frame, 0.0).sum(axis=1) / held
            width = np.where(there, np.abs(frame - middle[:, None]), 0.0).sum(axis=1) / held
            out[first : first + SPREAD_ROWS] = np.where(width != 0, (frame[:, -1] - middle) / width, np.nan)
    return out
