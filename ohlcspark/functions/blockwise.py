"""Values that need a whole series, computed block by block.

A plan is a list of steps. A callable takes the columns known so far, as arrays in time order, and
returns new ones. A list holds values that are carried from block to block: exponential means
(:class:`~ohlcspark.functions.ewm.Ewm`), sums from the first row (:class:`Total`) and the extremes of
the whole series (:class:`Extremes`). :func:`run_plans` runs many plans together:

1. for the r-th lists of all plans, each block sums up its own rows in a few numbers;
2. a scan over the one-row-per-block table gives the exact state at the first row of every block;
3. with all states known, one last pass over the blocks computes every column.

Only the candles themselves are moved and kept between these passes, never the columns made from
them, so sixty columns take as much disk as one.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ohlcspark.functions.ewm import SPREAD_ROWS, Ewm
from ohlcspark.functions.series import BLK, CORE, PIECE, POS, Layout, materialize

Columns = dict[str, np.ndarray]
_NUMBERS = (T.DoubleType, T.FloatType, T.LongType, T.IntegerType)


@dataclass(frozen=True)
class Total:
    """``out`` = sum of ``src`` from the first row of the series; missing values add nothing."""

    src: str
    out: str
    skip: int = 0
    size = 1
    start = (0.0,)

    def summary(self, x: np.ndarray) -> tuple[float, ...]:
        return (float(np.nansum(x)),)

    def after(self, state, part) -> tuple[float, ...]:
        return (state[0] + part[0],)

    def values(self, x: np.ndarray, state) -> Columns:
        return {self.out: state[0] + np.cumsum(np.where(np.isnan(x), 0.0, x))}


@dataclass(frozen=True)
class Extremes:
    """``low`` and ``high``: the smallest and largest ``src`` of the whole series, later rows included."""

    src: str
    low: str
    high: str
    skip: int = 0
    size = 2
    start = (np.nan, np.nan)

    def summary(self, x: np.ndarray) -> tuple[float, ...]:
        return float(np.fmin.reduce(x, initial=np.nan)), float(np.fmax.reduce(x, initial=np.nan))

    def after(self, state, part) -> tuple[float, ...]:
        return float(np.fmin(state[0], part[0])), float(np.fmax(state[1], part[1]))

    def values(self, x: np.ndarray, state) -> Columns:
        return {self.low: np.full(len(x), state[0]), self.high: np.full(len(x), state[1])}


def lagged(x: np.ndarray, k: int = 1) -> np.ndarray:
    """Value ``k`` rows earlier, missing before the first row."""
    return np.r_[np.full(min(k, len(x)), np.nan), x[: max(len(x) - k, 0)]]


def ratio(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a / b, missing where b is 0."""
    return np.where(b != 0, a / b, np.nan)


def _run(x: np.ndarray, n: int, combine: np.ufunc) -> np.ndarray:
    padded = np.r_[np.full(n - 1, np.nan), x]
    found = padded[: len(x)].copy()
    for k in range(1, n):
        combine(found, padded[k : k + len(x)], out=found)
    return found


def rolling(x: np.ndarray, n: int, combine: np.ufunc = np.add) -> np.ndarray:
    """``combine`` over the last n values, missing unless all n are there.

    Values are taken in time order, as a window frame would. A long window is put together from runs of at
    most PIECE values, and nothing is subtracted that could swallow small values.
    """
    if n <= PIECE:
        return _run(x, n, combine)
    latest, rest = _run(x, PIECE, combine), n % PIECE
    runs = [lagged(latest, k) for k in range(0, n - rest, PIECE)]
    if rest:
        runs.append(lagged(_run(x, rest, combine), n - rest))
    return reduce(combine, runs)


def rolling_std(x: np.ndarray, n: int) -> np.ndarray:
    """Sample standard deviation of the last n values, a bounded number of windows at a time."""
    frames, out = np.lib.stride_tricks.sliding_window_view(np.r_[np.full(n - 1, np.nan), x], n), np.empty(len(x))
    for first in range(0, len(x), SPREAD_ROWS):
        frame = frames[first : first + SPREAD_ROWS]
        # Distances from the latest value are exactly 0 where nothing moves.
        out[first : first + SPREAD_ROWS] = (frame - frame[:, -1:]).std(axis=1, ddof=1)
    return out


Carried = Ewm | Total | Extremes
Step = Callable[[Columns], Columns] | list[Carried]


def _in_rounds(plans: list[list[Step]]) -> tuple[list[tuple[list, list]], list]:
    """(callables, carried values) of each round over all plans, and the callables after the last round."""
    rounds, last = [], []
    for plan in plans:
        k, steps = 0, []
        for step in plan:
            if isinstance(step, list):
                if k == len(rounds):
                    rounds.append(([], []))
                rounds[k][0].extend(steps)
                rounds[k][1].extend(step)
                k, steps = k + 1, []
            else:
                steps.append(step)
        last.extend(steps)
    return rounds, last


def run_plans(df: DataFrame, lay: Layout, plans: list[list[Step]], names: list[str]) -> DataFrame:
    """Add the columns ``names`` that ``plans`` make of the numeric columns of a laid-out frame.

    Halo rows get the values of their own block as far as their halo reaches back. Missing values are
    NaN inside a plan and NULL in the result.
    """
    rounds, last = _in_rounds(plans)
    keys, block_keys = list(lay.keys), lay.block_keys
    given = [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMBERS) and f.name not in (BLK, POS)]
    if rounds:
        df = materialize(df)

    def known(rows: pa.Table, states: np.ndarray, upto: int) -> Columns:
        """Columns of a block after ``upto`` rounds; the next round's callables have run too."""
        cols = {c: rows[c].to_numpy().astype("float64") for c in given}
        inner, at = rows[BLK][0].as_py() > 0 and lay.before > 0, 0
        with np.errstate(all="ignore"):
            for k, (steps, carried) in enumerate([*rounds, (last, [])][: upto + 1]):
                for step in steps:
                    cols.update(step(cols))
                for value in carried if k < upto else []:
                    x, skip = cols[value.src], value.skip if inner else 0
                    made = value.values(x[skip:], states[at : at + len(value.start)])
                    cols.update({c: np.r_[np.full(skip, np.nan), v] if skip else v for c, v in made.items()})
                    at += len(value.start)
        return cols

    def summarise(k: int):
        def run(rows, states=None):
            parts, before = [], np.array(states["states"][0].as_py()) if states is not None and states.num_rows else np.zeros(0)
            there = rows.num_rows and rows[CORE].to_numpy().any()
            if there:
                rows = rows.sort_by(POS)
                cols, core, pos = known(rows, before, k), rows[CORE].to_numpy(), rows[POS].to_numpy()
                end = (rows[BLK][0].as_py() + 1) * lay.block_rows
                for value in rounds[k][1]:
                    # The next block starts inside this one, at the first row of its halo.
                    early = core & (pos < end - (lay.before - value.skip if lay.before else 0))
                    parts += [*value.summary(cols[value.src][core]), *value.summary(cols[value.src][early])]
            first = rows.select(block_keys).slice(0, 1 if there else 0)
            both = [pa.array([v] * first.num_rows, pa.list_(pa.float64())) for v in (before, parts)]
            return first.append_column("states", both[0]).append_column("parts", both[1])

        return run

    def scan(k: int):
        def run(blocks: pa.Table) -> pa.Table:
            blocks = blocks.sort_by(BLK)
            parts, states = np.array(blocks["parts"].to_pylist()), blocks["states"].to_pylist()
            at = 0
            for value in rounds[k][1]:
                whole, early = (parts[:, at + s : at + s + value.size] for s in (0, value.size))
                at += 2 * value.size
                ends = [value.start]
                for part in whole:
                    ends.append(value.after(ends[-1], part))
                for b, state in enumerate(states):
                    if isinstance(value, Extremes):
                        state.extend(ends[-1])
                    else:
                        state.extend(value.after(ends[b - 1], early[b - 1]) if b else value.start)
            return blocks.select(block_keys).append_column("states", pa.array(states, pa.list_(pa.float64())))

        return run

    def fill(rows, states=None):
        if rounds and not states.num_rows:
            rows = rows.slice(0, 0)  # a halo behind the last row of its series
        if not rows.num_rows:
            return out.empty_table()
        rows = rows.sort_by(POS)
        cols = known(rows, np.array(states["states"][0].as_py()) if rounds else np.zeros(0), len(rounds))
        for c in names:
            rows = rows.append_column(c, pa.array(cols[c], pa.float64(), from_pandas=True))
        return rows

    schema = T.StructType([*df.schema.fields, *[T.StructField(c, T.DoubleType()) for c in names]])
    out = to_arrow_schema(schema)
    state = T.StructType([*[df.schema[c] for c in block_keys], T.StructField("states", T.ArrayType(T.DoubleType()))])
    part = T.StructType([*state.fields, T.StructField("parts", T.ArrayType(T.DoubleType()))])
    blocks, states = df.groupBy(*block_keys), None
    for k in range(len(rounds)):
        parts = blocks.cogroup(states.groupBy(*block_keys)).applyInArrow(summarise(k), part) if k else (
            blocks.applyInArrow(lambda rows: summarise(0)(rows), part))
        # One row for each block: small, and each later pass reads it again.
        states = materialize(parts.groupBy(*keys).applyInArrow(scan(k), state))
    if not rounds:
        return blocks.applyInArrow(lambda rows: fill(rows), schema)
    return blocks.cogroup(states.groupBy(*block_keys)).applyInArrow(fill, schema)
