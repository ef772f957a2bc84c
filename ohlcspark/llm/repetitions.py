"""Stretches of a text that repeat themselves: list marks, stuck generators, copied table rows.

A run is a stretch of words that repeats with some smallest period and that no neighbouring word
extends. Runs come from the suffix order of the words. A square (a block said twice in a row) that
ends its run lies across two children of one interval of common prefixes, its depth being the
period. So for each interval the suffixes of the smaller child look up, by their rank, whether the
suffix one period further or earlier is in the other child. Each such square is then rotated to the
left as far as it stays a square, which gives the whole run; periods that are multiples of a smaller
one give the same stretch and are merged into it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ohlcspark.llm.text import Texts, mix, slices

MIN_WORDS = 6
MIN_PERIODS = 4
LOOKUPS = 1 << 20

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _block_ranks(symbols: np.ndarray) -> list[np.ndarray]:
    """Rank of the 1, 2, 4, ... symbols from each position, until all ranks differ."""
    _, rank = np.unique(symbols, return_inverse=True)
    levels, n, width = [rank], len(symbols), 1
    while rank.max() < n - 1:
        following = np.zeros(n, np.int64)
        following[:-width] = rank[width:] + 1
        key = rank * (n + 1) + following
        order = np.argsort(key)
        key = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.r_[False, key[1:] != key[:-1]])
        levels.append(rank)
        width *= 2
    return levels


def _common(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
    """Equal symbols from positions ``a`` and ``b`` on, or just before them."""
    same = np.zeros(len(a), np.int64)
    for k in range(len(levels) - 2, -1, -1):
        at, there = (a + same, b + same) if forward else (a - same - (1 << k), b - same - (1 << k))
        inside = np.minimum(at, there) >= 0
        same += (inside & (levels[k][np.where(inside, at, 0)] == levels[k][np.where(inside, there, 0)])) * (1 << k)
    return same


def _intervals(shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each neighbouring pair of suffixes, where the left child begins and the right one ends."""
    values = shared.tolist()
    left, right, open_ = [0] * len(values), [len(values)] * len(values), [0]
    for k in range(1, len(values)):
        while values[open_[-1]] >= values[k]:
            right[open_.pop()] = k
        left[k] = open_[-1]
        open_.append(k)
    return np.array(left), np.array(right)


def _ending_squares(levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of every square that the next symbol does not continue."""
    rank, n = levels[-1], len(levels[-1])
    order = np.argsort(rank)
    shared = np.full(n, -1)
    shared[1:] = _common(levels, order[:-1], order[1:], forward=True)
    left, right = _intervals(shared)
    pair = np.flatnonzero(shared > 0)
    depth, size_left, size_right = shared[pair], pair - left[pair], right[pair] - pair
    take_left = size_left < size_right
    small = np.minimum(size_left, size_right)
    first = np.where(take_left, left[pair], pair)
    other, other_end = np.where(take_left, pair, left[pair]), np.where(take_left, right[pair], pair)
    starts, periods = [], []
    ends = np.cumsum(small)
    done = 0
    while done < len(pair):
        until = max(done + 1, int(np.searchsorted(ends, (ends[done - 1] if done else 0) + LOOKUPS, side="right")))
        part = np.repeat(np.arange(done, until), small[done:until])
        suffix = order[first[part] + np.arange(len(part)) - np.repeat(np.r_[0, np.cumsum(small[done:until])[:-1]], small[done:until])]
        for step, head in ((depth[part], suffix), (-depth[part], suffix - depth[part])):
            there = suffix + step
            inside = (there >= 0) & (there < n)
            found = rank[np.where(inside, there, 0)]
            hit = inside & (found >= other[part]) & (found < other_end[part])
            starts.append(head[hit])
            periods.append(depth[part][hit])
        done = until
    return np.concatenate(starts or [pair]), np.concatenate(periods or [pair])


def _candidates(words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Words that can be in a run: three words in a row of a run come at least three times in its text.

    Counts are taken by hashed bucket, so they are never too low.
    """
    n = len(words) - 2
    inside = np.zeros(len(words), bool)
    if n > 0:
        key = mix(mix(words[:n] * np.uint64(3) + words[1:-1]) + words[2:] + owner[:n].astype(np.uint64))
        bucket = (key & np.uint64((1 << (4 * n).bit_length()) - 1)).astype(np.int64)
        often = (np.bincount(bucket)[bucket] >= 3) & (owner[:n] == owner[2:])
        for k in range(3):
            inside[k : n + k] |= often
    return inside


def find_runs(words: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and smallest period of each run, by first word, then period.

    ``words`` holds the hash of each word and ``owner`` its document, in ascending order. Runs never
    cross documents and have MIN_WORDS words and MIN_PERIODS periods at least.
    """
    edges = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]]) if len(words) else np.zeros(0, np.int64)
    starts, ends, _ = Texts(words, np.r_[edges, len(words)]).runs(_candidates(words, owner))
    long = ends - starts >= MIN_WORDS
    starts, ends = starts[long], ends[long]
    if not len(starts):
        return starts, starts, starts
    # One symbol that equals no other ends each stretch; equal words of two documents differ.
    sizes = ends - starts + 1
    heads = np.r_[0, np.cumsum(sizes)]
    place = np.arange(heads[-1]) + np.repeat(starts - heads[:-1], sizes)
    last = heads[1:] - 1
    word = np.minimum(place, len(words) - 1)
    _, symbols = np.unique(mix(words[word] + mix(owner[word].astype(np.uint64))), return_inverse=True)
    symbols[last] = len(symbols) + np.arange(len(last))
    levels = _block_ranks(symbols)
    at, period = _ending_squares(levels)
    before = _common(levels, at, at + period, forward=False)
    start, length = at - before, before + 2 * period
    whole = length >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
    start, length, period = place[start[whole]], length[whole], period[whole]
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    fresh = np.r_[True, (start[1:] != start[:-1]) | (length[1:] != length[:-1])][: len(start)]
    start, length, period = start[fresh], length[fresh], period[fresh]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _joined(texts: Texts, starts: np.ndarray, ends: np.ndarray, owner: np.ndarray) -> pa.Array:
    """The given words of each document, joined by one space."""
    data = texts.data.copy()
    # Any word but the first of its document has a separator before it, which becomes the space.
    joints = starts[1:][owner[1:] == owner[:-1]] - 1
    data[joints] = 0x20
    step = np.zeros(len(data) + 1, np.int8)
    step[starts] += 1
    step[ends] -= 1
    taken = np.cumsum(step[:-1], dtype=np.int8) > 0
    taken[joints] = True
    offsets = np.r_[0, np.cumsum(texts.totals(taken))]
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(data[taken]))


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, texts in slices(batch.column(1)):
            starts, ends, owner = texts.words()
            at, length, period = find_runs(texts.hashes(starts, ends), owner)
            heads = np.searchsorted(owner, np.arange(len(texts) + 1))
            depth = np.zeros(len(starts) + 1, np.int64)
            np.add.at(depth, at + period, 1)
            np.add.at(depth, at + length, -1)
            kept = np.cumsum(depth[:-1]) == 0
            document = owner[at] if len(at) else at
            runs = pa.StructArray.from_arrays(list(map(pa.array, (at - heads[document], length, period))), ["start", "length", "period"])
            offsets = pa.array(np.searchsorted(document, np.arange(len(texts) + 1)).astype(np.int32))
            yield pa.record_batch(
                [batch.column(0)[first:end], pa.array(np.diff(heads)), pa.ListArray.from_arrays(offsets, runs),
                 _joined(texts, starts[kept], ends[kept], owner[kept]).cast(pa.string())],
                ["doc_id", "n_words", "runs", "collapsed"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Runs of every text, and the text with each run cut to its first period.

    Returns doc_id, n_words, runs (start, length and period in words, from word 0) and collapsed: the
    words left, joined by one space. A null or blank text has no runs and collapses to the empty
    text. Every input row gives one row, whether its doc_id is null, repeated or unique.
    """
    return docs.select("doc_id", "text").mapInArrow(_collapse, f"doc_id long, n_words long, runs {RUNS}, collapsed string")


def summarise_runs(collapsed: DataFrame) -> DataFrame:
    """Number of runs, the one that repeats most often, and digests of all runs and the collapsed text.

    The most repeated run has the greatest length over period; of equal ones the first counts, then
    the one of smaller period. Its columns are null where there is no run.
    """
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"] / r["period"]).alias("rank"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))))
    return collapsed.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
