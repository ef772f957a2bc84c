"""Suffix order of a byte string by two-stage sorting, and repeats read from neighbours in it.

Only suffixes smaller than their successor are compared directly. Every other suffix follows from
the one after it: scanning the buckets of first bytes in order and putting each scanned suffix's
predecessor at the front of its own bucket leaves those in order, too.
"""

from __future__ import annotations

import numpy as np


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one big-endian number; zeros follow the end."""
    padded = np.r_[data, np.zeros(8, np.uint8)]
    out = np.zeros(len(data), np.uint64)
    for k in range(8):
        out = out << np.uint64(8) | padded[k : k + len(data)]
    return out


def _rises(data: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than its successor; the last one never is."""
    n = len(data)
    change = np.flatnonzero(data[1:] != data[:-1])
    up = np.zeros(n, bool)
    if len(change):
        following = np.searchsorted(change, np.arange(n))
        inside = following < len(change)
        turn = change[following[inside]]
        up[inside] = data[turn] < data[turn + 1]
    return up


def _sort_directly(words: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes ``at`` in order of their first ``depth`` bytes; only ties look at further bytes."""
    key = words[at]
    order = np.argsort(key, kind="stable")
    at, key = at[order], key[order]
    group = np.cumsum(np.r_[False, key[1:] != key[:-1]])
    for skip in range(8, depth, 8):
        tied = np.zeros(len(at), bool)
        tied[1:] = group[1:] == group[:-1]
        tied[:-1] |= tied[1:]
        spots = np.flatnonzero(tied)
        if not len(spots):
            break
        there = at[spots] + skip
        key = np.where(there < len(words), words[np.minimum(there, len(words) - 1)], 0)
        order = np.lexsort((key, group[spots]))
        at[spots], key = at[spots][order], key[order]
        fresh = np.zeros(len(at), bool)
        fresh[1:] = group[1:] != group[:-1]
        fresh[spots[1:]] |= key[1:] != key[:-1]
        group = np.cumsum(fresh)
    return at


def suffix_order(data: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """The wanted suffixes, ordered by at least their first ``depth`` bytes.

    ``wanted`` marks positions. Suffixes between a wanted one and the next directly sorted one are
    ordered with it, for its place follows from theirs, and left out of the result.
    """
    n = len(data)
    rises = _rises(data)
    # A falling suffix needs its successor: extend each wanted run up to the next rising suffix.
    last_wanted = np.maximum.accumulate(np.where(wanted, np.arange(n), -1))
    rising_before = np.r_[0, np.cumsum(rises)[:-1]]
    active = wanted | ((last_wanted >= 0) & (rising_before == rising_before[np.maximum(last_wanted, 0)]))
    direct = _sort_directly(_words(data), np.flatnonzero(active & rises), depth)
    falls = active & ~rises
    edges = np.searchsorted(data[direct], np.arange(257))
    fronts: list[list[np.ndarray]] = [[] for _ in range(256)]

    def induce(scanned: np.ndarray) -> None:
        before = scanned[scanned > 0] - 1
        before = before[falls[before]]
        first = data[before]
        order = np.argsort(first, kind="stable")
        heads = np.flatnonzero(np.r_[True, np.diff(first[order]) != 0]) if len(before) else []
        for part in np.split(before[order], heads[1:]) if len(before) else []:
            fronts[data[part[0]]].append(part)

    if n and falls[n - 1]:
        fronts[data[n - 1]].append(np.array([n - 1]))
    out = []
    for byte in range(256):
        done = 0
        while done < len(fronts[byte]):
            induce(fronts[byte][done])
            done += 1
        out += fronts[byte]
        rising = direct[edges[byte] : edges[byte + 1]]
        induce(rising)
        out.append(rising)
        fronts[byte] = []
    order = np.concatenate(out).astype(np.int64)
    return order[wanted[order]]


def share_prefix(data: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix after the first has a common prefix of ``length`` (8 or more) with the one before."""
    words = _words(data)
    same = np.ones(max(len(order) - 1, 0), bool)
    for skip in [*range(0, length - 7, 8), length - 8]:
        left = np.flatnonzero(same)
        same[left] = words[order[left] + skip] == words[order[left + 1] + skip]
    return same
