"""Runs of repeated words against a search over all periods. All texts are made up for the tests."""

import hashlib
import random
import re

import numpy as np

from ohlcspark.llm import repetitions
from ohlcspark.llm.text import mix

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def all_runs(words):
    """(start, length, smallest period) of each run, found by comparing the text with itself moved by every period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at < len(words) - period:
            end = at
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(6, 4 * period):
                found.setdefault((at, end + period - at), period)
            at = end + 1
    return sorted(((*where, period) for where, period in found.items()), key=lambda run: (run[0], run[2]))


def looping(draw):
    words = []
    while draw.random() < 0.85:
        block = [draw.randrange(draw.choice([1, 2, 3, 30])) for _ in range(draw.randrange(1, 9))]
        words += (block * draw.randrange(1, 9))[: draw.randrange(1, 60)]
    return words


def test_runs_match_a_search_over_all_periods():
    draw = random.Random(1)
    for _ in range(300):
        docs = [looping(draw) for _ in range(draw.randrange(1, 5))]
        words = mix(np.array([w for doc in docs for w in doc], np.uint64) + np.uint64(7))
        owner = np.repeat(np.arange(len(docs)), list(map(len, docs)))
        heads = np.searchsorted(owner, np.arange(len(docs)))
        found = [(owner[a], a - heads[owner[a]], n, p) for a, n, p in zip(*repetitions.find_runs(words, owner))]
        assert found == [(k, *run) for k, doc in enumerate(docs) for run in all_runs(doc)]


def test_collapsed_texts_and_digests(spark):
    draw = random.Random(2)
    texts = [None, "", " \n ", "one", "ha " * 5, "ha " * 6, "\x0bé 漢\t" * 4000 + "end", *["  ".join(map(str, looping(draw))) + "\n" for _ in range(40)]]
    rows = [(None if k == 3 else k // 2, text, "x", 1) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, length int")
    found = repetitions.summarise_runs(repetitions.collapse_runs(docs)).collect()
    expected = []
    for (doc_id, text, *_), _ in zip(rows, texts):
        words = WORD.findall(text or "")
        runs = all_runs(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        start, length, period = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2])) if runs else (None,) * 3
        digests = ["".join(f"{a},{b},{c}\n" for a, b, c in runs), " ".join(w for k, w in enumerate(words) if k not in gone)]
        expected.append((doc_id, len(runs), start, length, period, runs and 1000 * length // period or None,
                         *[hashlib.sha256(d.encode()).hexdigest() for d in digests]))
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert repetitions.collapse_runs(docs.limit(0)).count() == 0
