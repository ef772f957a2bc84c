"""Benchmark windows in documents against a search for every window. All texts are made up for the tests."""

import hashlib
import random
import re

import pytest

from ohlcspark.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))


def search(text, items):
    found, hit, ids = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        size = min(10, len(item))
        windows = {tuple(item[k : k + size]) for k in range(len(item) - size + 1)} if item else ()
        for k in range(len(found) - size + 1 if windows else 0):
            if tuple(found[k : k + size]) in windows:
                hit.update(range(k, k + size))
                ids.add(str(item_id or ""))
    digest = hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
    return len(found), len(hit), len(ids), digest, bool(hit)


@pytest.mark.parametrize("block_words, piece_words", [(contamination.BLOCK_WORDS, contamination.PIECE_WORDS), (150, 7)])
def test_covered_words_match_a_search_for_all_windows(spark, monkeypatch, block_words, piece_words):
    monkeypatch.setattr(contamination, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(contamination, "PIECE_WORDS", piece_words)
    draw = random.Random(4)
    vocabulary = ["".join(draw.choice("abé漢7") for _ in range(draw.randrange(1, 5))) for _ in range(40)]
    items = [" ".join(draw.choices(vocabulary, k=k)) for k in (11, 14, 30, 60, 10, 9, 5, 4)] + ["unseen", "Q", "Q  ", None, " ?! "]
    items = [(k if k != 4 else None, item) for k, item in enumerate([*items, items[0]])]
    texts = [None, "", "?", "q", "Qq", "a-Q,b"]
    for _ in range(60):
        parts = [" ".join(draw.choices(vocabulary, k=draw.randrange(0, 12))) for _ in range(3)]
        item = words(draw.choice(items)[1])
        a = draw.randrange(len(item) + 1)
        parts.insert(1, "-".join(item[a : a + draw.randrange(4, 40)]).upper())
        texts.append("\n".join(parts))
    rows = [(None if k < 2 else k // 2, text, "x", 1) for k, text in enumerate([*texts, texts[-1]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, items string, block int")
    found = contamination.summarise_items(contamination.find_items(docs, spark.createDataFrame(items, "item_id long, text string")))
    assert sorted(map(tuple, found.collect()), key=str) == sorted([(row[0], *search(row[1], items)) for row in rows], key=str)


def test_no_items_or_no_documents(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([("i", "a b c")], "item_id string, text string")
    assert [(r.n_words, r.spans, r.items) for r in contamination.find_items(docs, items.limit(0)).collect()] == [(3, [], [])]
    assert contamination.find_items(docs.limit(0), items).count() == 0
