"""Quality rules: base counts of each text and a likelihood ratio against trusted documents.

The ratio compares two multinomials over hashed byte n-grams: one counted from trusted documents,
one from the whole corpus. A text's score is the mean log ratio of its n-grams, so long and short
texts share one scale, and one fixed threshold decides every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ohlcspark.llm.text import Texts, mix, slices

GRAM_BYTES = 4
BUCKETS = 1 << 16
TRUSTED_ROWS = 20_000
MIN_SCORE = -0.3
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _buckets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the n-gram that starts at each byte, and whether it ends inside its document."""
    n = len(texts.data) - GRAM_BYTES + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, bool)
    code = np.zeros(n, np.uint64)
    for k in range(GRAM_BYTES):
        code = code << np.uint64(8) | texts.data[k : n + k]
    whole = np.ones(n + GRAM_BYTES, bool)
    for k in range(1, GRAM_BYTES):
        whole[np.maximum(texts.offsets[1:] - k, 0)] = False
    return (mix(code) >> np.uint64(48)).astype(np.int64), whole[:n]


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    corpus, trusted = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        good = batch.column(1).to_numpy(zero_copy_only=False)
        for first, end, texts in slices(batch.column(0)):
            bucket, whole = _buckets(texts)
            corpus += np.bincount(bucket[whole], minlength=BUCKETS)
            if good[first:end].any():
                whole &= np.repeat(good[first:end], np.diff(texts.offsets))[: len(whole)]
                trusted += np.bincount(bucket[whole], minlength=BUCKETS)
    used = np.flatnonzero(corpus)
    yield pa.record_batch([pa.array(used), pa.array(corpus[used]), pa.array(trusted[used])], ["bucket", "corpus", "trusted"])


def log_ratios(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Log probability ratio, trusted over corpus, of each bucket.

    ``trusted`` lists the doc_id of good documents; at most TRUSTED_ROWS of them, chosen by a hash
    of the id, are used, which bounds what is sent to the tasks. All documents count towards the
    corpus. Every bucket gets one extra observation in both models, and without any trusted text all
    ratios are 0.
    """
    chosen = trusted.select("doc_id").dropna().distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_ROWS)
    marked = docs.select("doc_id", "text").join(F.broadcast(chosen.withColumn("good", F.lit(True))), "doc_id", "left")
    counted = (marked.select("text", F.coalesce("good", F.lit(False)).alias("good"))
               .mapInArrow(_count_grams, "bucket long, corpus long, trusted long")
               .groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("trusted").alias("trusted"))).toPandas()
    corpus, good = np.ones(BUCKETS), np.ones(BUCKETS)
    corpus[counted["bucket"]] += counted["corpus"]
    good[counted["bucket"]] += counted["trusted"]
    if good.sum() == BUCKETS:
        return np.zeros(BUCKETS, np.float32)
    # The extra observation weighs as much in either model, however small the trusted one is.
    prior = corpus / corpus.sum()
    good = good - 1 + prior * BUCKETS
    return np.log(good / good.sum() / prior).astype(np.float32)


def _line_repeats(texts: Texts, word_starts: np.ndarray) -> np.ndarray:
    """Lines with a word that equal an earlier line of their document, counted per document."""
    starts, ends, owner = texts.runs(texts.data != 0x0A)
    with_word = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
    owner = owner[with_word]
    key = texts.hashes(starts[with_word], ends[with_word]) ^ mix(owner.astype(np.uint64))
    _, first = np.unique(key, return_index=True)
    return np.bincount(owner, minlength=len(texts)) - np.bincount(owner[first], minlength=len(texts))


def _repeated_words(texts: Texts, words: np.ndarray, owner: np.ndarray, width: int = 3) -> np.ndarray:
    """Words inside ``width``-word windows found twice or more in their document."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(len(texts), np.int64)
    key = mix(owner[:n].astype(np.uint64))
    for k in range(width):
        key = mix(key + words[k : n + k] * np.uint64(2 * k + 3))
    at = np.flatnonzero(owner[:n] == owner[width - 1 :])
    order = np.argsort(key[at])
    run = key[at][order]
    twice = np.zeros(len(run), bool)
    twice[1:] = run[1:] == run[:-1]
    twice[:-1] |= twice[1:]
    covered = np.zeros(len(words), bool)
    for k in range(width):
        covered[at[order[twice]] + k] = True
    return np.bincount(owner[covered], minlength=len(texts))


def _judge(ratios: np.ndarray, min_score: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, texts in slices(batch.column(1)):
                starts, ends, owner = texts.words()
                hashes = texts.hashes(starts, ends)
                n_words = np.bincount(owner, minlength=len(texts))
                inside = np.zeros(len(texts.data) + 1, np.int8)
                inside[starts] += 1
                inside[ends] -= 1
                letters = (np.cumsum(inside[:-1], dtype=np.int8) > 0) & (texts.data & 0xC0 != 0x80)
                repeats = _repeated_words(texts, hashes, owner)
                bucket, whole = _buckets(texts)
                gain = np.zeros(len(texts.data))
                gain[: len(bucket)][whole] = ratios[bucket[whole]]
                sums = np.r_[0, np.cumsum(gain)]
                grams = np.maximum(np.diff(texts.offsets) - GRAM_BYTES + 1, 1)
                score = np.diff(sums[texts.offsets]) / grams
                failed = (n_words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * n_words)
                yield pa.record_batch(
                    [batch.column(0)[first:end], *map(pa.array, (
                        n_words, texts.totals(letters), texts.totals(_SYMBOL[texts.data]), _line_repeats(texts, starts),
                        repeats, failed, ~failed & (score >= min_score), score))],
                    ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"])

    return run


def judge_quality(docs: DataFrame, trusted: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Counts, score and verdict of every document.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept
    and score. A null or empty text has no words and fails the base rules; a text shorter than one
    n-gram scores 0. Documents keep their rows, repeated ones included.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _judge(log_ratios(docs, trusted), min_score),
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, score double")


def trusted_documents(spark, base_dir: str) -> DataFrame:
    """doc_id of the documents that reviewers rated good."""
    return spark.read.parquet(f"{base_dir}/labels.parquet").filter("quality = 1").select("doc_id")


def quality_verdicts(spark, base_dir: str) -> DataFrame:
    """Quality counts and verdict of every document in ``documents``."""
    return judge_quality(spark.read.parquet(f"{base_dir}/documents.parquet"), trusted_documents(spark, base_dir))
