"""Language of a text by prediction by partial matching: the model that codes it shortest wins.

Each language has a tree of byte contexts up to three bytes long. A byte's probability comes from
the longest context that has seen it; each shorter context costs an escape, whose probability is
the share of new bytes seen in the context that is left. After training the trees are frozen into
sorted tables of the runs of bytes that were seen, which grow with the sample and not with the
number of languages or scripts. Most bytes are scored by one look-up for all languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ohlcspark.llm.text import Texts, slices

SAMPLE_ROWS = 1_000
DEPTH = 3
UNKNOWN = "und"

# Letters in one case; all other ASCII bytes are one separator, the byte 0x20.
_FOLD = np.full(256, 0x20, np.uint8)
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)
_ANY_BYTE_BITS = np.float32(np.log2(len(np.unique(_FOLD))))


def _grams(texts: Texts) -> np.ndarray:
    """Each byte with the DEPTH before it, the nearest lowest; before a document's start stand separators."""
    data = _FOLD[texts.data].astype(np.uint32)
    gram = data.copy()
    for depth in range(1, DEPTH + 1):
        earlier = np.full(len(data), 0x20, np.uint32)
        earlier[depth:] = data[:-depth]
        for k in range(depth):
            at = texts.offsets[:-1] + k
            earlier[at[at < len(data)]] = 0x20
        gram |= earlier << np.uint32(8 * depth)
    return gram


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each wanted value in the sorted keys, and whether it is there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass(frozen=True)
class Level:
    """Contexts of one length: code lengths of the grams seen, and of the escape from each context."""

    grams: np.ndarray
    bits: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Frozen trees of all languages, shortest contexts first; code lengths have a column for each language."""

    languages: list[str]
    levels: list[Level]

    def code_lengths(self, texts: Texts) -> np.ndarray:
        """Bits that each language's model needs for each document."""
        out = np.zeros((len(texts), len(self.languages)))
        if not len(texts.data):
            return out
        gram = _grams(texts)
        cost, left = np.zeros((len(gram), len(self.languages)), np.float32), np.arange(len(gram))
        for depth in range(DEPTH, -1, -1):
            level = self.levels[depth]
            at, seen = _find(level.grams, gram)
            cost[left[seen]] += level.bits[at[seen]]
            left, gram = left[~seen], gram[~seen]
            at, seen = _find(level.contexts, gram >> np.uint32(8))
            cost[left[seen]] += level.escapes[at[seen]]
            gram = gram & np.uint32((1 << 8 * depth) - 1)
        cost[left] += _ANY_BYTE_BITS
        filled = np.flatnonzero(np.diff(texts.offsets))
        out[filled] = np.add.reduceat(cost, texts.offsets[filled], axis=0, dtype=np.float64)
        return out


def _count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch.column(0).to_pylist()
        for first, _, texts in slices(batch.column(1)):
            gram = _grams(texts).astype(np.int64)
            for k in range(len(texts)):
                found, counts = np.unique(gram[texts.offsets[k] : texts.offsets[k + 1]], return_counts=True)
                yield pa.record_batch([pa.array([languages[first + k]] * len(found), pa.string()), pa.array(found), pa.array(counts)], ["lang", "gram", "count"])


def build_model(counts) -> LanguageModel:
    """Freeze the counts (lang, gram of three context bytes and the next byte, count) of all languages."""
    languages = sorted(counts["lang"].unique())
    column = np.searchsorted(languages, counts["lang"])
    gram, weight = counts["gram"].to_numpy().astype(np.uint32), counts["count"].to_numpy()
    levels = []
    for depth in range(DEPTH + 1):
        grams, row = np.unique(gram & np.uint32((1 << 8 * depth + 8) - 1), return_inverse=True)
        seen = np.bincount(row * len(languages) + column, weight, len(grams) * len(languages)).reshape(len(grams), -1)
        contexts, heads, owner = np.unique(grams >> np.uint32(8), return_index=True, return_inverse=True)
        total, kinds = np.add.reduceat(seen, heads), np.add.reduceat((seen > 0).astype(np.int64), heads)
        escapes = np.log2(np.maximum(total + kinds, 1)) - np.log2(np.maximum(kinds, 1))
        shorter = _ANY_BYTE_BITS
        if levels:
            shorter = levels[-1].bits[np.searchsorted(levels[-1].grams, grams & np.uint32((1 << 8 * depth) - 1))]
        bits = np.where(seen > 0, np.log2(np.maximum(total + kinds, 1))[owner] - np.log2(np.maximum(seen, 1)), escapes[owner] + shorter)
        levels.append(Level(grams, bits.astype(np.float32), contexts, escapes.astype(np.float32)))
    return LanguageModel(languages, levels)


def train(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel | None:
    """Fit one model for each language on about ``sample_rows`` labelled texts of it.

    ``docs`` has doc_id, text and lang. Rows without a text or language are left out; the rows are chosen
    by a hash of doc_id, whatever the length of their texts. Returns None if no row is left.
    """
    usable = docs.filter("text != '' and lang is not null")
    sizes = {row["lang"]: row["count"] for row in usable.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.create_map(*[x for lang, size in sizes.items() for x in (F.lit(lang), F.lit(min(1.0, sample_rows / size)))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    sample = usable.filter(draw < F.element_at(share, F.col("lang")))
    counts = (sample.select("lang", "text").mapInArrow(_count_contexts, "lang string, gram long, count long")
              .groupBy("lang", "gram").agg(F.sum("count").alias("count")).toPandas())
    return build_model(counts.sort_values(["lang", "gram"]))


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Language of every whole text: (doc_id, lang_pred, score).

    The score is the probability of the chosen language, all being equally likely before. A null
    text and one without any letter are ``und`` with score 0, as is every text without a model.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lettered = batch.column(2).to_numpy(zero_copy_only=False)
            for first, end, texts in slices(batch.column(1)):
                known = lettered[first:end]
                if model is None:
                    names, score = np.full(len(texts), UNKNOWN), np.zeros(len(texts))
                else:
                    bits = model.code_lengths(texts)
                    best = bits.argmin(axis=1)
                    score = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
                    names, score = np.where(known, np.array(model.languages)[best], UNKNOWN), np.where(known, score, 0.0)
                yield pa.record_batch([batch.column(0)[first:end], pa.array(names.tolist(), pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select("doc_id", "text", lettered.alias("lettered")).mapInArrow(run, "doc_id long, lang_pred string, score double")


def held_out(doc_id: str = "doc_id"):
    """A quarter of the documents, chosen by the checksum of their id, on which nothing is trained."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_languages(spark, base_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    found = identify(docs, train(docs.filter(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
