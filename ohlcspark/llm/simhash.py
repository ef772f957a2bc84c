"""Near-duplicate documents by the bit distance of their SimHash fingerprints.

Two fingerprints that differ in at most two bits share at least six of their eight bytes, byte
for byte in place. The inverted index is therefore keyed by six positioned bytes at once: a
fingerprint enters 28 posting lists, one for each choice of six positions, and two fingerprints
that reach the guaranteed count of shared bytes always meet in one of them. The two bytes left
open bound every list at 65,536 different fingerprints, whatever the size of the corpus. Lists are
verified by bit distance, and the links found are joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ohlcspark.llm.graph import connected_components

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_OPEN = list(combinations(range(8), 2))


def _shared_mask(i: int, j: int) -> int:
    """All bits but those of bytes i and j, as a signed 64-bit integer."""
    mask = (1 << 64) - 1 - (255 << 8 * i) - (255 << 8 * j)
    return mask - (1 << 64) if mask >> 63 else mask


def simhash(text: bytes, width: int = 3, seed: int = 42) -> int:
    """64-bit SimHash over runs of ``width`` words, A-Z lower-cased; 0 without words.

    A bit is set if more than half of the runs' XXH64 values have it set; repeated runs count
    each time, and a text of fewer words is a single run.
    """
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    last = ends[width - 1 :] if len(words) >= width else ends[-1:]
    runs = [digest(joined[a:b], seed) for a, b in zip(starts.tolist(), last.tolist())]
    bits = np.unpackbits(np.array(runs, ">u8").view(np.uint8)).reshape(-1, 64)
    votes = np.add.reduce(bits, axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(runs)).tobytes(), "big")


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """(doc_id, fingerprint as a signed 64-bit integer) of every document; a null text is empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (simhash(text.as_buffer().to_pybytes() if text.is_valid else b"", width) for text in batch.column(1))
            codes = np.fromiter(found, np.uint64, batch.num_rows).view(np.int64)
            yield pa.record_batch([batch.column(0), pa.array(codes)], ["doc_id", "fingerprint"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "doc_id long, fingerprint long")


def _masks(distance: int) -> np.ndarray:
    return np.array([sum(1 << b for b in bits) for k in range(1, distance + 1) for bits in combinations(range(16), k)])


def _posting_links(distance: int):
    """Links inside posting lists: each fingerprint with the smallest one it reaches in its list."""
    masks = _masks(distance)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.full(1 << 16, -1)
        for batch in batches:
            left, right = [], []
            lists = batch.column(1)
            ends, values = lists.offsets.to_numpy(), lists.values.to_numpy()
            for k, open_bytes in enumerate(batch.column(0).to_pylist()):
                codes = np.sort(values[ends[k] : ends[k + 1]])
                i, j = _OPEN[open_bytes]
                free = (codes >> (8 * i) & 255) << 8 | codes >> (8 * j) & 255
                place[free] = np.arange(len(codes))
                near = place[free[:, None] ^ masks]
                place[free] = -1
                near = np.where(near < 0, np.arange(len(codes))[:, None], near)
                label = np.arange(len(codes))
                while True:
                    lower = np.minimum(label, label[near].min(axis=1))
                    if (lower == label).all():
                        break
                    label = lower
                moved = np.flatnonzero(label != np.arange(len(codes)))
                left.append(codes[moved])
                right.append(codes[label[moved]])
            yield pa.record_batch([pa.array(np.concatenate(x)) if x else pa.array([], pa.int64()) for x in (left, right)], ["a", "b"])

    return run


def group_by_distance(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Components of fingerprints that differ in at most ``distance`` (1 or 2) bits.

    ``prints`` has (doc_id, fingerprint). Returns (doc_id, fingerprint, component_id), where
    component_id is the smallest doc_id that a document reaches, itself included. Equal
    fingerprints are compared once and documents are joined to them afterwards.
    """
    if distance not in (1, 2):
        raise ValueError("six shared bytes are guaranteed for one or two differing bits")
    prints = prints.select("doc_id", "fingerprint").checkpoint()
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    keys = F.array(*[F.struct(F.lit(n).alias("open"), F.col("fingerprint").bitwiseAND(
        F.lit(_shared_mask(i, j))).alias("shared")) for n, (i, j) in enumerate(_OPEN)])
    postings = (first.select("fingerprint", F.inline(keys)).groupBy("open", "shared")
                .agg(F.collect_list("fingerprint").alias("members")).filter(F.size("members") > 1))
    links = postings.select("open", "members").mapInArrow(_posting_links(distance), "a long, b long")
    groups = connected_components(links, "a", "b").withColumnRenamed("node", "fingerprint")
    labelled = first.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    lowest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = labelled.join(lowest, "component").select("fingerprint", "component_id")
    return prints.join(known, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicates(docs: DataFrame, width: int = 3, distance: int = 2) -> DataFrame:
    """Fingerprint every whole text and group the documents whose fingerprints nearly agree."""
    return group_by_distance(fingerprints(docs, width), distance)


def simhash_groups(spark, base_dir: str) -> DataFrame:
    """Near-duplicate group of every document: doc_id, fingerprint (hex), component_id."""
    found = near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
