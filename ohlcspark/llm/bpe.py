"""Byte-level byte-pair encoding of whole texts, and back.

Texts are cut by a split pattern, and the merges of all new pieces run side by side in numpy. Each
piece has a segment tree over its byte positions that holds, for every range, the lowest rank of a
pair starting there; going down the tree to the left on ties finds the leftmost one. A merge
changes three leaves, those of the pair and of its live neighbours, and the ranges above them.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEPT_PIECES = 500_000
KEPT_CHARS = 64
CELLS = 1 << 19
NONE = np.int32(2**31 - 1)


class BytePairs:
    """Encoder and decoder for a file of base64 tokens with their ranks."""

    def __init__(self, ranks: bytes, pattern: str = PATTERN):
        found = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.ranks, self.split = found, regex.compile(pattern).findall
        self.tokens = {rank: token for token, rank in found.items()}
        pairs = {}
        for token, rank in found.items():
            for cut in range(1, len(token)):
                left, right = found.get(token[:cut]), found.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()] + [NONE], np.int32)
        self.single = np.array([found.get(bytes([b]), -1) for b in range(256)], np.int64)
        if (self.single < 0).any():
            raise ValueError("the vocabulary lacks single bytes")
        self.known: dict[str, bytes] = {}

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that two neighbours form, or NONE."""
        key = left << 32 | right
        at = np.searchsorted(self.pair_keys, key)
        hit = self.pair_keys[np.minimum(at, len(self.pair_keys) - 1)] == key
        return self.pair_ranks[np.where(hit & (right >= 0), at, len(self.pair_keys))]

    def _merge(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Token ids, as little-endian 32-bit integers, of pieces of at most ``width`` bytes (a power of two)."""
        n, levels = len(pieces), width.bit_length() - 1
        size = np.fromiter(map(len, pieces), np.int64, n)
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(n, width)
        spot = np.arange(width)
        # One cell of padding on either side stands for "no neighbour".
        ids = np.full((n, width + 2), -1, np.int64)
        ids[:, 1:-1] = np.where(spot < size[:, None], self.single[raw], -1)
        after = np.tile(np.arange(1, width + 3), (n, 1))
        before = np.tile(np.arange(-1, width + 1), (n, 1))
        before[:, 0] = 0
        tree = np.full((n, 2 * width), NONE, np.int32)
        tree[:, width:] = self._pair(ids[:, 1:-1], ids[:, 2:])
        for level in range(levels - 1, -1, -1):
            low = 1 << level
            tree[:, low : 2 * low] = np.minimum(tree[:, 2 * low : 4 * low : 2], tree[:, 2 * low + 1 : 4 * low : 2])
        live = np.flatnonzero(tree[:, 1] != NONE)
        while len(live):
            node = np.ones(len(live), np.int64)
            for _ in range(levels):
                node = 2 * node + (tree[live, 2 * node] > tree[live, 2 * node + 1])
            here = node - width + 1
            gone = after[live, here]
            then, prior = after[live, gone], before[live, here]
            merged = tree[live, node].astype(np.int64)
            ids[live, here], ids[live, gone] = merged, -1
            after[live, here], before[live, then] = then, here
            tree[live, gone + width - 1] = NONE
            tree[live, node] = self._pair(merged, ids[live, then])
            first = prior > 0
            tree[live[first], prior[first] + width - 1] = self._pair(ids[live[first], prior[first]], merged[first])
            for leaf in (node, gone + width - 1, np.where(first, prior, here) + width - 1):
                for _ in range(levels):
                    leaf = leaf >> 1
                    tree[live, leaf] = np.minimum(tree[live, 2 * leaf], tree[live, 2 * leaf + 1])
            live = live[tree[live, 1] != NONE]
        kept = ids >= 0
        packed, ends = ids[kept].astype("<u4").tobytes(), 4 * np.cumsum(kept.sum(axis=1))
        return [packed[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def _encode_pieces(self, pieces: set[str]) -> dict[str, bytes]:
        done, waiting = {}, {}
        for piece in pieces:
            raw = piece.encode("utf-8", "surrogatepass")
            rank = self.ranks.get(raw)
            if rank is not None:
                done[piece] = rank.to_bytes(4, "little")
            else:
                waiting.setdefault(max(1, (len(raw) - 1).bit_length()), []).append((piece, raw))
        for power, group in waiting.items():
            step = max(1, CELLS >> power)
            for k in range(0, len(group), step):
                names, raws = zip(*group[k : k + step])
                done.update(zip(names, self._merge(list(raws), 1 << power)))
        return done

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian 32-bit integers; special tokens are ordinary text."""
        cut = [self.split(text) for text in texts]
        used = set().union(*cut)
        new = used.difference(self.known)
        if len(self.known) + len(new) > KEPT_PIECES:
            self.known, new = {}, used
        self.known.update(self._encode_pieces(new))
        out = [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]
        for piece in [piece for piece in new if len(piece) > KEPT_CHARS]:
            del self.known[piece]
        return out

    def decode(self, ids: bytes) -> bytes:
        """The bytes that an encoded text stands for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def byte_pairs(ranks: bytes) -> BytePairs:
    """One codec for each vocabulary and worker process."""
    return BytePairs(ranks)


def read_ranks(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def _text_groups(column: pa.Array, size: int = 1 << 21) -> Iterator[tuple[int, list[str]]]:
    """Runs of rows with about ``size`` bytes of text: (first row, texts), null as empty."""
    first, held, group = 0, 0, []
    for k, value in enumerate(column):
        text = value.as_py() or ""
        group.append(text)
        held += len(text)
        if held >= size:
            yield first, group
            first, held, group = k + 1, 0, []
    if group:
        yield first, group


def encode_documents(docs: DataFrame, ranks: bytes) -> DataFrame:
    """(doc_id, ids): the token ids of each whole text as packed little-endian 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = byte_pairs(ranks)
        for batch in batches:
            for first, texts in _text_groups(batch.column(1)):
                yield pa.record_batch([batch.column(0)[first : first + len(texts)], pa.array(codec.encode(texts), pa.binary())], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary")


def decode_documents(tokens: DataFrame, ranks: bytes) -> DataFrame:
    """(doc_id, ids, decoded): adds the bytes that each row's ids stand for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = byte_pairs(ranks)
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                part = batch.slice(k, 256)
                text = [codec.decode(ids.as_py() or b"") for ids in part.column(1)]
                yield pa.record_batch([part.column(0), part.column(1), pa.array(text, pa.binary())], ["doc_id", "ids", "decoded"])

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, decoded binary")


def byte_pair_digests(spark, base_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Encode and decode every document: doc_id, n_tokens, ids_sha256, decoded_sha256.

    The vocabulary is read on the driver and sent with the tasks; by default it is
    ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    ranks = read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    done = decode_documents(encode_documents(spark.read.parquet(f"{base_dir}/documents.parquet"), ranks), ranks)
    return done.select("doc_id", F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
