"""Write token ids as fixed-width bit-packed blocks, and read them back.

A token table has one row per block: ``part`` and ``start`` place it (ids of the part before it),
``doc_ids`` and ``ends`` say where its documents end, and ``packed`` holds the ids, each in as many
bits as the largest id of the vocabulary needs, lowest bit first. Parts follow each other in
ascending doc_id order. Any run of ids can be unpacked from the block that holds it, without the
ids before it. Blocks are stored as Parquet rows, so Spark reads and writes them on any store.
"""

from __future__ import annotations

import math
import os
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count, product
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ohlcspark.llm.text import Texts, slices
from ohlcspark.session import shared_dir

BLOCK_IDS = 1 << 18
ENCODED_BYTES = 1 << 21
KEPT_WORDS = 600_000
KEPT_IDS = 8_000_000
END_ID = 1
# Words and gaps on which it shows whether a vocabulary treats words apart.
PROBES = ("a", "Of", "it's", "'s", "7", "x.", "(", "\u0301", "\u6f22", "\x01")
GAPS = (" ", "\n", " \t ")
STEMS = ("a", "Of", "it's", "7", "\u00e9a")
TAILS = (".", "'", "...", "!)", "\"", "<|")
# New words are encoded as one text, each closed by this word.
MARK = "\x01"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SIGN, _PLAIN = (np.isin(np.arange(256), list(signs.encode())) for signs in (punctuation, ascii_letters + digits))
SCHEMA = "part int, start long, doc_ids array<long>, ends array<long>, packed binary"


def pack_bits(ids: np.ndarray, width: int) -> bytes:
    """Store each id in ``width`` bits; eight ids fill ``width`` bytes."""
    groups = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    groups.reshape(-1)[: len(ids)] = ids
    packed = np.zeros((len(groups), width + 4), np.uint8)
    for k in range(8):
        byte, bit = divmod(k * width, 8)
        value = groups[:, k] << np.uint64(bit)
        for j in range((bit + width + 7) // 8):
            packed[:, byte + j] |= (value >> np.uint64(8 * j)).astype(np.uint8)
    return packed[:, :width].tobytes()[: -(-len(ids) * width // 8)]


def unpack_bits(packed: bytes, width: int, first: int, count: int) -> np.ndarray:
    """Ids ``first`` to ``first + count`` of a packed block; other bytes are not touched."""
    at = (first + np.arange(count, dtype=np.int64)) * width
    data = np.frombuffer(packed + b"\0" * 4, np.uint8)
    value = np.zeros(count, np.uint64)
    for k in range((width + 14) // 8):
        value |= data[np.minimum((at >> 3) + k, len(data) - 1)].astype(np.uint64) << np.uint64(8 * k)
    return (value >> (at & 7).astype(np.uint64) & np.uint64((1 << width) - 1)).astype(np.uint32)


def _parts(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and document of each word, closing punctuation apart."""
    starts, ends, _ = texts.words()
    stem = np.maximum.accumulate(np.where(_SIGN[texts.data], -1, np.arange(len(texts.data))))[ends - 1]
    cuts = (stem + 1)[(stem >= starts) & (stem + 1 < ends) & _PLAIN[texts.data[stem]]]
    starts, ends = (np.sort(np.r_[edges, cuts], kind="stable") for edges in (starts, ends))
    return starts, ends, np.searchsorted(texts.offsets, starts, side="right") - 1


class WordEncoder:
    """The tokenizers library over many texts, in which each different word is encoded once.

    Words are what white space parts, and punctuation that ends a word after an ASCII letter or digit is
    one of its own. That holds for vocabularies that drop white space and join nothing across these
    places; :attr:`by_word` tells whether this one does. With any other, whole texts are encoded.
    Where capitals make no difference, they are not told apart either.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.mark = self._ids([MARK])
        self.by_word = len(self.mark) == 1 and all(
            np.array_equal(whole, np.concatenate([left, right]))
            for whole, left, right in (map(self._ids, ([a + gap + b], [a], [b])) for a, b, gap in [
                *product(PROBES, PROBES, GAPS), *product(STEMS, TAILS, [""])]))
        self.lower = _LOWER if np.array_equal(self._ids([ascii_uppercase]), self._ids([ascii_lowercase])) else np.arange(256, dtype=np.uint8)
        self._forget()

    def _forget(self) -> None:
        # Place of each word's hash, and where its ids lie.
        self.known, self.ids, self.ends = {}, array("I"), array("q", [0])

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _ids(self, texts: list[str]) -> np.ndarray:
        return np.fromiter(chain.from_iterable(self._encode(texts)), np.uint32)

    def _word_ids(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the words in a row, and how many each word has."""
        ids = self._ids([f" {MARK} ".encode().join([*words, b""]).decode()])
        marks = np.flatnonzero(ids == self.mark)
        if len(marks) == len(words):
            return np.delete(ids, marks), np.diff(marks, prepend=-1) - 1
        # A word that holds the mark itself: encode each on its own.
        found = self._encode([word.decode() for word in words])
        return np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64)

    def _places(self, texts: Texts, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where the words are known from; new ones are encoded first."""
        if len(self.known) + len(hashes) > KEPT_WORDS or len(self.ids) > KEPT_IDS:
            self._forget()
        listed = hashes.tolist()
        new = [k for k, h in enumerate(listed) if h not in self.known]
        body = texts.data.tobytes()
        for k in range(0, len(new), 4096):
            part = new[k : k + 4096]
            ids, sizes = self._word_ids([body[a:b] for a, b in zip(starts[part].tolist(), ends[part].tolist())])
            self.known.update(zip(map(listed.__getitem__, part), count(len(self.ends) - 1)))
            self.ends.frombytes((self.ends[-1] + np.cumsum(sizes, dtype=np.int64)).tobytes())
            self.ids.frombytes(ids.tobytes())
        return np.fromiter(map(self.known.__getitem__, listed), np.int64, len(listed))

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and how many each text has."""
        if not self.by_word:
            body = texts.data.tobytes()
            found = self._encode([body[a:b].decode() for a, b in zip(texts.offsets, texts.offsets[1:])])
            return np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64)
        texts = Texts(self.lower[texts.data], texts.offsets)
        starts, ends, owner = _parts(texts)
        hashes, first, word = np.unique(texts.hashes(starts, ends), return_index=True, return_inverse=True)
        place = self._places(texts, hashes, starts[first], ends[first])[word]
        edges = np.frombuffer(self.ends, np.int64)
        begin, size = edges[place], edges[place + 1] - edges[place]
        done = np.r_[0, np.cumsum(size)]
        at = np.arange(done[-1]) + np.repeat(begin - done[:-1], size)
        return np.frombuffer(self.ids, np.uint32)[at], np.diff(done[np.searchsorted(owner, np.arange(len(texts) + 1))])


@lru_cache(maxsize=2)
def word_encoder(vocabulary: str) -> WordEncoder:
    """One encoder for each vocabulary and worker process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(vocabulary)


def id_bits(vocabulary: str) -> int:
    """Bits that the largest token id needs."""
    return max(1, (Tokenizer.from_str(vocabulary).get_vocab_size(with_added_tokens=True) - 1).bit_length())


def write_token_table(docs: DataFrame, vocabulary: str, path: str, end_id: int = END_ID) -> None:
    """Encode every whole text, close it with ``end_id`` and write packed blocks under ``path``.

    ``docs`` has doc_id and text; null and empty texts are the end id alone. Documents are spread
    over parts by ranges of doc_id. A block is closed once it holds BLOCK_IDS ids, so only a very
    long document makes a larger one.
    """
    width = id_bits(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_encoder(vocabulary), TaskContext.get().partitionId()
        start, doc_ids, pieces, sizes, held = 0, [], [], [], 0

        def block() -> pa.RecordBatch:
            values = [[part], [start], [np.concatenate(doc_ids)], [np.cumsum(np.concatenate(sizes))], [pack_bits(np.concatenate(pieces), width)]]
            kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.record_batch(list(map(pa.array, values, kinds)), ["part", "start", "doc_ids", "ends", "packed"])

        for batch in batches:
            for first, end, texts in slices(batch.column(1), ENCODED_BYTES):
                ids, size = encoder.encode(texts)
                closed = np.full(len(ids) + len(size), end_id, np.uint32)
                closed[np.arange(len(ids)) + np.repeat(np.arange(len(size)), size)] = ids
                doc_ids.append(np.array(batch.column(0)[first:end].to_pylist(), object))
                pieces.append(closed)
                sizes.append(size + 1)
                held += len(closed)
                if held >= BLOCK_IDS:
                    yield block()
                    start, doc_ids, pieces, sizes, held = start + held, [], [], [], 0
        if pieces:
            yield block()

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Cuts come from the ids alone; repartitionByRange would read every text once more to find them.
    cuts = docs.select(F.percentile_approx("doc_id", [k / parts for k in range(1, parts)] or [0.5], 20 * parts)).first()[0]
    edges = [-math.inf, *sorted({float(c) for c in cuts or [0]}), math.inf]
    ranges = Bucketizer(splits=edges, inputCol="_id", outputCol="_part", handleInvalid="keep")
    placed = ranges.transform(docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("double"), F.lit(-math.inf)).alias("_id")))
    (placed.repartitionById(max(parts, len(edges)), F.col("_part").cast("int")).select("doc_id", "text").sortWithinPartitions("doc_id")
     .mapInArrow(run, SCHEMA).write.parquet(path))


def read_token_table(blocks: DataFrame, width: int) -> DataFrame:
    """Every document of a token table: (doc_id, start, n_tokens, ids_crc32).

    ``start`` counts the ids of all documents before it, and the checksum covers its ids as
    little-endian 32-bit integers. Only one total for each part goes through the driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.array(row["ends"])
                ids = unpack_bits(row["packed"], width, 0, int(ends[-1])).astype("<u4").tobytes()
                starts = np.r_[0, ends[:-1]]
                sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.record_batch(list(map(pa.array, (row["doc_ids"], starts + row["start"], ends - starts, sums))),
                                      ["doc_id", "start", "n_tokens", "ids_crc32"])

    totals = blocks.groupBy("part").agg(F.max(F.col("start") + F.element_at("ends", -1)).alias("ids")).orderBy("part").collect()
    before, placed = 0, []
    for part, ids in totals:
        placed.append((part, before))
        before += ids
    offsets = F.broadcast(blocks.sparkSession.createDataFrame(placed, "part int, before long"))
    moved = blocks.join(offsets, "part").withColumn("start", F.col("start") + F.col("before"))
    return moved.select("start", "doc_ids", "ends", "packed").mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_table_rows(spark, base_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Write all documents as a token table in the shared folder and read it back.

    The vocabulary is read on the driver; by default it is ``word_bpe_49k.json`` in the folder that
    TOKENIZER_DIR names.
    """
    with open(vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    path = shared_dir(spark, "ohlcspark", "tokens", uuid.uuid4().hex)
    write_token_table(spark.read.parquet(f"{base_dir}/documents.parquet"), vocabulary, path)
    return read_token_table(spark.read.schema(SCHEMA).parquet(path), id_bits(vocabulary))
