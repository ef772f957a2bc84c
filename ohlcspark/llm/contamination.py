"""Find benchmark items inside training documents, as a join of word windows.

A window is WINDOW_WORDS consecutive words of an item, or a whole shorter item. A document that holds
a window holds all its shingles, so its rarest shingle is the only one that has to be looked up. How
rare a shingle is gets counted over all documents; a window with a shingle that no document has is out
at once. Where a document has a window's rarest shingle, the shingle's place in the window says where
the window would begin. It must fit into the document there, and all its words are compared.

Items are taken in blocks of bounded size. Each block goes to the tasks that read the documents, so
no document is shuffled, however many hold the same passage.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ohlcspark.llm.text import Texts, mix, slices
from ohlcspark.session import shared_dir

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
BLOCK_WORDS = 1 << 20
PIECE_WORDS = 1 << 16
FOUND = "doc_id long, digest long, n_words long, spans array<struct<start: bigint, end: bigint>>, items array<string>"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WORD = np.zeros(256, bool)
_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hash and document of each word: letters, digits and all that is not ASCII, in lower case."""
    lower = Texts(_LOWER[texts.data], texts.offsets)
    starts, ends, owner = lower.runs(_WORD[lower.data])
    return lower.hashes(starts, ends), owner


def _sequences(words: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words from each of the given places."""
    total = np.full(len(at), width, np.uint64)
    for k in range(width):
        total = mix(total + words[at + k] * np.uint64(2 * k + 3))
    return total


class _Lookup:
    """Place of hashes in a sorted table; a bit per bucket turns most strangers away."""

    def __init__(self, table: np.ndarray):
        self.table, self.mask = table, np.uint64((1 << max(16, (8 * len(table)).bit_length())) - 1)
        self.used = np.zeros(int(self.mask) + 1, bool)
        self.used[table & self.mask] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are in the table, and where."""
        maybe = np.flatnonzero(self.used[hashes & self.mask])
        place = np.minimum(np.searchsorted(self.table, hashes[maybe]), len(self.table) - 1)
        there = self.table[place] == hashes[maybe]
        return maybe[there], place[there]


class _Windows:
    """Distinct windows of some items: ``at`` is where one begins in ``words``, ``size`` its length."""

    def __init__(self, pieces: list[np.ndarray], items: np.ndarray):
        self.words = np.concatenate([np.zeros(0, np.uint64), *pieces])
        lengths = np.array([len(piece) for piece in pieces], np.int64)
        heads = np.cumsum(lengths) - lengths
        size = np.minimum(lengths, WINDOW_WORDS)
        count = np.where(lengths, lengths - size + 1, 0)
        self.at = np.arange(count.sum()) + np.repeat(heads - (np.cumsum(count) - count), count)
        self.size, item = np.repeat(size, count), np.repeat(items, count)
        self.hash = np.zeros(len(self.at), np.uint64)
        for width in np.unique(self.size):
            same = self.size == width
            self.hash[same] = _sequences(self.words, self.at[same], width)
        self.hash, first, group = np.unique(self.hash, return_index=True, return_inverse=True)
        self.at, self.size = self.at[first], self.size[first]
        owners = np.unique(np.c_[group, item], axis=0)
        self.items, self.item_edges = owners[:, 1], np.searchsorted(owners[:, 0], np.arange(len(first) + 1))

    def shingles(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length of window: shingle length, window numbers, and hashes (window, place)."""
        for size in np.unique(self.size):
            width, chosen = min(SHINGLE_WORDS, int(size)), np.flatnonzero(self.size == size)
            yield width, chosen, np.stack([_sequences(self.words, self.at[chosen] + k, width) for k in range(size - width + 1)], 1)


def _find_shingles(texts: Texts, tables: dict[int, _Lookup]):
    """Words of the texts, and for each shingle length where a known shingle begins and which it is."""
    words, owner = _words(texts)
    found = []
    for width, table in tables.items():
        at = np.arange(max(len(words) - width + 1, 0))
        place, known = table.find(_sequences(words, at, width))
        inside = owner[place] == owner[place + width - 1]
        found.append((width, place[inside], known[inside]))
    return words, owner, found


def _count_shingles(tables: dict[int, np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookups = {width: _Lookup(table) for width, table in tables.items()}
        totals = {width: np.zeros(len(table), np.int64) for width, table in tables.items()}
        for batch in batches:
            for _, _, texts in slices(batch.column(0)):
                for width, _, known in _find_shingles(texts, lookups)[2]:
                    totals[width] += np.bincount(known, minlength=len(totals[width]))
        for width, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.record_batch([pa.array(np.full(len(seen), width)), pa.array(seen), pa.array(total[seen])], ["width", "place", "n"])

    return run


def _rarest(docs: DataFrame, windows: _Windows) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rarest shingle, its place in the window and the window's length, by shingle length.

    Windows with a shingle that no document has are left out.
    """
    groups = list(windows.shingles())
    tables = {width: np.unique(np.concatenate([s.ravel() for w, _, s in groups if w == width])) for width, _, _ in groups}
    counted = docs.select("text").mapInArrow(_count_shingles(tables), "width long, place long, n long")
    counted = counted.groupBy("width", "place").agg(F.sum("n").alias("n")).toPandas()
    totals = {width: np.zeros(len(table), np.int64) for width, table in tables.items()}
    for width, rows in counted.groupby("width"):
        totals[width][rows["place"]] = rows["n"]
    keys: dict[int, list[np.ndarray]] = {}
    for width, chosen, shingles in groups:
        seen = totals[width][np.searchsorted(tables[width], shingles)]
        # Equal counts go by the hash, so that equal sets of shingles choose alike.
        place = np.lexsort((shingles, seen), axis=1)[:, 0]
        row = np.flatnonzero(seen.min(axis=1) > 0)
        keys.setdefault(width, []).append(np.c_[shingles[row, place[row]], place[row].astype(np.uint64), windows.size[chosen[row]].astype(np.uint64)])
    out = {}
    for width, parts in keys.items():
        found = np.unique(np.concatenate(parts), axis=0)
        if len(found):
            out[width] = found[:, 0], found[:, 1].astype(np.int64), found[:, 2].astype(np.int64)
    return out


def _match(windows: _Windows, keys: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]], names: list[str]):
    known = _Lookup(windows.hash)
    tables = {width: np.unique(key) for width, (key, _, _) in keys.items()}
    edges = {width: np.r_[np.searchsorted(keys[width][0], table), len(keys[width][0])] for width, table in tables.items()}

    def hits(texts: Texts, lookups: dict[int, _Lookup]):
        """Where windows begin, and their numbers."""
        words, owner, found = _find_shingles(texts, lookups)
        heads = np.searchsorted(owner, np.arange(len(texts) + 1))
        starts, numbers = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for width, place, key in found:
            first, count = edges[width][key], np.diff(edges[width])[key]
            entry = np.arange(count.sum()) + np.repeat(first - (np.cumsum(count) - count), count)
            start, size = np.repeat(place, count) - keys[width][1][entry], keys[width][2][entry]
            document = owner[np.repeat(place, count)]
            fits = (start >= heads[document]) & (start + size <= heads[document + 1])
            start, size = start[fits], size[fits]
            for length in np.unique(size):
                at = np.unique(start[size == length])
                row, number = known.find(_sequences(words, at, int(length)))
                same = windows.size[number] == length
                for k in range(int(length)):
                    same[same] = words[at[row[same]] + k] == windows.words[windows.at[number[same]] + k]
                starts.append(at[row[same]])
                numbers.append(number[same])
        return owner, heads, np.concatenate(starts), np.concatenate(numbers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookups = {width: _Lookup(table) for width, table in tables.items()}
        item_names = np.array(names, object)
        for batch in batches:
            for first, end, texts in slices(batch.column(2)):
                owner, heads, start, number = hits(texts, lookups)
                depth = np.zeros(len(owner) + 1, np.int64)
                np.add.at(depth, start, 1)
                np.add.at(depth, start + windows.size[number], -1)
                spans = Texts(owner, heads).runs(np.cumsum(depth[:-1]) > 0)
                span = pa.StructArray.from_arrays([pa.array(spans[k] - heads[spans[2]]) for k in (0, 1)], ["start", "end"])
                count = np.diff(windows.item_edges)[number]
                entry = np.arange(count.sum()) + np.repeat(windows.item_edges[number] - (np.cumsum(count) - count), count)
                pairs = np.unique(np.c_[np.repeat(owner[start], count), windows.items[entry]], axis=0)
                lists = [pa.array(np.searchsorted(ids, np.arange(len(texts) + 1)).astype(np.int32)) for ids in (spans[2], pairs[:, 0])]
                yield pa.record_batch(
                    [batch.column(0)[first:end], batch.column(1)[first:end], pa.array(np.diff(heads)),
                     pa.ListArray.from_arrays(lists[0], span), pa.ListArray.from_arrays(lists[1], pa.array(item_names[pairs[:, 1]], pa.string()))],
                    ["doc_id", "digest", "n_words", "spans", "items"])

    return run


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word hashes of each item; a long item is cut into pieces that share all but one word of a window."""
    for batch in batches:
        for first, _, texts in slices(batch.column(1)):
            words, owner = _words(texts)
            heads = np.searchsorted(owner, np.arange(len(texts) + 1)).tolist()
            ids, found = [], []
            for k, (a, b) in enumerate(zip(heads, heads[1:])):
                for at in range(a, max(b - WINDOW_WORDS + 1, a + (b > a)), PIECE_WORDS):
                    ids.append(batch.column(0)[first + k].as_py())
                    found.append(words[at : min(at + PIECE_WORDS + WINDOW_WORDS - 1, b)].tobytes())
            yield pa.record_batch([pa.array(ids, pa.string()), pa.array(found, pa.binary())], ["item_id", "words"])


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Where each document repeats windows of the items, and of which items.

    ``docs`` has doc_id and text, ``items`` has item_id and text. Returns doc_id, n_words, spans
    (first word and end of each covered stretch, ascending) and items (their ids as strings, sorted).
    A null or wordless text is covered nowhere, a null or wordless item is found nowhere, and an item
    without an id goes by the empty string. Every document row gives one row, repeated rows and rows
    without a doc_id included. One block of items at a time passes through the driver.
    """
    spark = docs.sparkSession
    keyed = docs.select("doc_id", F.xxhash64("text").alias("digest"), "text")
    named = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").distinct()
    pieces = named.mapInArrow(_pieces, "item_id string, words binary")
    total = pieces.agg(F.sum(F.length("words"))).first()[0] or 0
    blocks = max(1, -(-total // (8 * BLOCK_WORDS)))
    folder = shared_dir(spark, "ohlcspark", "contamination", uuid.uuid4().hex)
    for block in range(blocks):
        rows = pieces.filter(F.pmod(F.xxhash64("item_id", "words"), F.lit(blocks)) == block).toPandas()
        names, item = np.unique(rows["item_id"].to_numpy(str), return_inverse=True)
        windows = _Windows([np.frombuffer(words, np.uint64) for words in rows["words"]], item)
        found = keyed.mapInArrow(_match(windows, _rarest(docs, windows), names.tolist()), FOUND)
        found.write.parquet(f"{folder}/block={block}")
    found = spark.read.schema(f"{FOUND}, block int").parquet(folder)
    # Each block gives every document row once, so equal rows come `blocks` times as often.
    merged = found.groupBy("doc_id", "digest").agg(
        F.first("n_words").alias("n_words"), F.count_if(F.col("block") == 0).cast("int").alias("copies"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    return merged.withColumn("_", F.explode(F.sequence(F.lit(1), "copies"))).select("doc_id", "n_words", "spans", "items")


def summarise_items(found: DataFrame) -> DataFrame:
    """Covered words, number and digest of the items, and whether there are any, for each document."""
    # Spans of two blocks may overlap: of each, only what lies after the furthest end so far is new.
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")),
        lambda done, span: F.struct(
            F.greatest(done["end"], span["end"]).alias("end"),
            (done["n"] + F.greatest(F.lit(0), span["end"] - F.greatest(done["end"], span["start"]))).alias("n")))
    return found.select(
        "doc_id", "n_words", covered["n"].alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def contaminated_documents(spark, base_dir: str) -> DataFrame:
    """How much of each document in ``documents`` repeats items of ``benchmark``."""
    docs, items = (spark.read.parquet(f"{base_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return summarise_items(find_items(docs, items))
