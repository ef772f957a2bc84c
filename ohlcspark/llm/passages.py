"""Remove passages that already stand in an earlier document.

Any 50-byte string found in two documents has the same smallest 24-byte gram in both, its anchor.
Anchors that occur in one place only rule out most of the text by counting. Around the others, each
document's strings are cut out as short spans, spans with the same anchor meet in one task, and a
suffix array over them finds the equal strings and the first document of each. An anchor that very
many documents have would fill a task, so its strings are dealt out one by one, by their own hash.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ohlcspark.llm.suffixes import share_prefix, suffix_order
from ohlcspark.llm.text import Texts, slices

LENGTH = 50
GRAM = 24
ANCHOR_BYTES = 6
BLOCK_BYTES = 1 << 20
COMMON_DOCS = 10_000
COMMON_IN_BATCH = 4
STRING_ROWS = 1 << 16
FAR = np.uint64(2**64 - 1)


def anchors(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with a common anchor: (48-bit anchor, first string's start, last string's end)."""
    n, size = len(texts.data), np.diff(texts.offsets)
    if n < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts = np.arange(n - GRAM + 1)
    low = texts.hashes(starts, starts + GRAM)
    room = np.repeat(texts.offsets[1:], size) - np.arange(n)
    low[room[: len(low)] < GRAM] = FAR
    width, reach = LENGTH - GRAM + 1, 1
    while 2 * reach <= width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    if reach < width:
        low = np.minimum(low[: len(low) - width + reach], low[width - reach :])
    whole = room[: len(low)] >= LENGTH
    fresh = whole.copy()
    fresh[1:] &= (low[1:] != low[:-1]) | ~whole[:-1]
    stop = whole.copy()
    stop[:-1] &= (low[1:] != low[:-1]) | ~whole[1:]
    # The last string of a document and the first of the next are never neighbours: 49 starts lie between.
    first = np.flatnonzero(fresh)
    return (low[first] >> np.uint64(16)).astype(np.int64), first, np.flatnonzero(stop) + LENGTH


def _pack(anchor: np.ndarray, size: int) -> bytes:
    return anchor.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :size].tobytes()


def _unpack(packed: bytes, size: int) -> np.ndarray:
    wide = np.zeros((len(packed) // size, 8), np.uint8)
    wide[:, :size] = np.frombuffer(packed, np.uint8).reshape(-1, size)
    return wide.reshape(-1).view("<i8")


def _rest_bytes(part_bits: int) -> int:
    """Bytes for the bits of an anchor that its part does not tell."""
    return max(1, -(-(8 * ANCHOR_BYTES - part_bits) // 8))


def _pack_ids(ids: np.ndarray) -> bytes:
    """Ascending ids as compressed steps, which are mostly small."""
    return pa.compress(np.diff(ids, prepend=0).astype("<i8").tobytes(), codec="zstd", asbytes=True)


def _unpack_ids(packed: bytes, count: int) -> np.ndarray:
    return np.cumsum(np.frombuffer(pa.decompress(packed, 8 * count, codec="zstd"), "<i8"))


def _list_anchors(part_bits: int):
    """Anchors of each batch by part, once each; those of several documents here are known to be shared.

    The part is an anchor's low ``part_bits`` bits, so only the others are listed with it. A text
    that repeats an earlier one of the batch is left out, for it is removed as a whole.
    """
    parts, rest_bytes = 1 << part_bits, _rest_bytes(part_bits)
    names = ["part", "known", "doc_ids", "anchors"]

    def rows(part: list[int], known: bool, doc: list[np.ndarray], anchor: list[np.ndarray], size: int) -> pa.RecordBatch:
        packed = [pa.array(map(_pack_ids, doc), pa.binary()), pa.array([_pack(x, size) for x in anchor], pa.binary())]
        return pa.record_batch([pa.array(part, pa.int32()), pa.array([known] * len(part)), *packed], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found, owners, digests = batch.column(0).to_numpy(), [], [], []
            for first, _, texts in slices(batch.column(1)):
                anchor, start, _ = anchors(texts)
                found.append(anchor)
                owners.append(first + np.searchsorted(texts.offsets, start, side="right") - 1)
                digests.append(texts.hashes(texts.offsets[:-1], texts.offsets[1:]))
            if not found:
                continue
            digest, anchor, owner = np.concatenate(digests), np.concatenate(found), np.concatenate(owners)
            order = np.lexsort((ids, digest))
            single = np.ones(len(ids), bool)
            single[order[1:]] = digest[order[1:]] != digest[order[:-1]]
            anchor, owner = anchor[single[owner]], owner[single[owner]]
            order = np.lexsort((owner, anchor))
            anchor, owner = anchor[order], owner[order]
            new = np.r_[True, anchor[1:] != anchor[:-1]][: len(anchor)]
            other = new | np.r_[True, owner[1:] != owner[:-1]][: len(anchor)]
            anchor, owner, new = anchor[other], owner[other], new[other]
            several = ~new | np.r_[~new[1:], False][: len(new)]
            if several.any():
                yield rows([int(anchor[several][0] % parts)], True, [ids[owner[several]]], [anchor[several]], ANCHOR_BYTES)
            anchor, doc = anchor[new], ids[owner[new]]
            part = anchor % parts
            order = np.lexsort((doc, part))
            heads = np.flatnonzero(np.r_[True, np.diff(part[order]) != 0][: len(order)])
            if len(heads):
                yield rows(part[order][heads].tolist(), False, np.split(doc[order], heads[1:]), np.split(anchor[order] >> part_bits, heads[1:]), rest_bytes)

    return run


def _find_shared(part_bits: int):
    """(doc_id, anchor) for every anchor that several documents have."""
    rest_bytes = _rest_bytes(part_bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for batch in batches:
            for part, known, doc_ids, packed in zip(*(column.to_pylist() for column in batch.columns)):
                anchor = _unpack(packed, ANCHOR_BYTES) if known else _unpack(packed, rest_bytes) << part_bits | part
                doc = _unpack_ids(doc_ids, len(anchor))
                if known:
                    yield pa.record_batch([pa.array(doc), pa.array(anchor)], ["doc_id", "anchor"])
                else:
                    docs.append(doc)
                    found.append(anchor)
        doc, anchor = np.concatenate(docs), np.concatenate(found)
        order = np.argsort(anchor, kind="stable")
        same = anchor[order][1:] == anchor[order][:-1]
        shared = order[(np.r_[False, same] | np.r_[same, False])[: len(order)]]
        yield pa.record_batch([pa.array(doc[shared]), pa.array(anchor[shared])], ["doc_id", "anchor"])

    return run


def _count_known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(anchor, docs) for anchors that at least COMMON_IN_BATCH documents of one batch have."""
    for batch in batches:
        for packed in batch.column(3).filter(batch.column(1)).to_pylist():
            anchor, docs = np.unique(_unpack(packed, ANCHOR_BYTES), return_counts=True)
            many = docs >= COMMON_IN_BATCH
            yield pa.record_batch([pa.array(anchor[many]), pa.array(docs[many])], ["anchor", "docs"])


def _repeats_earlier(body: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Marks each hash that a smaller doc has, too."""
    order = np.lexsort((doc, body))
    same = np.r_[False, body[order][1:] == body[order][:-1]] if len(body) else np.zeros(0, bool)
    lead = order[np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))]
    marked = np.zeros(len(order), bool)
    marked[order] = doc[order] > doc[lead]
    return marked


def _span_rows(key: np.ndarray, doc: np.ndarray, start: np.ndarray, stop: np.ndarray, bodies: list[bytes | None]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(key), pa.array(doc), pa.array(start), pa.array(stop), pa.array(bodies, pa.binary())],
                           ["anchor", "doc_id", "start", "stop", "body"])


def _cut_strings(texts: Texts, ids: np.ndarray, start: np.ndarray, stop: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each string of the given spans as a span of its own, keyed by its hash.

    Strings that an earlier document here has are settled, in runs. Others go out once for each
    document: copies that touch become one row, whose range is covered if the string is a repeat.
    """
    count = stop - start - LENGTH + 1
    at = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
    owner = np.searchsorted(texts.offsets, at, side="right") - 1
    body = texts.hashes(at, at + LENGTH)
    settled = _repeats_earlier(body, ids[owner])
    done = np.flatnonzero(settled)
    cut = np.diff(at[done]) != 1
    low, high = done[np.r_[True, cut][: len(done)]], done[np.r_[cut, True][: len(done)]]
    begin = texts.offsets[owner[low]]
    yield _span_rows(body[low].view(np.int64), ids[owner[low]], at[low] - begin, at[high] + LENGTH - begin, [None] * len(low))
    order = np.flatnonzero(~settled)
    order = order[np.lexsort((at[order], body[order], owner[order]))]
    cut = (np.diff(owner[order]) != 0) | (body[order][1:] != body[order][:-1]) | (np.diff(at[order]) > LENGTH)
    low, high = order[np.r_[True, cut][: len(order)]], order[np.r_[cut, True][: len(order)]]
    for k in range(0, len(low), STRING_ROWS):
        a, b = low[k : k + STRING_ROWS], high[k : k + STRING_ROWS]
        begin = texts.offsets[owner[a]]
        bodies = [texts.data[x : x + LENGTH].tobytes() for x in at[a].tolist()]
        yield _span_rows(body[a].view(np.int64), ids[owner[a]], at[a] - begin, at[b] + LENGTH - begin, bodies)


def _cut_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans around shared anchors. One that repeats a span of an earlier document here is settled.

    Common anchors come as their complement, which is negative; their open spans are cut into strings.
    """
    for batch in batches:
        ids, shared = batch.column(0).to_numpy(), batch.column(2)
        for first, end, texts in slices(batch.column(1), 1 << 21):
            anchor, start, stop = anchors(texts)
            owner = np.searchsorted(texts.offsets, start, side="right") - 1
            lists = shared.slice(first, end - first)
            known = np.concatenate([np.zeros(0, np.int64), *[np.asarray(x.values) for x in lists if x.is_valid]])
            common = np.isin(anchor, ~known[known < 0])
            keep = common | np.isin(anchor, known)
            anchor, start, stop, owner, common = anchor[keep], start[keep], stop[keep], owner[keep], common[keep]
            body = texts.hashes(start, stop)
            settled = _repeats_earlier(body, ids[first:end][owner])
            split = common & ~settled
            if split.any():
                yield from _cut_strings(texts, ids[first:end], start[split], stop[split])
                anchor, start, stop, owner, body, settled = (x[~split] for x in (anchor, start, stop, owner, body, settled))
            raw = texts.data.tobytes()
            bodies = [None if s else raw[a:b] for s, a, b in zip(settled.tolist(), start.tolist(), stop.tolist())]
            at = start - texts.offsets[owner]
            yield _span_rows(np.where(settled, body.view(np.int64), anchor), ids[first:end][owner], at, at + stop - start, bodies)


def repeated_ranges(bodies: list[bytes], docs: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte ranges (doc, start, stop) covered by a string of LENGTH bytes that a smaller doc has, too.

    A range that reaches the end of its body ends at the body's stop, which lies further on where the
    body stands for several copies of one string.
    """
    data = np.frombuffer(b"".join(bodies), np.uint8)
    sizes = np.fromiter(map(len, bodies), np.int64, len(bodies))
    offsets = np.r_[0, np.cumsum(sizes)]
    span = np.repeat(np.arange(len(bodies)), sizes)
    order = suffix_order(data, offsets[span + 1] - np.arange(len(data)) >= LENGTH, LENGTH)
    heads = np.flatnonzero(np.r_[True, ~share_prefix(data, order, LENGTH)])
    doc = docs[span[order]]
    earliest = np.repeat(np.minimum.reduceat(doc, heads), np.diff(np.r_[heads, len(order)]))
    hit = np.sort(order[earliest < doc])
    if not len(hit):
        return hit, hit, hit
    cut = (np.diff(hit) != 1) | (span[hit[1:]] != span[hit[:-1]])
    low, high = hit[np.r_[True, cut]], hit[np.r_[cut, True]]
    shift = starts[span[low]] - offsets[span[low]]
    last = high + LENGTH == offsets[span[high] + 1]
    return docs[span[low]], low + shift, np.where(last, stops[span[high]], high + LENGTH + shift)


def _judge_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Judge blocks of whole anchors; the input is sorted by anchor."""
    names = ["doc_id", "start", "stop"]
    held, size = [], 0

    def judge(rows: pa.Table) -> pa.RecordBatch:
        found = repeated_ranges(rows["body"].to_pylist(), *(rows[c].to_numpy() for c in names))
        return pa.record_batch(list(map(pa.array, found)), names)

    for batch in batches:
        open_ones = batch.column(4).is_valid()
        yield pa.record_batch(batch.filter(pc.invert(open_ones)).columns[1:4], names)
        batch = batch.filter(open_ones)
        anchor = batch.column(0).to_numpy()
        edges = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]]) if len(anchor) else []
        bytes_before = np.r_[0, np.cumsum(pc.binary_length(batch.column(4)).to_numpy())]
        begin = 0
        for edge in edges:
            fresh = edge > 0 or (held and held[-1].column(0)[-1].as_py() != anchor[0])
            if fresh and size + bytes_before[edge] - bytes_before[begin] >= BLOCK_BYTES:
                yield judge(pa.Table.from_batches([*held, batch.slice(begin, edge - begin)]))
                held, size, begin = [], 0, edge
        if begin < batch.num_rows:
            held.append(batch.slice(begin))
            size += int(bytes_before[-1] - bytes_before[begin])
    if held:
        yield judge(pa.Table.from_batches(held))


def _apply(batches: Iterator[pa.RecordBatch], whole_characters: bool) -> Iterator[pa.RecordBatch]:
    """Merge each document's ranges and take them out of its bytes."""
    for batch in batches:
        for k in range(0, batch.num_rows, 256):
            rows = batch.slice(k, 256)
            kept, removed, spans = [], [], []
            for text, copy, ranges in zip(*(column.to_pylist() for column in rows.columns[1:4])):
                text = text or b""
                if copy:
                    ranges = [{"start": 0, "stop": len(text)}] if len(text) >= LENGTH else []
                end, merged = 0, []
                for start, stop in sorted((r["start"], r["stop"]) for r in ranges or ()):
                    if merged and start <= end:
                        merged[-1][1] = end = max(end, stop)
                    else:
                        merged.append([start, stop])
                        end = stop
                cuts = [0, *[x for pair in merged for x in pair], len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2])))
                removed.append(len(text) - len(kept[-1]))
                if whole_characters and merged:
                    kept[-1] = kept[-1].decode("utf-8", "ignore").encode()
                spans.append([{"start": a, "stop": b} for a, b in merged])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
            yield pa.record_batch([rows.column(0), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, kind), *rows.columns[4:]],
                                  ["doc_id", "kept", "n_removed", "spans", *rows.schema.names[4:]])


def _spans_to_compare(texts: DataFrame, copies: DataFrame, parts: int) -> DataFrame:
    """Spans that may hold repeats, by the key under which equal strings meet; settled ones have no body."""
    part_bits = max(8, (4 * parts - 1).bit_length())
    listed = (texts.select("doc_id", "text").mapInArrow(_list_anchors(part_bits), "part int, known boolean, doc_ids binary, anchors binary")
              .repartition(parts, "part"))
    common = (listed.mapInArrow(_count_known, "anchor long, docs long").groupBy("anchor").agg(F.sum("docs").alias("docs"))
              .filter(F.col("docs") >= COMMON_DOCS).select("anchor", F.lit(True).alias("common")))
    shared = (listed.mapInArrow(_find_shared(part_bits), "doc_id long, anchor long").join(F.broadcast(common), "anchor", "left")
              .select("doc_id", F.when(F.col("common"), F.bitwise_not("anchor")).otherwise(F.col("anchor")).alias("anchor"))
              .repartition(parts, "doc_id").groupBy("doc_id").agg(F.collect_set("anchor").alias("shared")))
    # This join and the last one read the same columns of every document, so they share one shuffle of the texts.
    return (texts.join(shared, "doc_id", "left").join(copies, "doc_id", "left_anti").select("doc_id", "text", "shared", *texts.columns[2:])
            .mapInArrow(_cut_spans, "anchor long, doc_id long, start long, stop long, body binary"))


def remove_repeats(docs: DataFrame, carry: Sequence[str] = (), whole_characters: bool = False) -> DataFrame:
    """Take out every byte covered by a LENGTH-byte string that a document with a smaller id has, too.

    ``docs`` has doc_id and text. Rows with the same doc_id are one document, and each of them comes back;
    rows without a doc_id are left out, for nothing tells which document came first. Returns (doc_id, kept, n_removed, spans): the bytes that
    remain, how many went, and the ranges removed. Strings are judged on the input, repeats inside
    one document stay, and a null text is empty. Columns named in ``carry`` follow as ``carried_0``,
    ``carried_1`` and so on; they ride along with the text, which spares a later join. With ``whole_characters``,
    bytes left over from a character that was cut are dropped from ``kept``. A text equal to an earlier
    one goes as a whole, if it has LENGTH bytes, without being compared piece by piece.
    """
    along = [f"carried_{k}" for k in range(len(carry))]
    texts = docs.filter("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"), *[F.col(c).alias(a) for c, a in zip(carry, along)])
    digests = texts.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first"))
    copies = digests.join(firsts, "digest").filter("doc_id > first").select("doc_id", F.lit(True).alias("copy")).distinct()
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spans = (_spans_to_compare(texts, copies, parts)
             .repartition(parts, "anchor").sortWithinPartitions("anchor")
             .mapInArrow(_judge_spans, "doc_id long, start long, stop long"))
    ranges = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))
    return (texts.join(ranges, "doc_id", "left").join(copies, "doc_id", "left").select("doc_id", "text", "copy", "ranges", *along)
            .mapInArrow(partial(_apply, whole_characters=whole_characters), ", ".join(["doc_id long, kept binary, n_removed long, spans array<struct<start: long, stop: long>>",
                                           *[f"{a} {texts.schema[a].dataType.simpleString()}" for a in along]])))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text``; ``n_chars``, if there, is counted anew.

    A range that begins or ends inside a character leaves that character's other bytes behind; they
    are dropped with it. A null text stays null, and other columns stay as they are.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    marked = docs.withColumn("_null_text", F.col("text").isNull())
    done = remove_repeats(marked, [*others, "_null_text"], whole_characters=True)
    text = F.when(~F.col(f"carried_{len(others)}"), F.col("kept").cast("string"))
    columns = {"doc_id": F.col("doc_id"), "text": F.col("_text"), **{c: F.col(f"carried_{k}") for k, c in enumerate(others)}}
    if "n_chars" in columns:
        size = F.length("_text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.col("n_removed") > 0, size).otherwise(columns["n_chars"])
    return done.withColumn("_text", text).select(*[columns[c].alias(c) for c in docs.columns])


def passage_removals(spark, base_dir: str) -> DataFrame:
    """What repeated passages take from every document: n_bytes, n_removed, n_spans, kept_sha256."""
    done = remove_repeats(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return done.select("doc_id", (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed",
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
