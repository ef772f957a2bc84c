"""Prefix tree of conversations: which ones begin with the same turns, and what sharing them saves.

The tree is built as burst tries. At first one container holds all conversations, each as its sequence
of turn ids. A container with too many turns bursts: what all its members share becomes a trie head,
and the members go to new containers by their next turn id. Containers that are small enough are
sorted, and one sweep over neighbours in that order makes their nodes. Heads then add up what hangs
below them, from the last burst to the first.

Equal conversations are merged before anything else, so any number of copies is one member.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ohlcspark.session import shared_dir

ID_BYTES = 16
CONTAINER_TURNS = 1 << 15
SENT_NODES = 10_000
DIGEST_IDS = 4096

NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
        "ends binary, branch binary, top boolean")


def conversation_paths(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Each conversation as its turn ids in a row (path), the words of each turn, and a key of the path."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn_id = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    tagged = turns.filter("conv_id is not null").select("conv_id", F.struct(
        "turn", role.alias("role"), turn_id.alias("id"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words")).alias("said"))
    if conv_ids is not None:
        tagged = tagged.unionByName(conv_ids.filter("conv_id is not null").select("conv_id").distinct(), allowMissingColumns=True)
    said = F.array_sort(F.collect_list("said"))
    path = F.unhex(F.array_join(said["id"], ""))
    return tagged.groupBy("conv_id").agg(path.alias("path"), said["words"].alias("words")).withColumn("ends", F.unhex(F.md5("path")))


def stored_paths(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """:func:`conversation_paths` as a table in the shared folder, so that texts are read once."""
    spark, path = turns.sparkSession, shared_dir(turns.sparkSession, "ohlcspark", "paths", uuid.uuid4().hex)
    paths = conversation_paths(turns, conv_ids)
    paths.write.parquet(path)
    return spark.read.schema(paths.schema).parquet(path)


def _prefix(path: str, turns: Column | str) -> Column:
    return F.substring(path, F.lit(1), (ID_BYTES * F.col(turns)).cast("int"))


def _burst(members: DataFrame, limit: int) -> DataFrame:
    """Containers with more turns than fit: what their members share, up to where they part (``shared`` turns)."""
    size = F.length("path") / ID_BYTES - F.col("depth") + 1
    full = members.groupBy("head", "depth").agg(
        F.sum(size).alias("turns"), F.min("path").alias("low"), F.max("path").alias("high"),
        F.first("words").alias("words"), F.first("branch").alias("parent")).filter((F.col("turns") > limit) & (F.col("low") != F.col("high")))
    # All members lie between the lowest and the highest path, so they share what these two share.
    differs = F.expr(f"""array_position(transform(sequence(0, length(low) div {ID_BYTES}),
        k -> substring(low, 1 + {ID_BYTES} * k, {ID_BYTES}) = substring(high, 1 + {ID_BYTES} * k, {ID_BYTES})), false)""")
    return full.withColumn("shared", (differs - 1).cast("int")).select(
        "head", "depth", "parent", "shared", F.unhex(F.md5(_prefix("low", "shared"))).alias("branch"),
        # Words of the turns that lead to each node of the head; the root has none.
        F.expr("slice(concat(array(0), words), depth + 1, shared - depth + 1)").alias("words"))


class _Node:
    __slots__ = ("conv_id", "depth", "above", "n_convs", "n_children", "n_leaves", "saved", "words", "ends")

    def __init__(self, conv_id: int, depth: int, above: _Node | None, words: int):
        self.conv_id, self.depth, self.above, self.words = conv_id, depth, above, words
        self.n_convs = self.n_children = self.n_leaves = self.saved = 0
        self.ends = None


def _sweep(members: Iterator[tuple], depth: int) -> list[_Node]:
    """Nodes of one container, parents first. Its members share ``depth`` turns and are in order of their paths."""
    nodes, open_, before = [], [], b""
    for path, words, conv_id, copies, ends in members:
        same = depth
        while same * ID_BYTES < len(before) and path.startswith(before[same * ID_BYTES : (same + 1) * ID_BYTES], same * ID_BYTES):
            same += 1
        del open_[same - depth + 1 :]
        for d in range(depth + len(open_), len(path) // ID_BYTES + 1):
            open_.append(_Node(conv_id, d, open_[-1] if open_ else None, words[d - 1] if d else 0))
            nodes.append(open_[-1])
        last, before = open_[-1], path
        last.conv_id, last.n_convs, last.ends = min(last.conv_id, conv_id), copies, ends
    for node in reversed(nodes):
        node.saved += (node.n_convs - 1) * node.words
        node.n_leaves = node.n_leaves or 1
        if above := node.above:
            above.conv_id = min(above.conv_id, node.conv_id)
            above.n_convs += node.n_convs
            above.n_children += 1
            above.n_leaves += node.n_leaves
            above.saved += node.saved
    return nodes


def _sweep_containers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    schema = pa.schema([(name, pa.binary() if kind == "binary" else pa.bool_() if kind == "boolean" else pa.int64())
                        for name, kind in (column.split() for column in NODE.split(", "))])
    found = []
    for (_, depth, branch), members in groupby(rows(), key=itemgetter(0, 1, 2)):
        found += [(n.conv_id, n.depth, n.above and n.above.conv_id, n.n_convs, n.n_children, n.n_leaves, n.saved, n.ends,
                   None if n.above else branch, n.above is None) for n in _sweep((m[3:] for m in members), depth)]
        if len(found) >= SENT_NODES:
            yield pa.record_batch(list(map(pa.array, zip(*found), schema.types)), schema=schema)
            found = []
    if found:
        yield pa.record_batch(list(map(pa.array, zip(*found), schema.types)), schema=schema)


def _head_nodes(heads: DataFrame, below: DataFrame) -> DataFrame:
    """Nodes of the given heads, from what hangs below the last node of each."""
    sums = below.groupBy("branch").agg(
        F.min("conv_id").alias("conv_id"), F.max("ends").alias("ends"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    chain = heads.join(sums, "branch").select("*", F.posexplode("words").alias("place", "own_words"))
    first, last = F.col("place") == 0, F.col("place") == F.size("words") - 1
    words_below = F.aggregate(F.slice("words", F.col("place") + 1, F.size("words")), F.lit(0).cast("long"), lambda total, n: total + n)
    return chain.select(
        "conv_id", (F.col("depth") + F.col("place")).cast("long").alias("depth"), F.when(~first, F.col("conv_id")).alias("parent_conv_id"),
        "n_convs", F.when(last, F.col("n_children")).otherwise(1).alias("n_children"), "n_leaves",
        (F.col("saved_tokens") + (F.col("n_convs") - 1) * words_below).alias("saved_tokens"), F.when(last, F.col("ends")).alias("ends"),
        F.when(first, F.col("parent")).alias("branch"), first.alias("top"), F.when(last, F.col("branch")).alias("bottom"))


def build_trie(paths: DataFrame, container_turns: int = CONTAINER_TURNS) -> DataFrame:
    """Nodes of the prefix tree over :func:`conversation_paths`.

    A node stands for all conversations that begin with the same ``depth`` turns; the smallest conv_id
    among them names it. Returns conv_id, depth, parent_conv_id (null for the root), n_convs,
    n_children, n_leaves (childless nodes below it, or itself), saved_tokens (words that need no second
    pass below it when equal beginnings are read once) and ends: the key of the conversations that end
    there, or null. Without conversations there are no nodes.
    """
    spark = paths.sparkSession
    folder = shared_dir(spark, "ohlcspark", "trie", uuid.uuid4().hex)

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    members = stored(paths.groupBy("path", "ends").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"), F.first("words").alias("words"),
    ).withColumns({"depth": F.lit(0), "branch": F.lit(None).cast("binary")}), "members")
    settled, ended, heads = [], [], []
    while True:
        members = members.withColumn("head", _prefix("path", "depth"))
        full = stored(_burst(members, container_turns), f"full{len(heads)}")
        if full.isEmpty():
            break
        parted = full.select("head", "depth", "shared", F.col("branch").alias("parted_at"))
        moved = stored(members.join(parted, ["head", "depth"], "left"), f"moved{len(heads)}")
        longer = F.length("path") > F.col("shared") * ID_BYTES
        settled.append(moved.filter("parted_at is null").select(members.columns))
        ended.append(moved.filter(~longer).select(
            F.col("parted_at").alias("branch"), "conv_id", "ends", F.col("copies").alias("n_convs"),
            *[F.lit(0).cast("long").alias(c) for c in ("n_children", "n_leaves", "saved_tokens")]))
        members = moved.filter(longer).withColumns({"depth": F.col("shared") + 1, "branch": F.col("parted_at")}).select(*members.columns)
        heads.append(full)
    settled.append(members)
    swept = reduce(DataFrame.unionByName, settled).select("head", "depth", "branch", "path", "words", "conv_id", "copies", "ends")
    swept = stored(swept.repartition("head").sortWithinPartitions("path").mapInArrow(_sweep_containers, NODE), "swept")

    def hanging(nodes: DataFrame) -> DataFrame:
        return nodes.filter("top").select(
            "branch", "conv_id", F.lit(None).cast("binary").alias("ends"), "n_convs", F.lit(1).cast("long").alias("n_children"), "n_leaves", "saved_tokens")

    below, upper = reduce(DataFrame.unionByName, ended, hanging(swept)), []
    for number in reversed(range(len(heads))):
        upper.append(stored(_head_nodes(heads[number], below), f"heads{number}"))
        below = below.unionByName(hanging(upper[-1]))
    nodes = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), upper, swept)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends"]
    if upper:
        parents = reduce(DataFrame.unionByName, upper).filter("bottom is not null").select(F.col("bottom").alias("branch"), F.col("conv_id").alias("above"))
        tops = nodes.filter("branch is not null").join(parents, "branch").withColumn("parent_conv_id", F.col("above"))
        nodes = nodes.filter("branch is null").select(columns).unionByName(tops.select(columns))
    return nodes.select(columns)


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, state = None, None
    for batch in batches:
        keys, digests = [], []
        for key, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if key == current:
                state.update(b"," + ids.encode())
                continue
            if state:
                keys.append(current)
                digests.append(state.hexdigest())
            current, state = key, hashlib.sha256(ids.encode())
        yield pa.record_batch([pa.array(keys, pa.binary()), pa.array(digests, pa.string())], ["ends", "ends_sha256"])
    if state:
        yield pa.record_batch([pa.array([current], pa.binary()), pa.array([state.hexdigest()])], ["ends", "ends_sha256"])


def with_end_digests(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """Replace ``ends`` by the digest of the ids of all conversations that end at the node, in order.

    Ids are joined in ranges first, so that however many copies a conversation has, a task holds one
    range of them at a time.
    """
    ranges = paths.groupBy("ends", F.expr(f"conv_id div {DIGEST_IDS}").alias("range")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))
    digests = (ranges.repartition("ends").sortWithinPartitions("ends", "range").select("ends", "ids")
               .mapInArrow(_digest_ids, "ends binary, ends_sha256 string"))
    inner = nodes.filter("ends is null").withColumn("ends_sha256", F.sha2(F.lit(""), 256))
    return inner.drop("ends").unionByName(nodes.join(digests, "ends").drop("ends"))
