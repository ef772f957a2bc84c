"""MinHash fingerprints of whole texts, and near-duplicate groups found by signature bands.

A text is the set of its runs of five words. Each of 128 universal hash functions keeps its
smallest value over the set, so two texts agree in a share of places that estimates the Jaccard
similarity of their sets (standard error at most 0.045).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType

from ohlcspark.llm.graph import connected_components
from ohlcspark.llm.text import shingles, slices

PLACES = 128
BAND_PLACES = 5
SHINGLE_WORDS = 5
HEX_DIGITS = 4
SIMILAR = 0.8

_random = np.random.default_rng(7919)
_FACTOR = _random.integers(1, 1 << 62, PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFT = _random.integers(0, 1 << 63, PLACES, dtype=np.uint64)


def signatures(column: pa.Array, width: int = SHINGLE_WORDS) -> np.ndarray:
    """One row of PLACES 16-bit minima for each text; a text without words has zeros."""
    out = np.zeros((len(column), PLACES), np.uint16)
    for first, end, texts in slices(column, 1 << 18):
        starts, ends, owner = texts.words()
        runs, owner = shingles(texts.hashes(starts, ends), owner, width)
        if not len(runs):
            continue
        heads = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        rows = first + owner[heads]
        scaled = np.empty_like(runs)
        for place in range(PLACES):
            np.multiply(runs, _FACTOR[place], out=scaled)
            np.add(scaled, _SHIFT[place], out=scaled)
            out[rows, place] = np.minimum.reduceat(scaled, heads) >> np.uint64(20) & np.uint64(0xFFFF)
    return out


@F.arrow_udf(StringType())
def fingerprint(text: pa.Array) -> pa.Array:
    """The signature of each text as hexadecimal digits, four to a place. Equal texts, equal digits."""
    packed = signatures(text).astype(">u2").tobytes().hex()
    step = PLACES * HEX_DIGITS
    return pa.array([packed[i : i + step] for i in range(0, len(packed), step)], pa.string())


@F.arrow_udf(DoubleType())
def likeness(one: pa.Array, other: pa.Array) -> pa.Array:
    """Share of places in which two fingerprints agree; 0 where either is null."""
    def places(column: pa.Array) -> np.ndarray:
        return np.frombuffer("".join(column.fill_null("0" * PLACES * HEX_DIGITS).to_pylist()).encode(), "S4").reshape(-1, PLACES)

    agree = (places(one) == places(other)).mean(axis=1) if len(one) else np.zeros(0)
    known = one.is_valid().to_numpy(zero_copy_only=False) & other.is_valid().to_numpy(zero_copy_only=False)
    return pa.array(np.where(known, agree, 0.0))


def _sets(column: pa.Array) -> list[np.ndarray]:
    """Distinct runs of five words of each text."""
    found = []
    for _, _, texts in slices(column):
        starts, ends, owner = texts.words()
        runs, owner = shingles(texts.hashes(starts, ends), owner, SHINGLE_WORDS)
        found += [np.unique(x) for x in np.split(runs, np.searchsorted(owner, np.arange(1, len(texts))))]
    return found


@F.arrow_udf(ArrayType(LongType()))
def word_runs(text: pa.Array) -> pa.Array:
    """Hashes of the distinct runs of five words of each text."""
    return pa.array([x.view(np.int64) for x in _sets(text)], pa.list_(pa.int64()))


@F.arrow_udf(DoubleType())
def jaccard(one: pa.Array, other: pa.Array) -> pa.Array:
    """Jaccard similarity of two texts' runs of five words; 1 for two texts without words."""
    def share(a: np.ndarray, b: np.ndarray) -> float:
        both = len(np.intersect1d(a, b, assume_unique=True))
        return both / (len(a) + len(b) - both) if len(a) or len(b) else 1.0

    return pa.array([share(a, b) for a, b in zip(_sets(one), _sets(other))], pa.float64())


def _bands(prints: Column) -> Column:
    step = BAND_PLACES * HEX_DIGITS
    return F.array(*[F.xxhash64(F.lit(n), F.substring(prints, n * step + 1, step)) for n in range(PLACES // BAND_PLACES)])


def _alike(pairs: DataFrame, bodies: DataFrame, similarity: float) -> DataFrame:
    """Those of the pairs (node, other) whose full texts are similar enough."""
    return (pairs.join(bodies.select(F.col("doc_id").alias("node"), F.col("text").alias("a")), "node")
            .join(bodies.select(F.col("doc_id").alias("other"), F.col("text").alias("b")), "other")
            .filter(jaccard("a", "b") >= similarity).drop("a", "b"))


def _missed_pairs(bodies: DataFrame, labels: DataFrame, similarity: float) -> DataFrame:
    """Every pair of differently labelled nodes that can be similar: (node, other, component, other_component).

    With the runs of all texts in one order, rarest first, two similar texts have their first common
    run near the start of both, and enough runs after it. The shorter text's start is the smaller
    one, so a run that a whole family of texts shares seldom brings its members together.
    """
    runs = (bodies.select(F.col("doc_id").alias("node"), word_runs("text").alias("runs")).join(labels, "node")
            .select("node", "component", F.size("runs").alias("n"), F.explode("runs").alias("run")))
    common = runs.groupBy("run").agg(F.count("*").alias("holders"), (F.min("component") != F.max("component")).alias("mixed"))
    ranked = runs.join(common, "run").withColumn("place", F.row_number().over(Window.partitionBy("node").orderBy("holders", "run")))

    def start(share: float) -> Column:
        # A hair less, so that rounding cannot shorten the start.
        return F.col("place") <= F.col("n") - F.ceil(F.col("n") * share - 1e-6) + 1

    starts = ranked.filter(start(similarity)).filter("mixed").select("run", "component", "node", "n", "place").checkpoint()
    short = starts.filter(start(2 * similarity / (1 + similarity)))
    short = short.select("run", *[F.col(c).alias(f"other_{c}") for c in ("component", "node", "n", "place")])
    # Components meet before their members do: those of one component need no comparison.
    meet = (starts.select("run", "component").distinct().join(short.select("run", "other_component").distinct(), "run")
            .filter("component != other_component"))
    after = F.least(F.col("n") - F.col("place"), F.col("other_n") - F.col("other_place"))
    enough = after + 1 >= (F.col("n") + F.col("other_n")) * (similarity / (1 + similarity)) - 1e-6
    return (meet.join(starts, ["run", "component"]).join(short, ["run", "other_component"]).filter("other_n <= n").filter(enough)
            .select("node", F.col("other_node").alias("other"), "component", "other_component").distinct())


def near_duplicates(docs: DataFrame, similarity: float = SIMILAR) -> DataFrame:
    """Group documents whose texts are alike: (doc_id, group_id), the smallest doc_id of the group.

    Equal texts are one node. Nodes that agree in a whole band of their signature meet; there each
    is compared with the next one and with the smallest, in every one of 25 bands, and a pair counts
    if the Jaccard similarity of its full texts reaches ``similarity``. That joins most of a group
    without comparing all its pairs. Where a band still holds several groups, all pairs between
    them that can be similar are found by their rare runs of words and compared, too. A null text
    is an empty one.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    named = texts.select("doc_id", F.sha2("text", 256).alias("sha"))
    nodes = named.groupBy("sha").agg(F.min("doc_id").alias("node")).checkpoint()
    bodies = texts.join(nodes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    bands = bodies.select(F.col("doc_id").alias("node"), F.explode(_bands(fingerprint("text"))).alias("band")).checkpoint()
    lowest = bands.groupBy("band").agg(F.min("node").alias("lowest"), F.count("*").alias("members")).filter("members > 1")
    # A band's members are put in a hashed order, in shards that stay small however full the band is.
    shard = F.pmod(F.xxhash64("node"), F.ceil(F.col("members") / 10_000))
    order = Window.partitionBy("band", "shard").orderBy(F.xxhash64("band", "node"), "node")
    met = bands.join(lowest, "band").withColumn("shard", shard).withColumn("next", F.lead("node").over(order))
    pairs = met.select("node", F.explode(F.array("lowest", "next")).alias("other"))
    pairs = pairs.filter("node != other").distinct()
    groups = connected_components(_alike(pairs, bodies, similarity), "node", "other")
    labels = nodes.join(groups, "node", "left").select("node", F.coalesce("component", "node").alias("component")).checkpoint()
    several = (bands.join(labels, "node").groupBy("band").agg(F.count("*").alias("members"), F.min("component").alias("a"), F.max("component").alias("b"))
               .filter("members > 2 and a != b"))
    unsure = bodies.join(bands.join(several, "band", "left_semi").select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    bridges = connected_components(_alike(_missed_pairs(unsure, labels, similarity), bodies, similarity), "component", "other_component")
    joined = bridges.select(F.col("node").alias("component"), F.col("component").alias("whole"))
    known = nodes.join(labels, "node").join(joined, "component", "left").select("sha", F.coalesce("whole", "component").alias("group_id"))
    return named.join(known, "sha").select("doc_id", "group_id")
