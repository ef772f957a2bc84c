"""Pack documents of similar length into batches of a fixed token budget with little padding.

Every document of a bucket is padded to the bucket's length. Dynamic programming over the global
histogram of lengths places the bucket boundaries where the total padding is least.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TOKEN_BUDGET = 65_536
BUCKETS = 16
FINE_BITS = 6


def _rounded(length: Column) -> Column:
    """Length rounded up to 7 significant bits: at most 64 steps between powers of two.

    Keeps the histogram to a few thousand rows for lengths of any size. Lengths up to 128 stay as
    they are; longer ones share a row with others within 1/64.
    """
    step = F.pow(F.lit(2), F.greatest(F.length(F.bin(length)) - FINE_BITS - 1, F.lit(0)))
    return (F.ceil(length / step) * step).cast("long")


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int = BUCKETS) -> list[int]:
    """Upper bucket lengths with the least total padding; the largest length is always one.

    ``lengths`` ascend. With at most ``buckets`` different lengths nothing is padded.
    """
    n = len(lengths)
    if n <= buckets:
        return [int(x) for x in lengths]
    before = np.r_[0, np.cumsum(counts, dtype=np.float64)]
    cost = before[1:] * lengths
    choice = []
    for _ in range(buckets - 1):
        # The last bucket holds lengths i..j and pads them to lengths[j]; cost counts padded tokens.
        total = np.full((n, n), np.inf)
        i, j = np.tril_indices(n, -1)
        total[i, j] = cost[j] + (before[i + 1] - before[j + 1]) * lengths[i]
        best = total.argmin(axis=1)
        lower = total[np.arange(n), best]
        split = lower < cost
        choice.append(np.where(split, best, -1))
        cost = np.where(split, lower, cost)
    edges, at = [], n - 1
    for step in reversed(choice):
        edges.append(int(lengths[at]))
        at = int(step[at])
        if at < 0:
            return edges[::-1]
    return [int(lengths[at]), *edges[::-1]]


def pack(docs: DataFrame, length: str, budget: int = TOKEN_BUDGET, buckets: int = BUCKETS, shards: int | None = None) -> DataFrame:
    """Assign every row to a batch: adds bucket_length, batch and slot.

    ``length`` names a column of token counts; null counts as 0. A batch holds as many rows as fit
    the budget at the bucket's length, and a document longer than the budget is a batch of its own.
    Rows are numbered in hashed shards of each bucket, and shard totals are added afterwards, so no
    bucket is sorted in one task. Repeated rows each get a slot.
    """
    size = F.coalesce(F.col(length), F.lit(0)).cast("long")
    # Each row stands for its longest real length, so no bucket is longer than its longest document.
    histogram = docs.groupBy(_rounded(size)).agg(F.max(size).alias("size"), F.count("*").alias("count")).select("size", "count").orderBy("size").toPandas()
    if histogram.empty:
        return docs.select("*", F.lit(0).cast("long").alias("bucket_length"), F.lit(0).cast("long").alias("batch"), F.lit(0).cast("long").alias("slot"))
    edges = best_boundaries(histogram["size"].to_numpy(), histogram["count"].to_numpy(), buckets)
    shards = shards or max(64, int(histogram["count"].sum() // 100_000))
    bucket = F.element_at(F.filter(F.array(*[F.lit(e).cast("long") for e in edges]), lambda e: e >= size), 1)
    placed = docs.withColumns({"bucket_length": bucket, "_shard": F.pmod(F.xxhash64(*docs.columns), F.lit(shards))})
    totals = placed.groupBy("bucket_length", "_shard").count()
    earlier = Window.partitionBy("bucket_length").orderBy("_shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("bucket_length", "_shard", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy("bucket_length", "_shard").orderBy(F.xxhash64(*docs.columns))
    place = F.col("_start") + F.row_number().over(within) - 1
    rows = F.greatest(F.lit(1), F.floor(F.lit(budget) / F.greatest("bucket_length", F.lit(1)))).cast("long")
    return (placed.join(starts, ["bucket_length", "_shard"]).withColumn("_place", place)
            .withColumns({"batch": F.floor(F.col("_place") / rows).cast("long"), "slot": F.pmod("_place", rows)})
            .drop("_shard", "_start", "_place").select(*docs.columns, "bucket_length", "batch", "slot"))


def byte_lengths(docs: DataFrame) -> DataFrame:
    """(doc_id, n_tokens) for a byte-level vocabulary: one token a byte and one end token."""
    return docs.select("doc_id", (F.octet_length(F.coalesce("text", F.lit(""))) + 1).cast("long").alias("n_tokens"))


def packed_documents(spark, base_dir: str) -> DataFrame:
    """Batch of every document: doc_id, n_tokens, bucket_length, batch, slot."""
    return pack(byte_lengths(spark.read.parquet(f"{base_dir}/documents.parquet")), "n_tokens")
