"""Connected components of a distributed graph, with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _checksum(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "lower").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Label each linked node with the smallest node it can reach: (node, component).

    ``edges`` may hold loops, repeats and both directions; rows with a null end are ignored, and
    nodes without a link to another node do not appear. Each pass hangs a node's larger
    neighbours, then its smaller ones, under the smallest neighbour, until nothing moves. The
    number of passes grows with the logarithm of the graph, not with its longest chain. Minima
    are aggregated before they are joined, so a node with very many links needs no large group.
    """
    low, high = F.least(left, right), F.greatest(left, right)
    links = (edges.filter(F.col(left) != F.col(right)).select(high.alias("node"), low.alias("lower"))
             .distinct().checkpoint())
    before = _checksum(links)
    while before[0]:
        ends = links.unionAll(links.select("lower", "node"))
        least = ends.groupBy("node").agg(F.min("lower").alias("least"))
        least = least.select(F.col("node").alias("lower"), F.least("node", "least").alias("least"))
        up = links.join(least, "lower").select("node", F.col("least").alias("lower"))
        least = up.groupBy("node").agg(F.min("lower").alias("least"))
        down = up.join(least, "node").select(F.col("lower").alias("node"), F.col("least").alias("lower"))
        links = down.filter("node != lower").unionAll(least).distinct().checkpoint()
        after = _checksum(links)
        if after == before:
            break
        before = after
    return links.select("node", F.col("lower").alias("component")).unionAll(
        links.select("lower", F.col("lower").alias("component")).distinct())
