"""Connected components of a table of links, by alternating star contraction.

Each pass points every node at the smallest neighbour it knows: first its
larger neighbours, then itself and its smaller ones. Passes are stored tables,
so no plan grows, and stop when a pass changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def _signature(edges: DataFrame):
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root``, the smallest node reachable, for every
    linked node but the roots themselves.

    ``links`` has two columns of one orderable type, without nulls; direction,
    repeats and links of a node to itself don't matter.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct()
    edges = stored(edges, "components")
    before = _signature(edges)
    while before[0]:
        both = edges.union(edges.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("_m")).withColumn("_m", F.least("node", "_m"))
        large = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("_m").alias("root")).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("_m"))
        small = large.join(least, "node").select(F.col("root").alias("node"), F.col("_m").alias("root")).where("node != root")
        edges = stored(small.union(least.select("node", F.col("_m").alias("root"))).distinct(), "components")
        after = _signature(edges)
        if after == before:
            break
        before = after
    return edges
