"""Nearest neighbours along shifted Hilbert curves.

Vectors are projected to a few dimensions and ordered along several Hilbert
curves, each with its own projection and shift. Every curve is cut into blocks
of equal size. A query is compared exactly with the blocks around its own place
on each curve, and the best of all curves are merged. How many blocks that
takes is measured on a bounded sample.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package
from .storage import stored

CURVES = 4
PROJECTED = 3
BITS = 10
SAMPLE = 4096
SAMPLE_QUERIES = 512
RECALL = 0.97
MAX_BLOCK = 50_000


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places along the Hilbert curve of integer points (rows) of ``bits`` bits.

    Walks the bits from the top: the curve's orientation in a cell follows from
    the cells above it, kept as the reflection and exchange of the axes.
    """
    axes = [c.astype(np.int64) for c in cells.T.copy()]
    size = len(axes)
    for bit in range(bits - 1, 0, -1):
        high, low = 1 << bit, (1 << bit) - 1
        for i in range(size):
            flip = (axes[i] & high) != 0
            swap = np.where(flip, 0, (axes[0] ^ axes[i]) & low)
            axes[0] = np.where(flip, axes[0] ^ low, axes[0] ^ swap)
            axes[i] = axes[i] ^ swap
    for i in range(1, size):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        turn = np.where((axes[-1] & (1 << bit)) != 0, turn ^ ((1 << bit) - 1), turn)
    key = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for a in axes:
            key = key << 1 | ((a ^ turn) >> bit) & 1
    return key


@dataclass
class Curves:
    """Projections, their centres and spreads, and the curves' shifts."""

    projections: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, vectors: np.ndarray, curves: int = CURVES, seed: int = 5) -> Curves:
        draw = np.random.default_rng(seed)
        projections = draw.normal(size=(vectors.shape[1], curves * PROJECTED))
        flat = vectors @ projections
        return cls(projections, flat.mean(axis=0), flat.std(axis=0) + 1e-12, draw.random(curves * PROJECTED))

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """One key for each vector (row) and curve (column)."""
        flat = (vectors @ self.projections - self.centre) / self.spread
        cells = np.clip((flat + 4 + self.shifts) / 9, 0, 1 - 1e-9) * (1 << BITS)
        cells = cells.astype(np.int64).reshape(len(vectors), -1, PROJECTED)
        return np.stack([hilbert_keys(cells[:, c], BITS) for c in range(cells.shape[1])], axis=1)


def _around(block: np.ndarray, width: int, blocks: int) -> np.ndarray:
    """The first of ``width`` blocks around each block, shifted to stay inside."""
    return np.clip(block - width // 2, 0, blocks - width)


def blocks_needed(sample: np.ndarray, curves: Curves, blocks: int, k: int, total: int) -> int:
    """Fewest blocks around a query that find ``RECALL`` of its neighbours in
    the sample, whose number follows the sample's share of all vectors."""
    keys = curves.keys(sample)
    place = np.argsort(np.argsort(keys, axis=0, kind="stable"), axis=0) * blocks // len(sample)
    asked = np.arange(min(SAMPLE_QUERIES, len(sample)))
    near = sample[asked] @ sample.T
    near[asked, asked] = -np.inf
    k = min(len(sample) - 1, max(3, round(k * len(sample) / total)))
    if k < 1:
        return blocks
    best = np.argsort(-near, axis=1)[:, :k]
    for width in range(1, blocks):
        first = _around(place[asked], width, blocks)[:, None, :]
        found = ((place[best] >= first) & (place[best] < first + width)).any(axis=2)
        if found.mean() >= RECALL:
            return width
    return blocks


def usable(vector: Column) -> Column:
    """Not null, not zero, and all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def _best(vectors: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """Exact best ``k`` vectors of one block for each query."""
    kept = []
    if len(vectors) and len(queries):
        ids = vectors["vec_id"].to_numpy()
        rows = np.array(vectors["vector"].tolist(), np.float64)
        for at in range(0, len(queries), 512):
            part = queries.iloc[at : at + 512]
            asked = np.array(part["vector"].tolist(), np.float64)
            near = asked @ rows.T
            cut = np.partition(near, -k, axis=1)[:, -k] if k < len(ids) else near.min(axis=1)
            q, v = np.nonzero(near >= cut[:, None] - 1e-9 * (1 + np.abs(cut[:, None])))
            # Summed row by row, so that equal vectors have equal scores.
            score = (asked[q] * rows[v]).sum(axis=1)
            order = np.lexsort((ids[v], -score, q))
            q, v, score = q[order], v[order], score[order]
            place = np.arange(len(q)) - np.searchsorted(q, q)
            best = place < k
            kept.append(pd.DataFrame({"query_id": part["vec_id"].to_numpy()[q[best]], "vec_id": ids[v[best]], "score": score[best]}))
    return pd.concat(kept) if kept else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest(index: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors of ``index`` with the largest inner product with each query.

    Columns query_id, rank (from 1), vec_id and score; ties go to the smaller
    id, and a row is no neighbour of its own id. Vectors that are null, zero or
    not finite take no part. Vectors are compared with those of their length. Copies
    of one vector are searched once and are represented by their k + 1 smallest
    ids, more than which no answer can hold.
    """
    spark = index.sparkSession
    ship_package(spark)
    narrow = lambda df: df.where(usable(F.col(vector)) & F.col(key).isNotNull()).select(F.col(key).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    index, queries = narrow(index), narrow(queries)
    lengths = [r[0] for r in index.select(F.size("vector")).distinct().collect()]
    found = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    for length in sorted(lengths):
        same = F.size("vector") == length
        found = found.union(_nearest(index.where(same), queries.where(same), k))
    return found


def _nearest(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``nearest`` for columns vec_id and vector, all of one length."""
    copies = Window.partitionBy("vector").orderBy("vec_id")
    index = stored(index.distinct().withColumn("n", F.row_number().over(copies)).where(F.col("n") <= k + 1).drop("n"), "vectors")
    queries = stored(queries.distinct(), "queries")
    asked = stored(queries.groupBy("vector").agg(F.min("vec_id").alias("vec_id")), "asked")

    total = index.count()
    sample = np.array([r.vector for r in index.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()])
    blocks = max(1, min(16, total // 64), total // MAX_BLOCK)
    curves = Curves.fit(sample)
    width = blocks_needed(sample, curves, blocks, k, total)
    number = CURVES

    @F.pandas_udf("array<long>")
    def places(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(curves.keys(np.array(vectors.tolist(), np.float64))))

    keyed = stored(index.withColumn("keys", places("vector")), "keys")
    steps = [i / blocks for i in range(1, blocks)] or [0.5]
    bounds = keyed.select(*[F.percentile_approx(F.col("keys")[c], steps, 100 * blocks) for c in range(number)]).first()
    bounds = [np.array(b if blocks > 1 else [], np.int64) for b in bounds]
    # Queries that meet in one block are divided so that a task holds few.
    parts = 1 + asked.count() * width // blocks // MAX_BLOCK

    def spread(around: bool):
        def run(frames):
            for f in frames:
                keys = np.array(f["keys"].tolist(), np.int64).reshape(len(f), number)
                for c in range(number):
                    block = np.searchsorted(bounds[c], keys[:, c])
                    first = _around(block, width, blocks) if around else block
                    for step in range(width if around else parts):
                        out = f[["vec_id", "vector"]].assign(curve=c, block=first + step if around else block)
                        yield out.assign(part=f["vec_id"] % parts if around else step)
        return run

    kind = "vec_id long, vector array<double>, curve int, block int, part int"
    cells = ["curve", "block", "part"]
    held = keyed.mapInPandas(spread(False), kind).groupBy(*cells)
    wanted = asked.withColumn("keys", places("vector")).mapInPandas(spread(True), kind).groupBy(*cells)
    found = held.cogroup(wanted).applyInPandas(lambda v, q: _best(v, q, k + 1), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    top = found.distinct().withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
    lists = top.groupBy("query_id").agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id"))).alias("near"))
    lists = stored(lists.join(asked.withColumnRenamed("vec_id", "query_id"), "query_id").select("vector", "near"), "near")
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    answers = queries.withColumnRenamed("vec_id", "query_id").join(lists, "vector").select("query_id", F.posexplode(others).alias("at", "x"))
    return answers.select("query_id", (F.col("at") + 1).alias("rank"), F.col("x.vec_id").alias("vec_id"), (-F.col("x.far")).alias("score"))
