"""Mine hard negatives: unlike rows that score nearly as high as like ones.

Blocks of anchors meet blocks of rows and keep what can still count. What they
keep is dealt out by anchor and sorted by falling score in the shuffle, so that
one pass over the stream opens a window at every positive and gives it the
negatives that follow. No anchor's rows are ever gathered.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.rdd import portable_hash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package
from .storage import stored

ROWS_A_BLOCK = 20_000
ANCHORS_A_BLOCK = 20_000
# Scores of one step of a task.
CELLS = 4_000_000
SCALE = 256
LARGEST = 1 << 28


def _matrix(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _scores(anchors: pa.Table, rows: pa.Table):
    """For each anchor in turn, its scores with all rows."""
    a, b = _matrix(anchors), _matrix(rows)
    # Doubles hold integers up to 2^53 exactly.
    if float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2**53:
        a, b = a.astype(np.float64), b.astype(np.float64)
    step = max(1, CELLS // len(b))
    for at in range(0, len(a), step):
        yield from (a[at : at + step] @ b.T).astype(np.int64)


def _first(places: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` of ``places`` with the highest scores; ties go to smaller ids."""
    if len(places) > k:
        near = scores[places]
        places = places[near >= np.partition(near, -k)[-k]]
    return places[np.lexsort((ids[places], -scores[places]))[:k]]


def _table(anchor, row, score) -> pa.Table:
    return pa.table({"anchor_id": pa.array(anchor, pa.int64()), "row_id": pa.array(row, pa.int64()), "score": pa.array(score, pa.int64())})


def _meet(anchors: DataFrame, rows: DataFrame, choose) -> DataFrame:
    """The rows whose places ``choose(anchor, ids, labels, scores)`` returns for each
    anchor, in every block of anchors and rows of one length."""
    many, few = 1 + rows.count() // ROWS_A_BLOCK, 1 + anchors.count() // ANCHORS_A_BLOCK
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ["length", "row_block", "anchor_block"]
    rows = rows.withColumns({"length": F.size("vector"), "row_block": block(many)}).withColumn("anchor_block", every(few))
    anchors = anchors.withColumns({"length": F.size("vector"), "anchor_block": block(few)}).withColumn("row_block", every(many))

    def run(own: pa.Table, other: pa.Table) -> pa.Table:
        if not len(own) or not len(other):
            return _table([], [], [])
        ids, labels = other["id"].to_numpy(), other["label"].to_numpy()
        found = []
        for anchor, scores in zip(own.drop_columns("vector").to_pylist(), _scores(own, other)):
            places = choose(anchor, ids, labels, scores)
            found.append((np.full(len(places), anchor["id"]), ids[places], scores[places]))
        return _table(*map(np.concatenate, zip(*found)))

    return anchors.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(run, "anchor_id long, row_id long, score long")


def windows(records, take: int, low: int):
    """Negatives for each positive of each anchor, from one sorted stream.

    A record is (anchor, minus score, whether negative, id). Per anchor, only
    its open windows are held.
    """
    anchor, opened = None, []
    for own, minus, negative, row in records:
        if own != anchor:
            anchor, opened = own, []
        if not negative:
            opened.append([row, -minus, 0])
            continue
        opened = [w for w in opened if w[2] < take and -100 * minus >= low * w[1]]
        for w in opened:
            w[2] += 1
            yield own, w[0], w[2], row, w[1], -minus


def mine(
    rows: DataFrame, anchors: Column, key: str = "vec_id", label: str = "label", vector: str = "embedding",
    positives: int = 5, negatives: int = 5, low: int = 80,
) -> DataFrame:
    """Columns anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Components are scaled by 256 and rounded down, and a score is the integer
    inner product with the anchor. An anchor's positives are the ``positives``
    other rows of its label with the highest scores; the negatives of each are
    the first ``negatives`` rows of other labels from its score down to ``low``
    per cent of it. Ties go to the smaller id.

    Rows whose key, label or vector is null, or with a component that is null,
    not finite, or 2^20 or more in size, take no part. Only vectors of equal
    length are compared. Of rows that share a key one takes part, that with the
    least label, then vector.
    """
    spark = rows.sparkSession
    ship_package(spark)
    scaled = F.transform(F.col(vector).cast("array<double>"), lambda x: F.when(F.abs(x) < LARGEST // SCALE, F.floor(x * SCALE)))
    rows = rows.select(F.col(key).alias("id"), F.col(label).cast("long").alias("label"), scaled.alias("vector"), anchors.alias("anchor"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull()) & (F.size("vector") > 0))
    rows = stored(rows.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("r")).select("id", "r.*"), "vectors")
    asked = stored(rows.where("anchor").drop("anchor"), "anchors")
    rows = rows.drop("anchor")

    def alike(anchor, ids, labels, scores):
        like = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["id"]))
        return _first(like, scores, ids, positives)

    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "row_id")
    like = stored(_meet(asked, rows, alike).withColumn("n", F.row_number().over(order)).where(F.col("n") <= positives).drop("n"), "positives")

    def unlike(anchor, ids, labels, scores):
        ends = {top: -(-low * top // 100) for top in anchor["tops"]}
        # Each window looks only at the rows that reach one of them.
        near = np.flatnonzero((labels != anchor["label"]) & (scores >= min(ends.values())))
        reached = scores[near]
        return np.unique(np.concatenate([_first(near[(reached <= top) & (reached >= end)], scores, ids, negatives) for top, end in ends.items()]))

    tops = like.groupBy("anchor_id").agg(F.collect_set("score").alias("tops"))
    near = _meet(asked.join(tops, asked.id == tops.anchor_id).drop("anchor_id"), rows, unlike)
    packed = like.select("anchor_id", -F.col("score"), F.lit(False), "row_id").union(near.select("anchor_id", -F.col("score"), F.lit(True), "row_id"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = packed.rdd.map(lambda r: (tuple(r), None)).repartitionAndSortWithinPartitions(parts, lambda k: portable_hash(k[0]))
    found = ordered.mapPartitions(lambda part: windows((k for k, _ in part), negatives, low))
    return spark.createDataFrame(found, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
