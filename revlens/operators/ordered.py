"""Order-dependent building blocks that stay distributed.

Running totals and top-k lists tend to be written with a window that has no
partition key, which sends every row to one task. The helpers here split the
work first: running totals are computed inside ranges of the order key and
shifted by the totals of earlier ranges; top-k lists are cut within
hash buckets before the final ranking, so the last step sees at most
``spread * k`` rows per group.

``join_small`` and the running-total helpers run small preparatory jobs when
called (the small side and the ordered rows are stored),
so the returned plan reads stored, bounded inputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import fresh_dir


def scalar(df: DataFrame):
    """The single value of a one-row, one-column aggregate."""
    row = df.first()
    return None if row is None else row[0]


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join ``big`` with a table expected to be smaller.

    The small side is stored first, so Spark knows its size when it plans the
    join, and broadcasts it exactly when its own threshold allows.
    """
    spark = small.sparkSession
    path = fresh_dir(spark, "join")
    small.write.parquet(path)
    return big.join(spark.read.schema(small.schema).parquet(path), on, how)


def _in_ranges(df: DataFrame, columns, ranges: int | None) -> DataFrame:
    """``df`` stored in sorted order of ``columns``, cut into ranges, with the number of
    each row's range in ``_range``. Spark sizes the ranges unless told how many."""
    dealt = df.repartitionByRange(*([ranges] if ranges else []), *columns)
    path = fresh_dir(df.sparkSession, "ranges")
    dealt.withColumn("_range", F.spark_partition_id()).write.parquet(path)
    return df.sparkSession.read.schema(T.StructType([*df.schema.fields, T.StructField("_range", T.IntegerType())])).parquet(path)


def prefix_sums(df: DataFrame, group_cols, order_col: str, value_cols, ranges: int | None = None) -> DataFrame:
    """Add ``<v>_before``: the sum of ``v`` over rows of the same group with a
    smaller ``order_col``. Rows must be distinct per (group, order value).

    A parallel scan: rows are dealt out by ranges of group and order value, the
    totals of earlier ranges give each range its offset, and a window runs
    only within one range, so no task holds a whole group.
    """
    group_cols = list(group_cols)
    d = _in_ranges(df, [*group_cols, order_col], ranges)
    totals = d.groupBy(*group_cols, "_range").agg(*[F.sum(v).alias(v) for v in value_cols])
    earlier = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group_cols, "_range", *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_off_{v}") for v in value_cols])
    d = join_small(d, offsets, [*group_cols, "_range"])
    before = Window.partitionBy(*group_cols, "_range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    sums = {f"{v}_before": F.col(f"_off_{v}") + F.coalesce(F.sum(v).over(before), F.lit(0)) for v in value_cols}
    return d.withColumns(sums).drop("_range", *[f"_off_{v}" for v in value_cols])


def prefix_max(df: DataFrame, order_col: str, value_col: str, out_col: str, ranges: int | None = None) -> DataFrame:
    """Add ``out_col``: the greatest ``value_col`` over rows with a strictly smaller
    ``order_col`` (null if none). Rows must be distinct per order value."""
    d = _in_ranges(df, [order_col], ranges)
    totals = d.groupBy("_range").agg(F.max(value_col).alias("_most"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row a range
    d = join_small(d, totals.select("_range", F.max("_most").over(earlier).alias("_off")), ["_range"])
    before = Window.partitionBy("_range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    # greatest() skips nulls.
    return d.withColumn(out_col, F.greatest("_off", F.max(value_col).over(before))).drop("_range", "_off")


def top_k(
    df: DataFrame,
    k: int,
    order_by: list[Column],
    partition_by=(),
    spread_key: str | None = None,
    spread: int = 1024,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows per partition group in ``order_by`` order, ranked 1..k.

    When ``spread_key`` names a column that differs between candidates, a first
    cut keeps the top ``k`` within ``spread`` hash buckets of it; the exact
    top ``k`` of a group is always among those survivors.
    """
    partition_by = list(partition_by)
    if spread_key is not None:
        bucket = F.pmod(F.xxhash64(spread_key), F.lit(spread))
        w1 = Window.partitionBy(*partition_by, bucket).orderBy(*order_by)
        df = df.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k).drop("_r1")
    w2 = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= k)
