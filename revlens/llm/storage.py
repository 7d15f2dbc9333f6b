"""Tables written between steps of one job, in storage every executor shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the checkpoint folder and read it back.

    The result has no lineage behind it, survives lost executors, and carries
    a known size, from which Spark decides whether it may be broadcast.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def set_aside(df: DataFrame, names) -> tuple[DataFrame, dict]:
    """``df`` with copies of the columns called like one of ``names``, which a job
    uses for itself, and the mapping that gives the copies their names back."""
    taken, back = {c.lower() for c in df.columns} | set(names), {}
    for column in df.columns:
        if column.lower() in names:
            free = column
            while free.lower() in taken:
                free = f"_{free}"
            taken.add(free.lower())
            back[free] = column
    return (df.withColumns({free: df[column] for free, column in back.items()}) if back else df), back


def read_documents(spark: SparkSession, root: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
