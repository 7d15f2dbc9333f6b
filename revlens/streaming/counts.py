"""Running counts of landed reviews per source file and rating."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parse import to_number
from ..session import path_exists


def rating_counts(landed: DataFrame) -> DataFrame:
    """Streaming aggregate: reviews and latest landing per (source_file, rating)."""
    return landed.groupBy("source_file", to_number("star_rating").alias("rating")).agg(
        F.count(F.lit(1)).alias("reviews"), F.max("landed_at").alias("last_landed_at")
    )


def epoch_writer(dest: str):
    """foreachBatch writer that stores each batch's full table under its batch id;
    a replayed batch overwrites the same folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{dest}/epoch={batch_id:012d}")

    return write


def latest_epoch(spark: SparkSession, dest: str) -> str | None:
    """Folder of the newest complete batch table under ``dest``."""
    if not path_exists(spark, dest):
        return None
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(dest)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(path) if s.getPath().getName().startswith("epoch=")]
    complete = [n for n in sorted(names) if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{dest}/{n}/_SUCCESS"))]
    return f"{dest}/{complete[-1]}" if complete else None
