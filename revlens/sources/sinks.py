"""Writers for cleaned and derived tables.

``write_by_source_file`` makes the cleaning output restartable: the
destination holds one Parquet partition per source file plus a small progress
log of files completely written. A fresh run refuses an existing
destination; a resumed run skips the logged files and rewrites only the
partitions of the others (dynamic partition overwrite), so a stop at any
point loses and repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import fresh_dir, path_exists

PROGRESS_FOLDER = "_completed_files"
FILES_AT_ONCE = 16
# Every group of files reads the input again, so many files make larger groups.
MOST_GROUPS = 4
PROGRESS_SCHEMA = T.StructType([T.StructField("source_file", T.StringType())])


def completed_files(spark: SparkSession, dest: str) -> DataFrame:
    """Source files whose partitions were completely written to ``dest``."""
    path = f"{dest}/{PROGRESS_FOLDER}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], PROGRESS_SCHEMA)
    return spark.read.schema(PROGRESS_SCHEMA).json(path)


def write_by_source_file(
    df: DataFrame,
    dest: str,
    files: DataFrame,
    resume: bool = False,
    partition_col: str = "source_file",
    files_at_once: int | None = None,
) -> None:
    """Write ``df`` as Parquet partitioned by ``partition_col`` and log the files done.

    Files are written and logged ``files_at_once`` at a time, or by default 16 or a
    quarter of them, whichever is more. A run that is stopped loses no more than one
    group, and the input is read four times at most, however many files it has.

    ``files`` lists every source file the input covers (one column named like
    ``partition_col``); files whose rows are all dropped are logged too.
    """
    spark = df.sparkSession
    if path_exists(spark, dest) and not resume:
        raise FileExistsError(f"destination already exists: {dest}")
    # Both lists hold at most one name per source file.
    done = {r[0] for r in completed_files(spark, dest).collect()} if resume else set()
    names = sorted({r[0] for r in files.select(partition_col).distinct().collect()} - done)
    files_at_once = files_at_once or max(FILES_AT_ONCE, -(-len(names) // MOST_GROUPS))
    for at in range(0, max(1, len(names)), files_at_once):
        group = names[at : at + files_at_once]
        (
            df.where(F.col(partition_col).isin(group)).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition_col)
            .parquet(dest)
        )
        spark.createDataFrame([(n,) for n in group], PROGRESS_SCHEMA).coalesce(1).write.mode("append").json(
            f"{dest}/{PROGRESS_FOLDER}"
        )


def write_table(df: DataFrame, dest: str, partition_by=None, mode: str = "errorifexists") -> str:
    """Write ``df`` as Parquet; by default fail when ``dest`` exists."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(dest)
    return dest


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to shared storage and read back: nothing behind it is
    computed again, and Spark knows its size."""
    return df.sparkSession.read.schema(df.schema).parquet(write_table(df, fresh_dir(df.sparkSession, name)))
