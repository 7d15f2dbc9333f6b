"""Read the review workload's tables from a folder of Parquet datasets.

Each table lives at ``<root>/<name>.parquet``. ``root`` may be any URI the
session can read. Reads declare no schema inference and leave column pruning
and filter pushdown to the optimizer.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import LANDED_SCHEMA


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def table_version(spark: SparkSession, root: str, *names: str) -> str:
    """A short name for what the tables hold now, from their files' names, sizes
    and times, none of which is opened. It changes when files land or are replaced."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load([table_path(root, n) for n in names])
    state = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return hashlib.sha256(str(tuple(files.agg(F.count("*"), F.sum(state)).first())).encode()).hexdigest()[:16]


def landed_reviews(spark: SparkSession, root: str) -> DataFrame:
    """One row per landed line of a review file, all review columns as strings.

    Columns are read by name against the fixed landed schema, so extra or
    reordered columns in the stored files do not matter and nothing is inferred.
    """
    return spark.read.schema(LANDED_SCHEMA).parquet(table_path(root, "landed_reviews"))


def landing_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landing_lines")


def review_archives(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "review_archives")


def file_manifest(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "file_manifest")


def sentiment_lexicon(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sentiment_lexicon")


def prediction_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "prediction_log")


def scan_prefix(spark: SparkSession, root: str, glob: str = "*", fmt: str = "parquet", **options) -> DataFrame:
    """Every file under ``root`` (recursively) whose name matches ``glob``, read
    with format ``fmt``; each row carries ``source_file``: the value its folder names
    (``source_file=<value>``, as the cleaned tables are stored), else its file's name."""
    reader = spark.read.format(fmt).option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
    for key, value in options.items():
        reader = reader.option(key, value)
    df = reader.load(root)
    folder = F.regexp_extract(F.col("_metadata.file_path"), "/source_file=([^/]+)/", 1)
    # Folder names escape special characters twice: in the name and in the path.
    named = F.url_decode(F.url_decode(F.replace(folder, F.lit("+"), F.lit("%252B"))))
    return df.withColumn("source_file", F.when(folder != "", named).otherwise(F.col("_metadata.file_name")))


def union_sources(dfs) -> DataFrame:
    """Bag union of tables by column name; copies in different sources survive."""
    dfs = list(dfs)
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
