"""The manifest of expected review files, and scans limited to it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ordered import join_small
from .tsv import list_data_files


def manifest_coverage(manifest: DataFrame, landed: DataFrame) -> DataFrame:
    """One row per file name listed or landed: manifest entries, first position,
    landed rows and status ('ok', 'missing' or 'unlisted')."""
    listed = manifest.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("int").alias("manifest_entries"),
        F.min("position").cast("int").alias("first_position"),
    )
    arrived = landed.groupBy(F.col("source_file").alias("file_name")).agg(F.count(F.lit(1)).alias("landed_rows"))
    status = (
        F.when(F.col("manifest_entries").isNull(), F.lit("unlisted"))
        .when(F.col("landed_rows").isNull(), F.lit("missing"))
        .otherwise(F.lit("ok"))
    )
    return listed.join(arrived, "file_name", "full").select(
        "file_name",
        F.coalesce("manifest_entries", F.lit(0)).cast("int").alias("manifest_entries"),
        "first_position",
        F.coalesce("landed_rows", F.lit(0)).cast("bigint").alias("landed_rows"),
        status.alias("status"),
    )


def listed_files_only(landed: DataFrame, manifest: DataFrame) -> DataFrame:
    """Landed rows of files the manifest lists; rows of unlisted files are not read on."""
    names = manifest.select(F.col("file_name").alias("source_file")).distinct()
    return join_small(landed, names, "source_file", "left_semi")


def read_manifest_json(spark, path: str) -> DataFrame:
    """A manifest stored as a JSON array of file names, as (position, file_name)
    with 1-based positions. The manifest is one small document."""
    doc = spark.read.text(path, wholetext=True)
    return doc.select(
        F.posexplode(F.from_json("value", "array<string>")).alias("pos", "file_name")
    ).select((F.col("pos") + 1).cast("int").alias("position"), "file_name")


def listed_paths(spark, folder: str, manifest: DataFrame) -> list[str]:
    """Paths under ``folder`` of the files the manifest lists that exist there;
    one name per listed file, so the list is as long as the manifest."""
    names = {r[0] for r in manifest.select("file_name").distinct().collect()}
    return [p for p in list_data_files(spark, folder) if p.rsplit("/", 1)[-1] in names]
