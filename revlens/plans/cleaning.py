"""Jobs that clean landed reviews and account for what cleaning removes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning as ops
from ..schema import CLEANED_COLUMNS, CLEANED_SCHEMA
from ..session import fresh_dir
from ..sources import tables
from ..sources.sinks import write_by_source_file, write_table


def cleaned_reviews(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned review rows as a lazy plan over the landed table."""
    return ops.clean_reviews(tables.landed_reviews(spark, root))


def clean_landed_reviews(spark: SparkSession, root: str, dest: str | None = None, resume: bool = False) -> DataFrame:
    """Clean every landed review into one Parquet partition per source file.

    The destination must not exist unless ``resume`` continues an interrupted
    run, in which case only files not yet completely written are redone.
    Returns the written table.
    """
    dest = dest or fresh_dir(spark, "cleaned_reviews")
    landed = tables.landed_reviews(spark, root)
    write_by_source_file(ops.clean_reviews_for_write(landed), dest, files=landed.select("source_file"), resume=resume)
    return spark.read.schema(CLEANED_SCHEMA).parquet(dest).select(*CLEANED_COLUMNS, "source_file")


def dedupe_across_files(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned reviews with copies removed across all files instead of within each."""
    return ops.clean_reviews(tables.landed_reviews(spark, root), within_file=False)


def dedupe_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per file, every row cleaning drops: missing rating or body, or a copy."""
    return ops.dedupe_audit(tables.landed_reviews(spark, root))


def cross_file_copies(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned reviews that survive in more than one source file."""
    return ops.cross_file_copies(cleaned_reviews(spark, root))


def non_ascii_share_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Per file, how much review text carries characters cleaning deletes."""
    return ops.non_ascii_share_by_file(tables.landed_reviews(spark, root))


def quarantine_invalid_reviews(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Set aside landed rows that break a field rule, with the rules broken.

    Failing rows go to a quarantine table and passing rows, unchanged, to a
    valid table, both under ``dest``. Returns the quarantine table.
    """
    dest = dest or fresh_dir(spark, "review_quarantine")
    landed = tables.landed_reviews(spark, root)
    flagged = ops.invalid_review_reasons(landed)
    write_table(flagged.where(F.size("reasons") > 0).select("source_file", "review_id", "landed_at", "reasons"), f"{dest}/quarantine")
    write_table(flagged.where(F.size("reasons") == 0).drop("reasons"), f"{dest}/valid")
    return spark.read.parquet(f"{dest}/quarantine")
