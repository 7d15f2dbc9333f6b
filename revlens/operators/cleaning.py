"""Cleaning landed reviews, and the audits around it.

Cleaning keeps ten modelling columns plus ``source_file``, parses ratings,
votes and dates, deletes non-ASCII characters from headline and body, drops
rows without a rating or body, and removes exact copies within each file.
Identifiers are dropped before deduplication, so identical reviews by
different customers collapse, while copies in different files survive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.keys import content_digest, row_key
from ..functions.parse import is_digits, to_date_strict, to_int, to_number
from ..functions.text import WORD, has_non_ascii, only_non_ascii, strip_non_ascii
from ..schema import CLEANED_COLUMNS


def parse_landed(landed: DataFrame) -> DataFrame:
    """Typed, ASCII-stripped cleaned columns of every landed row (no rows dropped)."""
    return landed.select(
        F.col("marketplace"),
        F.col("product_title"),
        F.col("product_category"),
        to_number("star_rating").alias("star_rating"),
        to_int("helpful_votes").alias("helpful_votes"),
        to_int("total_votes").alias("total_votes"),
        F.col("verified_purchase"),
        strip_non_ascii("review_headline").alias("review_headline"),
        strip_non_ascii("review_body").alias("review_body"),
        to_date_strict("review_date").alias("review_date"),
        F.col("source_file"),
    )


def drop_missing(df: DataFrame, required=("star_rating", "review_body")) -> DataFrame:
    """Drop rows where any required column is null; empty strings survive."""
    return df.na.drop(subset=list(required))


def clean_reviews(landed: DataFrame, within_file: bool = True) -> DataFrame:
    """Parse, strip, drop incomplete rows and remove exact copies.

    With ``within_file`` (the cleaning job) copies are removed per source file
    and ``source_file`` is kept; without it copies are removed across the whole
    table and ``source_file`` is not returned.
    """
    parsed = drop_missing(parse_landed(landed))
    if within_file:
        return parsed.dropDuplicates()
    return parsed.select(*CLEANED_COLUMNS).dropDuplicates()


def clean_reviews_for_write(landed: DataFrame) -> DataFrame:
    """The cleaned rows, gathered by source file for a partitioned write.

    Copies are removed first, so a common review costs one row a task. The
    rebalance then gives each task few files and splits large ones by size.
    """
    return clean_reviews(landed).hint("rebalance", "source_file")


def measure_reviews(landed: DataFrame, **measures: Column) -> DataFrame:
    """The cleaned reviews with ``measures`` added, for reports.

    Copies are told by a digest of the row, and measures are taken before they
    are removed. A report that reads no review text then shuffles none.
    """
    keyed = drop_missing(parse_landed(landed)).withColumns({**measures, "_digest": content_digest(CLEANED_COLUMNS)})
    return keyed.dropDuplicates(["source_file", "_digest"]).drop("_digest")


def with_row_key(cleaned: DataFrame, name: str = "row_key") -> DataFrame:
    """Add the content key of the ten cleaned columns."""
    return cleaned.withColumn(name, row_key(CLEANED_COLUMNS))


def dedupe_audit(landed: DataFrame) -> DataFrame:
    """Per source file: landed rows, rows left after parsing and the null filter,
    distinct cleaned rows, and how many rows each step dropped."""
    parsed = parse_landed(landed)
    complete = F.col("star_rating").isNotNull() & F.col("review_body").isNotNull()
    landed_counts = parsed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("landed_rows"),
        F.count_if(complete).alias("parsed_rows"),
    )
    cleaned_counts = (
        drop_missing(parsed).dropDuplicates().groupBy("source_file").agg(F.count(F.lit(1)).alias("cleaned_rows"))
    )
    return (
        landed_counts.join(cleaned_counts, "source_file", "left")
        .select(
            "source_file",
            "landed_rows",
            "parsed_rows",
            F.coalesce("cleaned_rows", F.lit(0)).cast("bigint").alias("cleaned_rows"),
        )
        .withColumn("dropped_missing", F.col("landed_rows") - F.col("parsed_rows"))
        .withColumn("dropped_duplicates", F.col("parsed_rows") - F.col("cleaned_rows"))
    )


def cross_file_copies(cleaned: DataFrame) -> DataFrame:
    """Cleaned reviews that survive in two or more source files, named by row key."""
    keyed = with_row_key(cleaned)
    return (
        keyed.groupBy("row_key")
        .agg(
            F.count_distinct("source_file").alias("file_count"),
            F.sort_array(F.collect_set("source_file")).alias("files"),
            F.first("star_rating").alias("star_rating"),
            F.first("review_date").alias("review_date"),
        )
        .where(F.col("file_count") >= 2)
    )


def _digits_greater(a: str, b: str):
    """a > b for non-negative integers written in digits, of any length: without
    leading zeros, the longer number is larger, and equal lengths compare as text."""
    x = F.regexp_replace(F.col(a), "^0+", "")
    y = F.regexp_replace(F.col(b), "^0+", "")
    return (F.length(x) > F.length(y)) | ((F.length(x) == F.length(y)) & (x > y))


# Validation rules, in the order their codes are reported.
RULE_CODES = ["rating", "date", "votes", "helpful_gt_total", "flag", "body"]


def invalid_review_reasons(landed: DataFrame) -> DataFrame:
    """Every landed row with ``reasons``: the codes of the field rules it breaks."""
    rating = to_number("star_rating")
    helpful_ok = is_digits("helpful_votes")
    total_ok = is_digits("total_votes")
    failures = {
        "rating": ~F.coalesce(rating.between(1.0, 5.0), F.lit(False)),
        "date": to_date_strict("review_date").isNull(),
        "votes": ~(helpful_ok & total_ok),
        "helpful_gt_total": helpful_ok & total_ok & _digits_greater("helpful_votes", "total_votes"),
        "flag": ~(F.coalesce(F.col("vine").isin("Y", "N"), F.lit(False)) & F.coalesce(F.col("verified_purchase").isin("Y", "N"), F.lit(False))),
        "body": ~F.coalesce(F.col("review_body").rlike(WORD), F.lit(False)),
    }
    reasons = F.filter(
        F.array(*[F.when(failures[code], F.lit(code)) for code in RULE_CODES]),
        lambda x: x.isNotNull(),
    )
    return landed.withColumn("reasons", reasons)


def quarantine_invalid_reviews(landed: DataFrame) -> DataFrame:
    """Landed rows failing at least one rule, with the broken rule codes."""
    return (
        invalid_review_reasons(landed)
        .where(F.size("reasons") > 0)
        .select("source_file", "review_id", "landed_at", "reasons")
    )


def valid_reviews(landed: DataFrame) -> DataFrame:
    """Landed rows that break no rule, passed on unchanged."""
    return invalid_review_reasons(landed).where(F.size("reasons") == 0).drop("reasons")


def non_ascii_share_by_file(landed: DataFrame) -> DataFrame:
    """Per file: rows whose headline or body holds non-ASCII characters, and bodies cleaning empties."""
    head = has_non_ascii("review_headline")
    body = has_non_ascii("review_body")
    return landed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(head).alias("non_ascii_headlines"),
        F.count_if(body).alias("non_ascii_bodies"),
        F.count_if(only_non_ascii("review_body")).alias("emptied_bodies"),
        (F.count_if(head | body) / F.count(F.lit(1))).alias("non_ascii_share"),
    )
