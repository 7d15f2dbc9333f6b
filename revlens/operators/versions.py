"""Review identities across landings: current versions, repeats, products and reviewers.

A review id can land several times (re-landed copies, newer vote counts).
The current version of a review is the row with the latest ``landed_at``;
ties go to the smallest ``source_file`` and then to the smallest remaining
columns, so the choice is a pure function of the rows and merging batches in
any order gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parse import flag_strict, to_date_strict, to_number
from ..schema import REVIEW_COLUMNS
from .ordered import top_k

LANDED_OUTPUT = ["review_id"] + [c for c in REVIEW_COLUMNS if c != "review_id"] + ["source_file", "landed_at"]


def _version_order_key(versions_col: str | None = None):
    """Struct whose minimum is the current version: newest landing first, then
    smallest source file, then smallest other columns (nulls first)."""
    others = [c for c in REVIEW_COLUMNS if c != "review_id"]
    return F.struct(
        (-F.unix_micros("landed_at")).alias("_newest"),
        F.col("source_file"),
        *[F.col(c) for c in others],
        F.col("landed_at"),
    )


def latest_review_versions(landed: DataFrame) -> DataFrame:
    """One current row per non-null review_id, with ``versions``: rows carrying it.

    A single aggregation with partial pre-aggregation: every task reduces its
    rows to one candidate per id before the shuffle.
    """
    return (
        landed.where(F.col("review_id").isNotNull())
        .groupBy("review_id")
        .agg(F.min(_version_order_key()).alias("_v"), F.count(F.lit(1)).alias("versions"))
        .select("review_id", *[F.col(f"_v.{c}").alias(c) for c in LANDED_OUTPUT[1:]], "versions")
    )


def merge_review_versions(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` landed rows into a table of current versions.

    A stored row is replaced only by a newer landing; ``versions`` adds up.
    The result equals ``latest_review_versions`` over all rows seen so far.
    """
    cur = current.select(*LANDED_OUTPUT, "versions")
    inc = incoming.where(F.col("review_id").isNotNull()).select(*LANDED_OUTPUT, F.lit(1).cast("bigint").alias("versions"))
    return (
        cur.unionByName(inc)
        .groupBy("review_id")
        .agg(F.min(_version_order_key()).alias("_v"), F.sum("versions").alias("versions"))
        .select("review_id", *[F.col(f"_v.{c}").alias(c) for c in LANDED_OUTPUT[1:]], F.col("versions").cast("bigint"))
    )


def duplicate_review_ids(landed: DataFrame) -> DataFrame:
    """Review ids carried by more than one landed row: how often, in how many
    files, in how many distinct versions and over what landing time.

    Identical rows are first collapsed with their count (pre-aggregated before
    the shuffle); the per-id figures then come from the much smaller table of
    distinct versions.
    """
    all_cols = REVIEW_COLUMNS + ["source_file", "landed_at"]
    versions = (
        landed.where(F.col("review_id").isNotNull())
        .groupBy(*all_cols)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        versions.groupBy("review_id")
        .agg(
            F.sum("_n").alias("row_count"),
            F.count_distinct("source_file").alias("file_count"),
            F.count(F.lit(1)).alias("distinct_versions"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .where(F.col("row_count") > 1)
    )


def product_rating_summary(current: DataFrame) -> DataFrame:
    """Per product: reviews, rated reviews, mean rating, favourable share, date range.

    ``current`` is one row per review id (see ``latest_review_versions``).
    """
    rating = to_number("star_rating")
    rated = rating.between(1.0, 5.0)
    valid = F.when(rated, rating)
    date = to_date_strict("review_date")
    return (
        current.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count(valid).alias("rated"),
            F.avg(valid).alias("avg_rating"),
            F.avg(F.when(rated, (rating > 3).cast("double"))).alias("positive_share"),
            F.min(date).alias("first_review_date"),
            F.max(date).alias("last_review_date"),
        )
    )


def vine_review_summary(current: DataFrame) -> DataFrame:
    """Ratings of invited-program (vine) reviews against ordinary ones."""
    rating = to_number("star_rating")
    return (
        current.groupBy(flag_strict("vine").alias("vine_flag"))
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count(rating).alias("rated"),
            F.avg(rating).alias("avg_rating"),
            F.avg((rating > 3).cast("double")).alias("positive_share"),
        )
    )


def top_products_by_reviews(landed: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products with the most distinct review ids, with their most common title."""
    products = landed.where(F.col("product_id").isNotNull())
    counts = products.groupBy("product_id").agg(F.count_distinct("review_id").alias("reviews"))
    top = top_k(counts, k, [F.desc("reviews"), F.asc("product_id")], spread_key="product_id")
    # Titles are needed only for the k winners, a set of proven size.
    winners = F.broadcast(top.select("product_id"))
    titles = (
        products.where(F.col("product_title").isNotNull())
        .join(winners, "product_id", "left_semi")
        .groupBy("product_id", "product_title")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("product_id")
        .agg(F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("product_title"))).alias("_t"))
    )
    return (
        top.join(titles, "product_id", "left")
        .select(F.col("rank").cast("int"), "product_id", "reviews", F.col("_t.product_title").alias("product_title"))
    )


def top_reviewers(landed: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` customers with the most distinct review ids, and their distinct products."""
    counts = (
        landed.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count_distinct("review_id").alias("reviews"), F.count_distinct("product_id").alias("products"))
    )
    top = top_k(counts, k, [F.desc("reviews"), F.asc("customer_id")], spread_key="customer_id")
    return top.select(F.col("rank").cast("int"), "customer_id", "reviews", "products")
