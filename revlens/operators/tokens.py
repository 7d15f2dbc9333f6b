"""Which body tokens go with which ratings.

A review contains a token when the token occurs in its body at least once.
Each review contributes each distinct token once, so the exploded table has
one row per (review, distinct token); every aggregation below pre-aggregates
map-side, which keeps very common tokens from overloading a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.sentiment import sentiment_tokens
from ..functions.text import strip_non_ascii, tokens
from ..sources.sinks import stored
from .ordered import scalar, top_k


def review_tokens(cleaned: DataFrame) -> DataFrame:
    """(star_rating, token) once per cleaned review and distinct body token."""
    return cleaned.select("star_rating", F.explode(F.array_distinct(tokens("review_body"))).alias("token"))


def token_rating_association(cleaned: DataFrame) -> DataFrame:
    """Per token: reviews containing it, their mean rating and favourable share, and
    the lift of that share over the share among all cleaned reviews."""
    base_share = scalar(cleaned.agg(F.avg((F.col("star_rating") > 3).cast("double"))))
    per_token = review_tokens(cleaned).groupBy("token").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("star_rating").alias("avg_rating"),
        F.avg((F.col("star_rating") > 3).cast("double")).alias("positive_share"),
    )
    lift = F.lit(None).cast("double") if not base_share else F.col("positive_share") / F.lit(base_share)
    return per_token.withColumn("lift", lift)


def top_tokens_by_rating(cleaned: DataFrame, k: int = 20, ratings=(1.0, 2.0, 3.0, 4.0, 5.0)) -> DataFrame:
    """The ``k`` tokens in the most reviews at each rating, ties by code points."""
    counts = (
        review_tokens(cleaned.where(F.col("star_rating").isin(*ratings)))
        .groupBy("star_rating", "token")
        .agg(F.count(F.lit(1)).alias("reviews"))
    )
    top = top_k(counts, k, [F.desc("reviews"), F.asc("token")], partition_by=["star_rating"], spread_key="token")
    return top.select("star_rating", F.col("rank").cast("int"), "token", "reviews")


def frequent_tokens(cleaned: DataFrame, support: float = 0.01) -> DataFrame:
    """Tokens contained in at least ``support`` of the cleaned reviews, with their
    review counts. Counts are exact, which satisfies any error allowance."""
    n = scalar(cleaned.agg(F.count(F.lit(1))))
    threshold = support * n
    return (
        review_tokens(cleaned)
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("est_reviews"))
        .where(F.col("est_reviews") >= F.lit(threshold))
    )


def unmatched_frequent_tokens(cleaned: DataFrame, lexicon_terms: DataFrame, k: int = 20) -> DataFrame:
    """Per source file, the ``k`` body words in the most reviews that are not
    lexicon terms (any kind), ranked by review count, ties by code points.

    Words are the sentiment tokenizer's (letters with an optional apostrophe
    part); each review counts a word once. The lexicon is small and fixed, so
    it is broadcast for the anti-join.
    """
    words = cleaned.select(
        "source_file",
        F.explode(F.array_distinct(F.filter(sentiment_tokens("review_body"), lambda t: t.rlike("^[a-z]")))).alias("token"),
    )
    terms = lexicon_terms.select(F.col("term").alias("token")).distinct()
    counts = (
        words.join(F.broadcast(terms), "token", "left_anti")
        .groupBy("source_file", "token")
        .agg(F.count(F.lit(1)).alias("reviews"))
    )
    top = top_k(counts, k, [F.desc("reviews"), F.asc("token")], partition_by=["source_file"], spread_key="token")
    return top.select("source_file", F.col("rank").cast("int"), "token", "reviews")


def misleading_tokens(log: DataFrame, current: DataFrame) -> DataFrame:
    """Per scoring run and body token, how often reviews using it are predicted wrongly.

    ``log`` holds scored reviews, of which the latest score of each run, review
    and file counts; ``current`` is one row per review id. Scores of unknown
    reviews are left out. ``lift`` compares a token's error rate with that of all
    the run's reviews.
    """
    keys = ["run_id", "review_id", "source_file"]
    latest = log.where(F.col("score").isNotNull()).groupBy(*keys).agg(F.max(F.struct("scored_at", "score", "label")).alias("s"))
    high = F.col("s.score") > 0.5
    judged = latest.select("run_id", "review_id", (high & (F.col("s.label") == 0)).alias("fp"), (~high & (F.col("s.label") == 1)).alias("fn"))
    # A null token stands for the review itself, so one pass also gives the run's totals.
    used = F.array_append(F.array_distinct(tokens(strip_non_ascii("review_body"))), F.lit(None).cast("string"))
    joined = judged.join(current.select("review_id", used.alias("used")), "review_id")
    counts = stored(joined.select("run_id", "fp", "fn", F.explode("used").alias("token")).groupBy("run_id", "token").agg(
        F.count("*").alias("reviews"), F.count_if("fp").alias("false_positives"), F.count_if("fn").alias("false_negatives")
    ).withColumn("error_rate", (F.col("false_positives") + F.col("false_negatives")) / F.col("reviews")), "token_errors")
    runs = counts.where("token is null").select("run_id", F.col("error_rate").alias("all"))
    return counts.where("token is not null").join(runs, "run_id").select(
        "run_id", "token", "reviews", "false_positives", "false_negatives", "error_rate", F.try_divide("error_rate", "all").alias("lift")
    )
