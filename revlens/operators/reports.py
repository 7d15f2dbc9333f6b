"""Report tables over cleaned reviews.

Each report is a grouped aggregation with map-side partial aggregation, so
the shuffle carries one partial row per group and task, whatever the skew of
ratings, files or categories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parse import flag_keep_null
from ..functions.sentiment import Lexicon, sentiment_score
from ..functions.text import word_count


def _positive():
    return F.col("star_rating") > 3


def avg_words_by_rating(cleaned: DataFrame, words=None) -> DataFrame:
    """Mean body word count at each star rating, ascending by rating.

    ``words`` may name a precomputed body word-count column."""
    value = F.col(words) if words else word_count("review_body")
    return (
        cleaned.groupBy("star_rating")
        .agg(F.count(F.lit(1)).alias("reviews"), F.avg(value).alias("avg_body_words"))
        .orderBy("star_rating")
    )


def avg_sentiment_by_rating(cleaned: DataFrame, lexicon: Lexicon | None = None, score=None) -> DataFrame:
    """Mean body sentiment at each star rating, ascending by rating.

    ``score`` may name a precomputed sentiment column instead of a lexicon."""
    value = F.col(score) if score else sentiment_score("review_body", lexicon)
    return (
        cleaned.groupBy("star_rating")
        .agg(F.count(F.lit(1)).alias("reviews"), F.avg(value).alias("avg_sentiment"))
        .orderBy("star_rating")
    )


def word_count_distribution(cleaned: DataFrame, bin_width: int = 1, words=None) -> DataFrame:
    """Cleaned reviews per (star rating, body word count bin)."""
    count = F.col(words) if words else word_count("review_body")
    binned = count if bin_width == 1 else (F.floor(count / bin_width) * bin_width).cast("int")
    return cleaned.groupBy("star_rating", binned.alias("body_words")).agg(F.count(F.lit(1)).alias("reviews"))


# The six measures of the correlation report, in report order.
CORRELATION_MEASURES = [
    "helpful_votes",
    "total_votes",
    "verified_purchase",
    "sentiment_score",
    "review_headline_word_count",
    "review_body_word_count",
]


def correlation_measures(lexicon: Lexicon) -> dict:
    """The measures that are not columns of cleaned reviews as they are: verified flag
    (1 for Y, null for null, else 0), sentiment and word counts."""
    return {
        "verified_purchase": flag_keep_null("verified_purchase"),
        "sentiment_score": sentiment_score("review_body", lexicon),
        "review_headline_word_count": word_count("review_headline"),
        "review_body_word_count": word_count("review_body"),
    }


def correlation_from_measures(m: DataFrame, measures=CORRELATION_MEASURES) -> DataFrame:
    """Pearson correlation of every ordered pair of measures, as (col_x, col_y, r).

    Rows with a null in any measure are dropped first. r is null when a measure
    is constant or fewer than two rows remain. One aggregation computes all
    pairs.
    """
    m = m.select(*[F.col(c).cast("double").alias(c) for c in measures]).na.drop()
    aggs = []
    for i, x in enumerate(measures):
        aggs.append(F.stddev_samp(x).alias(f"sd_{i}"))
        for j in range(i + 1, len(measures)):
            aggs.append(F.covar_samp(x, measures[j]).alias(f"cov_{i}_{j}"))
    stats = m.agg(F.count(F.lit(1)).alias("n"), *aggs)
    entries = []
    for i, x in enumerate(measures):
        for j, y in enumerate(measures):
            sd_i, sd_j = F.col(f"sd_{i}"), F.col(f"sd_{j}")
            valid = (F.col("n") >= 2) & (sd_i > 0) & (sd_j > 0)
            if i == j:
                r = F.when(valid, F.lit(1.0))
            else:
                a, b = min(i, j), max(i, j)
                raw = F.col(f"cov_{a}_{b}") / (sd_i * sd_j)
                r = F.when(valid, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw)))
            entries.append(F.struct(F.lit(x).alias("col_x"), F.lit(y).alias("col_y"), r.cast("double").alias("r")))
    return stats.select(F.inline(F.array(*entries)))


def rating_distribution_by_file(cleaned: DataFrame) -> DataFrame:
    """Share of each star rating within each source file."""
    counts = cleaned.groupBy("source_file", "star_rating").agg(F.count(F.lit(1)).alias("reviews"))
    per_file = Window.partitionBy("source_file")
    return counts.withColumn("share_of_file", F.col("reviews") / F.sum("reviews").over(per_file))


def helpfulness_by_rating(cleaned: DataFrame) -> DataFrame:
    """Votes other customers gave reviews at each star rating."""
    voted = F.col("helpful_votes").isNotNull() & F.col("total_votes").isNotNull() & (F.col("total_votes") > 0)
    helpful = F.sum(F.when(voted, F.col("helpful_votes").cast("bigint")))
    total = F.sum(F.when(voted, F.col("total_votes").cast("bigint")))
    return (
        cleaned.groupBy("star_rating")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count_if(voted).alias("voted_reviews"),
            F.coalesce(helpful, F.lit(0)).cast("bigint").alias("helpful_votes"),
            F.coalesce(total, F.lit(0)).cast("bigint").alias("total_votes"),
        )
        .withColumn("helpful_ratio", F.try_divide(F.col("helpful_votes").cast("double"), F.col("total_votes")))
    )


def verified_share_by_rating(cleaned: DataFrame) -> DataFrame:
    """Share of exactly-'Y' verified purchases at each star rating."""
    verified = F.coalesce(F.col("verified_purchase") == "Y", F.lit(False))
    return (
        cleaned.groupBy("star_rating")
        .agg(F.count(F.lit(1)).alias("reviews"), F.count_if(verified).alias("verified"))
        .withColumn("verified_share", F.col("verified") / F.col("reviews"))
    )


def category_label_balance(cleaned: DataFrame) -> DataFrame:
    """Favourable and unfavourable cleaned reviews per product category."""
    return (
        cleaned.groupBy("product_category")
        .agg(F.count(F.lit(1)).alias("reviews"), F.count_if(_positive()).alias("positives"))
        .withColumn("positive_share", F.col("positives") / F.col("reviews"))
    )


def sentiment_by_category(cleaned: DataFrame, score: str = "score") -> DataFrame:
    """Mean sentiment, mean rating and favourable share per product category."""
    return cleaned.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(score).alias("avg_sentiment"),
        F.avg("star_rating").alias("avg_rating"),
        F.avg(_positive().cast("double")).alias("positive_share"),
    )


def monthly_review_volume(cleaned: DataFrame) -> DataFrame:
    """Reviews, mean rating and favourable share per category and calendar month."""
    return (
        cleaned.where(F.col("review_date").isNotNull())
        .groupBy("product_category", F.trunc("review_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.avg("star_rating").alias("avg_rating"),
            F.avg(_positive().cast("double")).alias("positive_share"),
        )
    )


def review_length_by_category(cleaned: DataFrame, words: str = "words") -> DataFrame:
    """Minimum, maximum and mean body length in words per product category."""
    return cleaned.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.min(words).alias("min_body_words"),
        F.max(words).alias("max_body_words"),
        F.avg(words).alias("avg_body_words"),
    )


def body_length_quantiles(cleaned: DataFrame, words: str = "words", accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of body words per star rating.

    The sketch keeps rank error below 1/accuracy of the rows and returns values
    that occur in the data.
    """
    q = F.percentile_approx(words, [0.5, 0.9, 0.99], accuracy)
    return (
        cleaned.groupBy("star_rating")
        .agg(F.count(F.lit(1)).alias("reviews"), q.alias("_q"))
        .select(
            "star_rating",
            "reviews",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
            F.col("_q")[2].cast("int").alias("p99"),
        )
    )


def preview_rows(df: DataFrame, n: int = 20, order_by=None) -> DataFrame:
    """The first ``n`` rows, in ``order_by`` order when given so the preview repeats."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def lexicon_coverage_by_file(cleaned: DataFrame, polar_terms: str = "polar_terms") -> DataFrame:
    """Per source file: cleaned reviews, those whose body holds at least one polar
    lexicon term, their share, and the mean number of polar terms per body."""
    return (
        cleaned.select("source_file", F.col(polar_terms).alias("_hits"))
        .groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count_if(F.col("_hits") > 0).alias("covered_reviews"),
            F.avg((F.col("_hits") > 0).cast("double")).alias("coverage_share"),
            F.avg("_hits").alias("mean_polar_terms"),
        )
    )


def verified_rating_gap(cleaned: DataFrame) -> DataFrame:
    """Per product category, ratings of verified purchases (``Y``) against all others.

    Means, shares and the gap are null for a side without reviews."""
    verified = F.coalesce(F.col("verified_purchase") == "Y", F.lit(False))
    measures = {}
    for side, own in (("verified", verified), ("unverified", ~verified)):
        measures[f"{side}_reviews"] = F.count_if(own)
        measures[f"{side}_avg_rating"] = F.avg(F.when(own, F.col("star_rating")))
        measures[f"{side}_positive_share"] = F.avg(F.when(own, _positive().cast("double")))
    order = [f"{side}_{m}" for m in ("reviews", "avg_rating", "positive_share") for side in ("verified", "unverified")]
    gaps = cleaned.groupBy("product_category").agg(*[m.alias(name) for name, m in measures.items()])
    return gaps.select("product_category", *order, (F.col("verified_avg_rating") - F.col("unverified_avg_rating")).alias("rating_gap"))
