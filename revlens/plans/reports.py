"""Report jobs over cleaned reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.sentiment import Lexicon, polar_term_count, sentiment_score
from ..functions.text import word_count
from ..operators import reports as ops
from ..operators import trends
from ..operators.cleaning import measure_reviews
from ..operators.versions import latest_review_versions
from ..sources import tables


def lexicon(spark: SparkSession, root: str) -> Lexicon:
    return Lexicon.from_frame(tables.sentiment_lexicon(spark, root))


def _measured(spark: SparkSession, root: str, cleaned: DataFrame | None, **measures) -> DataFrame:
    """Cleaned reviews with measures: of the stored table ``cleaned`` if given,
    else straight from the landed rows."""
    if cleaned is not None:
        return cleaned.withColumns(measures) if measures else cleaned
    return measure_reviews(tables.landed_reviews(spark, root), **measures)


def measured_reviews(spark: SparkSession, root: str) -> DataFrame:
    """One narrow row for each cleaned review: its rating and the six correlated measures."""
    measured = _measured(spark, root, None, **ops.correlation_measures(lexicon(spark, root)))
    return measured.select("star_rating", *[F.col(c).cast("double").alias(c) for c in ops.CORRELATION_MEASURES])


def avg_words_by_rating(spark: SparkSession, root: str, cleaned: DataFrame | None = None) -> DataFrame:
    """Average review-body length in words at each star rating."""
    return ops.avg_words_by_rating(_measured(spark, root, cleaned, words=word_count("review_body")), words="words")


def avg_sentiment_by_rating(spark: SparkSession, root: str, cleaned: DataFrame | None = None) -> DataFrame:
    """Average body sentiment at each star rating."""
    score = sentiment_score("review_body", lexicon(spark, root))
    return ops.avg_sentiment_by_rating(_measured(spark, root, cleaned, score=score), score="score")


def word_count_distribution(spark: SparkSession, root: str, cleaned: DataFrame | None = None) -> DataFrame:
    """Cleaned reviews per star rating and body word count."""
    return ops.word_count_distribution(_measured(spark, root, cleaned, words=word_count("review_body")), words="words")


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlations among six review measures."""
    return ops.correlation_from_measures(measured_reviews(spark, root))


def rating_distribution_by_file(spark: SparkSession, root: str, cleaned: DataFrame | None = None) -> DataFrame:
    return ops.rating_distribution_by_file(_measured(spark, root, cleaned))


def helpfulness_by_rating(spark: SparkSession, root: str, cleaned: DataFrame | None = None) -> DataFrame:
    return ops.helpfulness_by_rating(_measured(spark, root, cleaned))


def verified_share_by_rating(spark: SparkSession, root: str, cleaned: DataFrame | None = None) -> DataFrame:
    return ops.verified_share_by_rating(_measured(spark, root, cleaned))


def category_label_balance(spark: SparkSession, root: str, cleaned: DataFrame | None = None) -> DataFrame:
    return ops.category_label_balance(_measured(spark, root, cleaned))


def sentiment_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Sentiment and ratings across product categories."""
    return ops.sentiment_by_category(_measured(spark, root, None, score=sentiment_score("review_body", lexicon(spark, root))))


def monthly_review_volume(spark: SparkSession, root: str, cleaned: DataFrame | None = None) -> DataFrame:
    return ops.monthly_review_volume(_measured(spark, root, cleaned))


def review_length_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Body lengths in words for each product category."""
    return ops.review_length_by_category(_measured(spark, root, None, words=word_count("review_body")))


def approx_body_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of body words per star rating."""
    return ops.body_length_quantiles(_measured(spark, root, None, words=word_count("review_body")))


def lexicon_coverage_by_file(spark: SparkSession, root: str) -> DataFrame:
    """How many cleaned review bodies of each file the sentiment lexicon reaches."""
    terms = polar_term_count("review_body", lexicon(spark, root))
    return ops.lexicon_coverage_by_file(_measured(spark, root, None, polar_terms=terms))


def verified_rating_gap_by_category(spark: SparkSession, root: str, cleaned: DataFrame | None = None) -> DataFrame:
    """Ratings of verified against unverified purchases in each product category."""
    return ops.verified_rating_gap(_measured(spark, root, cleaned))


def category_sentiment_correlation(spark: SparkSession, root: str, cleaned: DataFrame | None = None) -> DataFrame:
    """Whether the monthly sentiments of product categories rise and fall together."""
    score = sentiment_score("review_body", lexicon(spark, root))
    return trends.category_sentiment_correlation(_measured(spark, root, cleaned, score=score))


def product_sentiment_trend(spark: SparkSession, root: str) -> DataFrame:
    """Sentiment and rating of each product by quarter, and when its reviews turn negative."""
    current = latest_review_versions(tables.landed_reviews(spark, root))
    return trends.product_sentiment_trend(current, lexicon(spark, root))
