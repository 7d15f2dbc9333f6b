"""Feature jobs over cleaned reviews: tokens, counts, sentiment, hashed TF-IDF,
category indices, keyed samples and splits, and token statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import features as ops
from ..operators import sampling, tokens
from ..sources import tables as source_tables
from .cleaning import cleaned_reviews
from .reports import lexicon


def _keyed(spark: SparkSession, root: str) -> DataFrame:
    return ops.keyed(cleaned_reviews(spark, root))


def tokenize_review_text(spark: SparkSession, root: str) -> DataFrame:
    """Lower-case word tokens of body, headline and title per cleaned review."""
    return ops.tokenize(_keyed(spark, root))


def review_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Headline and body word counts per cleaned review."""
    return ops.word_counts(_keyed(spark, root))


def score_review_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Lexicon sentiment of each cleaned review body."""
    return ops.sentiment(_keyed(spark, root), lexicon(spark, root))


def hashed_term_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts in 4,096 hash buckets per text field and cleaned review."""
    return ops.hashed_term_counts(_keyed(spark, root))


def fit_idf_weights(spark: SparkSession, root: str) -> DataFrame:
    """IDF weights per text field and bucket over all cleaned reviews."""
    keyed = _keyed(spark, root)
    return ops.idf_weights(ops.hashed_term_counts(keyed), ops.row_count(keyed))


def tfidf_review_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Non-zero TF-IDF entries per cleaned review, field and bucket."""
    keyed = _keyed(spark, root)
    hashed = ops.hashed_term_counts(keyed)
    return ops.tfidf(hashed, ops.idf_weights(hashed, ops.row_count(keyed)))


def index_product_categories(spark: SparkSession, root: str) -> DataFrame:
    """Product categories numbered by falling frequency, with the missing-category index."""
    return ops.category_index(cleaned_reviews(spark, root))


def sample_cleaned_reviews(spark: SparkSession, root: str) -> DataFrame:
    """The repeatable 1% sample of cleaned reviews."""
    return sampling.sample_cleaned_reviews(cleaned_reviews(spark, root))


def split_train_test(spark: SparkSession, root: str) -> DataFrame:
    """The repeatable 70/30 split of cleaned reviews with labels."""
    return sampling.split_train_test(cleaned_reviews(spark, root))


def assign_cv_folds(spark: SparkSession, root: str) -> DataFrame:
    """Three repeatable cross-validation folds of the training rows."""
    return sampling.training_folds(cleaned_reviews(spark, root))


def token_rating_association(spark: SparkSession, root: str) -> DataFrame:
    """Each body token against the ratings of the reviews that use it."""
    return tokens.token_rating_association(cleaned_reviews(spark, root))


def top_tokens_by_rating(spark: SparkSession, root: str) -> DataFrame:
    """The twenty body tokens in the most reviews at each star rating."""
    return tokens.top_tokens_by_rating(cleaned_reviews(spark, root))


def approx_frequent_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Body tokens used by at least 1% of cleaned reviews."""
    return tokens.frequent_tokens(cleaned_reviews(spark, root))


def unmatched_frequent_tokens_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Per file, the twenty most used body words the sentiment lexicon lacks."""
    return tokens.unmatched_frequent_tokens(cleaned_reviews(spark, root), source_tables.sentiment_lexicon(spark, root))
