"""Publish the six report tables the project charts: body words and sentiment by
rating, the word-count scatter counts, the correlation matrix, and the
confusion matrix and ROC curve of each logged scoring run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import evaluation, reports
from ..session import fresh_dir
from ..sources import tables
from ..sources.sinks import write_table
from .reports import measured_reviews

REPORTS = [
    "avg_words_by_rating",
    "avg_sentiment_by_rating",
    "word_count_distribution",
    "correlation_matrix",
    "confusion_matrix",
    "roc_curve",
]


def publish_review_reports(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Write the six reports under ``dest`` (one Parquet table each) and return an
    index of (report, path, rows)."""
    dest = dest or fresh_dir(spark, "reports")
    # Four reports share one narrow table of numeric measures per review,
    # checkpointed once; the review text is read a single time.
    measures = measured_reviews(spark, root).checkpoint(eager=True)
    scored = evaluation.distinct_scored(tables.prediction_log(spark, root))
    built = {
        "avg_words_by_rating": reports.avg_words_by_rating(measures, words="review_body_word_count"),
        "avg_sentiment_by_rating": reports.avg_sentiment_by_rating(measures, score="sentiment_score"),
        "word_count_distribution": reports.word_count_distribution(
            measures, words="review_body_word_count"
        ).withColumn("body_words", F.col("body_words").cast("int")),
        "correlation_matrix": reports.correlation_from_measures(measures),
        "confusion_matrix": evaluation.confusion_matrix(scored),
        "roc_curve": evaluation.roc_curve(scored),
    }
    index = []
    for name in REPORTS:
        path = write_table(built[name], f"{dest}/{name}")
        index.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(index, "report string, path string, rows bigint")
