"""Jobs that evaluate the scores classifier runs wrote to the prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import evaluation as ops
from ..operators import tokens
from ..operators.versions import latest_review_versions
from ..session import fresh_dir
from ..sources import tables
from ..sources.sinks import write_table


def _scored(spark: SparkSession, root: str) -> DataFrame:
    return ops.distinct_scored(tables.prediction_log(spark, root))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Full two-by-two table of predictions against labels per scoring run."""
    return ops.confusion_matrix(_scored(spark, root))


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of the positive class per scoring run."""
    return ops.classification_metrics(_scored(spark, root))


def area_under_roc(spark: SparkSession, root: str) -> DataFrame:
    """Exact area under the ROC curve per scoring run."""
    return ops.area_under_roc(_scored(spark, root))


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """ROC points per scoring run, one per distinct threshold."""
    return ops.roc_curve(_scored(spark, root))


def metrics_by_source_file(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and exact AUC per scoring run and source file."""
    return ops.accuracy_and_auc(_scored(spark, root), ["run_id", "source_file"])


def prediction_disagreements(spark: SparkSession, root: str) -> DataFrame:
    """How often each pair of scoring runs disagrees on the reviews both scored."""
    return ops.prediction_disagreements(_scored(spark, root))


def audit_logged_labels(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Flag logged scores whose review is missing, unrated or differently labelled,
    write them to an audit table and return it."""
    dest = dest or fresh_dir(spark, "label_audit")
    flagged = ops.audit_logged_labels(tables.prediction_log(spark, root), tables.landed_reviews(spark, root))
    write_table(flagged, dest)
    return spark.read.parquet(dest)


def score_drift_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Weekly mean score, predicted and labelled favourable shares and accuracy
    of each scoring run."""
    return ops.score_drift(_scored(spark, root))


def misleading_tokens_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Which words of a review mislead each scoring run, and in which direction."""
    return tokens.misleading_tokens(tables.prediction_log(spark, root), latest_review_versions(tables.landed_reviews(spark, root)))
