"""Evaluation of scored reviews: confusion counts, metrics, exact AUC and ROC.

Inputs are tables of (group columns..., label, score). Scores are reduced to
one row per distinct score and group before anything order-dependent runs,
and running counts use ``prefix_sums``, so no step gathers a whole scoring
run in one task. The AUC is exact (no score binning): the probability that a
random positive outscores a random negative, ties counting one half.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parse import to_number
from .ordered import join_small, prefix_sums

LABELS = [0.0, 1.0]


def distinct_scored(log: DataFrame) -> DataFrame:
    """Scored rows with exact repeats counted once and null scores ignored."""
    return log.dropDuplicates().where(F.col("score").isNotNull())


def with_prediction(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add ``prediction``: 1.0 when the score exceeds the threshold, else 0.0."""
    return scored.withColumn("prediction", F.when(F.col("score") > threshold, 1.0).otherwise(0.0))


def confusion_matrix(scored: DataFrame, group_cols=("run_id",)) -> DataFrame:
    """Counts by label and prediction, both labels present for every group, gaps 0."""
    group_cols = list(group_cols)
    p = with_prediction(scored)
    counts = p.groupBy(*group_cols, "label").agg(
        F.count_if(F.col("prediction") == 0.0).alias("pred_0"),
        F.count_if(F.col("prediction") == 1.0).alias("pred_1"),
    )
    frame = p.select(*group_cols).distinct().withColumn("label", F.explode(F.array(*[F.lit(v) for v in LABELS])))
    return frame.join(counts, group_cols + ["label"], "left").select(
        *group_cols,
        "label",
        F.coalesce("pred_0", F.lit(0)).cast("bigint").alias("pred_0"),
        F.coalesce("pred_1", F.lit(0)).cast("bigint").alias("pred_1"),
    )


def classification_metrics(scored: DataFrame, group_cols=("run_id",)) -> DataFrame:
    """Accuracy, and precision, recall and F1 of the positive class; null on a zero denominator."""
    p = with_prediction(scored)
    pos, pred = F.col("label") == 1.0, F.col("prediction") == 1.0
    cells = p.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(pos & pred).alias("tp"),
        F.count_if(~pos & pred).alias("fp"),
        F.count_if(pos & ~pred).alias("fn"),
        F.count_if(~pos & ~pred).alias("tn"),
    )
    return metrics_from_cells(cells)


def metrics_from_cells(cells: DataFrame) -> DataFrame:
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    precision = F.try_divide(tp, tp + fp)
    recall = F.try_divide(tp, tp + fn)
    return cells.select(
        "*",
        F.try_divide(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        F.try_divide(2 * precision * recall, precision + recall).alias("f1"),
    )


def score_counts(scored: DataFrame, group_cols) -> DataFrame:
    """One row per group and distinct score with its positive and negative counts,
    and the counts of each class scoring strictly lower."""
    per_score = scored.groupBy(*group_cols, "score").agg(
        F.count_if(F.col("label") == 1.0).alias("pos"),
        F.count_if(F.col("label") != 1.0).alias("neg"),
    )
    return prefix_sums(per_score, group_cols, "score", ["pos", "neg"])


def area_under_roc(scored: DataFrame, group_cols=("run_id",)) -> DataFrame:
    """Positives, negatives and the exact AUC per group; null AUC when a class is absent."""
    group_cols = list(group_cols)
    c = score_counts(scored, group_cols)
    return c.groupBy(*group_cols).agg(
        F.sum("pos").cast("bigint").alias("positives"),
        F.sum("neg").cast("bigint").alias("negatives"),
        F.try_divide(
            F.sum(F.col("pos") * (F.col("neg_before") + 0.5 * F.col("neg"))),
            F.sum("pos").cast("double") * F.sum("neg"),
        ).alias("auc"),
    ).withColumn("auc", F.when((F.col("positives") > 0) & (F.col("negatives") > 0), F.col("auc")))


def roc_curve(scored: DataFrame, group_cols=("run_id",)) -> DataFrame:
    """Distinct (fpr, tpr) points per group, one per distinct threshold, plus (0, 0)
    and (1, 1). Groups lacking either class give no rows."""
    group_cols = list(group_cols)
    c = score_counts(scored, group_cols)
    totals = c.groupBy(*group_cols).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    totals = totals.where((F.col("P") > 0) & (F.col("N") > 0))
    c = join_small(c, totals, group_cols)
    at_least = c.select(
        *group_cols,
        ((F.col("N") - F.col("neg_before")) / F.col("N")).alias("fpr"),
        ((F.col("P") - F.col("pos_before")) / F.col("P")).alias("tpr"),
    )
    ends = totals.select(*group_cols, F.explode(F.array(
        F.struct(F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")),
        F.struct(F.lit(1.0).alias("fpr"), F.lit(1.0).alias("tpr")),
    )).alias("_p")).select(*group_cols, "_p.fpr", "_p.tpr")
    return at_least.unionByName(ends).distinct()


def accuracy_and_auc(scored: DataFrame, group_cols) -> DataFrame:
    """Rows, positives, accuracy and exact AUC per group."""
    group_cols = list(group_cols)
    p = with_prediction(scored)
    acc = p.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == 1.0).alias("positives"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
    )
    auc = area_under_roc(scored, group_cols).select(*group_cols, "auc")
    return acc.join(auc, group_cols, "left")


def latest_scores(scored: DataFrame, key_cols=("run_id", "review_id", "source_file")) -> DataFrame:
    """One score per run and review: the latest scored_at, ties to the higher score."""
    return (
        scored.groupBy(*key_cols)
        .agg(F.max(F.struct("scored_at", "score")).alias("_s"))
        .select(*key_cols, F.col("_s.score").alias("score"))
    )


# Runs pivoted into columns at a time when comparing runs pairwise.
RUNS_PER_BLOCK = 16


def prediction_disagreements(scored: DataFrame, runs_per_block: int = RUNS_PER_BLOCK) -> DataFrame:
    """For each pair of runs run_a < run_b: reviews both scored, how many of their
    predictions differ, and the mean absolute score gap.

    Per-review scores are pivoted into one column per run and every pair of
    runs becomes a few aggregate expressions over one pass, so no step emits
    per-review pairs. Runs are taken in blocks of ``runs_per_block``; each pair
    of blocks is one pass, which keeps the pivot width bounded for any number
    of runs.
    """
    latest = latest_scores(scored)
    # One name per scoring run.
    runs = sorted(r[0] for r in latest.select("run_id").distinct().collect())
    blocks = [runs[i : i + runs_per_block] for i in range(0, len(runs), runs_per_block)]
    parts = []
    for i, block_a in enumerate(blocks):
        for block_b in blocks[i:]:
            pairs = [(a, b) for a in block_a for b in block_b if a < b]
            if pairs:
                parts.append(_pair_stats(latest, sorted(set(block_a) | set(block_b)), pairs))
    if not parts:
        return _empty_disagreements(scored)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return _finish_disagreements(out.where(F.col("shared_reviews") > 0))


def _pair_stats(latest: DataFrame, runs: list, pairs: list) -> DataFrame:
    # Columns are named by position: run ids may differ in case only.
    place = {run: i for i, run in enumerate(runs)}
    position = F.array_position(F.array(*[F.lit(r) for r in runs]), F.col("run_id")).cast("int") - 1
    wide = (
        latest.where(F.col("run_id").isin(runs))
        .withColumn("_place", position)
        .groupBy("review_id", "source_file")
        .pivot("_place", list(range(len(runs))))
        .agg(F.first("score"))
    )
    aggs, entries = [], []
    for n, (a, b) in enumerate(pairs):
        sa, sb = F.col(f"`{place[a]}`"), F.col(f"`{place[b]}`")
        both = sa.isNotNull() & sb.isNotNull()
        differ = both & ((sa > 0.5) != (sb > 0.5))
        aggs += [
            F.count_if(both).alias(f"n_{n}"),
            F.count_if(differ).alias(f"d_{n}"),
            F.sum(F.when(both, F.abs(sa - sb))).alias(f"g_{n}"),
        ]
        entries.append(F.struct(
            F.lit(a).alias("run_a"), F.lit(b).alias("run_b"),
            F.col(f"n_{n}").alias("shared_reviews"), F.col(f"d_{n}").alias("disagreements"),
            F.col(f"g_{n}").alias("gap_sum"),
        ))
    return wide.agg(*aggs).select(F.inline(F.array(*entries)))


def _empty_disagreements(df: DataFrame) -> DataFrame:
    return df.sparkSession.createDataFrame(
        [], "run_a string, run_b string, shared_reviews bigint, disagreements bigint, "
        "disagreement_share double, mean_abs_score_gap double"
    )


def _finish_disagreements(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        "run_a",
        "run_b",
        F.col("shared_reviews").cast("bigint").alias("shared_reviews"),
        F.col("disagreements").cast("bigint").alias("disagreements"),
        (F.col("disagreements") / F.col("shared_reviews")).alias("disagreement_share"),
        (F.col("gap_sum") / F.col("shared_reviews")).alias("mean_abs_score_gap"),
    )


def audit_logged_labels(log: DataFrame, landed: DataFrame) -> DataFrame:
    """Log rows whose review never landed ('missing_review'), landed only without a
    rating ('unrated'), or whose landed ratings never give the logged label
    ('label_mismatch'). Exact repeats of a log row count once."""
    rating = to_number("star_rating")
    landed_facts = landed.groupBy("review_id", "source_file").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(rating).alias("_rated"),
        F.max(rating > 3).alias("_any_pos"),
        F.max(rating <= 3).alias("_any_neg"),
    )
    entries = log.dropDuplicates().join(landed_facts, ["review_id", "source_file"], "left")
    gives_label = F.when(F.col("label") == 1.0, F.col("_any_pos")).otherwise(F.col("_any_neg"))
    problem = (
        F.when(F.col("_n").isNull(), F.lit("missing_review"))
        .when(F.col("_rated") == 0, F.lit("unrated"))
        .when(~F.coalesce(gives_label, F.lit(False)), F.lit("label_mismatch"))
    )
    return (
        entries.withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
        .select("run_id", "review_id", "source_file", "scored_at", "label", "score", "problem")
    )


def score_drift(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per scoring run and calendar week of ``scored_at`` (weeks start on Monday):
    rows, mean score, share predicted favourable, share labelled favourable and
    accuracy, to see whether a classifier's behaviour moves over time."""
    p = with_prediction(scored, threshold)
    return p.groupBy("run_id", F.to_date(F.date_trunc("week", "scored_at")).alias("week")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("score").alias("mean_score"),
        F.avg("prediction").alias("predicted_positive_share"),
        F.avg((F.col("label") == 1.0).cast("double")).alias("label_positive_share"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
    )
