"""Writers, restartable jobs, streams and the classifier, on the smallest tables."""

import math
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from revlens.operators import cleaning as clean_ops
from revlens.plans import cleaning
from revlens.schema import CLEANED_COLUMNS
from revlens.sources.sinks import PROGRESS_FOLDER, write_by_source_file

from compare import data_root


@pytest.fixture(scope="module")
def small():
    return data_root("sf0.001")


def rows_of(df):
    return sorted((tuple(r) for r in df.select(*CLEANED_COLUMNS, "source_file").collect()), key=repr)


def test_clean_write_refuses_existing_destination_and_resumes(spark, small):
    dest = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "cleaned")
    full = cleaning.clean_landed_reviews(spark, small, dest=dest)
    expected = rows_of(cleaning.cleaned_reviews(spark, small))
    assert rows_of(full) == expected
    with pytest.raises(FileExistsError):
        cleaning.clean_landed_reviews(spark, small, dest=dest)
    # A run stopped after some files: only the first files were completed.
    landed = spark.read.parquet(f"{small}/landed_reviews.parquet")
    files = sorted(r[0] for r in landed.select("source_file").distinct().collect())
    partial = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "cleaned")
    first = landed.where(F.col("source_file").isin(files[:3]))
    write_by_source_file(clean_ops.clean_reviews(first), partial, files=first.select("source_file"))
    resumed = cleaning.clean_landed_reviews(spark, small, dest=partial, resume=True)
    assert rows_of(resumed) == expected
    logged = sorted(r[0] for r in spark.read.json(f"{partial}/{PROGRESS_FOLDER}").collect())
    assert logged == files


def split_into_batches(spark, root, parts):
    """Landed rows written as several files in landing order, as they would arrive."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landed = spark.read.parquet(f"{root}/landed_reviews.parquet")
    # A single ordered window is fine for a few hundred test rows.
    ordered = landed.withColumn("_b", F.ntile(parts).over(Window.orderBy("landed_at")))
    paths = []
    for b in range(1, parts + 1):
        path = os.path.join(folder, f"part{b:03d}")
        ordered.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(path)
        paths.append(path)
    return folder, paths


def test_published_reports_equal_the_single_reports(spark, small):
    from revlens.plans import evaluation as evaluation_jobs
    from revlens.plans import publish, reports

    index = {r.report: r.path for r in publish.publish_review_reports(spark, small).collect()}
    singles = {
        "avg_words_by_rating": reports.avg_words_by_rating,
        "avg_sentiment_by_rating": reports.avg_sentiment_by_rating,
        "word_count_distribution": reports.word_count_distribution,
        "correlation_matrix": reports.correlation_matrix,
        "confusion_matrix": evaluation_jobs.confusion_matrix,
        "roc_curve": evaluation_jobs.roc_curve,
    }

    def rows(df):
        out = []
        for r in df.collect():
            out.append(tuple(round(v, 9) if isinstance(v, float) else v for v in r))
        return sorted(out, key=repr)

    for name, job in singles.items():
        single = job(spark, small)
        written = spark.read.parquet(index[name]).select(*single.columns)
        assert written.schema.simpleString() == single.schema.simpleString(), name
        assert rows(written) == rows(single), name
