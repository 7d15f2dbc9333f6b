"""Jobs that meet damaged input, stops and reruns. All input is made up here."""

import io
import os
import random
import string
import zipfile

import pytest
from pyspark.sql import functions as F

from revlens.functions.sentiment import Lexicon, sentiment_score
from revlens.operators import evaluation
from revlens.plans import reports
from revlens.session import fresh_dir
from revlens.sources import sinks, tables


def zipped(members):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as file:
        for name, text in members.items():
            file.writestr(name, text)
    return out.getvalue()


def table(spark, rows):
    return spark.createDataFrame([(n, d, None) for n, d in rows], "archive_name string, archive_bytes binary, uploaded_at timestamp")


def local(folder, name):
    with open(os.path.join(folder.removeprefix("file:"), name)) as file:
        return file.read()


def test_a_stopped_write_keeps_finished_files(spark):
    folder = fresh_dir(spark, "stopped")
    rows = spark.createDataFrame([(f"f{i} +é", i) for i in range(5)], "source_file string, v int")
    failing = rows.withColumn("v", F.when(F.col("source_file").startswith("f3"), F.raise_error(F.lit("stopped")).cast("int")).otherwise(F.col("v")))
    with pytest.raises(Exception, match="stopped"):
        sinks.write_by_source_file(failing, folder, files=rows, files_at_once=2)
    done = {r.source_file for r in sinks.completed_files(spark, folder).collect()}
    assert done == {"f0 +é", "f1 +é"}
    changed = rows.withColumn("v", F.col("v") + 100)
    sinks.write_by_source_file(changed, folder, files=rows, resume=True, files_at_once=2)
    got = {r.source_file: r.v for r in tables.scan_prefix(spark, folder, "*.parquet").collect()}
    assert got == {"f0 +é": 0, "f1 +é": 1, "f2 +é": 102, "f3 +é": 103, "f4 +é": 104}


def test_word_report_shuffles_no_text_and_reads_stored_tables(spark, sf001):
    report = reports.avg_words_by_rating(spark, sf001)
    plan = report._jdf.queryExecution().executedPlan().toString()
    exchanged = plan[: plan.rindex("Exchange hashpartitioning(source_file")]
    assert "review_body" not in exchanged
    from revlens.operators.cleaning import clean_reviews

    stored = clean_reviews(tables.landed_reviews(spark, sf001))
    assert report.collect() == reports.avg_words_by_rating(spark, sf001, stored).collect()


def test_large_lexicon(spark):
    draw = random.Random(3)
    terms = {"".join(draw.choices(string.ascii_lowercase, k=7)): draw.choice([-0.5, 0.25, 1.0]) for _ in range(200_000)}
    texts = [" ".join([*draw.choices(list(terms), k=3), "the", "zz"]) for _ in range(50)]
    scored = spark.createDataFrame([(t,) for t in texts], "t string").select("t", sentiment_score("t", Lexicon(polar=terms)).alias("s"))
    for row in scored.collect():
        found = [terms[w] for w in row.t.split() if w in terms]
        assert row.s == pytest.approx(sum(found) / len(found))


def test_run_ids_that_differ_in_case(spark):
    rows = [("Run1", "a", "f", 1, 0.9), ("run1", "a", "f", 1, 0.2)]
    scored = spark.createDataFrame(rows, "run_id string, review_id string, source_file string, scored_at int, score double")
    (row,) = evaluation.prediction_disagreements(scored).collect()
    assert (row.run_a, row.run_b, row.disagreements) == ("Run1", "run1", 1)
