"""Physical plan shape: pruned scans, no Python evaluation, bounded shuffles."""

from revlens.plans import cleaning, evaluation, reports

from compare import data_root


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def spark_plan(df):
    return df._jdf.queryExecution().sparkPlan().toString()


def test_report_reads_only_needed_columns(spark):
    df = reports.avg_words_by_rating(spark, data_root("sf0.01"))
    plan = spark_plan(df)
    assert "customer_id" not in plan and "landed_at" not in plan and "review_id" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_cleaning_is_one_shuffle_without_python(spark):
    df = cleaning.cleaned_reviews(spark, data_root("sf0.01"))
    plan = plan_text(df)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan


def test_sentiment_report_runs_in_the_jvm(spark):
    df = reports.correlation_matrix(spark, data_root("sf0.01"))
    assert "Python" not in spark_plan(df)


def test_auc_has_no_unpartitioned_window(spark):
    df = evaluation.area_under_roc(spark, data_root("sf0.01"))
    plan = plan_text(df)
    assert "SinglePartition" not in plan
    assert "Window" in plan
