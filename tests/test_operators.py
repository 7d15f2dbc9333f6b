"""Operators against brute-force answers on small tables built here."""

import math
import random

import pytest
from pyspark.sql import functions as F

from revlens.functions.sentiment import Lexicon
from revlens.operators import evaluation, ordered, reports


def test_prefix_sums_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for g in ["a", "b", "c"]:
        for s in rng.sample(range(5000), 700 if g != "c" else 3):
            rows.append((g, float(s), rng.randint(0, 3)))
    df = spark.createDataFrame(rows, "g string, s double, v long")
    got = {(r.g, r.s): r.v_before for r in ordered.prefix_sums(df, ["g"], "s", ["v"], ranges=9).collect()}
    for g, s, _ in rows:
        assert got[(g, s)] == sum(v for g2, s2, v in rows if g2 == g and s2 < s)


def test_prefix_max_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(t, rng.choice([None, rng.randint(0, 1000)])) for t in rng.sample(range(100000), 900)]
    df = spark.createDataFrame(rows, "t long, v long")
    got = {r.t: r.m for r in ordered.prefix_max(df, "t", "v", "m", ranges=9).collect()}
    for t, _ in rows:
        prior = [v for t2, v in rows if t2 < t and v is not None]
        assert got[t] == (max(prior) if prior else None)


def test_top_k_matches_sort(spark):
    rng = random.Random(5)
    rows = [(f"k{i:04d}", rng.randint(0, 20)) for i in range(600)]
    df = spark.createDataFrame(rows, "k string, n long")
    got = [(r.k, r.n, r.rank) for r in ordered.top_k(df, 20, [F.desc("n"), F.asc("k")], spread_key="k", spread=8).orderBy("rank").collect()]
    want = sorted(rows, key=lambda x: (-x[1], x[0]))[:20]
    assert got == [(k, n, i + 1) for i, (k, n) in enumerate(want)]


FIVE = [(1.0, 0.9), (1.0, 0.6), (0.0, 0.6), (1.0, 0.4), (0.0, 0.2)]


def scored(spark, rows, run="r"):
    return spark.createDataFrame([(run, l, s) for l, s in rows], "run_id string, label double, score double")


def test_evaluation_examples(spark):
    df = scored(spark, FIVE)
    cm = {r.label: (r.pred_0, r.pred_1) for r in evaluation.confusion_matrix(df).collect()}
    assert cm == {1.0: (1, 2), 0.0: (1, 1)}
    m = evaluation.classification_metrics(df).first()
    assert (m.tp, m.fp, m.fn, m.tn) == (2, 1, 1, 1)
    assert m.accuracy == pytest.approx(0.6)
    assert m.precision == pytest.approx(2 / 3) and m.recall == pytest.approx(2 / 3) and m.f1 == pytest.approx(2 / 3)
    assert evaluation.area_under_roc(df).first().auc == pytest.approx(0.75)
    pts = sorted((round(r.fpr, 6), round(r.tpr, 6)) for r in evaluation.roc_curve(df).collect())
    assert pts == [(0.0, 0.0), (0.0, 0.333333), (0.5, 0.666667), (0.5, 1.0), (1.0, 1.0)]


def test_no_positive_predictions_gives_full_table(spark):
    df = scored(spark, [(1.0, 0.1), (0.0, 0.2)])
    cm = {r.label: (r.pred_0, r.pred_1) for r in evaluation.confusion_matrix(df).collect()}
    assert cm == {0.0: (1, 0), 1.0: (1, 0)}
    m = evaluation.classification_metrics(df).first()
    assert m.precision is None and m.f1 is None and m.recall == 0.0


def test_auc_matches_pairwise_count_and_trapezoid(spark):
    rng = random.Random(11)
    rows = [(float(rng.random() < 0.4), round(rng.random(), 1)) for _ in range(400)]
    df = scored(spark, rows)
    pos = [s for l, s in rows if l == 1.0]
    neg = [s for l, s in rows if l == 0.0]
    want = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    got = evaluation.area_under_roc(df).first().auc
    assert got == pytest.approx(want)
    pts = sorted((r.fpr, r.tpr) for r in evaluation.roc_curve(df).collect())
    area = sum((x2 - x1) * (y1 + y2) / 2 for (x1, y1), (x2, y2) in zip(pts, pts[1:]))
    assert area == pytest.approx(want)


def test_auc_null_when_class_missing(spark):
    df = scored(spark, [(1.0, 0.3), (1.0, 0.5)])
    assert evaluation.area_under_roc(df).first().auc is None
    assert evaluation.roc_curve(df).count() == 0


def test_disagreements_match_brute_force_across_blocks(spark):
    rng = random.Random(2)
    import datetime as dt

    rows = []
    runs = [f"r{i}" for i in range(5)]
    for run in runs:
        for i in range(60):
            if rng.random() < 0.8:
                rows.append((run, f"R{i}", "f.tsv", dt.datetime(2020, 1, 1 + rng.randint(0, 3)), 0.0, round(rng.random(), 2)))
    df = spark.createDataFrame(rows, "run_id string, review_id string, source_file string, scored_at timestamp, label double, score double")
    latest = {}
    for run, rid, _, at, _, score in rows:
        key = (run, rid)
        if key not in latest or (at, score) > latest[key]:
            latest[key] = (at, score)
    want = {}
    for a in runs:
        for b in runs:
            if a >= b:
                continue
            shared = [r for (x, r) in latest if x == a and (b, r) in latest]
            if not shared:
                continue
            sa = [latest[(a, r)][1] for r in shared]
            sb = [latest[(b, r)][1] for r in shared]
            diff = sum((x > 0.5) != (y > 0.5) for x, y in zip(sa, sb))
            want[(a, b)] = (len(shared), diff, sum(abs(x - y) for x, y in zip(sa, sb)) / len(shared))
    got = {(r.run_a, r.run_b): r for r in evaluation.prediction_disagreements(df, runs_per_block=2).collect()}
    assert set(got) == set(want)
    for k, (n, d, gap) in want.items():
        assert (got[k].shared_reviews, got[k].disagreements) == (n, d)
        assert got[k].mean_abs_score_gap == pytest.approx(gap)


def test_correlation_null_for_constant_column(spark):
    rows = [("Y", 1, 5, f"good {'x ' * i}", "h") for i in range(5)]
    df = spark.createDataFrame(rows, "verified_purchase string, helpful_votes int, total_votes int, review_body string, review_headline string")
    lex = Lexicon(polar={"good": 0.7})
    r = {(x.col_x, x.col_y): x.r for x in reports.correlation_from_measures(df.withColumns(reports.correlation_measures(lex))).collect()}
    assert len(r) == 36
    assert r[("total_votes", "helpful_votes")] is None
    assert r[("review_body_word_count", "review_body_word_count")] == 1.0


def test_version_merge_is_order_independent(spark, odd):
    from revlens.operators import versions

    landed = spark.read.parquet(f"{odd}/landed_reviews.parquet")
    early = landed.where(F.col("landed_at") < F.lit("2012-01-01").cast("timestamp"))
    late = landed.where(~(F.col("landed_at") < F.lit("2012-01-01").cast("timestamp")))
    empty = versions.latest_review_versions(landed.limit(0))
    one_shot = versions.latest_review_versions(landed)
    forward = versions.merge_review_versions(versions.merge_review_versions(empty, early), late)
    backward = versions.merge_review_versions(versions.merge_review_versions(empty, late), early)
    rows = lambda df: sorted((tuple(r) for r in df.select(*one_shot.columns).collect()), key=repr)
    assert rows(forward) == rows(one_shot) == rows(backward)


def test_late_flags_split_equal_landing_times_across_batches(spark):
    import datetime as dt

    from revlens.streaming.late import flag_late_batch

    def batch(rows):
        return spark.createDataFrame(
            [(f"R{i}", d, dt.datetime(2020, 1, 1, 0, 0, ts)) for i, (ts, d) in rows],
            "review_id string, review_date string, landed_at timestamp",
        ).withColumn("source_file", F.lit("f.tsv"))

    first = [(0, (1, "2015-06-01")), (1, (2, "2015-09-01"))]
    # Lands at the same instant as the last row of the first batch: that row is
    # not earlier, so it must not make this one late.
    second = [(2, (2, "2015-06-15")), (3, (3, "2015-07-01")), (4, (3, None))]
    late1, state = flag_late_batch(batch(first), {})
    late2, _ = flag_late_batch(batch(second), state)
    assert late1.count() == 0
    got = {(r.review_id, r.lag_days) for r in late2.collect()}
    assert got == {("R3", 62)}

    together, _ = flag_late_batch(batch(first + second), {})
    assert {(r.review_id, r.lag_days) for r in together.collect()} == got


def test_vote_rules_compare_digit_strings_of_any_length(spark):
    from revlens.operators.cleaning import invalid_review_reasons
    from revlens.schema import REVIEW_COLUMNS

    base = {c: None for c in REVIEW_COLUMNS}
    base.update(star_rating="5", review_date="2015-01-01", vine="N", verified_purchase="Y", review_body="fine")
    votes = [("3", "10"), ("10", "3"), ("007", "7"), ("8", "0009"), ("9" * 45, "1" + "0" * 44), ("N/A", "2")]
    rows = []
    for h, t in votes:
        r = dict(base, helpful_votes=h, total_votes=t)
        rows.append(tuple(r[c] for c in REVIEW_COLUMNS) + ("f.tsv",))
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in REVIEW_COLUMNS) + ", source_file string")
    got = [r.reasons for r in invalid_review_reasons(df).collect()]
    assert got == [[], ["helpful_gt_total"], [], [], ["helpful_gt_total"], ["votes"]]


def test_listed_scan_and_valid_rows_pass_unchanged(spark, odd):
    from revlens.operators.cleaning import quarantine_invalid_reviews, valid_reviews
    from revlens.sources.manifest import listed_files_only

    landed = spark.read.parquet(f"{odd}/landed_reviews.parquet")
    manifest = spark.read.parquet(f"{odd}/file_manifest.parquet")
    listed = {r[0] for r in manifest.select("file_name").collect()}
    kept = listed_files_only(landed, manifest)
    assert kept.count() == landed.where(F.col("source_file").isin(sorted(listed))).count()
    assert {r[0] for r in kept.select("source_file").distinct().collect()} <= listed

    valid = valid_reviews(landed)
    assert valid.columns == landed.columns
    assert valid.count() + quarantine_invalid_reviews(landed).count() == landed.count()
    key = lambda df: sorted((tuple(r) for r in df.collect()), key=repr)
    assert key(valid.exceptAll(landed)) == []


def test_categories_that_never_vary_have_no_correlation(spark):
    import datetime as dt

    from revlens.operators.trends import category_sentiment_correlation

    scores = {"flat": [0.5, 0.5, 0.5], "level": [0.25, 0.25, 0.25], "up": [0.0, 0.5, 1.0], "down": [0.9, 0.5, 0.1]}
    rows = [(c, dt.date(2020, m + 1, 3), s) for c, values in scores.items() for m, s in enumerate(values)]
    df = spark.createDataFrame(rows, "product_category string, review_date date, score double")
    got = {(r.category_a, r.category_b): (r.shared_months, r.correlation) for r in category_sentiment_correlation(df).collect()}
    assert got.pop(("down", "up")) == (3, pytest.approx(-1.0))
    assert got == {p: (3, None) for p in [("down", "flat"), ("down", "level"), ("flat", "level"), ("flat", "up"), ("level", "up")]}


def test_words_end_at_the_white_space_python_knows(spark):
    from revlens.functions.text import word_count

    points = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    texts = ["x".join(points[at : at + 4096]) for at in range(0, len(points), 4096)]
    df = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    assert [r.words for r in df.orderBy("n").select(word_count("text").alias("words")).collect()] == [len(t.split()) for t in texts]
