"""Sketch-based jobs against exact answers computed here."""

from pyspark.sql import functions as F

from revlens.functions.text import tokens, word_count
from revlens.plans import cleaning, features, reports

from compare import data_root


def test_quantile_estimates_meet_rank_bounds(spark):
    root = data_root("sf0.01")
    cleaned = cleaning.cleaned_reviews(spark, root)
    words = {}
    for r in cleaned.select("star_rating", word_count("review_body").alias("w")).collect():
        words.setdefault(r.star_rating, []).append(r.w)
    for r in reports.approx_body_length_quantiles(spark, root).collect():
        values = words[r.star_rating]
        n = len(values)
        assert r.reviews == n and r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            assert sum(x < v for x in values) <= (q + 0.01) * n
            assert sum(x <= v for x in values) >= (q - 0.01) * n


def test_frequent_tokens_are_exact_counts(spark):
    root = data_root("sf0.01")
    cleaned = cleaning.cleaned_reviews(spark, root)
    n = cleaned.count()
    counts = {}
    for r in cleaned.select(F.array_distinct(tokens("review_body")).alias("t")).collect():
        for t in r.t:
            counts[t] = counts.get(t, 0) + 1
    got = {r.token: r.est_reviews for r in features.approx_frequent_tokens(spark, root).collect()}
    assert got == {t: c for t, c in counts.items() if c >= 0.01 * n}
