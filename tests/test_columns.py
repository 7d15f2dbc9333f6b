"""Edge cases of the column functions."""

import re

import pytest
from pyspark.sql import functions as F

from revlens.functions import parse, text
from revlens.functions.sentiment import Lexicon, sentiment_score


def one_column(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_strip_non_ascii(spark):
    got = one_column(spark, [None, "", "éè", "café 😀 ok", "Don't <br /> a_b 5*", "a b"], text.strip_non_ascii)
    assert got == [None, None, "", "caf  ok", "Don't <br /> a_b 5*", "ab"]


def test_word_count_matches_python_split(spark):
    values = [None, "", "éè", "café 😀 ok", "Don't <br /> a_b 5*", "a b", "  \t\n ", "a b　c\x1cd"]
    got = one_column(spark, values, text.word_count)
    assert got == [0 if v is None else len(v.split()) for v in values]
    assert one_column(spark, [None], lambda c: text.word_count(c, null_count=1)) == [1]


def test_tokens(spark):
    got = one_column(spark, [None, "", "éè", "café 😀 ok", "Don't <br /> a_b 5*", "Café Mug"], text.tokens)
    assert got == [[], [], [], ["caf", "ok"], ["don", "t", "br", "a_b", "5"], ["caf", "mug"]]


def test_flags(spark):
    values = ["Y", "N", "y", None]
    assert one_column(spark, values, parse.flag_strict) == [1, 0, None, None]
    assert one_column(spark, values, parse.flag_default_zero) == [1, 0, 0, 0]
    assert one_column(spark, values, parse.flag_keep_null) == [1, 0, 0, None]


def test_numbers_and_dates(spark):
    assert one_column(spark, ["4", "4.5", "five", "NaN", " 5", "4.0", "", None], parse.to_number) == [
        4.0, 4.5, None, None, 5.0, 4.0, None, None
    ]
    assert one_column(spark, ["4", "N/A", "4.5", None], parse.to_int) == [4, None, None, None]
    import datetime as dt

    assert one_column(spark, ["2015-08-31", "2015-02-30", "unknown", "2015/08/31"], parse.to_date_strict) == [
        dt.date(2015, 8, 31), None, None, None
    ]
    assert one_column(spark, [3.0, 4.0, None], parse.rating_label, "double") == [0.0, 1.0, 0.0]


SMALL = Lexicon(polar={"good": 0.7}, intensifiers={"very": 1.3}, negators={"not": -0.5})


def test_sentiment_examples(spark):
    got = one_column(spark, ["good", "very good", "not good", "not very good", "not. good", "table", None],
                     lambda c: sentiment_score(c, SMALL))
    expected = [0.7, 0.91, -0.35, -0.455, 0.7, 0.0, None]
    assert [None if g is None else round(g, 9) for g in got] == expected


def python_sentiment(textv, lex):
    """Straightforward per-token scoring that the Spark expression must agree with."""
    if textv is None:
        return None
    toks = re.findall(r"[a-z]+(?:'[a-z]+)?|[.!?,;]", textv.lower())
    out = []
    for i, t in enumerate(toks):
        if t not in lex.polar:
            continue
        w = lex.polar[t]
        p1 = toks[i - 1] if i >= 1 else None
        p2 = toks[i - 2] if i >= 2 else None
        target = p1
        if p1 in lex.intensifiers:
            w *= lex.intensifiers[p1]
            target = p2
        if target in lex.negators:
            w *= lex.negators[target]
        out.append(max(-1.0, min(1.0, w)))
    return sum(out) / len(out) if out else 0.0


def test_sentiment_agrees_with_python_on_landed_bodies(spark, odd):
    lex = Lexicon.from_frame(spark.read.parquet(f"{odd}/sentiment_lexicon.parquet"))
    rows = (
        spark.read.parquet(f"{odd}/landed_reviews.parquet")
        .select("review_body", sentiment_score("review_body", lex).alias("s"))
        .collect()
    )
    assert len(rows) > 1000
    for r in rows:
        want = python_sentiment(r.review_body, lex)
        if want is None:
            assert r.s is None
        else:
            assert r.s == pytest.approx(want, abs=1e-9), r.review_body
