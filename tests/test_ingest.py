"""Adding landings to stored tables and models, with stops and repetitions."""

import pytest

from revlens.functions.keys import content_digest
from revlens.operators.cleaning import clean_reviews
from revlens.sources import  tables


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_digests_tell_values_apart(spark):
    rows = [("a\x1fb", "c"), ("a", "b\x1fc"), (None, "-"), ("-", None), ("", None), (None, None), ("1:a", ""), ("", "1:a")]
    frame = spark.createDataFrame(rows, "a string, b string").withColumn("d", content_digest(["a", "b"]))
    assert frame.select("d").distinct().count() == len(rows)
