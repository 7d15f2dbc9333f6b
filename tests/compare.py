"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "landed_reviews",
    "landing_lines",
    "review_archives",
    "file_manifest",
    "sentiment_lexicon",
    "prediction_log",
]


def data_root(scale: str) -> str:
    """Folder of one table scale under TEST_DATA_DIR (e.g. 'sf0.01' or 'odd')."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "__int__") and not isinstance(v, (bool, int, str, dt.date)):
        try:
            return int(v)
        except (TypeError, ValueError):
            return v
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def normalised(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_df, root: str, sql: str, float_tol: float = 1e-6):
    """The Spark rows equal the DuckDB rows as a multiset, columns by position."""
    cols, expected = duckdb_rows(root, sql)
    got = spark_df.collect()
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    assert len(spark_df.columns) == len(cols), f"columns {spark_df.columns} vs {cols}"
    a, b = normalised([tuple(r) for r in got]), normalised(expected)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) <= float_tol * max(1.0, abs(v)), (x, y)
            else:
                assert u == v, (x, y)
