"""Incremental cleaning: each cleaned row is emitted the first time it is seen.

Rows are cleaned exactly as in the batch job. Deduplication state is keyed
by (source_file, SHA-256 of the cleaned values), so the state holds a fixed
32-byte digest per distinct row instead of the review text; it lives in the
query's checkpoint and survives restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..functions.keys import content_digest
from ..operators.cleaning import drop_missing, parse_landed
from ..schema import CLEANED_COLUMNS


def clean_stream(landed: DataFrame) -> DataFrame:
    """Cleaned rows of a landed-review stream, each distinct row emitted once."""
    parsed = drop_missing(parse_landed(landed)).withColumn("_digest", content_digest(CLEANED_COLUMNS))
    return parsed.dropDuplicates(["source_file", "_digest"]).drop("_digest")
