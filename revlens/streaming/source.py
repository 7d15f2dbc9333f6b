"""Landed reviews as a file stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schema import LANDED_SCHEMA


def landed_review_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed reviews from the Parquet files arriving in the folder ``path`` (oldest
    first), or from one file, read against the fixed landed schema."""
    reader = spark.readStream.schema(LANDED_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def run_until_caught_up(writer, checkpoint: str):
    """Start a streaming write that processes everything available, then stops."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_DEFAULT_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
_ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state (dedup keys) in RocksDB instead of executor heap,
    unless the session already chose a provider."""
    current = spark.conf.get(_STATE_PROVIDER_KEY, _DEFAULT_PROVIDER)
    if current == _DEFAULT_PROVIDER:
        spark.conf.set(_STATE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
