"""Flag reviews that land long after newer-dated reviews already landed.

For each row, ``seen`` is the latest review date among rows with a strictly
smaller ``landed_at``. A row is late when its own date is more than
``max_lag_days`` before ``seen``. Within a batch, ``seen`` comes from a
distributed running maximum over distinct landing times; across batches, a
three-value state (latest landing time, latest date landed before it, latest
date landed at it) is written per batch id into the checkpoint folder, so
replays and restarts see exactly the state their batch started from.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parse import to_date_strict
from ..operators.ordered import prefix_max
from ..session import path_exists

STATE_FIELDS = ("max_ts", "before", "at")


def _read_state(spark: SparkSession, state_dir: str, batch_id: int) -> dict:
    """State left by the newest batch before ``batch_id`` (empty for the first)."""
    if batch_id == 0 or not path_exists(spark, state_dir):
        return {}
    for previous in range(batch_id - 1, -1, -1):
        path = f"{state_dir}/batch={previous:012d}"
        if path_exists(spark, f"{path}/_SUCCESS"):
            row = spark.read.json(path).first()
            return {} if row is None else json.loads(row["state"])
    return {}


def _write_state(spark: SparkSession, state_dir: str, batch_id: int, state: dict) -> None:
    spark.createDataFrame([(json.dumps(state),)], "state string").coalesce(1).write.mode("overwrite").json(
        f"{state_dir}/batch={batch_id:012d}"
    )


def flag_late_batch(batch: DataFrame, state: dict, max_lag_days: int = 30):
    """Late rows of one batch given the state before it, and the state after it."""
    rows = batch.select(
        "source_file",
        "review_id",
        to_date_strict("review_date").alias("review_date"),
        "landed_at",
        F.unix_micros("landed_at").alias("ts"),
    )
    per_ts = rows.groupBy("ts").agg(F.max("review_date").alias("ts_max"))
    seen_in_batch = prefix_max(per_ts, "ts", "ts_max", "seen_batch").select("ts", "seen_batch")
    max_ts = state.get("max_ts")
    before = F.lit(state.get("before")).cast("date")
    at = F.lit(state.get("at")).cast("date")
    if max_ts is None:
        seen_state = F.lit(None).cast("date")
    else:
        later = F.greatest(before, at)
        seen_state = F.when(F.col("ts") > F.lit(max_ts), later).otherwise(before)
    seen = F.greatest(F.col("seen_batch"), seen_state)
    lag = F.datediff(seen, F.col("review_date"))
    late = (
        rows.join(seen_in_batch, "ts")
        .withColumn("lag_days", lag)
        .where(F.col("review_date").isNotNull() & F.col("lag_days").isNotNull() & (F.col("lag_days") > max_lag_days))
        .select("source_file", "review_id", "review_date", "landed_at", F.col("lag_days").cast("int"))
    )
    summary = rows.agg(F.max("ts").alias("batch_ts")).first()
    batch_ts = summary["batch_ts"]
    new_state = dict(state)
    if batch_ts is not None:
        edge = per_ts.agg(
            F.max(F.when(F.col("ts") == batch_ts, F.col("ts_max"))).alias("at"),
            F.max(F.when(F.col("ts") < batch_ts, F.col("ts_max"))).alias("before"),
        ).first()
        b_at = edge["at"].isoformat() if edge["at"] else None
        b_before = edge["before"].isoformat() if edge["before"] else None

        def mx(*vals):
            vals = [v for v in vals if v is not None]
            return max(vals) if vals else None

        if max_ts is None or batch_ts > max_ts:
            new_state = {"max_ts": batch_ts, "before": mx(state.get("before"), state.get("at"), b_before), "at": b_at}
        else:
            new_state = {"max_ts": max_ts, "before": mx(state.get("before"), b_before), "at": mx(state.get("at"), b_at)}
    return late, new_state


def late_flag_writer(dest: str, state_dir: str, max_lag_days: int = 30):
    """foreachBatch writer: late rows to ``dest/batch=<id>``, state to ``state_dir``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = _read_state(spark, state_dir, batch_id)
        # Only the four columns the flags need are cached, never the review text.
        cached = batch.select("source_file", "review_id", "review_date", "landed_at").persist()
        late, new_state = flag_late_batch(cached, state, max_lag_days)
        late.write.mode("overwrite").parquet(f"{dest}/batch={batch_id:012d}")
        _write_state(spark, state_dir, batch_id, new_state)
        cached.unpersist()

    return write
