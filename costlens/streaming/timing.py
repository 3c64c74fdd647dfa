"""Per-phone, per-block timing statistics maintained as run uploads arrive.

Uploads reach the table in upload order, sometimes weeks late and sometimes twice. The stream
keys runs by (device_id, block_id) and keeps, per key, only the earliest ``warmup + timed`` runs
by (started_at, run_id): a run outside that window can never enter the statistics again, so
the state per key is bounded however many runs arrive. Copies of a run are recognised by
``run_id``. Every micro-batch emits the refreshed statistics of the keys it touched; the sink
writes each batch to its own folder (overwritten when a batch is replayed), so a restart from
the checkpoint neither loses nor double counts runs. The current table is the
latest row per key; each run ends with a snapshot of it, and the next one reads that and new batches only.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from costlens.functions.columns import device_id_from_model
from costlens.operators.field import TIMED_RUNS, WARMUP_RUNS
from costlens.plans.common import is_directory
from costlens.sources.tables import table_path
from costlens.streaming.snapshots import complete_tables, stream_folder
from costlens.workers import ship_by_value

STATE_SCHEMA = "started array<bigint>, run_ids array<bigint>, elapsed array<bigint>"
OUTPUT_SCHEMA = (
    "device_id string, block_id bigint, timed_runs bigint, mean_ms double, median_ms double, std_ms double, "
    "q90_ms double, min_ms double, max_ms double"
)
RESULT_COLUMNS = ("device_id", "block_id", "timed_runs", "mean_ms", "median_ms", "std_ms", "q90_ms", "min_ms", "max_ms")


def _update_state(warmup: int, timed: int):
    keep = warmup + timed

    def update(key, frames, state):
        # Held runs come first, so the first copy of a run_id seen is the one kept.
        parts = []
        if state.exists:
            started, run_ids, elapsed = state.get
            parts.append(pd.DataFrame({"started_us": started, "run_id": run_ids, "elapsed_ns": elapsed}))
        parts.extend(pdf[["started_us", "run_id", "elapsed_ns"]] for pdf in frames if not pdf.empty)
        if not parts:
            return
        held = pd.concat(parts, ignore_index=True).astype("int64").drop_duplicates("run_id", keep="first")
        window = held.sort_values(["started_us", "run_id"], kind="mergesort").head(keep)
        state.update(
            (window["started_us"].tolist(), window["run_id"].tolist(), window["elapsed_ns"].tolist())
        )
        ms = window["elapsed_ns"].to_numpy(dtype=float)[warmup:keep] / 1e6
        if ms.size == 0:
            return
        yield pd.DataFrame(
            {
                "device_id": [key[0]],
                "block_id": [int(key[1])],
                "timed_runs": [int(ms.size)],
                "mean_ms": [float(ms.mean())],
                "median_ms": [float(np.percentile(ms, 50))],
                "std_ms": [float(ms.std())],
                "q90_ms": [float(np.percentile(ms, 90))],
                "min_ms": [float(ms.min())],
                "max_ms": [float(ms.max())],
            }
        )

    return update


def timing_updates(runs: DataFrame, warmup: int = WARMUP_RUNS, timed: int = TIMED_RUNS) -> DataFrame:
    """The stateful streaming plan: normalised phone ids, then bounded per-key run windows."""
    keyed = runs.select(
        device_id_from_model("device_model").alias("device_id"),
        "block_id",
        "run_id",
        "elapsed_ns",
        F.unix_micros("started_at").alias("started_us"),
    )
    return keyed.groupBy("device_id", "block_id").applyInPandasWithState(
        _update_state(warmup, timed), OUTPUT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )


def latest_per_key(updates: DataFrame) -> DataFrame:
    """The current statistics: each key's row from its latest batch."""
    latest = updates.groupBy("device_id", "block_id").agg(
        F.max_by(F.struct(*[c for c in RESULT_COLUMNS if c not in ("device_id", "block_id")]), "batch_id").alias("_s")
    )
    return latest.select("device_id", "block_id", "_s.*").select(*RESULT_COLUMNS)


def run_timing_stream(
    spark: SparkSession, source: str, schema, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Process every available upload of ``source`` (restartable) and return the current table."""
    # A file counts however old it is: late uploads may keep the time they were recorded.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not is_directory(spark, source):
        # A table stored as one file: watch its folder for that file name.
        folder, name = source.rstrip("/").rsplit("/", 1)
        reader, source = reader.option("pathGlobFilter", name), folder
    runs = reader.parquet(source)
    updates_path = f"{out_dir.rstrip('/')}/updates"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates_path}/batch_id={batch_id}")

    query = (
        timing_updates(runs)
        .writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{out_dir.rstrip('/')}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_table(spark, out_dir)


def current_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The statistics after the last batch, from the last snapshot and the batches written since.

    The result is the next snapshot, so later runs don't read these batches again.
    """
    folder = f"{out_dir.rstrip('/')}/snapshots"
    snapshots, batches = complete_tables(spark, folder), complete_tables(spark, f"{out_dir.rstrip('/')}/updates")
    last = max(snapshots, default=-1)
    new = {number: path for number, path in batches.items() if number > last}
    if new:
        parts = [spark.read.parquet(path).withColumn("batch_id", F.lit(number)) for number, path in new.items()]
        if snapshots:
            parts.append(spark.read.parquet(snapshots[last]).withColumn("batch_id", F.lit(last)))
        last = max(new)
        latest_per_key(reduce(DataFrame.unionByName, parts)).write.mode("overwrite").parquet(f"{folder}/{last}")
    return spark.read.parquet(f"{folder}/{last}") if last >= 0 else spark.createDataFrame([], OUTPUT_SCHEMA)


def timing_statistics_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the timing runs of ``base_dir`` into per-phone, per-block statistics."""
    source = table_path(base_dir, "field_runs")
    schema = spark.read.parquet(source).schema
    return run_timing_stream(spark, source, schema, out_dir or stream_folder(spark, "timing_stream", base_dir, "field_runs"))


ship_by_value(__name__)
