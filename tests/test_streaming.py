"""The streaming timing table equals the batch one, and a restart counts nothing twice."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from costlens.plans.field_validation import field_timing_table
from costlens.streaming import profile
from costlens.streaming.snapshots import complete_tables
from costlens.streaming.timing import run_timing_stream, timing_statistics_stream
from tests.conftest import rows_close

COLS = ["device_id", "block_id", "timed_runs", "mean_ms", "median_ms", "std_ms", "q90_ms", "min_ms", "max_ms"]


def test_stream_matches_batch_and_restarts_cleanly(spark, small_dir, scratch):
    streamed = timing_statistics_stream(spark, small_dir, out_dir=f"{scratch}/s").orderBy("device_id", "block_id")
    batch = field_timing_table(spark, small_dir, out_dir=f"{scratch}/b").orderBy("device_id", "block_id").select(*COLS)
    assert rows_close(streamed.collect(), batch.collect())
    again = timing_statistics_stream(spark, small_dir, out_dir=f"{scratch}/s").orderBy("device_id", "block_id")
    assert rows_close(again.collect(), batch.collect())


def test_late_and_repeated_uploads(spark, scratch):
    t0 = dt.datetime(2026, 3, 1)
    schema = "device_model string, block_id long, run_id long, elapsed_ns long, started_at timestamp, uploaded_at timestamp"
    first = [("Phone X", 1, i, 1_000_000 * (i + 1), t0 + dt.timedelta(seconds=i), t0) for i in range(5, 70)]
    late = [("phone x", 1, i, 1_000_000 * (i + 1), t0 + dt.timedelta(seconds=i), t0 + dt.timedelta(days=20)) for i in range(0, 5)]
    late += first[:3]  # the same runs uploaded twice
    src = f"{scratch}/runs"
    spark.createDataFrame(first, schema).write.parquet(src)
    out = f"{scratch}/out"
    schema_struct = spark.createDataFrame([], schema).schema
    run_timing_stream(spark, src, schema_struct, out)
    spark.createDataFrame(late, schema).write.mode("append").parquet(src)
    result = run_timing_stream(spark, src, schema_struct, out).first()
    # Runs 0..69 in start order: 0..9 are warm-up, 10..59 are timed.
    assert result["device_id"] == "phone_x" and result["timed_runs"] == 50
    assert result["min_ms"] == 11.0 and result["max_ms"] == 60.0


def test_a_run_reads_one_snapshot_and_new_batches(spark, small_dir, scratch):
    expected = timing_statistics_stream(spark, small_dir, out_dir=scratch).orderBy("device_id", "block_id").collect()
    snapshots, batches = (complete_tables(spark, f"{scratch}/{name}") for name in ("snapshots", "updates"))
    assert max(snapshots) == max(batches)
    for path in batches.values():  # old batches are not needed any more
        spark.createDataFrame([], "other int").write.mode("overwrite").parquet(path)
    again = timing_statistics_stream(spark, small_dir, out_dir=scratch).orderBy("device_id", "block_id").collect()
    assert rows_close(again, expected)


def test_profile_grows_with_new_files_only(spark, scratch):
    rng = np.random.default_rng(5)
    rows = pd.DataFrame({"dataset": rng.choice(["d", "e"], 30_000), "device": rng.choice(["x", "x", "x", "y"], 30_000), "latency": rng.lognormal(0, 2, 30_000)})
    rows.loc[::7, "latency"] = rng.choice([np.nan, np.inf, -1.0, 0.0], len(rows[::7]))
    rows = pd.concat([rows, pd.DataFrame({"dataset": "e", "device": "z", "latency": [-1.0]}), pd.DataFrame({"dataset": "e", "device": "one", "latency": [2.0]})])
    source, out = f"{scratch}/cell_results.parquet", f"{scratch}/out"
    for part in np.array_split(np.arange(len(rows)), 3):
        spark.createDataFrame(rows.iloc[part]).repartition(2).write.mode("append").parquet(source)
        for _ in range(2):  # a run without new files changes nothing
            got = profile.update_profile(spark, source, out, max_files_per_trigger=1).toPandas().set_index(["dataset", "device"])
        seen = rows.iloc[: part[-1] + 1]
        for key, group in seen.groupby(["dataset", "device"]):
            row, finite = got.loc[key], group.latency[np.isfinite(group.latency)]
            valid = np.sort(finite[finite > 0])
            assert row["rows"] == len(group) and row.missing == len(group) - len(finite) and row.invalid == (finite <= 0).sum() and row.valid == len(valid)
            if not len(valid):
                assert row[["mean", "std", "min", "median", "max"]].isna().all()
                continue
            exact = [valid.mean(), valid.std(ddof=1) if len(valid) > 1 else np.nan, valid.min(), valid.max()]
            assert np.allclose(row[["mean", "std", "min", "max"]].astype(float), exact, equal_nan=True)
            for name, p in profile.QUANTILES.items():
                low, high = np.searchsorted(valid, row[name], "left"), np.searchsorted(valid, row[name], "right") - 1
                wanted = p * (len(valid) - 1)
                assert valid[low] == row[name] and low - 1 - 0.01 * len(valid) <= wanted <= high + 1 + 0.01 * len(valid)
        assert len(got) == len(seen.groupby(["dataset", "device"]))
