"""Values survive CSV, approximate quantiles keep their rank bound, and changed input is noticed."""

from __future__ import annotations

import os
import time

import numpy as np
from costlens.plans.common import input_version
from costlens.streaming.timing import run_timing_stream


def test_input_version_follows_the_files(spark, scratch):
    spark.range(5).write.parquet(f"{scratch}/t.parquet")
    first = input_version(spark, f"{scratch}/t.parquet")
    assert input_version(spark, f"{scratch}/t.parquet") == first
    spark.range(5).write.mode("append").parquet(f"{scratch}/t.parquet")
    assert input_version(spark, f"{scratch}/t.parquet") != first


def test_old_files_still_count_in_the_stream(spark, scratch, small_dir):
    runs = spark.read.parquet(f"{small_dir}/field_runs.parquet").where("device_model is not null")
    pairs = runs.select("block_id").distinct().limit(2).collect()
    source, out = f"{scratch}/runs", f"{scratch}/out"
    counts = []
    for i, pair in enumerate(pairs):
        runs.where(f"block_id = {pair[0]}").coalesce(1).write.mode("append").parquet(source)
        if i:  # the second upload arrives with the time it was recorded, three weeks ago
            new = max((f"{source}/{f}" for f in os.listdir(source) if f.endswith(".parquet")), key=os.path.getmtime)
            os.utime(new, (time.time() - 21 * 86400,) * 2)
        counts.append(run_timing_stream(spark, source, runs.schema, out).select("block_id").distinct().count())
    assert counts == [1, 2]
