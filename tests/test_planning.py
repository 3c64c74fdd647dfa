"""Requests, fleets and safe budgets against one-at-a-time answers on small made-up tables."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from costlens.models.field_models import CV_TARGETS, cross_validate_targets
from costlens.operators import budgets, fleet, recommend, requests
from costlens.operators.blocks import UnknownDeviceError
from costlens.plans.planning import _as_csv
from costlens.sources.tables import read_table

PREDICTIONS = "model_tag string, dataset string, arch_id long, device string, predicted_latency double, predicted_energy double, scored_at long"


def made_up_predictions(rng, n):
    """Few different values, so that ties and repeated rows are common."""
    value = lambda: rng.choice([float(rng.randrange(1, 30)), float(rng.randrange(1, 30)), -1.0, float("nan"), None])
    rows = [("m", rng.choice("de"), rng.randrange(60), rng.choice("xyz"), value(), value(), rng.randrange(3)) for _ in range(n)]
    return rows + rows[:20]


@pytest.mark.parametrize("top_n", [1, 4])
def test_every_request_gets_what_it_would_get_alone(spark, top_n):
    rng = random.Random(1)
    predictions = spark.createDataFrame(made_up_predictions(rng, 900), PREDICTIONS).persist()
    cap = lambda: rng.choice([None, float(rng.randrange(0, 32))])
    asked = [(i, rng.choice(["d", "e", None, "unknown"]), rng.choice(["x", "y", None]), cap(), cap()) for i in range(24)]
    frame = spark.createDataFrame(asked, "request int, dataset string, device string, max_latency double, max_energy double")
    found = requests.recommend_requests(predictions, frame, "m", top_n).select("request", "position", "pick.*").toPandas()
    everything = predictions.distinct().toPandas()
    usable = everything[(everything.predicted_latency > 0) & (everything.predicted_energy > 0)]
    for i, dataset, device, latency, energy in asked:
        own = usable
        for name, wanted in (("dataset", dataset), ("device", device)):
            own = own if wanted is None else own[own[name] == wanted]
        own = own if latency is None else own[own.predicted_latency <= latency]
        own = own if energy is None else own[own.predicted_energy <= energy]
        expected = own.sort_values(requests.ORDER).head(top_n)
        got = found[found.request == i].sort_values("position")
        assert got.position.tolist() == list(range(1, len(expected) + 1))
        assert got[requests.ORDER].values.tolist() == expected[requests.ORDER].values.tolist()
    alone = recommend.recommend(predictions, "m", "latency", 20.0, 15.0, "x", "d", top_n)
    one = spark.createDataFrame([("d", "x", 20.0, 15.0)], "dataset string, device string, max_latency double, max_energy double")
    together = requests.recommend_requests(predictions, one, "m", top_n).select("position", "pick.predicted_latency", "pick.predicted_energy")
    assert sorted(together.collect()) == sorted(alone.select("position", "predicted_latency", "predicted_energy").collect())


def test_few_predictions_survive_in_a_large_group():
    rng = np.random.default_rng(2)
    n = 20_000
    rows = pd.DataFrame({"predicted_latency": rng.random(n), "predicted_energy": rng.random(n), "arch_id": np.arange(n), "dataset": "d", "device": "x", "scored_at": 0})
    assert len(requests.survivors(rows, 10)) < 200


def test_beaten_predictions_leave_before_the_shuffle():
    """Made-up rows with copies, missing keys and ids that a double can't hold."""
    rng = random.Random(4)
    value = lambda: float(rng.randrange(1, 200))
    rows = [(value(), value(), rng.choice([None, 2**60 + rng.randrange(50)]), rng.choice(["d", None]), rng.choice("xy"), rng.randrange(3)) for _ in range(3000)]
    batch = pa.Table.from_pylist([dict(zip(requests.ORDER, row)) for row in rows + rows[:500]]).to_batches()[0]
    kept, nothing = requests.batch_survivors([batch, batch[:0]], 5)
    got = [tuple(row.values()) for row in kept.to_pylist()]
    order = lambda row: (*row[:2], row[2] is None, row[2] or 0, *row[5:])
    expected = []
    for group in {row[3:5] for row in rows}:
        own = sorted({row for row in rows if row[3:5] == group}, key=order)
        expected += [row for i, row in enumerate(own) if sum(other[1] <= row[1] for other in own[:i]) < 5]
    assert len(got) == len(expected) < 400 and set(got) == set(expected)
    assert nothing.num_rows == 0 and nothing.schema == batch.schema


@pytest.mark.parametrize("n", [0, 50])
def test_recommendations_are_computed_once_to_be_written(spark, scratch, n):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    written = _as_csv(spark.range(n).mapInArrow(counted, "id long").repartition(2), f"{scratch}/out")
    assert seen.value == n
    assert written.count() == n and {row.value for row in spark.read.text(f"{scratch}/out").collect()} == {"id", *map(str, range(n))}


def test_a_fleet_is_judged_by_its_worst_device(spark, small_dir):
    cells = read_table(spark, small_dir, "cell_results")
    speed = {"kestrel_cpu_v2": 3.0, "heron_gpu_v1": 1.0}
    devices = [d for d in sorted(r[0] for r in cells.select("device").distinct().collect()) if d in speed or d.endswith("_v1")][:4]

    def score(rows):
        """A made-up model: latency grows with the 3x3 convolutions, energy with the skips."""
        size = F.length("device").cast("double")
        return rows.withColumns({"predicted_latency": (1 + F.col("op_count_nor_conv_3x3")) * size, "predicted_energy": (1 + F.col("op_count_skip_connect")) * (40 - size)})

    got = [tuple(r) for r in fleet.recommend_fleet(cells, score, devices, max_energy=120.0, top_n=15).collect()]
    columns = fleet.ARCHITECTURE
    every = cells.select(*columns).dropna().distinct().toPandas()
    longest, shortest = max(map(len, devices)), min(map(len, devices))
    count = lambda s, op: sum(t.split("~")[0] == op for t in s.replace("+", "|").split("|") if t)
    every["latency"] = [(1.0 + count(s, "nor_conv_3x3")) * longest for s in every.arch_str]
    every["energy"] = [(1.0 + count(s, "skip_connect")) * (40 - shortest) for s in every.arch_str]
    every = every[every.energy <= 120].sort_values(["latency", "energy", "arch_id", "dataset", "arch_str", *columns[2:5]]).head(15)
    slowest = min(d for d in devices if len(d) == longest)
    expected = [(i, r.dataset, r.arch_id, r.arch_str, r.latency, r.energy, slowest) for i, r in enumerate(every.itertuples(), 1)]
    assert got == expected and len(got) == 15
    with pytest.raises(UnknownDeviceError, match="known devices"):
        fleet.recommend_fleet(cells, score, ["nothing_v1"])
    assert fleet.recommend_fleet(cells, score, devices, max_latency=0.0).count() == 0


def test_safe_values_hold_with_the_stated_probability(spark):
    rng = np.random.default_rng(3)
    rows = [(d, t, int(a), float(r)) for d in "xy" for t in ("latency", "energy") for a, r in zip(rng.integers(0, 3000, 12_000), rng.lognormal(0, 0.5, 12_000))]
    ratios = spark.createDataFrame(rows, "device string, target string, arch_id long, ratio double").persist()
    for probability in (50, 90):
        assert all(abs(r["share_within"] - probability / 100) < 0.03 for r in budgets.held_out_coverage(ratios, probability).collect())
    factor = lambda p: {(r["device"], r["target"]): r["factor"] for r in budgets.safety_factors(ratios, p).collect()}
    low, high = factor(60), factor(95)
    assert len(low) == 4 and all(low[k] <= high[k] for k in low)
    few = ratios.limit(5).withColumns({"device": F.lit("x"), "target": F.lit("energy")})
    assert budgets.safety_factors(few, 90).count() == 0


def test_cross_validation_covers_the_four_phone_targets(spark, small_dir):
    results = read_table(spark, small_dir, "field_results")
    got = {r["target"]: r["rows"] for r in cross_validate_targets(results.drop("pss_after_kb"), n_splits=2, num_trees=2, depth=2).collect()}
    finite = lambda c: results.where(F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))).count()
    assert got == {name: finite(column) for name, column in CV_TARGETS.items() if name != "pss_after_kb"}
    assert set(CV_TARGETS) == {"latency_median_ms", "cpu_per_run_ms", "pss_after_kb", "native_heap_after_kb"}
