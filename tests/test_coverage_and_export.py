"""Spread-out blocks against their guarantee, equivalent cells by hand, and updates of the exported table."""

from __future__ import annotations

import random

import numpy as np
import pytest

from costlens.operators.blocks import UnknownDeviceError
from costlens.operators.coverage import spread_candidates
from costlens.operators.equivalents import fastest_equivalents, with_function
from costlens.sources.cell_export import read_cell_export, update_cell_export
from costlens.sources.dumps import flatten_cells
from costlens.spec import GEOMETRY_COLUMNS

BLOCKS = "block_id long, device string, latency double, energy double, block_name string"


def made_up_blocks(spark, geometries):
    name = "ConvBlock_H{}_W{}_Cin{}_Cout{}_exp{}_kernel{}_stride{}_group{}"
    rows = [(i, "dev_a", 1.0, None, name.format(*g)) for i, g in enumerate(geometries)] + [(900, "dev_b", 1.0, None, "odd"), (901, "dev_a", 1.0, None, None)]
    return spark.createDataFrame(rows + rows[:5], BLOCKS)


@pytest.mark.parametrize("n,pool", [(1, 50), (12, 7), (12, 2000), (500, 2000)])
def test_chosen_blocks_are_as_far_apart_as_the_radius(spark, n, pool):
    rng = random.Random(4)
    geometries = [(rng.choice([8, 16, 56]), 16, rng.randrange(8, 200), rng.randrange(8, 90), rng.choice([1, 6]), rng.choice([3, 5]), 1, 1) for _ in range(150)]
    got = spread_candidates(made_up_blocks(spark, geometries + geometries[:9]), "dev_a", n, pool).toPandas()
    every = np.array(sorted(set(geometries)), float)
    scale = np.where(every.std(axis=0) > 0, every.std(axis=0), np.inf)
    chosen = got[list(GEOMETRY_COLUMNS)].to_numpy(float)
    distance = np.sqrt((((every[:, None] - chosen[None]) / scale) ** 2).sum(axis=2))
    radius = distance.min(axis=1).max()
    apart = np.sqrt((((chosen[:, None] - chosen[None]) / scale) ** 2).sum(axis=2))[np.triu_indices(len(chosen), 1)]
    assert len(got) == min(n, len(every)) and got.covered.sum() == len(every) and (got.covered > 0).all()
    assert np.allclose(got.radius, radius) and (apart >= radius * (1 - 1e-9)).all()
    assert all(geometries.index(tuple(int(x) for x in g)) == i for g, i in zip(chosen, got.block_id, strict=True))


def test_devices_without_blocks_or_geometries(spark):
    blocks = made_up_blocks(spark, [(8, 8, 8, 8, 1, 3, 1, 1)])
    with pytest.raises(UnknownDeviceError, match="dev_a, dev_b"):
        spread_candidates(blocks, "dev_c")
    assert spread_candidates(blocks, "dev_b").count() == 0
    assert [(r["covered"], r["radius"]) for r in spread_candidates(blocks, "dev_a").collect()] == [(1, 0.0)]


def test_cells_with_equal_functions(spark):
    cell = "|{}~0|+|{}~0|{}~1|+|{}~0|{}~1|{}~2|".format
    skip, none = "skip_connect", "none"
    same = [
        # The convolved input, reached directly, through node 1 and through node 2.
        [cell(none, none, none, "conv", none, none), cell("conv", none, none, none, skip, none), cell("conv", none, skip, "none", none, skip)],
        # A sum's order doesn't matter, but how often a term is added does.
        [cell(skip, none, none, "conv", "pool", none), cell(skip, none, none, "pool", "conv", none)],
        [cell(skip, none, none, "conv", "conv", none)],
        [cell(none, none, none, none, none, none), cell(none, none, "conv", none, "conv", "pool")],
    ]
    other = ["", "|conv~0|", cell(none, none, none, none, none, none) + "\n", cell(none, none, none, none, none, none).replace("~2", "~1")]
    rows = spark.createDataFrame([(i, s) for i, group in enumerate(same) for s in group] + [(-1, s) for s in other] + [(-1, None)], "wanted int, arch_str string")
    got = {(r["wanted"], r["function"]) for r in with_function(rows).collect()}
    assert len(got) == len({f for _, f in got}) == len(same) and min(w for w, _ in got) == 0


def test_equivalents_are_found_with_one_shuffle_after_the_medians(spark):
    direct, passed_on = "|none~0|+|none~0|none~1|+|conv~0|none~1|none~2|", "|conv~0|+|none~0|none~1|+|none~0|skip_connect~1|none~2|"
    rows = [("d", "x", 16, 5, 10, 1, direct, 4.0), ("d", "x", 16, 5, 10, 1, direct, 4.0), ("d", "x", 16, 5, 10, 1, direct, 9.0), ("d", "x", 16, 5, 10, 2, passed_on, 2.0)]
    rows += [("d", "x", 16, 5, 10, 3, direct, v) for v in (None, float("nan"), 0.0)] + [("d", None, 16, 5, 10, 4, direct, 1.0), ("d", "x", 16, 5, 10, None, direct, 1.0)]
    cells = spark.createDataFrame(rows, "dataset string, device string, base_channels long, num_cells long, num_classes long, arch_id long, arch_str string, latency double")
    found = fastest_equivalents(cells)
    got = sorted(tuple(r)[5:] for r in found.collect())
    assert got == [(1, direct, 4.0, 2, 2, 2.0, 2.0), (2, passed_on, 2.0, 2, 2, 2.0, 1.0)]
    assert found._jdf.queryExecution().sparkPlan().toString().count("Join") == 0
    assert fastest_equivalents(cells)._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2


def test_export_follows_every_change_of_the_dump(spark, scratch):
    schema = (
        "dataset string, first_id long, config array<struct<name: string, C: long, N: long, num_classes: long, arch_str: string>>, metrics map<string, array<double>>"
    )
    config = [("a", 16, 5, 10, "|none~0|"), (None, None, 5, 10, None)]
    chunk = lambda first, values, dataset="d": (dataset, first, config, {"x_v1_latency": values, "x_v1_energy": [float("nan"), 2.0]})
    states = [
        [chunk(0, [1.0, None]), chunk(2, [1.0, 2.0]), chunk(4, [float("nan"), 2.0])],
        [chunk(0, [1.0]), chunk(2, [1.0, 2.0]), chunk(4, [float("nan"), 2.0])],  # only a trailing null is gone
        [chunk(2, [1.0, 2.0]), chunk(2, [1.0, 2.0]), ("d", 4, [], {}), chunk(0, [3.0, 3.0], "e")],
        [],
        [chunk(0, [1.0, None]), chunk(4, [5.0, 2.0])],
    ]
    wanted = [
        {("d", 0): "added", ("d", 2): "added", ("d", 4): "added"},
        {("d", 0): "replaced", ("d", 2): "kept", ("d", 4): "kept"},
        {("d", 0): "removed", ("d", 2): "kept", ("d", 4): "replaced", ("e", 0): "added"},
        {("d", 2): "removed", ("d", 4): "removed", ("e", 0): "removed"},
        {("d", 0): "added", ("d", 4): "added"},
    ]
    for state, actions in zip(states, wanted, strict=True):
        dump = spark.createDataFrame(state, schema)
        report = update_cell_export(dump, scratch).collect()
        assert {(r["dataset"], r["first_id"]): r["action"] for r in report} == actions
        table, full = read_cell_export(spark, scratch), flatten_cells(dump)
        assert table.exceptAll(full).isEmpty() and full.exceptAll(table).isEmpty()
        assert sum(r["rows"] for r in report) == full.count() and sum(r["latencies"] for r in report) == full.where("latency is not null").count()
