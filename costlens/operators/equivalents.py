"""Architectures that compute the same function, and the fastest one among them.

A cell has four nodes. Every node is the sum of its incoming operations, so its value is a collection of
terms whose order doesn't matter: ``skip_connect`` passes on the terms of the node it reads, ``none`` adds
nothing, and any other operation adds one term made of all terms it reads. Two architectures whose last
nodes hold the same terms give the same output for the same weights, however their strings are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.columns import all_present, finite

PLACE = ["dataset", "device", "base_channels", "num_cells", "num_classes"]
CONFIGURATION = [*PLACE, "arch_id", "arch_str"]
_OP = "([a-z0-9_]+)"
# Three nodes after the input; each operation names the node it reads.
CELL_PATTERN = rf"\A\|{_OP}~0\|\+\|{_OP}~0\|{_OP}~1\|\+\|{_OP}~0\|{_OP}~1\|{_OP}~2\|\z"
# The input's only term; no operation's term can look like it.
INPUT = "."


def _passed_on(number: int, node: Column) -> Column:
    """The terms that the cell's operation ``number`` makes of the sorted terms of ``node``."""
    op = F.get("_ops", F.lit(number))
    nothing = F.array().cast("array<string>")
    term = F.concat(op, F.lit("("), F.array_join(node, ","), F.lit(")"))
    return F.when((op == "none") | (F.size(node) == 0), nothing).when(op == "skip_connect", node).otherwise(F.array(term))


def with_function(rows: DataFrame) -> DataFrame:
    """Add ``function``, equal for architectures that compute the same; rows of any other form of cell go."""
    ops = F.regexp_extract_all("arch_str", F.lit(f"{_OP}~"), 1)
    start = F.array(F.lit(INPUT))
    node = lambda *parts: F.sort_array(F.concat(*parts))
    out = rows.where(F.col("arch_str").rlike(CELL_PATTERN)).withColumn("_ops", ops)
    out = out.withColumn("_node1", _passed_on(0, start))
    out = out.withColumn("_node2", node(_passed_on(1, start), _passed_on(2, F.col("_node1"))))
    last = node(_passed_on(3, start), _passed_on(4, F.col("_node1")), _passed_on(5, F.col("_node2")))
    return out.withColumn("function", F.array_join(last, ",")).drop("_ops", "_node1", "_node2")


def fastest_equivalents(cells: DataFrame) -> DataFrame:
    """For every measured configuration, the fastest one on the same device that computes the same function.

    A configuration's latency is the median of its measurements. Medians are taken and functions derived once,
    and each group of equivalents is then compared in one pass.
    """
    usable = cells.where(all_present(CONFIGURATION)).select(*CONFIGURATION, finite("latency").alias("latency")).where("latency > 0")
    group = [*PLACE, "function"]
    measured = with_function(usable.groupBy(*CONFIGURATION).agg(F.median("latency").alias("latency")))
    same = Window.partitionBy(*group)
    best = F.min(F.struct("latency", "arch_id")).over(same)
    return measured.select(*CONFIGURATION, "latency", F.count(F.lit(1)).over(same).alias("equivalents"), best.alias("best")).select(
        *CONFIGURATION, "latency", "equivalents", F.col("best.arch_id").alias("fastest_arch_id"), F.col("best.latency").alias("fastest_latency"),
        (F.col("latency") / F.col("best.latency")).alias("speedup"),
    )
