"""Connected components of link tables, and helpers for sorted streams of record batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.llm.storage import scratch, stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of an edge table ``a, b`` (bigint), except lone loops.

    ``component`` is the smallest node that links reach. In each round every node joins its
    neighbour of least priority (a hash), and the edges are redrawn between what is left. A star
    takes two rounds, and long chains shrink by a constant factor on average. No node's neighbours
    are ever gathered in one place, so a hub with very many links is no hot spot.
    """
    with scratch(edges.sparkSession) as keep:
        return stored(_components(edges, keep))


def _components(edges: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    steps: list[DataFrame] = []
    priority = lambda node: F.struct(F.xxhash64(F.col(node)).alias("p"), F.col(node).alias("to"))
    edges = keep(edges.where("a <> b").select("a", "b").distinct())
    while not edges.isEmpty():
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        best = both.groupBy("a").agg(F.min(priority("b")).alias("best"))
        step = keep(best.select(F.col("a").alias("node"), F.least("best", priority("a"))["to"].alias("to")))
        steps.append(step)
        redrawn = edges.join(step.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
        redrawn = redrawn.join(step.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
        edges = keep(redrawn.where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = steps.pop()
    while steps:
        later = roots.select(F.col("node").alias("to"), F.col("to").alias("root"))
        roots = steps.pop().join(later, "to", "left").select("node", F.coalesce("root", "to").alias("to"))
    roots = keep(roots)
    names = roots.groupBy("to").agg(F.min("node").alias("component"))
    return roots.join(names, "to").select("node", "component")


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n - 1 the smallest node that the links ``a[i]`` to ``b[i]`` reach."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label != (further := label[label])).any():
            label = further
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]
    return label


def whole_runs(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Regroup sorted batches so that rows with equal ``key`` always come in one batch."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(keys, keys[-1], "left"))
        if held and (last or held[-1].column(key)[-1].as_py() != keys[0]):
            yield pa.concat_batches([*held, batch.slice(0, last)])
            held = []
        elif last:
            yield batch.slice(0, last)
        held.append(batch.slice(last))
    if held:
        yield pa.concat_batches(held)


def run_starts(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins, and the end of the last one."""
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]]) if len(keys) else np.zeros(1, int)
