"""Many recommendation requests at once.

For a latency order the answer to a request depends on its energy budget alone: it is the first N
configurations in that order whose energy fits, cut off at the latency budget. A configuration can only be
among them if fewer than N others come before it with no more energy. These few are found per group in
three steps: in every batch as it is read, so that most candidates are never shuffled, then in every part of
a large group, and last among the parts' survivors. The answers of a group then change only at the
survivors' energies, so every request looks its answer up in one short table per group, and requests are
never paired with candidates.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from heapq import heappush, heappushpop

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.functions.columns import finite

ORDER = ["predicted_latency", "predicted_energy", "arch_id", "dataset", "device", "scored_at"]
GROUP = ["asked_dataset", "asked_device"]


def surviving(energies: pd.Series, top_n: int) -> np.ndarray:
    """For rows in order, whether fewer than ``top_n`` rows precede each with no more energy."""
    least, kept = [], []  # the least energies so far, negated so that the largest of them comes first
    for energy in energies:
        kept.append(len(least) < top_n or energy < -least[0])
        if len(least) < top_n:
            heappush(least, -energy)
        elif energy < -least[0]:
            heappushpop(least, -energy)
    return np.array(kept, dtype=bool)


def survivors(rows: pd.DataFrame, top_n: int) -> pd.DataFrame:
    """The rows, in order, that fewer than ``top_n`` rows precede with no more energy."""
    rows = rows.sort_values(ORDER, ignore_index=True)
    return rows[surviving(rows["predicted_energy"], top_n)]


def batch_survivors(batches: Iterable[pa.RecordBatch], top_n: int) -> Iterator[pa.RecordBatch]:
    """Every batch's different rows that survive among those of their own dataset and device."""
    for batch in batches:
        rows = batch.to_pandas(integer_object_nulls=True).drop_duplicates().sort_values(ORDER)
        groups = rows.groupby(["dataset", "device"], dropna=False, sort=False)["predicted_energy"]
        yield batch.take(pa.array(rows.index[groups.transform(surviving, top_n)]))


def answer_tables(candidates: DataFrame, top_n: int) -> DataFrame:
    """Per asked dataset and device: ``energies`` where the answer changes, and the ``answers`` from there on.

    A NULL dataset or device in a group stands for all of them.
    """
    kind = dict(candidates.dtypes)
    listed = ", ".join(f"{c} {kind[c]}" for c in ORDER)
    parts = int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    few = lambda keys, rows: survivors(rows, top_n)[[*ORDER]]
    spread = candidates.select(*ORDER, F.pmod(F.xxhash64("arch_id"), F.lit(parts)).alias("part"))
    spread = spread.groupBy("dataset", "device", "part").applyInPandas(few, listed)
    asked = lambda name: F.explode(F.array(F.col(name), F.lit(None).cast("string")))
    spread = spread.select("*", asked("dataset").alias("asked_dataset")).select("*", asked("device").alias("asked_device"))

    def table(keys: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = survivors(rows, top_n)
        energies = sorted(set(rows["predicted_energy"]))
        records = rows[ORDER].to_dict("records")
        answers = [[r for r in records if r["predicted_energy"] <= energy][:top_n] for energy in energies]
        return pd.DataFrame({"asked_dataset": [keys[0]], "asked_device": [keys[1]], "energies": [energies], "answers": [answers]})

    struct = ", ".join(f"{c}: {kind[c]}" for c in ORDER)
    return spread.groupBy(*GROUP).applyInPandas(table, f"asked_dataset string, asked_device string, energies array<double>, answers array<array<struct<{struct}>>>")


def recommend_requests(predictions: DataFrame, requests: DataFrame, model_tag: str, top_n: int = 10) -> DataFrame:
    """The ``top_n`` lowest-latency configurations for every request, numbered by ``position``.

    ``requests`` has ``dataset, device, max_latency, max_energy`` and any columns of its own; a NULL sets no
    limit. Every request gets what it would get alone; one without candidates gives no rows.
    """
    usable = (finite("predicted_latency") > 0) & (finite("predicted_energy") > 0)
    candidates = predictions.where((F.col("model_tag") == model_tag) & usable).select(*ORDER)
    candidates = candidates.mapInArrow(lambda batches: batch_survivors(batches, top_n), candidates.schema).distinct()
    tables = answer_tables(candidates, top_n)
    same = F.col("dataset").eqNullSafe(F.col("asked_dataset")) & F.col("device").eqNullSafe(F.col("asked_device"))
    found = requests.join(tables, same).drop(*GROUP)
    fitting = F.size(F.filter("energies", lambda e: e <= F.coalesce("max_energy", F.lit(float("inf")))))
    found = found.where(fitting > 0).select(*requests.columns, F.posexplode(F.element_at("answers", fitting)).alias("before", "pick"))
    found = found.where(F.col("max_latency").isNull() | (F.col("pick.predicted_latency") <= F.col("max_latency")))
    return found.withColumn("position", F.col("before").cast("bigint") + 1).drop("before")


def replacement_requests(cells: DataFrame) -> DataFrame:
    """One request per measured configuration: what could run in its place within its own cost."""
    rows = cells.where((finite("latency") > 0) & (finite("energy") > 0))
    keys = ["dataset", "device", F.col("arch_id").alias("request_arch_id")]
    return rows.groupBy(*keys).agg(F.max("latency").alias("max_latency"), F.max("energy").alias("max_energy"))
