"""Few blocks that cover the geometries of many: farthest-point selection.

Each next choice is the geometry farthest from all earlier ones, which keeps every geometry within twice the
smallest possible distance of a choice. One pass per choice would read the geometries N times. But distances
only shrink as choices are added, so a pass fetches the ``POOL`` farthest geometries, and the choices come
from them for as long as the best one is at least as far away as anything left behind was.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.operators.blocks import device_slice
from costlens.spec import GEOMETRY_COLUMNS

POOL = 2000


def _nearest(chosen: list[list[float]], scales: dict[str, float]):
    """Distance to the nearest of ``chosen`` and its number (the smaller one on a tie)."""
    axes = [F.col(c) / F.lit(s) for c, s in scales.items()]
    options = F.array(*[F.array(*[F.lit(x) for x in point]).cast("array<double>") for point in chosen])

    def option(point, number):
        squares = [(axis - F.get(point, F.lit(i))) * (axis - F.get(point, F.lit(i))) for i, axis in enumerate(axes)]
        return F.struct(F.sqrt(sum(squares, F.lit(0.0))).alias("distance"), number.alias("number"))

    return F.array_min(F.transform(options, option))


def spread_candidates(blocks: DataFrame, device: str = "kestrel_cpu_v2", n: int = 24, pool: int = POOL) -> DataFrame:
    """``n`` geometries of one benchmark device that leave none far from a chosen one, or all if there are fewer.

    Every axis counts in its own standard deviations. ``radius`` is the largest distance of any geometry to its
    nearest choice, ``covered`` the number of geometries nearest to this one.
    """
    if n < 1 or pool < 1:
        raise ValueError("n and pool must be at least 1")
    geometries = device_slice(blocks, device).groupBy(*GEOMETRY_COLUMNS).agg(F.min("block_id").alias("block_id")).persist()
    spread = geometries.agg(*[F.stddev_pop(c).alias(c) for c in GEOMETRY_COLUMNS], *[(F.min(c) < F.max(c)).alias(f"{c}_varies") for c in GEOMETRY_COLUMNS]).first()
    scales = {c: spread[c] for c in GEOMETRY_COLUMNS if spread[f"{c}_varies"]}
    first = geometries.orderBy(*GEOMETRY_COLUMNS).limit(1).collect()
    points = lambda rows: np.array([[r[c] / s for c, s in scales.items()] for r in rows]).reshape(len(rows), len(scales))
    picked, chosen = first, points(first).tolist()
    while picked and len(picked) < n:
        far = geometries.withColumn("_far", _nearest(chosen, scales)["distance"]).where("_far > 0")
        rows = far.orderBy(F.desc("_far"), *GEOMETRY_COLUMNS).limit(pool).collect()
        if not rows:
            break
        left_behind = rows[-1]["_far"] if len(rows) == pool else 0.0
        at, distance = points(rows), np.array([r["_far"] for r in rows])
        while len(picked) < n and distance.max() > 0 and distance.max() >= left_behind:
            i = int(distance.argmax())
            picked.append(rows[i])
            chosen.append(at[i].tolist())
            distance = np.minimum(distance, np.sqrt(((at - at[i]) ** 2).sum(axis=1)))
    spark = blocks.sparkSession
    columns = ["block_id", *GEOMETRY_COLUMNS]
    schema = ", ".join(f"`{c}` bigint" for c in columns)
    choices = spark.createDataFrame([(i, *[r[c] for c in columns]) for i, r in enumerate(picked)], f"number int, {schema}")
    if not picked:
        return choices.select(*columns, F.lit(0).cast("bigint").alias("covered"), F.lit(0.0).alias("radius"))
    near = geometries.select(_nearest(chosen, scales).alias("near")).groupBy("near.number").agg(F.count(F.lit(1)).alias("covered"), F.max("near.distance").alias("far"))
    cover = near.collect()  # one row per choice
    geometries.unpersist()
    covered = spark.createDataFrame([(r["number"], r["covered"]) for r in cover], "number int, covered bigint")
    return choices.join(covered, "number").select(*columns, "covered", F.lit(max(r["far"] for r in cover)).alias("radius"))
