"""Exact positions, average ranks and quantiles without putting a whole group into one task.

A window ``partitionBy(g).orderBy(x)`` sends every row of group ``g`` to one task, and Spark's
exact ``percentile`` aggregate holds a group's distinct values in one buffer. Both fail when one
device or tier holds a third of a very large table. The helpers here instead:

1. pre-aggregate to distinct ``(keys, order)`` combinations with their copy count (map-side
   combine, so repeated values collapse before any shuffle);
2. range-partition those combinations by ``(keys, order)``, so a hot group is split over many
   tasks and many small groups share one task;
3. count each (range part, group), take running offsets over the parts of a group (a table of at
   most parts + groups rows), and add the running count inside each part.

Every distinct combination then knows ``_start`` (rows of its group ordered before it),
``_cnt`` (its copies) and ``_n`` (its group's rows). Ranks, positions and interpolated
quantiles follow by arithmetic and a filter. The range-partitioned table is checkpointed to the
session's checkpoint folder, so both branches see the same parts even if executors are lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.session import ensure_checkpoint_dir


def _all_not_null(cols):
    cond = F.col(cols[0]).isNotNull()
    for c in cols[1:]:
        cond = cond & F.col(c).isNotNull()
    return cond


def _parts(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "8")))


def positions(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Distinct ``(keys, order)`` combinations with ``_cnt``, ``_start`` and ``_n``.

    ``order`` columns are ascending with NULLs first. ``_start`` is the zero-based position of
    the first copy of the combination within its group.
    """
    keys = list(keys)
    if keys:
        # NULL group keys form no group; dropping them lets every join below be a plain equi-join
        # that reuses the window's hash partitioning.
        df = df.where(_all_not_null(keys))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    order_names = [c if isinstance(c, str) else None for c in order]
    if any(n is None for n in order_names):
        raise ValueError("order columns must be given by name")
    counted = df.groupBy(*keys, *order_names).agg(F.count(F.lit(1)).alias("_cnt"))
    ensure_checkpoint_dir(df.sparkSession)
    ranged = (
        counted.repartitionByRange(_parts(df), *[F.col(k).asc_nulls_first() for k in keys], *[c.asc_nulls_first() for c in order_cols])
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    per_part = ranged.groupBy("_part", *keys).agg(F.sum("_cnt").alias("_tot"))
    by_group = Window.partitionBy(*keys) if keys else Window.partitionBy()
    per_part = per_part.withColumn(
        "_offset",
        F.coalesce(F.sum("_tot").over(by_group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).withColumn("_n", F.sum("_tot").over(by_group))
    inside = Window.partitionBy("_part", *keys).orderBy(*[F.col(n).asc_nulls_first() for n in order_names]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranked = ranged.withColumn("_before", F.coalesce(F.sum("_cnt").over(inside), F.lit(0)))
    joined = ranked.join(per_part.select("_part", *keys, "_offset", "_n"), ["_part", *keys])
    return joined.select(
        *keys,
        *order_names,
        F.col("_cnt").cast("bigint").alias("_cnt"),
        (F.col("_offset") + F.col("_before")).cast("bigint").alias("_start"),
        F.col("_n").cast("bigint").alias("_n"),
    )


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float]) -> DataFrame:
    """Linearly interpolated quantiles at ``p * (n - 1)`` per group, over non-NULL values.

    Returns ``keys, quantile, value``; a group without values gives no rows.
    """
    keys = list(keys)
    pos = positions(df.where(F.col(value).isNotNull()).select(*keys, value), keys, [value])
    return quantiles_of_positions(pos, keys, value, probs)


def quantiles_of_positions(pos: DataFrame, keys: list[str], value: str, probs: Sequence[float]) -> DataFrame:
    """Interpolated quantiles read off a :func:`positions` table of ``value`` (``keys, quantile, value``)."""
    n1 = (F.col("_n") - 1).cast("double")
    start, end = F.col("_start"), F.col("_start") + F.col("_cnt")
    hits = []
    any_hit = F.lit(False)
    for p in probs:
        h = F.lit(float(p)) * n1
        lo = F.floor(h)
        hit_lo = (start <= lo) & (lo < end)
        hit_hi = (start <= lo + 1) & (lo + 1 < end)
        hits.append(F.struct(F.lit(float(p)).alias("q"), h.alias("h"), hit_lo.alias("lo"), hit_hi.alias("hi")))
        any_hit = any_hit | hit_lo | hit_hi
    # A compiled filter first keeps the few values per group that some quantile reads; only
    # those build and explode the array of hits.
    exploded = pos.where(any_hit).select(
        *keys, value, F.explode(F.filter(F.array(*hits), lambda s: s["lo"] | s["hi"])).alias("_hit")
    )
    agg = exploded.groupBy(*keys, F.col("_hit.q").alias("quantile")).agg(
        F.max(F.when(F.col("_hit.lo"), F.col(value))).alias("_v_lo"),
        F.max(F.when(F.col("_hit.hi"), F.col(value))).alias("_v_hi"),
        F.first("_hit.h").alias("_h"),
    )
    frac = F.col("_h") - F.floor(F.col("_h"))
    interpolated = F.when(frac == 0, F.col("_v_lo")).otherwise(
        F.col("_v_lo") + frac * (F.coalesce(F.col("_v_hi"), F.col("_v_lo")) - F.col("_v_lo"))
    )
    return agg.select(*keys, "quantile", interpolated.cast("double").alias("value"))


def pivot_quantiles(q: DataFrame, keys: list[str], probs: dict[str, float]) -> DataFrame:
    """One column per named probability from ``keys, quantile, value`` rows."""
    aggs = [F.max(F.when(F.col("quantile") == F.lit(float(p)), F.col("value"))).alias(name) for name, p in probs.items()]
    return q.groupBy(*keys).agg(*aggs) if keys else q.agg(*aggs)


def distribution(
    df: DataFrame, keys: Sequence[str], value: str, probs: dict[str, float], counts_where: dict[str, Column] | None = None
) -> DataFrame:
    """Per group: ``count``, ``mean``, sample ``std``, ``min``, ``max`` and the named exact quantiles.

    Everything comes from one table of distinct (group, value) pairs with copy counts, so the
    input is scanned once. The deviation is a second pass over that table around the group's
    mean, which keeps it as accurate as a one-pass running variance. ``std`` is NULL for a
    group of one value. ``counts_where`` names conditions on ``value``; each adds a column
    counting the group's values that meet it. Groups with a NULL key, and NULL values, take
    no part.
    """
    keys = list(keys)
    counts_where = dict(counts_where or {})
    pos = positions(df.where(F.col(value).isNotNull()).select(*keys, value), keys, [value])
    v, w = F.col(value), F.col("_cnt")
    moments = pos.groupBy(*keys).agg(
        F.max("_n").alias("count"), (F.sum(v * w) / F.sum(w)).alias("mean"), F.min(value).alias("min"), F.max(value).alias("max"),
        *[F.sum(F.when(cond, w).otherwise(F.lit(0))).cast("bigint").alias(name) for name, cond in counts_where.items()],
    )
    # One row per group joins back; AQE broadcasts it when its measured size is small.
    centred = pos.join(moments.select(*keys, "mean"), keys) if keys else pos.crossJoin(F.broadcast(moments.select("mean")))
    squares = centred.groupBy(*keys).agg(F.sum(w * (v - F.col("mean")) * (v - F.col("mean"))).alias("_ss"))
    count = F.col("count")
    std = F.when(count > 1, F.sqrt(F.col("_ss") / (count - 1)))
    spread = moments.join(squares, keys) if keys else moments.crossJoin(squares)
    quantiles = pivot_quantiles(quantiles_of_positions(pos, keys, value, sorted(set(probs.values()))), keys, probs)
    out = spread.join(quantiles, keys) if keys else spread.crossJoin(quantiles)
    return out.select(
        *keys, count.cast("bigint").alias("count"), "mean", std.alias("std"), "min", "max", *probs, *counts_where
    )


def quantile_columns(df: DataFrame, keys: Sequence[str], value: str, probs: dict[str, float]) -> DataFrame:
    """Exact quantiles pivoted to one column per name: ``keys, name1, name2, ...``."""
    keys = list(keys)
    return pivot_quantiles(exact_quantiles(df, keys, value, sorted(set(probs.values()))), keys, probs)


def average_ranks(df: DataFrame, keys: Sequence[str], value: str, rank_col: str) -> DataFrame:
    """Add ``rank_col``: ascending rank from 1 within ``keys``, ties sharing their mean rank.

    Rows with a NULL value (or NULL key) get a NULL rank. The rank table holds one row per
    distinct value and is joined back; AQE's skew-join handling splits a heavily repeated value.
    """
    keys = list(keys)
    valid = F.col(value).isNotNull()
    for k in keys:
        valid = valid & F.col(k).isNotNull()
    pos = positions(df.where(valid).select(*keys, value), keys, [value])
    ranks = pos.select(*keys, value, (F.col("_start") + (F.col("_cnt") + 1) / 2.0).alias(rank_col))
    # Rows with a NULL key or value find no rank and keep a NULL one.
    return df.join(ranks, [*keys, value], "left")


def prefix_min_before(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str) -> DataFrame:
    """Distinct ``(keys, order, value)`` rows with ``_prior_min``: the least ``value`` among the
    distinct rows ordered strictly before it in its group (NULL for the first).

    Same layout as :func:`positions`: range parts split hot groups, a small per-part table
    carries each part's minimum forward, and a window adds the minimum inside the part.
    """
    keys, order = list(keys), list(order)
    if keys:
        df = df.where(_all_not_null(keys))
    distinct = df.select(*keys, *order, value).distinct()
    ensure_checkpoint_dir(df.sparkSession)
    sort = [F.col(c).asc_nulls_first() for c in [*keys, *order, value]]
    ranged = distinct.repartitionByRange(_parts(df), *sort).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    per_part = ranged.groupBy("_part", *keys).agg(F.min(value).alias("_part_min"))
    by_group = Window.partitionBy(*keys) if keys else Window.partitionBy()
    per_part = per_part.withColumn(
        "_carried", F.min("_part_min").over(by_group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    )
    inside = Window.partitionBy("_part", *keys).orderBy(*[F.col(c).asc_nulls_first() for c in [*order, value]])
    ranked = ranged.withColumn("_inside", F.min(value).over(inside.rowsBetween(Window.unboundedPreceding, -1)))
    joined = ranked.join(per_part.select("_part", *keys, "_carried"), ["_part", *keys])
    prior = F.least(F.col("_carried"), F.col("_inside"))
    return joined.select(*keys, *order, value, prior.alias("_prior_min"))
