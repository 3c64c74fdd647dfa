"""Latency tiers and per-tier samples of configurations.

Tiers cut predictions by value at their 1/3 and 2/3 quantiles, so equal predictions always share
a tier and a tier may be empty. Samples take the fastest of ``fast``, the middle of ``medium``
and the slowest of ``slow``; positions inside a tier come from distributed prefix counts, so a
tier holding most rows is never sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.operators.ordering import positions, quantile_columns
from costlens.operators.splits import expand_copies
from costlens.spec import TIER_ORDER


def assign_tiers(
    df: DataFrame,
    value: str = "predicted_latency",
    keys: Sequence[str] = (),
    group_col: str = "latency_group",
    ordinal_col: str = "tier_ordinal",
) -> DataFrame:
    """Add ``group_col`` and ``ordinal_col`` from the exact 1/3 and 2/3 quantile edges of ``value``.

    With ``keys`` the edges are those of each key group (rows with a NULL key are dropped);
    the edge table has one row per group and joins back on the keys, so AQE broadcasts it only
    when its measured size is small.
    """
    keys = list(keys)
    edges = quantile_columns(df.select(*keys, value), keys, value, {"_e1": 1.0 / 3.0, "_e2": 2.0 / 3.0})
    # Without keys the edges are a one-row table of two values.
    tagged = df.join(edges, keys) if keys else df.crossJoin(F.broadcast(edges))
    v = F.col(value)
    ordinal = F.when(v <= F.col("_e1"), 0).when(v <= F.col("_e2"), 1).otherwise(2)
    group = F.element_at(F.array(*[F.lit(t) for t in TIER_ORDER]), ordinal + 1)
    return tagged.withColumns({group_col: group, ordinal_col: ordinal.cast("bigint")}).drop("_e1", "_e2")


def tier_sample(tiered: DataFrame, order: Sequence[str], out_cols: Sequence[str], k: int = 8) -> DataFrame:
    """Per tier: the first k of fast, k of medium from max(0, n div 2 - k div 2), the last k of slow.

    ``order`` is the within-tier order; a tier with at most k rows is taken whole. Output rows
    are numbered by tier, then by that order.
    """
    order = list(order)
    out_cols = list(out_cols)
    keep = list(dict.fromkeys(["latency_group", "tier_ordinal", *order, *out_cols]))
    pos = positions(tiered.select(*keep), ["tier_ordinal"], [c for c in keep if c != "tier_ordinal"])
    n, start, cnt = F.col("_n"), F.col("_start"), F.col("_cnt")
    lo = (
        F.when(n <= k, F.lit(0))
        .when(F.col("tier_ordinal") == 0, F.lit(0))
        .when(F.col("tier_ordinal") == 1, F.greatest(F.lit(0).cast("bigint"), F.floor(n / 2).cast("bigint") - F.lit(k // 2)))
        .otherwise(n - k)
    )
    hi = F.when(n <= k, n).otherwise(lo + k)
    window = pos.withColumns({"_lo": lo, "_hi": hi}).where((start < F.col("_hi")) & (start + cnt > F.col("_lo")))
    copies = expand_copies(window, "_cnt")
    at = F.col("_start") + F.col("_copy")
    picked = copies.where((at >= F.col("_lo")) & (at < F.col("_hi")))
    numbered = picked.withColumn(
        "position", F.row_number().over(Window.orderBy("tier_ordinal", *order, "_copy")).cast("bigint")
    )
    return numbered.select("position", *out_cols)
