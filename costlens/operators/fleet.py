"""Architectures that run within budget on every device of a fleet."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.functions.columns import all_present, positive
from costlens.operators.blocks import UnknownDeviceError, known_devices
from costlens.operators.cells import with_op_counts
from costlens.operators.recommend import top_n as first_rows
from costlens.spec import CELL_SPEC

ARCHITECTURE = ["dataset", "arch_id", "base_channels", "num_cells", "num_classes", "arch_str"]


def recommend_fleet(
    cells: DataFrame,
    score: Callable[[DataFrame], DataFrame],
    devices: Sequence[str] | None = None,
    sort_by: str = "latency",
    max_latency: float | None = None,
    max_energy: float | None = None,
    dataset: str | None = None,
    top_n: int = 10,
) -> DataFrame:
    """The ``top_n`` architectures with the least worst prediction over ``devices``, by default all.

    ``score`` adds ``predicted_latency`` and ``predicted_energy``. Architectures with the same features
    get the same predictions, so each combination of features is scored once per device.
    """
    if sort_by not in ("latency", "energy"):
        raise ValueError("sort_by must be latency or energy")
    known = known_devices(cells)
    unknown = sorted(set(devices or ()) - set(known))
    if unknown:
        raise UnknownDeviceError(f"unknown devices {', '.join(unknown)}; known devices: {', '.join(known)}")
    wanted = sorted(set(devices or known))
    rows = cells if dataset is None else cells.where(F.col("dataset") == dataset)
    architectures = with_op_counts(rows.where(all_present(ARCHITECTURE)).select(*ARCHITECTURE).distinct())

    features = [c for c in CELL_SPEC.features if c != "device"]
    alike = architectures.groupBy(*features).agg(F.min("arch_str").alias("arch_str"))
    scored = score(alike.withColumn("device", F.explode(F.array(*[F.lit(d) for d in wanted]))))
    fits = positive("predicted_latency") & positive("predicted_energy")
    for name, cap in (("predicted_latency", max_latency), ("predicted_energy", max_energy)):
        fits = fits if cap is None else fits & (F.col(name) <= float(cap))
    # One key column, so that looking for nulls in separate keys doesn't parse every architecture again.
    key = F.struct(*features).alias("_features")
    worst = scored.groupBy(key).agg(
        F.every(fits).alias("fits"),
        F.max("predicted_latency").alias("worst_latency"),
        F.max("predicted_energy").alias("worst_energy"),
        F.min_by("device", F.struct(-F.col("predicted_latency"), F.col("device"))).alias("slowest_device"),
    )
    found = architectures.select("*", key).join(worst.where("fits"), "_features")
    other = "energy" if sort_by == "latency" else "latency"
    order = [F.col(c).asc() for c in (f"worst_{sort_by}", f"worst_{other}", "arch_id", "dataset", "arch_str", "base_channels", "num_cells", "num_classes")]
    return first_rows(found, order, top_n).select("position", "dataset", "arch_id", "arch_str", "worst_latency", "worst_energy", "slowest_device")
