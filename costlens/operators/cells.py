"""Cell-space row selection and feature derivation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.functions.columns import add_op_counts, all_present, positive
from costlens.spec import CELL_RAW_FEATURES, OP_COUNT_COLUMNS


def with_op_counts(df: DataFrame, arch_str: str = "arch_str") -> DataFrame:
    """Add the five ``op_count_*`` columns counted from the architecture string."""
    return add_op_counts(df, arch_str)


def cell_features(cells: DataFrame) -> DataFrame:
    """One row per cell row with its five operation counts."""
    return with_op_counts(cells).select("dataset", "arch_id", "device", "arch_str", *OP_COUNT_COLUMNS)


def scorable_rows(cells: DataFrame) -> DataFrame:
    """Rows whose raw features are complete; measured values are not checked."""
    return cells.where(all_present(CELL_RAW_FEATURES))


def training_rows(cells: DataFrame, target: str = "latency") -> DataFrame:
    """Rows with complete features and a present, positive target (``target_value``)."""
    if target not in ("latency", "energy"):
        raise ValueError(f"target must be latency or energy, not {target!r}")
    return scorable_rows(cells).where(positive(target)).withColumn("target_value", F.col(target))


def usable_rows(cells: DataFrame, target: str = "latency") -> DataFrame:
    """Training rows with their operation counts: the input of every cell-space model."""
    return with_op_counts(training_rows(cells, target))
