"""Profiling and row-selection jobs over the cell and block measurement tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costlens.operators import blocks, cells, profile
from costlens.sources.tables import Tables


def missing_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values (NULL, or NaN for doubles) per measure column of the cell table."""
    return profile.missing_counts(Tables(spark, base_dir).cell_results)


def validity_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """All, non-positive and positive measured latency and energy values."""
    return profile.validity_counts(Tables(spark, base_dir).cell_results)


def describe_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distribution of latency and operation counts over validly measured cell rows."""
    return profile.describe_columns(Tables(spark, base_dir).cell_results)


def describe_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latency distribution per device, rounded to three decimals."""
    return profile.describe_by_group(Tables(spark, base_dir).cell_results)


def box_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-device box-plot numbers of valid latency."""
    return profile.box_statistics(Tables(spark, base_dir).cell_results)


def distinct_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (dataset, device) combinations in sorted order, with row counts."""
    return profile.distinct_domains(Tables(spark, base_dir).cell_results)


def default_budgets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default budgets: the 75th percentile of positive measured latency and energy."""
    return profile.default_budgets(Tables(spark, base_dir).cell_results)


def energy_latency_coupling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per device, how closely measured energy follows measured latency."""
    return profile.energy_latency_coupling(Tables(spark, base_dir).cell_results)


def approx_latency_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-based per-device latency quantiles for very large tables."""
    return profile.approx_latency_quantiles(Tables(spark, base_dir).cell_results)


def cell_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Operation counts of every architecture string."""
    return cells.cell_features(Tables(spark, base_dir).cell_results)


def block_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Geometry parsed from every block name."""
    return blocks.block_features(Tables(spark, base_dir).block_results)


TRAINING_COLUMNS = ("dataset", "arch_id", "device", "base_channels", "num_cells", "num_classes", "arch_str", "target_value")


def training_rows(spark: SparkSession, base_dir: str, target: str = "latency") -> DataFrame:
    """Cell rows usable to train one target."""
    return cells.training_rows(Tables(spark, base_dir).cell_results, target).select(*TRAINING_COLUMNS)


SCORABLE_COLUMNS = ("dataset", "arch_id", "device", "base_channels", "num_cells", "num_classes", "arch_str", "latency", "energy")


def scorable_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cell rows with complete features, measured or not."""
    return cells.scorable_rows(Tables(spark, base_dir).cell_results).select(*SCORABLE_COLUMNS)


def device_slice(spark: SparkSession, base_dir: str, device: str = "kestrel_cpu_v2") -> DataFrame:
    """One benchmark device's block rows with complete geometry."""
    return blocks.device_slice(Tables(spark, base_dir).block_results, device)
