"""Block-space geometry parsing and device slices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.functions.columns import block_geometry_columns, geometry_complete
from costlens.spec import GEOMETRY_COLUMNS


def with_geometry(df: DataFrame, block_name: str = "block_name") -> DataFrame:
    """Add the eight geometry columns parsed from the block name (NULL when it does not parse)."""
    return df.withColumns(block_geometry_columns(block_name))


def block_features(blocks: DataFrame) -> DataFrame:
    return with_geometry(blocks).select("block_id", "device", "block_name", *GEOMETRY_COLUMNS)


class UnknownDeviceError(ValueError):
    """A device filter named a device that has no rows."""


def known_devices(df: DataFrame, device_col: str = "device") -> list[str]:
    """Sorted distinct device names (a bounded list: one entry per device)."""
    rows = df.select(device_col).where(F.col(device_col).isNotNull()).distinct().collect()
    return sorted(r[0] for r in rows)


def require_device(df: DataFrame, device: str, device_col: str = "device") -> None:
    """Fail with the list of known devices when ``device`` has no row."""
    if df.where(F.col(device_col) == F.lit(device)).isEmpty():
        raise UnknownDeviceError(f"unknown device {device!r}; known devices: {', '.join(known_devices(df, device_col))}")


def device_slice(blocks: DataFrame, device: str = "kestrel_cpu_v2") -> DataFrame:
    """One device's rows whose geometry parses completely; fails on an unknown device."""
    require_device(blocks, device)
    parsed = with_geometry(blocks.where(F.col("device") == F.lit(device)))
    return parsed.where(geometry_complete()).select(
        "block_id", "device", "block_name", "latency", "energy", *GEOMETRY_COLUMNS
    )
