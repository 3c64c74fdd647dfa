"""Scans of the measurement tables.

Each table is one Parquet dataset below a base folder. Scans are lazy, so Catalyst prunes
columns and pushes filters into the Parquet reader for every job built on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "cell_results",
    "cell_predictions",
    "cell_dump",
    "block_results",
    "block_dump",
    "field_runs",
    "field_snapshots",
    "field_results",
    "phone_info",
    "run_reports",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan table ``name`` below ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


class Tables:
    """Attribute access to the tables of one folder: ``Tables(spark, d).cell_results``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
