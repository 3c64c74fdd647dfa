"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from costlens.session import output_path

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later reads survive lost executors without recomputing, and the optimiser sees real sizes. A
    chain of joined checkpoints instead multiplies its size estimates in every round. The shuffle files
    behind ``df`` are dropped at once, as the table replaces them.
    """
    spark = df.sparkSession
    path = f"{folder or output_path(spark, 'steps')}/{uuid.uuid4().hex}"
    before = spark.conf.get(_DROP_SHUFFLES, "false")
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)
    return spark.read.parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A ``stored`` whose tables are deleted when the block ends."""
    folder = output_path(spark, "steps", uuid.uuid4().hex)
    try:
        yield lambda df: stored(df, folder)
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
