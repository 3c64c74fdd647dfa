"""Numbered tables in one folder: what a stream has written, and the state it had after a batch."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

from costlens.plans.common import input_version, is_directory, run_folder
from costlens.sources.tables import table_path


def complete_tables(spark: SparkSession, folder: str) -> dict[int, str]:
    """Paths of the completely written tables directly below ``folder``, by the number that ends their names."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path):
        return {}
    found = {}
    for status in files.listStatus(path):
        number = re.search(r"\d+$", status.getPath().getName())
        if number and files.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found[int(number[0])] = status.getPath().toString()
    return dict(sorted(found.items()))


def stream_folder(spark: SparkSession, job: str, base_dir: str, table: str) -> str:
    """Where a stream over ``table`` keeps its state. A table in one file starts anew when that file is replaced."""
    source, folder = table_path(base_dir, table), run_folder(spark, job, base_dir)
    return folder if is_directory(spark, source) else f"{folder}/{input_version(spark, source)}"
