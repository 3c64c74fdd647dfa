"""Shared plumbing of the end-to-end jobs: where results go and how they are written."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.session import output_path


def run_folder(spark: SparkSession, job: str, base_dir: str) -> str:
    """Output folder of ``job`` for the input folder ``base_dir`` below the shared output root."""
    tag = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]
    return output_path(spark, job, tag)


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, replacing earlier output, and return the written table.

    The commit protocol publishes the table only when every task has finished, so a stopped
    job leaves the previous table or none, and a rerun rewrites the same rows.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def input_version(spark: SparkSession, path: str) -> str:
    """A name that changes when files below ``path`` are added, removed or rewritten."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    row = files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime")), F.count("*")).first()
    return f"{(row[0] or 0) & (2**64 - 1):016x}-{row[1]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())
