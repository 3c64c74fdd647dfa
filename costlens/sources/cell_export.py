"""The exported cell measurement table, kept up to date from the raw dump.

An update compares the content of every dump chunk with the last update's record of it, flattens only the
chunks that are new or differ, and writes their rows as one more version of the table. Rows written before
are never touched: a row counts while no later update has replaced or removed its chunk. An update becomes
valid with its record, which is written last; one that was stopped leaves the old table in force, and its rerun
writes the same version again.

Layout of the folder: ``rows/version=<n>`` holds the rows of version n, ``chunks/<n>`` the record of update n.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.plans.common import write_parquet
from costlens.sources.dumps import CELL_COLUMNS, flatten_cells, unique_chunks
from costlens.streaming.snapshots import complete_tables

CHUNK = ["dataset", "first_id"]
RECORD = "dataset string, first_id bigint, action string, content string, version int, replaced int, rows bigint, latencies bigint"


def chunk_content() -> Column:
    """A digest of a chunk's configs and metrics. Written as text, as hashes of arrays skip their nulls."""
    parts = F.struct("config", F.array_sort(F.map_entries("metrics")).alias("metrics"))
    return F.sha2(F.to_json(parts, {"ignoreNullFields": "false"}), 256)


def update_cell_export(dump: DataFrame, folder: str) -> DataFrame:
    """Bring the table in ``folder`` up to date with ``dump``; the first update exports everything.

    Returns a row for each chunk of the dump and of the table before: ``action`` (added, removed, replaced or
    kept), and how many ``rows`` and non-null ``latencies`` the chunk now has.
    """
    spark = dump.sparkSession
    records = complete_tables(spark, f"{folder}/chunks")
    version = max(records, default=0) + 1
    last = spark.read.parquet(records[version - 1]) if records else spark.createDataFrame([], RECORD)
    before = last.where("action <> 'removed'").select(
        *CHUNK, F.col("content").alias("old_content"), F.col("version").alias("old_version"), F.col("rows").alias("old_rows"), F.col("latencies").alias("old_latencies")
    )
    action = (
        F.when(F.col("old_content").isNull(), "added").when(F.col("content").isNull(), "removed").when(F.col("content") != F.col("old_content"), "replaced").otherwise("kept")
    )
    now = unique_chunks(dump, CHUNK).select(*CHUNK, chunk_content().alias("content"))
    compared = write_parquet(now.join(before, CHUNK, "full_outer").withColumn("action", action), f"{folder}/compared/{version}")

    changed = compared.where(F.col("action").isin("added", "replaced")).select(*CHUNK)
    written = write_parquet(flatten_cells(dump.join(changed, CHUNK, "left_semi"), keep=["first_id"]), f"{folder}/rows/version={version}")
    counts = written.groupBy(*CHUNK).agg(F.count(F.lit(1)).alias("new_rows"), F.count("latency").alias("new_latencies"))
    kept, gone = F.col("action") == "kept", F.col("action") == "removed"
    count = lambda name: F.when(kept, F.col(f"old_{name}")).otherwise(F.coalesce(f"new_{name}", F.lit(0))).cast("bigint").alias(name)
    record = compared.join(counts, CHUNK, "left").select(
        *CHUNK, "action", "content",
        F.when(kept, F.col("old_version")).when(~gone, F.lit(version)).alias("version"),
        F.when(~kept, F.col("old_version")).alias("replaced"),
        count("rows"), count("latencies"),
    )
    return write_parquet(record, f"{folder}/chunks/{version}").select(*CHUNK, "action", "rows", "latencies")


def read_cell_export(spark: SparkSession, folder: str) -> DataFrame:
    """The table as of the last complete update.

    Outdated rows are left out by a list of replaced chunks, which is as long as the changes and not as the table.
    """
    records = complete_tables(spark, f"{folder}/chunks")
    if not records:
        raise FileNotFoundError(f"no complete export in {folder}")
    rows = spark.read.parquet(f"{folder}/rows").where(F.col("version") <= max(records))
    outdated = spark.read.schema(RECORD).parquet(*records.values()).where("replaced is not null").select(*CHUNK, F.col("replaced").alias("version"))
    return rows.join(outdated, [*CHUNK, "version"], "left_anti").select(*CELL_COLUMNS)
