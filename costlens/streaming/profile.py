"""A latency profile per dataset and device that grows with new measurement files.

Every micro-batch is reduced to one short row per group: counts, mean, squared deviations, extremes and a
KLL sketch of the values. The row is merged with that of the last snapshot and written as the next one, so
a run reads new files and one snapshot, and never an old file. A batch that is repeated after a stop
merges with the same snapshot as before and replaces its own table, so no row is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.functions.columns import finite
from costlens.plans.common import is_directory
from costlens.sources.tables import table_path
from costlens.streaming.snapshots import complete_tables, stream_folder

KEYS = ["dataset", "device"]
COUNTS = ["rows", "missing", "invalid", "valid"]
QUANTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75, "q90": 0.9}
# Keeps the rank error of a quantile near 0.3% of the values.
SKETCH_SIZE = 1024


def partial_profile(rows: DataFrame) -> DataFrame:
    """The mergeable state of measurement rows: one row per dataset and device."""
    value = finite("latency")
    valid = F.when(value > 0, value)
    return rows.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(value.isNull()).alias("missing"), F.count_if(value <= 0).alias("invalid"), F.count(valid).alias("valid"),
        F.avg(valid).alias("mean"), (F.var_pop(valid) * F.count(valid)).alias("squares"), F.min(valid).alias("min"), F.max(valid).alias("max"),
        F.kll_sketch_agg_double(valid, SKETCH_SIZE).alias("sketch"),
    )


def merged_profile(before: DataFrame, new: DataFrame) -> DataFrame:
    """The state of the rows behind both tables."""
    n = F.sum("valid")
    # Two groups lie n1 n2 / (n1 + n2) times their squared distance further apart than each by itself.
    between = (n * n - F.sum(F.col("valid") * F.col("valid"))) / 2 / F.nullif(n, F.lit(0)) * F.pow(F.max("mean") - F.min("mean"), F.lit(2))
    return before.unionByName(new).groupBy(*KEYS).agg(
        *[F.sum(c).alias(c) for c in COUNTS],
        (F.sum(F.col("valid") * F.col("mean")) / F.nullif(n, F.lit(0))).alias("mean"),
        (F.sum("squares") + F.coalesce(between, F.lit(0.0))).alias("squares"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
        F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"),
    )


def readable_profile(state: DataFrame) -> DataFrame:
    """Counts, moments, extremes and approximate quantiles of a profile's state."""
    std = F.when(F.col("valid") > 1, F.sqrt(F.col("squares") / (F.col("valid") - 1)))
    quantile = lambda p: F.when(F.col("valid") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(p)))
    return state.select(*KEYS, *COUNTS, "mean", std.alias("std"), "min", *[quantile(p).alias(name) for name, p in QUANTILES.items()], "max")


def update_profile(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the files of ``source`` that no earlier run has read, and return the profile of all files so far."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not is_directory(spark, source):
        source, name = source.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
    folder = f"{out_dir.rstrip('/')}/snapshots"

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        state = partial_profile(batch)
        earlier = [path for number, path in complete_tables(spark, folder).items() if number < batch_id]
        if earlier:
            state = merged_profile(spark.read.parquet(earlier[-1]), state)
        state.write.mode("overwrite").parquet(f"{folder}/{batch_id}")

    stream = reader.parquet(source).select(*KEYS, "latency").writeStream.foreachBatch(add_batch)
    stream.option("checkpointLocation", f"{out_dir.rstrip('/')}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    snapshots = list(complete_tables(spark, folder).values())
    empty = spark.createDataFrame([], schema)
    return readable_profile(spark.read.parquet(snapshots[-1]) if snapshots else partial_profile(empty))


def incremental_profile(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The latency profile of every dataset and device, brought up to date from new files only."""
    out_dir = out_dir or stream_folder(spark, "latency_profile", base_dir, "cell_results")
    return update_profile(spark, table_path(base_dir, "cell_results"), out_dir)
