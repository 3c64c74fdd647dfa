"""Hold-out and sampling jobs over the usable cell rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.operators import cells, splits
from costlens.sources.tables import Tables

SPLIT_COLUMNS = ("dataset", "arch_id", "device", "latency")


def usable(spark: SparkSession, base_dir: str) -> DataFrame:
    return cells.usable_rows(Tables(spark, base_dir).cell_results, "latency")


def random_split(spark: SparkSession, base_dir: str, share: float = 0.2, seed: int = 42) -> DataFrame:
    """Repeatable 80/20 row hold-out of the usable cell rows (exactly ceil(0.2 n) test rows)."""
    return splits.random_split(usable(spark, base_dir), SPLIT_COLUMNS, share, seed).select(*SPLIT_COLUMNS, "role")


def group_split(spark: SparkSession, base_dir: str, share: float = 0.2, seed: int = 42) -> DataFrame:
    """A fifth of the architectures, with all their rows, held out for testing."""
    rows = usable(spark, base_dir).select(*SPLIT_COLUMNS)
    return splits.group_split(rows, "arch_id", share, seed).select(*SPLIT_COLUMNS, "role")


def leave_one_group_out(spark: SparkSession, base_dir: str) -> DataFrame:
    """One fold per device with that device's rows as the test set."""
    rows = usable(spark, base_dir).select("dataset", "arch_id", "device")
    out = splits.leave_one_group_out(rows, "device", "held_out_device")
    return out.select("held_out_device", "dataset", "arch_id", "device", "role")


def capped_sample(spark: SparkSession, base_dir: str, cap: int = 5000, seed: int = 42) -> DataFrame:
    """Exactly min(cap, n) usable rows without replacement, repeatable across runs."""
    rows = usable(spark, base_dir).select(*SPLIT_COLUMNS)
    return splits.capped_sample(rows, SPLIT_COLUMNS, cap, seed)


def group_membership(spark: SparkSession, base_dir: str, model_tag: str = "gbt_2026_03") -> DataFrame:
    """Cell rows marked 'in' when their architecture has a prediction of ``model_tag``, else 'out'.

    The key set is the distinct arch_id values of that model's predictions; one left join marks
    the rows that found a key.
    """
    t = Tables(spark, base_dir)
    keys = t.cell_predictions.where(F.col("model_tag") == F.lit(model_tag)).select("arch_id").distinct().withColumn("side", F.lit("in"))
    rows = t.cell_results.select("dataset", "arch_id", "device", "latency")
    return rows.join(keys, "arch_id", "left").select(F.coalesce("side", F.lit("out")).alias("side"), "dataset", "arch_id", "device", "latency")
