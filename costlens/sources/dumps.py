"""Flatten the nested benchmark dumps into measurement tables.

The cell dump holds, per dataset, chunks of architecture configs plus one value array per
``<device>_<metric>`` key, aligned by position. The block dump holds, per ``<device>_<metric>``,
chunks of an ordered list of (block name, value) entries. Both are many bounded rows, so the
generators below (``posexplode``/``explode``) run in parallel over chunks; no row is ever
collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.functions.columns import add_op_counts, clean
from costlens.operators.blocks import with_geometry
from costlens.spec import BLOCK_SPACE, CELL_SPACE, GEOMETRY_COLUMNS, OP_COUNT_COLUMNS

LATENCY_SUFFIX = "_latency"
ENERGY_SUFFIX = "_energy"
INTENSITY_SUFFIX = "_arithmetic_intensity"


def _strip_suffix(c, suffix: str):
    return F.expr(f"substring({c}, 1, length({c}) - {len(suffix)})")


def _ends_with(c, suffix: str):
    return F.col(c).endswith(suffix) if isinstance(c, str) else c.endswith(suffix)


def unique_chunks(dump: DataFrame, keys) -> DataFrame:
    """Dump rows equal in their chunk key are copies; keep one."""
    return dump.dropDuplicates(list(keys))


CELL_COLUMNS = (
    "search_space", "dataset", "arch_id", "device", "latency", "energy", "arithmetic_intensity", "arch_name",
    "base_channels", "num_cells", "num_classes", "arch_str", *OP_COUNT_COLUMNS,
)


def flatten_cells(cell_dump: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per (dump chunk, config position, latency key) with sibling metrics aligned by position.

    ``keep`` names further columns of the chunk to add at the end, such as ``first_id``.

    A chunk is first spread over its devices, each with only its own three arrays, and then over
    the positions, so the chunk's map of all metrics is never copied per architecture.
    """
    chunks = unique_chunks(cell_dump, ["dataset", "first_id"])
    latency_keys = F.filter(F.map_keys("metrics"), lambda k: k.endswith(LATENCY_SUFFIX))
    devices = chunks.select("*", F.explode(latency_keys).alias("_key")).withColumn("device", _strip_suffix("_key", LATENCY_SUFFIX))

    def series(suffix):
        return F.coalesce(F.try_element_at("metrics", F.concat("device", F.lit(suffix))), F.array().cast("array<double>"))

    arrays = devices.select(
        "dataset", "first_id", "device", "config", series(LATENCY_SUFFIX).alias("latency"),
        series(ENERGY_SUFFIX).alias("energy"), series(INTENSITY_SUFFIX).alias("arithmetic_intensity"), F.size("config").alias("_size"),
    )
    zipped = F.arrays_zip("config", "latency", "energy", "arithmetic_intensity")
    cells = arrays.select("dataset", "first_id", "device", "_size", F.posexplode(zipped).alias("pos", "cell")).where("pos < _size")
    rows = add_op_counts(cells.withColumn("cfg", F.col("cell.config")), F.col("cfg.arch_str"))
    return rows.select(
        F.lit(CELL_SPACE).alias("search_space"),
        "dataset",
        (F.col("first_id") + F.col("pos")).cast("bigint").alias("arch_id"),
        "device",
        *[clean(F.col(f"cell.{metric}")).alias(metric) for metric in ("latency", "energy", "arithmetic_intensity")],
        F.col("cfg.name").alias("arch_name"),
        F.col("cfg.C").cast("bigint").alias("base_channels"),
        F.col("cfg.N").cast("bigint").alias("num_cells"),
        F.col("cfg.num_classes").cast("bigint").alias("num_classes"),
        F.col("cfg.arch_str").alias("arch_str"),
        *OP_COUNT_COLUMNS,
        *keep,
    )


def metric_catalog(cell_dump: DataFrame) -> DataFrame:
    """Devices with a latency key per dataset, and whether energy / intensity keys exist."""
    keys = cell_dump.select("dataset", F.explode(F.map_keys("metrics")).alias("key")).distinct()
    devices = keys.where(_ends_with("key", LATENCY_SUFFIX)).select("dataset", _strip_suffix("key", LATENCY_SUFFIX).alias("device"))
    siblings = keys.select("dataset", F.col("key").alias("sibling"), F.lit(True).alias("_present"))

    def has(suffix: str, name: str, df: DataFrame) -> DataFrame:
        s = siblings.withColumnRenamed("_present", name)
        cond = (df["dataset"] == s["dataset"]) & (F.concat(df["device"], F.lit(suffix)) == s["sibling"])
        return df.join(s, cond, "left").select(df["*"], F.coalesce(s[name], F.lit(False)).alias(name))

    out = has(ENERGY_SUFFIX, "has_energy", devices)
    out = has(INTENSITY_SUFFIX, "has_arithmetic_intensity", out)
    return out.select("dataset", "device", "has_energy", "has_arithmetic_intensity")


def _entries(block_dump: DataFrame, suffix: str) -> DataFrame:
    chunks = unique_chunks(block_dump, ["first_id", "metric"]).where(_ends_with("metric", suffix))
    return chunks.select(
        _strip_suffix("metric", suffix).alias("device"),
        "first_id",
        F.posexplode("entries").alias("idx", "entry"),
    ).select(
        "device",
        (F.col("first_id") + F.col("idx")).cast("bigint").alias("block_id"),
        F.col("entry.block_name").alias("block_name"),
        clean(F.col("entry.value")).alias("value"),
    )


def align_metrics(block_dump: DataFrame) -> DataFrame:
    """Latency entries with the energy of the same device and exact block name.

    When a name repeats in an energy list, the entry at the smallest position wins; the energy
    side is reduced to one row per (device, name) before the join.
    """
    latency = _entries(block_dump, LATENCY_SUFFIX).withColumnRenamed("value", "latency")
    energy = (
        _entries(block_dump, ENERGY_SUFFIX)
        .where(F.col("block_name").isNotNull())
        .groupBy("device", "block_name")
        .agg(F.min_by("value", "block_id").alias("energy"))
    )
    return latency.join(energy, ["device", "block_name"], "left")


BLOCK_COLUMNS = ("search_space", "block_id", "device", "latency", "energy", "block_name", *GEOMETRY_COLUMNS)


def flatten_blocks(block_dump: DataFrame) -> DataFrame:
    """One row per device and latency entry with aligned energy and parsed geometry."""
    aligned = align_metrics(block_dump)
    return with_geometry(aligned.withColumn("search_space", F.lit(BLOCK_SPACE))).select(*BLOCK_COLUMNS)
