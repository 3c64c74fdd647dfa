"""Session helpers: a local session for tests and tools, and shared output folders.

On a cluster the session comes from the caller; the library only reads its settings. Outputs,
model stores and checkpoints go below ``spark.checkpoint.dir`` (a shared folder on a cluster)
unless ``spark.costlens.outputDir`` names another shared root.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.costlens.outputDir"


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "costlens") -> SparkSession:
    """A local session with the settings the jobs expect (UTC, AQE, ANSI, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


class CheckpointDirUnsetError(RuntimeError):
    """A cluster session has no ``spark.checkpoint.dir`` to write shared checkpoints and outputs to."""


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    The folder comes from the session (``spark.checkpoint.dir``). Only a local-mode session
    without one gets a private folder of its own; on a cluster every executor must reach the
    folder, so an unset setting is an error rather than a machine-local guess.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if not sc.master.startswith("local"):
        raise CheckpointDirUnsetError("set spark.checkpoint.dir to a folder shared by the driver and every executor")
    folder = tempfile.mkdtemp(prefix="costlens-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def output_root(spark: SparkSession) -> str:
    """Shared root for job outputs: the configured output folder, else the checkpoint folder."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return base + "/costlens-output"


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path below the output root, joined with '/' so it works for any file system URI."""
    return "/".join([output_root(spark)] + [p.strip("/") for p in parts])
