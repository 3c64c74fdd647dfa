"""Jobs that plan what to run where: many requests, fleets, safe budgets and transfer between devices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.operators import budgets, coverage, equivalents, fleet, requests, transfer
from costlens.operators.errors import DEFAULT_TAG
from costlens.plans.common import run_folder, write_parquet
from costlens.plans.modeling import ensure_models, score_rows
from costlens.sources.csv_io import read_csv, write_csv
from costlens.sources.tables import Tables
from costlens.spec import CELL_SPACE


def _as_csv(out: DataFrame, path: str) -> DataFrame:
    """Write the recommendations with a header, also when there are none, and read them back."""
    write_csv(out, path)
    return read_csv(out.sparkSession, path, out.schema)


def recommend_requests(
    spark: SparkSession, base_dir: str, model_tag: str = DEFAULT_TAG, top_n: int = 10, asked: DataFrame | None = None, out_dir: str | None = None
) -> DataFrame:
    """The fastest configurations for every request in the table ``asked``.

    By default there is one request per measured architecture and device, with its own cost as budget.
    """
    t = Tables(spark, base_dir)
    asked = requests.replacement_requests(t.cell_results) if asked is None else asked
    found = requests.recommend_requests(t.cell_predictions, asked, model_tag, top_n)
    own = [c for c in asked.columns if c not in ("dataset", "device")]
    found = found.select("pick.dataset", "pick.device", *own, "position", "pick.arch_id", "pick.predicted_latency", "pick.predicted_energy")
    return _as_csv(found, out_dir or run_folder(spark, "recommendations_by_request", base_dir))


def recommend_fleet(
    spark: SparkSession,
    base_dir: str,
    devices: Sequence[str] | None = None,
    sort_by: str = "latency",
    max_latency: float | None = None,
    max_energy: float | None = None,
    dataset: str | None = None,
    top_n: int = 10,
    out_dir: str | None = None,
    model_root: str | None = None,
) -> DataFrame:
    """The architectures to ship on several devices at once, by their worst prediction over the devices.

    A model store named by ``model_root`` must hold both cell models; the folder's own store trains them
    on first use.
    """
    root = model_root or ensure_models(spark, base_dir, CELL_SPACE, ("latency", "energy"))
    cells = Tables(spark, base_dir).cell_results
    out = fleet.recommend_fleet(cells, lambda rows: score_rows(spark, root, rows), devices, sort_by, max_latency, max_energy, dataset, top_n)
    return _as_csv(out, out_dir or run_folder(spark, "recommendations_fleet", base_dir))


def safe_recommendations(
    spark: SparkSession,
    base_dir: str,
    model_tag: str = DEFAULT_TAG,
    probability: float = 90,
    max_latency: float = 5,
    max_energy: float = 20,
    top_n: int = 10,
    out_dir: str | None = None,
) -> DataFrame:
    """Configurations that stay within their budgets with the stated probability, per device.

    Also writes which share of held-out measurements stayed within their safe values.
    """
    t = Tables(spark, base_dir)
    root = out_dir or run_folder(spark, "recommendations_safe", base_dir)
    ratios = write_parquet(budgets.measured_ratios(t.cell_predictions, t.cell_results, model_tag), f"{root}/ratios")
    write_parquet(budgets.held_out_coverage(ratios, probability), f"{root}/coverage")
    out = budgets.safe_recommendations(t.cell_predictions, ratios, model_tag, probability, max_latency, max_energy, top_n)
    return _as_csv(out, f"{root}/recommendations")


def budget_counts(spark: SparkSession, base_dir: str, model_tag: str = DEFAULT_TAG) -> DataFrame:
    """How many configurations each pair of latency and energy budgets leaves, per device."""
    return budgets.budget_counts(Tables(spark, base_dir).cell_predictions, model_tag)


def phone_latency_estimates(spark: SparkSession, base_dir: str, benchmark_device: str = "kestrel_cpu_v2", out_dir: str | None = None) -> DataFrame:
    """How long every benchmarked block takes on each phone, measured there or not."""
    t = Tables(spark, base_dir)
    out = transfer.phone_latency_estimates(t.block_results, t.field_results, benchmark_device)
    return write_parquet(out, out_dir or run_folder(spark, "phone_latency_estimates", base_dir))


def device_rank_transfer(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every two devices, whether architectures keep their latency order."""
    return transfer.device_rank_transfer(Tables(spark, base_dir).cell_results)


def fastest_equivalents(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every measured architecture, the fastest one on the same device that computes the same function."""
    return equivalents.fastest_equivalents(Tables(spark, base_dir).cell_results)


def spread_candidates(spark: SparkSession, base_dir: str, benchmark_device: str = "kestrel_cpu_v2", n: int = 24, out_dir: str | None = None) -> DataFrame:
    """The blocks to time on phones so that no block's geometry is far from a timed one."""
    out = coverage.spread_candidates(Tables(spark, base_dir).block_results, benchmark_device, n)
    return write_parquet(out, out_dir or run_folder(spark, "spread_candidates", base_dir))
