"""Training run reports: flattening, model gaps and best models across reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.spec import MODEL_ORDER


def model_ordinal(model: str = "model"):
    """Position of a model in the comparison order; unknown models sort after the known ones."""
    return F.coalesce(
        *[F.when(F.col(model) == F.lit(m), F.lit(i)) for i, m in enumerate(MODEL_ORDER)], F.lit(len(MODEL_ORDER))
    )


def flatten_run_reports(reports: DataFrame, best_only: bool = False) -> DataFrame:
    """One row per (report, result) with rounded metrics and the recorded winner flag."""
    rows = reports.select("search_space", "target", "trained_at", "best_model", F.inline("results"))
    out = rows.select(
        "search_space",
        "target",
        "trained_at",
        "model",
        F.bround("mae", 3).alias("mae"),
        F.bround("rmse", 3).alias("rmse"),
        F.bround("mape_percent", 2).alias("mape_percent"),
        F.coalesce(F.col("model") == F.col("best_model"), F.lit(False)).alias("best"),
    )
    return out.where(F.col("best")) if best_only else out


def _mae_of(model: str):
    return F.aggregate(
        F.filter("results", lambda r: r["model"] == F.lit(model)),
        F.lit(None).cast("double"),
        lambda acc, r: F.coalesce(acc, r["mae"]),
    )


def model_gaps(reports: DataFrame) -> DataFrame:
    """Per report: lowest-MAE model (first on ties), its MAE, linear ratio and boosting/MLP gap."""
    with_results = reports.where(F.size("results") > 0)
    indexed = F.transform("results", lambda r, i: F.struct(r["mae"].alias("mae"), i.alias("i"), r["model"].alias("model")))
    scored = F.filter(indexed, lambda r: r["mae"].isNotNull())
    best = F.array_min(scored)
    lin, gb, mlp = _mae_of("linear_regression"), _mae_of("gradient_boosting"), _mae_of("mlp")
    gap = F.abs(gb - mlp)
    out = with_results.select(
        "search_space", "target", "trained_at",
        best["model"].alias("best_model"),
        best["mae"].alias("best_mae"),
        lin.alias("_lin"), gap.alias("boosting_mlp_gap"), F.least(gb, mlp).alias("_small"),
    )
    return out.select(
        "search_space", "target", "trained_at", "best_model", "best_mae",
        F.try_divide(F.col("_lin"), F.col("best_mae")).alias("linear_ratio"),
        "boosting_mlp_gap",
        F.try_divide(100.0 * F.col("boosting_mlp_gap"), F.col("_small")).alias("gap_percent"),
    )


def best_model(reports: DataFrame) -> DataFrame:
    """Per (search space, target): the result with the lowest MAE over every report.

    Ties go to the earlier model in the comparison order, then to the earliest report.
    """
    rows = reports.select("search_space", "target", "trained_at", F.inline("results")).where(F.col("mae").isNotNull())
    key = F.struct(F.col("mae"), model_ordinal(), F.col("trained_at"))
    return rows.groupBy("search_space", "target").agg(
        F.min_by("model", key).alias("model"),
        F.min_by("mae", key).alias("mae"),
        F.min_by("rmse", key).alias("rmse"),
        F.min_by("trained_at", key).alias("trained_at"),
    )
