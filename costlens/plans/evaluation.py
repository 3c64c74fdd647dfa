"""Evaluation jobs over stored predictions, recommendations, tiers and run reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.functions.columns import positive, present
from costlens.operators import errors, recommend as rec, reports, tiers
from costlens.operators.errors import DEFAULT_TAG, KEYS
from costlens.operators.profile import default_budgets
from costlens.plans.common import run_folder, write_parquet
from costlens.sources.csv_io import read_csv, write_csv
from costlens.sources.tables import Tables


def _pairs(spark, base_dir, model_tag=DEFAULT_TAG, positive_actual=True):
    t = Tables(spark, base_dir)
    return errors.scored_pairs(t.cell_predictions, t.cell_results, model_tag, positive_actual)


def regression_metrics(spark: SparkSession, base_dir: str, model_tag: str = DEFAULT_TAG) -> DataFrame:
    """MAE, RMSE and MAPE of one model's stored latency predictions."""
    return errors.regression_metrics(_pairs(spark, base_dir, model_tag))


def pooled_cv_metrics(spark: SparkSession, base_dir: str, model_tag: str = DEFAULT_TAG) -> DataFrame:
    """Pooled MAE, RMSE, R2 and MAPE of one model's predictions over all pairs."""
    return errors.pooled_metrics(_pairs(spark, base_dir, model_tag, positive_actual=False)).select(
        "model_tag", F.col("rows").cast("bigint"), "mae", "rmse", "r2", "mape_percent"
    )


def error_by_group(spark: SparkSession, base_dir: str, model_tag: str = DEFAULT_TAG, group_by: str = "device") -> DataFrame:
    """Error statistics per device (or dataset), worst first."""
    return errors.error_by_group(_pairs(spark, base_dir, model_tag), group_by)


def error_vs_scale(spark: SparkSession, base_dir: str, model_tag: str = DEFAULT_TAG) -> DataFrame:
    """Per device error size next to typical latency."""
    return errors.error_vs_scale(_pairs(spark, base_dir, model_tag))


def error_quantiles(spark: SparkSession, base_dir: str, model_tag: str = DEFAULT_TAG) -> DataFrame:
    """Absolute error quantiles."""
    return errors.error_quantiles(_pairs(spark, base_dir, model_tag))


def worst_predictions(spark: SparkSession, base_dir: str, model_tag: str = DEFAULT_TAG) -> DataFrame:
    """The ten largest absolute latency errors."""
    return errors.worst_predictions(_pairs(spark, base_dir, model_tag))


def error_extremes(spark: SparkSession, base_dir: str, model_tag: str = DEFAULT_TAG) -> DataFrame:
    """Worst and best device, worst dataset, by MAE."""
    return errors.error_extremes(_pairs(spark, base_dir, model_tag))


def prediction_preview(spark: SparkSession, base_dir: str, model_tag: str = DEFAULT_TAG, n: int = 10) -> DataFrame:
    """An ordered preview of scored pairs."""
    return errors.prediction_preview(_pairs(spark, base_dir, model_tag), n)


def attach_identity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predictions joined back to measurements by their natural key."""
    t = Tables(spark, base_dir)
    return errors.attach_identity(t.cell_predictions, t.cell_results)


# ---------------------------------------------------------------- prediction report


def prediction_pairs_by_target(predictions: DataFrame, cells: DataFrame) -> DataFrame:
    """Long pairs (target, model_tag, actual, prediction) for latency and energy."""
    p = predictions.select("model_tag", *KEYS, "predicted_latency", "predicted_energy")
    c = cells.select(*KEYS, "latency", "energy")
    joined = p.join(c, KEYS, "inner")
    long = joined.select(
        "model_tag",
        F.inline(
            F.array(
                F.struct(F.lit("latency").alias("target"), F.col("latency").alias("actual"), F.col("predicted_latency").alias("prediction")),
                F.struct(F.lit("energy").alias("target"), F.col("energy").alias("actual"), F.col("predicted_energy").alias("prediction")),
            )
        ),
    )
    return long.where(positive("actual") & present("prediction"))


def prediction_report_rows(predictions: DataFrame, cells: DataFrame) -> DataFrame:
    pairs = prediction_pairs_by_target(predictions, cells)
    err = F.abs(F.col("actual") - F.col("prediction"))
    stats = pairs.groupBy("target", "model_tag").agg(
        F.count(F.lit(1)).cast("bigint").alias("pairs"),
        F.avg(err).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        (F.avg(err / F.col("actual")) * 100.0).alias("mape_percent"),
    )
    # One row per (target, model tag): the winner per target is the smallest (mae, tag).
    best = stats.groupBy("target").agg(F.min_by("model_tag", F.struct("mae", "model_tag")).alias("_best"))
    return stats.join(best, "target").select(
        "target", "model_tag", "pairs", "mae", "rmse", "mape_percent", (F.col("model_tag") == F.col("_best")).alias("best")
    )


def prediction_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per (target, model tag) errors of stored predictions, plus one nested JSON report per target."""
    t = Tables(spark, base_dir)
    folder = out_dir or run_folder(spark, "prediction_report", base_dir)
    # The pairs are joined once: the nested report is made from the written rows.
    rows = write_parquet(prediction_report_rows(t.cell_predictions, t.cell_results), f"{folder}-rows")
    nested = rows.groupBy("target").agg(
        F.sort_array(F.collect_list(F.struct("model_tag", "pairs", "mae", "rmse", "mape_percent"))).alias("results"),
        F.max(F.when(F.col("best"), F.col("model_tag"))).alias("best_model"),
    )
    nested.write.mode("overwrite").json(folder)
    return rows


# ---------------------------------------------------------------- recommendations


def budget_filter(
    spark: SparkSession,
    base_dir: str,
    max_latency: float | None = None,
    max_energy: float | None = None,
    device: str | None = None,
    dataset: str | None = None,
    model_tag: str | None = None,
) -> DataFrame:
    """Stored predictions within budgets and filters."""
    p = Tables(spark, base_dir).cell_predictions
    return rec.budget_filter(p, max_latency, max_energy, device, dataset, model_tag).select(
        "model_tag", "dataset", "arch_id", "device", "predicted_latency", "predicted_energy", "scored_at"
    )


# The example request: the ten lowest-energy configurations with latency <= 5 and energy <= 20.
EXAMPLE_REQUEST = {"sort_by": "energy", "max_latency": 5.0, "max_energy": 20.0}


def recommend(
    spark: SparkSession,
    base_dir: str,
    model_tag: str = DEFAULT_TAG,
    sort_by: str = "latency",
    max_latency: float | None = None,
    max_energy: float | None = None,
    device: str | None = None,
    dataset: str | None = None,
    top_n: int = 10,
    out_dir: str | None = None,
) -> DataFrame:
    """Top-N stored predictions under budgets, written as CSV with a header (also when empty)."""
    p = Tables(spark, base_dir).cell_predictions
    out = rec.recommend(p, model_tag, sort_by, max_latency, max_energy, device, dataset, top_n)
    path = out_dir or run_folder(spark, "recommendations", base_dir)
    write_csv(out.coalesce(1), path)
    return read_csv(spark, path, out.schema)


def recommendation_summary(
    spark: SparkSession,
    base_dir: str,
    model_tag: str = DEFAULT_TAG,
    sort_by: str = "latency",
    max_latency: float | None = None,
    max_energy: float | None = None,
    device: str | None = None,
    dataset: str | None = None,
    top_n: int = 10,
) -> DataFrame:
    """Count and best predictions of a top-N recommendation."""
    p = Tables(spark, base_dir).cell_predictions
    return rec.recommendation_summary(rec.recommend(p, model_tag, sort_by, max_latency, max_energy, device, dataset, top_n))


# ---------------------------------------------------------------- tiers over stored predictions


def _tier_rows(spark, base_dir, device, model_tag):
    p = Tables(spark, base_dir).cell_predictions
    rows = p.where((F.col("device") == F.lit(device)) & (F.col("model_tag") == F.lit(model_tag)) & positive("predicted_latency"))
    return rows.distinct()


def latency_tiers(spark: SparkSession, base_dir: str, device: str = "kestrel_cpu_v2", model_tag: str = DEFAULT_TAG) -> DataFrame:
    """One device's predictions cut into fast, medium and slow tiers."""
    tiered = tiers.assign_tiers(_tier_rows(spark, base_dir, device, model_tag))
    return tiered.select("dataset", "arch_id", "device", "predicted_latency", "latency_group", "tier_ordinal")


def tier_sample(
    spark: SparkSession, base_dir: str, device: str = "kestrel_cpu_v2", model_tag: str = DEFAULT_TAG, k: int = 8
) -> DataFrame:
    """k configurations per tier: fastest fast, middle medium, slowest slow."""
    tiered = tiers.assign_tiers(_tier_rows(spark, base_dir, device, model_tag))
    return tiers.tier_sample(
        tiered,
        order=["predicted_latency", "arch_id", "dataset", "scored_at"],
        out_cols=["latency_group", "dataset", "arch_id", "device", "predicted_latency"],
        k=k,
    )


# ---------------------------------------------------------------- run reports


def flatten_run_reports(spark: SparkSession, base_dir: str, best_only: bool = False) -> DataFrame:
    """One row per report and model with rounded metrics and the recorded winner."""
    return reports.flatten_run_reports(Tables(spark, base_dir).run_reports, best_only)


def model_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per report: winner, its MAE, linear ratio and boosting/MLP gap."""
    return reports.model_gaps(Tables(spark, base_dir).run_reports)


def best_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best reported model per search space and target across all reports."""
    return reports.best_model(Tables(spark, base_dir).run_reports)



def budget_compliance(
    spark: SparkSession, base_dir: str, max_latency: float | None = None, max_energy: float | None = None
) -> DataFrame:
    """How many configurations predicted to fit the budgets really do; budgets default to :func:`default_budgets`."""
    t = Tables(spark, base_dir)
    given = {"latency_budget": max_latency, "energy_budget": max_energy}
    budgets = default_budgets(t.cell_results) if None in given.values() else spark.range(1)
    budgets = budgets.withColumns({name: F.lit(float(cap)) for name, cap in given.items() if cap is not None})
    return rec.budget_compliance(t.cell_predictions, t.cell_results, budgets.select(*given))


def measurement_noise(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each model's error per device next to the spread of repeated measurements."""
    t = Tables(spark, base_dir)
    return errors.measurement_noise(t.cell_predictions, t.cell_results)


def pareto_front(spark: SparkSession, base_dir: str, model_tag: str = DEFAULT_TAG) -> DataFrame:
    """Per device and dataset, the stored predictions that no other configuration of the same
    group beats on both predicted latency and predicted energy."""
    p = Tables(spark, base_dir).cell_predictions.where(F.col("model_tag") == F.lit(model_tag))
    front = rec.pareto_front(p.select("device", "dataset", "arch_id", "predicted_latency", "predicted_energy").distinct())
    return front.select("device", "dataset", "arch_id", "predicted_latency", "predicted_energy")
