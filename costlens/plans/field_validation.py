"""Field-validation jobs: timing tables from raw runs, per-row derivations, agreement summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.functions.columns import finite, tops
from costlens.operators.ordering import quantile_columns
from costlens.operators import field
from costlens.operators.splits import group_kfold as assign_group_folds
from costlens.plans.common import run_folder, write_parquet
from costlens.sources.tables import Tables
from costlens.spec import FIELD_FEATURES, FIELD_TARGETS


def field_timing_table(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per (phone, block) timing statistics of the timed runs, written as the measurement table."""
    stats = field.field_timing_table(Tables(spark, base_dir).field_runs)
    return write_parquet(stats, out_dir or run_folder(spark, "field_timing_table", base_dir))


def warmup_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per phone and run position: run time relative to the block's timed median (the warm-up curve)."""
    return field.warmup_curve(Tables(spark, base_dir).field_runs)


def spike_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Timed runs far above the rest of their phone and block, as background load causes them."""
    return field.spike_runs(Tables(spark, base_dir).field_runs)


def upload_delays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per phone: the delay between a run's start and its upload, with the share of late uploads."""
    return field.upload_delays(Tables(spark, base_dir).field_runs)


def normalize_device_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw phone model strings of the timing logs with their stable ids."""
    return field.normalize_device_ids(Tables(spark, base_dir).field_runs)


def resource_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Memory growth and CPU use per run from counter snapshots."""
    return field.resource_usage(Tables(spark, base_dir).field_snapshots)


def cost_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Output size, MACs, FLOPs and parameters of every field block."""
    return field.cost_features(Tables(spark, base_dir).field_results)


def throughput(spark: SparkSession, base_dir: str) -> DataFrame:
    """Achieved TOPS of every field block from wall and CPU time."""
    return field.throughput(Tables(spark, base_dir).field_results)


def residuals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Signed, absolute, squared and percentage errors of field latency predictions."""
    return field.residuals(Tables(spark, base_dir).field_results)


def enrich_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Field rows with phone metadata."""
    t = Tables(spark, base_dir)
    return field.enrich_devices(t.field_results, t.phone_info)


def ingest_device_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each phone's preferred result file, stacked across layouts."""
    return field.ingest_device_files(Tables(spark, base_dir).field_results)


def rank_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted and measured latency ranks over all complete pairs."""
    return field.rank_agreement(Tables(spark, base_dir).field_results)


def rank_agreement_by_device(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted and measured latency ranks within each phone."""
    return field.rank_agreement(Tables(spark, base_dir).field_results, by_device=True)


def pearson(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of predicted and measured field latency, overall and per phone."""
    return field.pearson(Tables(spark, base_dir).field_results)


def spearman(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spearman correlation (Pearson of average ranks) of predicted and measured latency, overall and per phone."""
    return field.spearman(Tables(spark, base_dir).field_results)


def tier_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per latency tier: rows and medians of predicted, measured and absolute error."""
    return field.tier_summary(Tables(spark, base_dir).field_results)


def tier_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per phone: blocks by predicted tier and by the tier of their own measurement, with agreement."""
    return field.tier_drift(Tables(spark, base_dir).field_results)


def device_resource_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per phone: rows and medians of measured latency, CPU per run and memory growth."""
    return field.device_resource_summary(Tables(spark, base_dir).field_results)


def device_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per phone: errors, both correlations, median CPU per run and memory growth."""
    return field.device_agreement(Tables(spark, base_dir).field_results)


def column_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distribution of every timing and resource column of the field results."""
    return field.column_summary(Tables(spark, base_dir).field_results)


# ---------------------------------------------------------------- per-target model inputs


def clean_non_finite_rows(results: DataFrame, targets=FIELD_TARGETS, features=FIELD_FEATURES) -> DataFrame:
    """One row per (target, row) with a finite target; features as doubles, missing as 0.0."""
    present_targets = [t for t in targets if t in results.columns]
    feats = {f: F.coalesce(finite(f), F.lit(0.0)).alias(f) for f in features}
    long = results.select(
        "block_id",
        "real_device",
        *feats.values(),
        F.explode(
            F.array(*[F.struct(F.lit(t).alias("target"), finite(t).alias("target_value")) for t in present_targets])
        ).alias("_t"),
    )
    return long.where(F.col("_t.target_value").isNotNull()).select(
        F.col("_t.target").alias("target"), "block_id", "real_device", F.col("_t.target_value").alias("target_value"), *features
    )


def clean_non_finite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-target model inputs: finite targets only, features as doubles with missing values as 0."""
    return clean_non_finite_rows(Tables(spark, base_dir).field_results)


def group_kfold(spark: SparkSession, base_dir: str, n_splits: int = 6) -> DataFrame:
    """Grouped folds of field rows: a block's rows share a fold; fold sizes are balanced greedily."""
    folded = assign_group_folds(Tables(spark, base_dir).field_results, "block_id", n_splits)
    return folded.select("block_id", "real_device", F.col("fold").cast("bigint"))


# ---------------------------------------------------------------- report


def validation_scalars(results: DataFrame) -> DataFrame:
    """The one-row headline: rows, phones, benchmark device, errors and both correlations."""
    e = field.with_errors(results)
    both = e.where(F.col("_pred").isNotNull() & F.col("_meas").isNotNull())
    head = e.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct("real_device").cast("bigint").alias("devices"),
        F.min("benchmark_device").alias("benchmark_device"),
    )
    errs = both.agg(F.avg("absolute_error").alias("mae"), F.sqrt(F.avg("squared_error")).alias("rmse"))
    med_abs = quantile_columns(both, [], "absolute_error", {"median_absolute_error": 0.5})
    med_rel = quantile_columns(both, [], "percentage_error", {"median_relative_error_percent": 0.5})
    pear = field.pearson(results).where(F.col("scope") == "overall").select("pearson")
    spear = field.spearman(results).where(F.col("scope") == "overall").select("spearman")
    # Every part is a one-row aggregate, so the cross joins only put scalars side by side.
    return (
        head.crossJoin(errs).crossJoin(med_abs).crossJoin(med_rel).crossJoin(pear).crossJoin(spear)
        .select(
            "rows", "devices", "benchmark_device", "mae", "rmse", "median_absolute_error",
            "median_relative_error_percent", "pearson", "spearman",
        )
    )


def enriched_rows(results: DataFrame, phones: DataFrame) -> DataFrame:
    """Per-row validation table: phone metadata, cost features, throughput, errors and ranks."""
    info = phones.select("device_id", "device_name", "android_model", "android_version", "hardware", "board_platform")
    rows = results.join(info, results["real_device"] == info["device_id"], "left").drop("device_id")
    rows = field.with_costs(rows).withColumns(
        {"measured_tops": tops("estimated_flops", "measured_median_ms"), "cpu_tops": tops("estimated_flops", "cpu_per_run_ms")}
    )
    rows = field.with_ranks(rows)
    rows = field.with_ranks(rows, by_device=True, prefix="device_")
    return rows.drop("_pred", "_meas")


SUMMARY_COST_COLUMNS = ("estimated_macs", "estimated_flops", "estimated_params", "measured_tops", "cpu_tops")


def field_validation_report(spark: SparkSession, base_dir: str, out_dir: str | None = None, cv_trees: int = 200) -> DataFrame:
    """Agreement of phone measurements with predictions, plus the enriched table and nested summary.

    Writes the per-row table (phone metadata, cost features, errors, ranks) as Parquet, the
    grouped cross-validation metrics, and the summary as one nested JSON record with per-tier,
    per-phone and per-column parts. Returns the one-row headline.
    """
    from costlens.models.field_models import cross_validate_targets

    t = Tables(spark, base_dir)
    results = t.field_results
    root = out_dir or run_folder(spark, "field_validation", base_dir)
    rows = write_parquet(enriched_rows(results, t.phone_info), root + "/rows")
    cv = write_parquet(cross_validate_targets(results, num_trees=cv_trees), root + "/cross_validation")
    scalars = validation_scalars(results)
    columns = field.column_summary(rows, columns=field.SUMMARY_COLUMNS + SUMMARY_COST_COLUMNS)

    def nest(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.collect_list(F.struct(*df.columns)).alias(name))

    column_map = columns.agg(
        F.map_from_entries(
            F.collect_list(F.struct("column_name", F.struct(*[c for c in columns.columns if c != "column_name"])))
        ).alias("columns")
    )
    summary = (
        scalars.crossJoin(nest(field.tier_summary(results), "tiers"))
        .crossJoin(nest(field.device_agreement(results), "per_device"))
        .crossJoin(nest(field.device_resource_summary(results), "resources"))
        .crossJoin(column_map)
        .crossJoin(nest(cv, "prediction_metrics"))
    )
    summary.coalesce(1).write.mode("overwrite").json(root + "/summary")
    return scalars
