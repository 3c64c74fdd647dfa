"""Models over field measurements: forests on block geometry and grouped cross-validation."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.functions.columns import cost_feature_columns, finite
from costlens.models import regressors as R
from costlens.models.features import FOREST_ROWS_PER_PARTITION, fit_pipeline
from costlens.models.training import fit_workers, run_parallel
from costlens.operators.splits import group_kfold
from costlens.spec import FIELD_FEATURES, GEOMETRY_COLUMNS

# Derived block costs used as features (the two partial MAC terms are left out).
COST_FEATURES = (
    "expanded_channels", "output_h", "output_w", "effective_groups", "estimated_macs", "estimated_flops",
    "estimated_params", "macs_per_input_pixel",
)
CV_FEATURES = ("predicted_latency",) + GEOMETRY_COLUMNS + COST_FEATURES

# What grouped cross-validation predicts, and the column that holds it.
CV_TARGETS = {
    "latency_median_ms": "measured_median_ms",
    "cpu_per_run_ms": "cpu_per_run_ms",
    "pss_after_kb": "pss_after_kb",
    "native_heap_after_kb": "native_heap_after_kb",
}


def _zero_filled(df: DataFrame, features) -> DataFrame:
    return df.withColumns({f: F.coalesce(finite(f), F.lit(0.0)) for f in features})


def forest_pipeline(features, label: str = "label", trees: int = 200, depth: int = 6, seed: int = 42) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features), outputCol="features"),
            R.forest_regressor(label, trees, depth, seed),
        ]
    )


def forest_model(results: DataFrame, trees: int = 200, depth: int = 6, seed: int = 42) -> DataFrame:
    """Fit a forest on every row with a finite measured latency and predict those rows."""
    rows = results.withColumn("label", finite("measured_median_ms")).where(F.col("label").isNotNull())
    rows = _zero_filled(rows, FIELD_FEATURES)
    model = fit_pipeline(forest_pipeline(FIELD_FEATURES, "label", trees, depth, seed), rows)
    return model.transform(rows).select("block_id", "real_device", "measured_median_ms", F.col("prediction").alias("predicted"))


def cross_validate_targets(
    results: DataFrame, targets: dict[str, str] = CV_TARGETS, n_splits: int = 6, num_trees: int = 200, depth: int = 6, seed: int = 42,
    workers: int | None = None,
) -> DataFrame:
    """Out-of-fold forest quality per target over block-grouped folds, pooled per target.

    ``targets`` maps names to columns; a target whose column is absent is skipped.
    """
    spark = results.sparkSession
    with_costs = results.withColumns({c: v for c, v in cost_feature_columns().items() if c in COST_FEATURES})
    jobs = []
    scored_parts = []
    for target, column in targets.items():
        if column not in results.columns:
            continue
        rows = with_costs.withColumn("label", finite(column)).where(F.col("label").isNotNull())
        rows = _zero_filled(rows, CV_FEATURES).select("block_id", "label", *CV_FEATURES)
        folded = group_kfold(rows, "block_id", n_splits).persist()
        sizes = {r["fold"]: r["count"] for r in folded.groupBy("fold").count().collect()}
        # Every fold's forest is fitted and scored on these rows, so they stay in few partitions.
        folded = folded.coalesce(1 + sum(sizes.values()) // FOREST_ROWS_PER_PARTITION)
        for fold in sorted(sizes):

            def job(folded=folded, fold=fold, target=target):
                train = folded.where(F.col("fold") != fold)
                test = folded.where(F.col("fold") == fold)
                model = fit_pipeline(forest_pipeline(CV_FEATURES, "label", num_trees, depth, seed), train)
                return model.transform(test).select(F.lit(target).alias("target"), "label", "prediction")

            jobs.append(job)
    parts = run_parallel(jobs, workers or fit_workers(spark, len(jobs)))
    scored_parts.extend(parts)
    if not scored_parts:
        return spark.createDataFrame([], "target string, rows bigint, mae double, rmse double, r2 double, mape_percent double")
    scored = scored_parts[0]
    for p in scored_parts[1:]:
        scored = scored.unionByName(p)
    err = F.col("prediction") - F.col("label")
    n = F.count(F.lit(1))
    sst = F.var_pop("label") * n
    return scored.groupBy("target").agg(
        n.cast("bigint").alias("rows"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.when(sst != 0, 1.0 - F.sum(err * err) / sst).alias("r2"),
        (F.avg(F.when(F.col("label") != 0, F.abs(err) / F.col("label"))) * 100.0).alias("mape_percent"),
    )
