"""Fit, compare and keep the best cost model of a search space and target.

All candidates share one exact, repeatable hold-out of ceil(0.2 * rows) usable rows. Each fit
runs on Spark (MLlib, or the data-parallel MLP); the driver only receives parameters and
metrics. The winner is saved as a ``PipelineModel`` without refitting, and a nested run
report is written next to it. The winner is chosen on the same test
rows whose errors are reported, so the reported error is slightly optimistic.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlens.functions.columns import geometry_complete, positive
from costlens.models import regressors as R
from costlens.models.features import WEIGHT_COL, fit_pipeline, grouped_by_features, predictor, score_by_features
from costlens.models.store import save_model
from costlens.operators.blocks import with_geometry
from costlens.operators.cells import training_rows
from costlens.operators.splits import seeded_hash, split_flag
from costlens.spec import CELL_SPACE, DEFAULT_SEED, DEFAULT_TEST_SHARE, MODEL_ORDER, FeatureSpec


def usable_training_rows(table: DataFrame, spec: FeatureSpec, target: str) -> DataFrame:
    """Rows with every feature and the target present, the target > 0; ``label`` is the target."""
    if spec.search_space == CELL_SPACE:
        rows = training_rows(table, target).drop("target_value")
    else:
        rows = with_geometry(table).where(F.col("device").isNotNull() & geometry_complete() & positive(target))
    return rows.withColumn("label", F.col(target).cast("double"))


def with_early_stop_flag(df: DataFrame, seed: int = DEFAULT_SEED, share: float = 0.1) -> DataFrame:
    """Mark a seeded ``share`` of the rows as the boosting early-stopping set."""
    h = seeded_hash(df.columns, seed + 1)
    return df.withColumn(R.VALIDATION_COL, F.pmod(h, F.lit(1000)) < F.lit(int(round(1000 * share))))


def holdout(rows: DataFrame, share: float = DEFAULT_TEST_SHARE, seed: int = DEFAULT_SEED, flagged: DataFrame | None = None):
    """(train, test): exactly ceil(share * n) test rows, repeatable under any partitioning.

    Pass ``flagged`` (the result of :func:`split_flag`, typically persisted by the caller while
    several models are fitted) to reuse one split.
    """
    if flagged is None:
        flagged = split_flag(rows, share, seed)
    return flagged.where(~F.col("is_test")).drop("is_test"), flagged.where(F.col("is_test")).drop("is_test")


def candidates(spec: FeatureSpec, label: str = "label") -> dict[str, Callable]:
    """Factories of the three candidate regressors, in comparison order."""
    return {
        R.LINEAR: lambda: R.linear_regressor(label),
        R.BOOSTED: lambda: R.boosted_regressor(label, max_bins=32 if spec.search_space == CELL_SPACE else 128),
        R.MLP: lambda: R.mlp_regressor(label, numeric_size=len(spec.numeric)),
    }


def error_columns(label: str = "label", prediction: str = "prediction") -> dict:
    """Aggregates of scored rows: their number, MAE, RMSE and MAPE (percent)."""
    err = F.col(prediction) - F.col(label)
    return {
        "rows": F.count(F.lit(1)),
        "mae": F.avg(F.abs(err)),
        "rmse": F.sqrt(F.avg(err * err)),
        "mape_percent": F.avg(F.abs(err) / F.col(label)) * 100.0,
    }


def error_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> dict:
    """MAE, RMSE and MAPE (percent) of scored rows: one distributed aggregate."""
    return scored.agg(*[c.alias(name) for name, c in error_columns(label, prediction).items()]).first().asDict()


def fit_workers(spark: SparkSession, tasks: int) -> int:
    """Driver threads for independent fits: two per core of the cluster, at most one per fit.

    Each boosted-tree fit is a chain of small jobs, so several fits in flight keep the cores busy
    while any one of them waits for its next job to be scheduled.
    """
    return max(1, min(tasks, 2 * spark.sparkContext.defaultParallelism))


def run_parallel(tasks: list[Callable], workers: int = 4) -> list:
    """Run independent Spark fits from a few driver threads; Spark schedules their jobs together."""
    if len(tasks) <= 1 or workers <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        return list(pool.map(lambda t: t(), tasks))


def candidate_errors(spec: FeatureSpec, models: list, test: DataFrame) -> list[dict]:
    """The :func:`error_metrics` of every model on the same rows, which are read once for all models."""
    named = {f"_prediction_{i}": model for i, model in enumerate(models)}
    scored = score_by_features(test, spec, named)
    errors = scored.agg(*[F.struct(*[c.alias(k) for k, c in error_columns(prediction=name).items()]).alias(name) for name in named]).first()
    return [errors[name].asDict() for name in named]


RESULT_SCHEMA = (
    "search_space string, target string, model string, rows_total bigint, rows_used bigint, train_rows bigint, "
    "test_rows bigint, mae double, rmse double, mape_percent double, best boolean"
)


def train_and_select(
    table: DataFrame,
    spec: FeatureSpec,
    target: str,
    model_root: str,
    report_path: str | None = None,
    dataset_name: str = "",
    share: float = DEFAULT_TEST_SHARE,
    seed: int = DEFAULT_SEED,
    models: dict[str, Callable] | None = None,
    workers: int = 3,
) -> DataFrame:
    """Fit every candidate on one shared split, report their test errors, save the winner."""
    spark = table.sparkSession
    rows_total = table.count()
    usable = usable_training_rows(table, spec, target)
    train, test = holdout(usable, share, seed)
    # All candidates are fitted on the same few groups of equal rows.
    groups = grouped_by_features(with_early_stop_flag(train), spec, R.VALIDATION_COL).persist()
    makers = models or candidates(spec)
    try:
        train_rows = int(groups.agg(F.sum(WEIGHT_COL)).first()[0] or 0)
        fitted = run_parallel([lambda m=m: fit_pipeline(predictor(spec, m()), groups) for m in makers.values()], workers)
    finally:
        groups.unpersist()
    results = list(zip(makers, fitted, candidate_errors(spec, fitted, test)))
    test_rows = results[0][2]["rows"]

    def rank(item):
        name, _, metrics = item
        order = MODEL_ORDER.index(name) if name in MODEL_ORDER else len(MODEL_ORDER)
        return (metrics["mae"] if metrics["mae"] is not None else float("inf"), order)

    best_name, best_model, _ = min(results, key=rank)
    save_model(best_model, model_root, spec.search_space, target)
    rows = [
        (spec.search_space, target, name, rows_total, train_rows + test_rows, train_rows, test_rows,
         m["mae"], m["rmse"], m["mape_percent"], name == best_name)
        for name, _, m in results
    ]
    out = spark.createDataFrame(rows, RESULT_SCHEMA)
    if report_path:
        write_run_report(spark, report_path, spec, target, dataset_name, rows_total, train_rows + test_rows, share, seed, results, best_name)
    return out


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("search_space", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("rows_total", T.LongType()),
        T.StructField("rows_used", T.LongType()),
        T.StructField("target", T.StringType()),
        T.StructField(
            "features",
            T.StructType([T.StructField("categorical", T.ArrayType(T.StringType())), T.StructField("numeric", T.ArrayType(T.StringType()))]),
        ),
        T.StructField("test_size", T.DoubleType()),
        T.StructField("random_state", T.LongType()),
        T.StructField(
            "results",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("model", T.StringType()),
                        T.StructField("mae", T.DoubleType()),
                        T.StructField("rmse", T.DoubleType()),
                        T.StructField("mape_percent", T.DoubleType()),
                    ]
                )
            ),
        ),
        T.StructField("best_model", T.StringType()),
        T.StructField("trained_at", T.TimestampType()),
    ]
)


def write_run_report(spark: SparkSession, path, spec, target, dataset_name, rows_total, rows_used, share, seed, results, best):
    """One nested JSON record: counts, features, split settings, per-model metrics and the winner."""
    record = (
        spec.search_space, dataset_name, int(rows_total), int(rows_used), target,
        (list(spec.categorical), list(spec.numeric)), float(share), int(seed),
        [(name, m["mae"], m["rmse"], m["mape_percent"]) for name, _, m in results],
        best, dt.datetime.now(dt.timezone.utc),
    )
    spark.createDataFrame([record], REPORT_SCHEMA).coalesce(1).write.mode("overwrite").json(path)
