"""Prediction error statistics over stored predictions joined to measurements.

A scored pair is a prediction row joined to a measurement row on (dataset, arch_id, device);
every match counts, so repeated keys on either side multiply. The join is a shuffle join on the
natural key (both sides grow with the data); the model-tag filter runs before it and reaches the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.columns import finite, positive, present
from costlens.operators.ordering import exact_quantiles, pivot_quantiles, positions, quantiles_of_positions

KEYS = ["dataset", "arch_id", "device"]
DEFAULT_TAG = "mlp_2026_05"


def attach_identity(predictions: DataFrame, cells: DataFrame) -> DataFrame:
    """Inner join of predictions to measurements on the natural key, values copied as stored."""
    p = predictions.select("model_tag", *KEYS, "predicted_latency", "predicted_energy")
    c = cells.select(*KEYS, "latency", "energy")
    return p.join(c, KEYS, "inner").select(
        "model_tag", *KEYS, "latency", "energy", "predicted_latency", "predicted_energy"
    )


def scored_pairs(
    predictions: DataFrame,
    cells: DataFrame,
    model_tag: str | None = DEFAULT_TAG,
    positive_actual: bool = True,
) -> DataFrame:
    """Pairs with a present latency (> 0 unless ``positive_actual`` is False) and prediction.

    Adds ``error``, ``absolute_error`` and ``squared_error``.
    """
    p = predictions
    if model_tag is not None:
        p = p.where(F.col("model_tag") == F.lit(model_tag))
    p = p.where(present("predicted_latency")).select("model_tag", *KEYS, "predicted_latency")
    c = cells.where(positive("latency") if positive_actual else present("latency")).select(*KEYS, "latency")
    pairs = p.join(c, KEYS, "inner")
    err = F.col("predicted_latency") - F.col("latency")
    return pairs.withColumns({"error": err, "absolute_error": F.abs(err), "squared_error": err * err})


def regression_metrics(pairs: DataFrame) -> DataFrame:
    """Per model tag: pairs, MAE, RMSE and MAPE (percent)."""
    return pairs.groupBy("model_tag").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg("absolute_error").alias("mae"),
        F.sqrt(F.avg("squared_error")).alias("rmse"),
        (F.avg(F.col("absolute_error") / F.col("latency")) * 100.0).alias("mape_percent"),
    )


def pooled_metrics(pairs: DataFrame, group: str = "model_tag", actual: str = "latency") -> DataFrame:
    """Pooled rows, MAE, RMSE, R2 = 1 - SSE/SST and a signed-denominator MAPE over non-zero actuals.

    SST is the sum of squares around the mean actual; R2 is NULL when SST is 0.
    """
    n = F.count(F.lit(1))
    sse = F.sum("squared_error")
    sst = F.var_pop(actual) * n
    return pairs.groupBy(group).agg(
        n.alias("rows"),
        F.avg("absolute_error").alias("mae"),
        F.sqrt(F.avg("squared_error")).alias("rmse"),
        F.when(sst != 0, 1.0 - sse / sst).alias("r2"),
        (F.avg(F.when(F.col(actual) != 0, F.abs(F.col("error")) / F.col(actual))) * 100.0).alias("mape_percent"),
    )


def error_by_group(pairs: DataFrame, group_by: str = "device") -> DataFrame:
    """Per group: rows, MAE, RMSE, mean signed error, median and max absolute error, worst first.

    Everything comes from one table of distinct errors with their counts, so the pairs are joined once.
    """
    if group_by not in ("device", "dataset"):
        raise ValueError("group_by must be device or dataset")
    keys = ["group_value"]
    # An order by size first: the copies of one absolute error, of either sign, lie next to each other.
    distinct = positions(pairs.withColumnRenamed(group_by, "group_value"), keys, ["absolute_error", "error"])
    copies, mean = F.col("_cnt"), lambda c: F.sum(c * F.col("_cnt")) / F.sum("_cnt")
    stats = distinct.groupBy(*keys).agg(
        F.sum(copies).alias("rows"),
        mean(F.col("absolute_error")).alias("mae"),
        F.sqrt(mean(F.col("error") * F.col("error"))).alias("rmse"),
        mean(F.col("error")).alias("mean_error"),
        F.max("absolute_error").alias("max_absolute_error"),
    )
    median = {"median_absolute_error": 0.5}
    out = stats.join(pivot_quantiles(quantiles_of_positions(distinct, keys, "absolute_error", [0.5]), keys, median), keys, "left")
    ranked = out.withColumn(
        "position", F.row_number().over(Window.orderBy(F.desc("mae"), F.asc("group_value"))).cast("bigint")
    )
    return ranked.select(
        "position", "group_value", "rows", "mae", "rmse", "mean_error", "median_absolute_error", "max_absolute_error"
    )


def error_vs_scale(pairs: DataFrame) -> DataFrame:
    """Per device: rows, mean measured latency, MAE and largest absolute error, worst MAE first."""
    stats = pairs.where(F.col("device").isNotNull()).groupBy("device").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("latency").alias("mean_actual"),
        F.avg("absolute_error").alias("mae"),
        F.max("absolute_error").alias("max_absolute_error"),
    )
    return stats.withColumn(
        "position", F.row_number().over(Window.orderBy(F.desc("mae"), F.asc("device"))).cast("bigint")
    ).select("position", "device", "rows", "mean_actual", "mae", "max_absolute_error")


ERROR_QUANTILES = (0.5, 0.75, 0.9, 0.95, 0.99)


def error_quantiles(pairs: DataFrame, probs=ERROR_QUANTILES) -> DataFrame:
    """Exact absolute-error quantiles over all pairs, one row per quantile."""
    q = exact_quantiles(pairs.select("absolute_error"), [], "absolute_error", probs)
    return q.select("quantile", F.col("value").alias("absolute_error"))


def _numbered(df: DataFrame, order, n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` (a top-n sort: n rows per task leave the executors)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def worst_predictions(pairs: DataFrame, n: int = 10) -> DataFrame:
    order = [F.desc("absolute_error"), *[F.asc(c) for c in ["dataset", "arch_id", "device", "latency", "predicted_latency"]]]
    return _numbered(pairs, order, n).select(
        "position", "dataset", "arch_id", "device", "latency", "predicted_latency", "absolute_error"
    )


def prediction_preview(pairs: DataFrame, n: int = 10) -> DataFrame:
    order = [F.asc(c) for c in ["dataset", "arch_id", "device", "latency", "predicted_latency"]]
    return _numbered(pairs, order, n).select(
        "position", "dataset", "arch_id", "device", "latency", "predicted_latency", "absolute_error"
    )


def error_extremes(pairs: DataFrame) -> DataFrame:
    """Worst and best device and worst dataset by MAE; ties go to the smaller name."""
    by_device = pairs.where(F.col("device").isNotNull()).groupBy("device").agg(F.avg("absolute_error").alias("mae"))
    by_dataset = pairs.where(F.col("dataset").isNotNull()).groupBy("dataset").agg(F.avg("absolute_error").alias("mae"))
    # min_by over a struct key: highest MAE first, then the smaller name.
    dev = by_device.agg(
        F.min_by("device", F.struct(-F.col("mae"), F.col("device"))).alias("worst_device"),
        F.min_by("mae", F.struct(-F.col("mae"), F.col("device"))).alias("worst_device_mae"),
        F.min_by("device", F.struct(F.col("mae"), F.col("device"))).alias("best_device"),
        F.min_by("mae", F.struct(F.col("mae"), F.col("device"))).alias("best_device_mae"),
    )
    ds = by_dataset.agg(
        F.min_by("dataset", F.struct(-F.col("mae"), F.col("dataset"))).alias("worst_dataset"),
        F.min_by("mae", F.struct(-F.col("mae"), F.col("dataset"))).alias("worst_dataset_mae"),
    )
    return dev.crossJoin(ds).select(
        "worst_device", "worst_device_mae", "best_device", "best_device_mae", "worst_dataset", "worst_dataset_mae"
    )


def measurement_noise(predictions: DataFrame, cells: DataFrame) -> DataFrame:
    """Per model and device, its error next to how much repeated measurements of one configuration differ.

    ``noise_share`` near 1 means that the model misses by no more than the measurements miss each other.
    Rows that are equal in every column count once. The measurements of a configuration are reduced to their
    number, mean and squared deviations first: these give the squared error of a prediction against all of
    them, so the join makes one row per prediction and not one per pair.
    """
    values = cells.distinct().select(*KEYS, finite("latency").alias("latency")).where("latency > 0")
    measured = values.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n"), F.avg("latency").alias("mean"), (F.var_pop("latency") * F.count(F.lit(1))).alias("squares")
    )
    repeats = F.sum("n") - F.count(F.lit(1))
    noise = measured.groupBy("device").agg(repeats.alias("repeats"), F.when(repeats > 0, F.sqrt(F.sum("squares") / repeats)).alias("noise_rmse"))
    predicted = predictions.distinct().select("model_tag", *KEYS, finite("predicted_latency").alias("predicted")).where("predicted is not null")
    missed = F.col("predicted") - F.col("mean")
    errors = predicted.join(measured, KEYS).groupBy("model_tag", "device").agg(
        F.sum("n").alias("pairs"), F.sqrt(F.sum(F.col("n") * missed * missed + F.col("squares")) / F.sum("n")).alias("rmse")
    )
    share = F.when(F.col("rmse") > 0, F.pow(F.col("noise_rmse") / F.col("rmse"), F.lit(2)))
    return errors.join(noise, "device").select("model_tag", "device", "pairs", "rmse", "repeats", "noise_rmse", share.alias("noise_share"))
