"""Boosted trees under many hold-outs, all fitted by one Spark job.

Hold-out experiments refit one model dozens of times. Rows with equal features are first reduced to
their mean label and their number, so what a fit reads is bounded by the feature values that occur
(operation counts x devices x datasets) and not by the size of the table. Each hold-out's fit is then
one task, and its predictions are joined back to all held-out rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.models.features import DeriveFeatures, joined_if_small
from costlens.models.regressors import VALIDATION_COL
from costlens.spec import FeatureSpec

TREES, LEARNING_RATE, DEPTH, LEAST_ROWS = 250, 0.08, 5, 20
PATIENCE, TOLERANCE = 10, 1e-4
MAX_BINS = 256
SCHEMA = "split string, test_group string, train_rows bigint, test_rows bigint, mae double, rmse double, mape_percent double"


def binned(values: pd.Series) -> np.ndarray:
    """Positions of the values in their order; of more than ``MAX_BINS`` values, by quantile."""
    codes = np.unique(values.to_numpy(), return_inverse=True)[1]
    distinct = codes.max(initial=0) + 1
    return codes if distinct <= MAX_BINS else codes * MAX_BINS // distinct


def boosted_predictions(
    categories: list[np.ndarray], numbers: list[np.ndarray], label: np.ndarray, weight: np.ndarray, validation: np.ndarray, trees: int = TREES
) -> np.ndarray:
    """Predictions for all rows of trees fitted to those with a weight outside ``validation``.

    A split takes one category, or the numbers up to a value, from the rest. Boosting ends when the
    validation error has stopped falling, and the predictions are those of its lowest point.
    """
    w = np.where(validation, 0.0, weight)
    checked = np.where(validation, weight, 0.0)
    if not w.sum():
        return np.full(len(label), np.nan)
    prediction = np.full(len(label), np.average(label, weights=w))
    best, best_error, waited = prediction, np.inf, 0
    for _ in range(trees):
        residual = w * (label - prediction)
        node = np.zeros(len(label), np.int64)
        for depth in range(DEPTH):
            nodes = 1 << depth
            total, total_w = np.bincount(node, residual, nodes)[:, None], np.bincount(node, w, nodes)[:, None]
            top, right = np.full(nodes, 1e-12), np.zeros(len(label), bool)
            for position, codes in enumerate([*categories, *numbers]):
                size = codes.max() + 1
                left, left_w = (np.bincount(node * size + codes, x, nodes * size).reshape(nodes, size) for x in (residual, w))
                if position >= len(categories):
                    left, left_w = left.cumsum(axis=1), left_w.cumsum(axis=1)
                allowed = np.minimum(left_w, total_w - left_w) >= LEAST_ROWS
                with np.errstate(divide="ignore", invalid="ignore"):
                    gain = left**2 / left_w + (total - left) ** 2 / (total_w - left_w) - total**2 / total_w
                gain = np.where(allowed, gain, 0.0)
                at = gain.argmax(axis=1)
                better = gain[np.arange(nodes), at] > top
                top = np.where(better, gain[np.arange(nodes), at], top)
                beyond = codes != at[node] if position < len(categories) else codes > at[node]
                right = np.where(better[node], beyond, right)
            node = 2 * node + right
        leaves = np.bincount(node, residual, 2 << depth) / np.maximum(np.bincount(node, w, 2 << depth), 1e-12)
        prediction = prediction + LEARNING_RATE * leaves[node]
        if not checked.any():
            best = prediction
            continue
        error = np.average((label - prediction) ** 2, weights=checked)
        waited = 0 if error < best_error * (1 - TOLERANCE) else waited + 1
        if error < best_error:
            best, best_error = prediction, error
        if waited == PATIENCE:
            break
    return best


def holdout_errors(rows: DataFrame, spec: FeatureSpec, trees: int = TREES) -> DataFrame:
    """``split, test_group, train_rows, test_rows, mae, rmse, mape_percent`` of every hold-out.

    ``rows`` carry the features, ``label``, the early-stopping flag and ``tests``: an array of the
    (split, test_group) that hold the row out. The other rows train that hold-out's model.
    """
    features = list(spec.features)
    rows = DeriveFeatures(spec.search_space).transform(rows)
    sums = F.sum("label").alias("label"), F.count(F.lit(1)).alias("n")
    groups = rows.groupBy(*features, VALIDATION_COL, "tests").agg(*sums).persist()
    total = groups.agg(F.sum("n")).first()[0]
    holdouts = groups.select(F.explode("tests").alias("t")).select("t.*").distinct().collect()  # one per split and device
    if not holdouts:
        groups.unpersist()
        return rows.sparkSession.createDataFrame([], SCHEMA)
    listed = F.array(*[F.struct(F.lit(s).alias("split"), F.lit(g).cast("string").alias("test_group")) for s, g in holdouts])
    sides = groups.withColumn("h", F.explode(listed)).withColumn("held_out", F.array_contains("tests", F.col("h")))
    sides = sides.groupBy("h.split", "h.test_group", "held_out", VALIDATION_COL, *features).agg(F.sum("label").alias("label"), F.sum("n").alias("n"))

    def fit(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values([*features, "held_out", VALIDATION_COL], ignore_index=True)
        part["prediction"] = boosted_predictions(
            [binned(part[c]) for c in spec.categorical],
            [binned(part[c]) for c in spec.numeric],
            (part["label"] / part["n"]).to_numpy(),
            np.where(part["held_out"], 0.0, part["n"]),
            part[VALIDATION_COL].to_numpy(bool),
            trees,
        )
        return part[part["held_out"]].drop_duplicates(features)[["split", "test_group", *features, "prediction"]]

    types = {f.name: f.dataType.simpleString() for f in sides.schema}
    schema = ", ".join(f"{c} {types[c]}" for c in ("split", "test_group", *features)) + ", prediction double"
    keys = ["split", "test_group"]
    fitted = sides.repartition(len(holdouts), *keys).groupBy(*keys).applyInPandas(fit, schema)
    # The hold-outs of whole tables have no group, and a join on equal keys needs a value there.
    group = F.coalesce("test_group", F.lit("")).alias("_group")
    tested = rows.select(*features, "label", F.explode("tests").alias("h")).select("h.*", *features, "label")
    scored = joined_if_small(tested.select("*", group), fitted.select("split", group, *features, "prediction"), ["split", "_group", *features])
    groups.unpersist()
    error = F.col("prediction") - F.col("label")
    return (
        scored
        .groupBy("split", "test_group")
        .agg(
            (F.lit(total) - F.count(F.lit(1))).alias("train_rows"),
            F.count(F.lit(1)).alias("test_rows"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            (F.avg(F.abs(error) / F.col("label")) * 100).alias("mape_percent"),
        )
    )
