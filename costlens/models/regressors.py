"""The candidate regressors with their default settings.

* Linear least squares: intercept, no penalty (the normal equations are one distributed
  aggregate of X'X and X'y; a singular design falls back to a quasi-Newton solve on the same
  statistics).
* Boosted trees: squared loss, up to 250 trees at learning rate 0.08. MLlib fits each tree to
  the gradient, which is twice the residual, so the step size is half the learning rate. Depth
  5 (at most 32 leaves) stands in for 31 leaves; early stopping uses a seeded 10% of the
  training rows, as the rows-based learners do above 10,000 rows.
* MLP: 64 and 32 ReLU units, Adam at 0.001, batches of 128, up to 400 epochs, early stopping.
* Forest: 200 bagged trees of depth at most 6, every feature considered at each split.
"""

from __future__ import annotations

from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor

from costlens.models.mlp import MLPRegressor

VALIDATION_COL = "_early_stop"

LINEAR = "linear_regression"
BOOSTED = "gradient_boosting"
MLP = "mlp"


def linear_regressor(label: str = "label") -> LinearRegression:
    return LinearRegression(featuresCol="features", labelCol=label, regParam=0.0, elasticNetParam=0.0, fitIntercept=True)


def boosted_regressor(
    label: str = "label", max_trees: int = 250, learning_rate: float = 0.08, max_depth: int = 5, seed: int = 42,
    early_stopping: bool = True, max_bins: int = 32,
) -> GBTRegressor:
    """Boosted trees. ``max_bins`` bounds the split candidates per feature: operation counts have
    a handful of values, block geometry many more, so callers raise it for block features."""
    params = dict(
        featuresCol="features", labelCol=label, lossType="squared", maxIter=max_trees, stepSize=learning_rate / 2.0,
        maxDepth=max_depth, maxBins=max_bins, minInstancesPerNode=20, subsamplingRate=1.0, seed=seed,
    )
    if early_stopping:
        params.update(validationIndicatorCol=VALIDATION_COL, validationTol=1e-4)
    return GBTRegressor(**params)


def mlp_regressor(label: str = "label", numeric_size: int = 0, seed: int = 42, **overrides) -> MLPRegressor:
    return MLPRegressor(featuresCol="features", labelCol=label, numericSize=numeric_size, seed=seed, **overrides)


def forest_regressor(label: str = "label", trees: int = 200, depth: int = 6, seed: int = 42) -> RandomForestRegressor:
    return RandomForestRegressor(
        featuresCol="features", labelCol=label, numTrees=trees, maxDepth=depth, featureSubsetStrategy="all",
        subsamplingRate=1.0, bootstrap=True, seed=seed, maxBins=64,
    )
