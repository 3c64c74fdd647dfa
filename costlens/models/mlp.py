"""A ReLU multi-layer perceptron regressor trained data-parallel on Spark.

MLlib has no neural regressor, so this estimator trains one with federated averaging
(McMahan et al., 2017): rows are hashed into shards of bounded size; each round the current
weights are broadcast, every shard runs a few epochs of mini-batch Adam in NumPy on its own rows, and
the new weights are the row-weighted mean of the shards' results. A seeded 10% of the rows is
held out for early stopping; the best round's weights are kept. Only the weights (a few
thousand numbers per shard) travel to the driver, never rows. Rows may carry weights: equal rows
are meant to come as one weighted row, which bounds a shard by the feature values that occur.

Numeric slots (the last ``numericSize`` entries of the feature vector) are standardised with
the training mean and population deviation; indicator slots stay as they are.
"""

from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol, HasSeed, HasWeightCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.workers import ship_by_value

SHARDS = 4
ROWS_PER_SHARD = 100_000

# Slots of the per-round aggregate that carry counts rather than weights.
N_SLOT, VAL_SSE_SLOT, VAL_N_SLOT = -1, -2, -3


# ---------------------------------------------------------------- NumPy network


def init_weights(sizes: list[int], seed: int) -> list[np.ndarray]:
    """Glorot-uniform weights and biases for layer sizes [in, h1, ..., out]."""
    rng = np.random.default_rng(seed)
    params = []
    for fan_in, fan_out in zip(sizes[:-1], sizes[1:]):
        bound = math.sqrt(6.0 / (fan_in + fan_out))
        params.append(rng.uniform(-bound, bound, size=(fan_in, fan_out)))
        params.append(rng.uniform(-bound, bound, size=(fan_out,)))
    return params


def forward(params: list[np.ndarray], x: np.ndarray) -> np.ndarray:
    a = x
    layers = len(params) // 2
    for i in range(layers):
        a = a @ params[2 * i] + params[2 * i + 1]
        if i < layers - 1:
            a = np.maximum(a, 0.0)
    return a[:, 0]


def _gradients(params, x, y, w, alpha):
    acts = [x]
    a = x
    layers = len(params) // 2
    for i in range(layers):
        a = a @ params[2 * i] + params[2 * i + 1]
        if i < layers - 1:
            a = np.maximum(a, 0.0)
        acts.append(a)
    n = x.shape[0]
    delta = ((acts[-1][:, 0] - y) * w / w.sum())[:, None]
    grads = [None] * len(params)
    for i in reversed(range(layers)):
        layer = params[2 * i]
        grads[2 * i] = acts[i].T @ delta + alpha * layer / n
        grads[2 * i + 1] = delta.sum(axis=0)
        if i > 0:
            delta = (delta @ layer.T) * (acts[i] > 0)
    return grads


def local_adam(params, x, y, w, epochs, batch, lr, alpha, rng):
    """Mini-batch Adam for ``epochs`` passes over (x, y) with row weights ``w``, starting from ``params``."""
    params = [p.copy() for p in params]
    m = [np.zeros_like(p) for p in params]
    v = [np.zeros_like(p) for p in params]
    b1, b2, eps = 0.9, 0.999, 1e-8
    t = 0
    n = x.shape[0]
    for _ in range(epochs):
        order = rng.permutation(n)
        for start in range(0, n, batch):
            idx = order[start:start + batch]
            g = _gradients(params, x[idx], y[idx], w[idx], alpha)
            t += 1
            for k in range(len(params)):
                m[k] = b1 * m[k] + (1 - b1) * g[k]
                v[k] = b2 * v[k] + (1 - b2) * g[k] * g[k]
                mh = m[k] / (1 - b1 ** t)
                vh = v[k] / (1 - b2 ** t)
                params[k] -= lr * mh / (np.sqrt(vh) + eps)
    return params


def flatten(params) -> np.ndarray:
    return np.concatenate([p.ravel() for p in params])


def unflatten(flat: np.ndarray, sizes: list[int]) -> list[np.ndarray]:
    out, i = [], 0
    for fan_in, fan_out in zip(sizes[:-1], sizes[1:]):
        out.append(flat[i:i + fan_in * fan_out].reshape(fan_in, fan_out))
        i += fan_in * fan_out
        out.append(flat[i:i + fan_out])
        i += fan_out
    return out


# ---------------------------------------------------------------- Spark estimator


class _MLPParams(HasFeaturesCol, HasLabelCol, HasPredictionCol, HasSeed, HasWeightCol):
    hiddenLayers = Param(Params._dummy(), "hiddenLayers", "hidden layer sizes", TypeConverters.toListInt)
    learningRate = Param(Params._dummy(), "learningRate", "Adam step size", TypeConverters.toFloat)
    batchSize = Param(Params._dummy(), "batchSize", "mini-batch rows", TypeConverters.toInt)
    maxEpochs = Param(Params._dummy(), "maxEpochs", "epoch budget", TypeConverters.toInt)
    localEpochs = Param(Params._dummy(), "localEpochs", "epochs per shard per round", TypeConverters.toInt)
    alpha = Param(Params._dummy(), "alpha", "L2 penalty", TypeConverters.toFloat)
    validationFraction = Param(Params._dummy(), "validationFraction", "early-stopping share", TypeConverters.toFloat)
    patienceEpochs = Param(Params._dummy(), "patienceEpochs", "epochs without improvement before stopping", TypeConverters.toInt)
    tol = Param(Params._dummy(), "tol", "minimum validation improvement", TypeConverters.toFloat)
    numericSize = Param(Params._dummy(), "numericSize", "trailing slots to standardise", TypeConverters.toInt)
    shards = Param(Params._dummy(), "shards", "least number of parts trained side by side and averaged", TypeConverters.toInt)

    def __init__(self):
        super().__init__()
        self._setDefault(
            hiddenLayers=[64, 32], learningRate=0.001, batchSize=128, maxEpochs=400, localEpochs=5, alpha=0.0001,
            validationFraction=0.1, patienceEpochs=10, tol=1e-4, numericSize=0, shards=SHARDS, seed=42,
        )


class MLPRegressor(Estimator, _MLPParams, DefaultParamsReadable, DefaultParamsWritable):
    """Two-layer (by default 64, 32) ReLU regressor with squared loss and Adam."""

    @keyword_only
    def __init__(self, **kwargs):
        super().__init__()
        self._set(**self._input_kwargs)

    def setParams(self, **kwargs):
        return self._set(**kwargs)

    def _fit(self, dataset: DataFrame) -> "MLPRegressionModel":
        g = self.getOrDefault
        seed = int(g(self.seed)) & 0x7FFFFFFF
        weight = F.col(g(self.weightCol)).cast("double") if self.isDefined(self.weightCol) else F.lit(1.0)
        rows = dataset.select(vector_to_array(g(self.featuresCol)).alias("x"), F.col(g(self.labelCol)).cast("double").alias("y"), weight.alias("w"))
        rows = rows.where(F.col("y").isNotNull())
        n_rows, width = rows.agg(F.count(F.lit(1)), F.max(F.size("x"))).first()
        if not n_rows:
            raise ValueError("no training rows")
        k = g(self.numericSize)
        slots = list(range(width - k, width))
        # Weighted means and population deviations of the numeric slots, one aggregate each.
        average = lambda x: F.sum(x * F.col("w")) / F.sum("w")
        moments = rows.agg(*[average(F.col("x")[i]).alias(f"m{i}") for i in slots]).first() if slots else None
        spread = rows.agg(*[F.sqrt(average(F.pow(F.col("x")[i] - moments[f"m{i}"], 2))).alias(f"s{i}") for i in slots]).first() if slots else None
        mean = np.zeros(width)
        scale = np.ones(width)
        for i in slots:
            mean[i] = moments[f"m{i}"] or 0.0
            s = spread[f"s{i}"] or 0.0
            scale[i] = s if s > 0 else 1.0
        shards = max(g(self.shards), math.ceil(n_rows / ROWS_PER_SHARD))
        h = F.xxhash64(F.lit(seed), "x", "y")
        prepared = (
            rows.withColumns(
                {
                    "_shard": F.pmod(h, F.lit(shards)).cast("int"),
                    "_val": F.pmod(F.shiftright(h, 20), F.lit(1000)) < F.lit(int(round(1000 * g(self.validationFraction)))),
                    "_h": h,
                }
            )
            .repartitionById(shards, "_shard")
            .persist()
        )
        sizes = [width, *g(self.hiddenLayers), 1]
        best = flatten(init_weights(sizes, seed))
        current = best
        best_loss = math.inf
        local = g(self.localEpochs)
        rounds = int(math.ceil(g(self.maxEpochs) / local))
        patience = max(1, int(math.ceil(g(self.patienceEpochs) / local)))
        stale = 0
        lr, batch, alpha, tol = g(self.learningRate), g(self.batchSize), g(self.alpha), g(self.tol)
        sc = dataset.sparkSession.sparkContext
        try:
            for r in range(rounds):
                shared = sc.broadcast(current)
                run = _round_function(shared, sizes, mean, scale, local, batch, lr, alpha, seed, r)
                # Each shard emits its row-weighted weights and its counts as (slot, value) pairs;
                # the sums over shards are one partial-then-final aggregate, so the driver only
                # receives one weight vector whatever the number of shards. Summing as fixed-point
                # decimals makes the result independent of the order partial sums arrive in.
                summed = (
                    prepared.mapInPandas(run, "i int, v double")
                    .groupBy("i")
                    .agg(F.sum(F.col("v").cast("decimal(38,18)")).alias("v"))
                    .collect()
                )
                shared.unpersist()
                totals = {row["i"]: float(row["v"]) for row in summed}
                n_total = totals.get(N_SLOT, 0.0)
                val_n = totals.get(VAL_N_SLOT, 0.0)
                val_loss = totals.get(VAL_SSE_SLOT, 0.0) / val_n if val_n else 0.0
                # The validation loss belongs to the weights this round started from.
                improved = best_loss == math.inf or val_loss < best_loss - tol * max(best_loss, 1e-12)
                if improved:
                    best_loss, best, stale = val_loss, current, 0
                else:
                    stale += 1
                    if stale >= patience:
                        break
                if n_total == 0:
                    break
                current = np.array([totals.get(i, 0.0) for i in range(len(current))]) / n_total
        finally:
            prepared.unpersist()
        model = MLPRegressionModel()
        model._set(
            featuresCol=g(self.featuresCol), predictionCol=g(self.predictionCol), hiddenLayers=g(self.hiddenLayers),
        )
        model._set(weightsJson=json.dumps([float(v) for v in best]), meanJson=json.dumps(mean.tolist()),
                   scaleJson=json.dumps(scale.tolist()), inputSize=width)
        return model


def _round_function(shared, sizes, mean, scale, epochs, batch, lr, alpha, seed, round_no):
    def run(batches):
        frames = list(batches)
        if not frames:
            return
        pdf = pd.concat(frames, ignore_index=True).sort_values("_h", kind="stable")
        if pdf.empty:
            return
        x = (np.stack(pdf["x"].to_numpy()) - mean) / scale
        y = pdf["y"].to_numpy(dtype=float)
        w = pdf["w"].to_numpy(dtype=float)
        val = pdf["_val"].to_numpy(dtype=bool)
        params = unflatten(np.asarray(shared.value), sizes)
        val_sse = float(np.sum(w[val] * (forward(params, x[val]) - y[val]) ** 2)) if val.any() else 0.0
        train_x, train_y, train_w = x[~val], y[~val], w[~val]
        shard = int(pdf["_shard"].iloc[0])
        if len(train_y):
            rng = np.random.default_rng([seed, round_no, shard])
            params = local_adam(params, train_x, train_y, train_w, epochs, batch, lr, alpha, rng)
        flat = flatten(params) * train_w.sum()
        slots = np.concatenate([np.arange(flat.size), [N_SLOT, VAL_SSE_SLOT, VAL_N_SLOT]]).astype("int32")
        values = np.concatenate([flat, [float(train_w.sum()), val_sse, float(w[val].sum())]])
        yield pd.DataFrame({"i": slots, "v": values})

    return run


class MLPRegressionModel(Model, _MLPParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted network; weights and scaling are Params, so the model saves and loads as JSON."""

    weightsJson = Param(Params._dummy(), "weightsJson", "flattened weights", TypeConverters.toString)
    meanJson = Param(Params._dummy(), "meanJson", "feature means", TypeConverters.toString)
    scaleJson = Param(Params._dummy(), "scaleJson", "feature scales", TypeConverters.toString)
    inputSize = Param(Params._dummy(), "inputSize", "feature vector width", TypeConverters.toInt)

    def __init__(self):
        super().__init__()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        g = self.getOrDefault
        width = g(self.inputSize)
        sizes = [width, *g(self.hiddenLayers), 1]
        flat = np.asarray(json.loads(g(self.weightsJson)))
        mean = np.asarray(json.loads(g(self.meanJson)))
        scale = np.asarray(json.loads(g(self.scaleJson)))

        @F.pandas_udf("double")
        def predict(xs: pd.Series) -> pd.Series:
            params = unflatten(flat, sizes)
            x = (np.stack(xs.to_numpy()) - mean) / scale if len(xs) else np.zeros((0, width))
            return pd.Series(forward(params, x))

        return dataset.withColumn(g(self.predictionCol), predict(vector_to_array(g(self.featuresCol))))


ship_by_value(__name__)
