"""Feature encoding for the cost models.

A fitted predictor is one ``PipelineModel``: derive the parsed features from raw columns, index
and one-hot encode the categorical columns, assemble indicators followed by numeric columns,
then regress. Fitting happens on training rows only, and the categories are those seen there;
an unseen category (or NULL) encodes as all zeros.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.functions.columns import add_op_counts, block_geometry_columns
from costlens.session import ensure_checkpoint_dir
from costlens.spec import BLOCK_SPACE, CELL_SPACE, FeatureSpec

WEIGHT_COL = "_weight"
GROUPS_PER_PARTITION = 50_000
BOOSTED_GROUPS_PER_PARTITION = 8_000
FOREST_ROWS_PER_PARTITION = 100_000
BROADCAST_ROWS = 200_000


class DeriveFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the parsed features of a search space: operation counts or block geometry.

    Columns that are already present are left as they are, so the stage can score both raw
    and already-derived tables.
    """

    space = Param(Params._dummy(), "space", "search space whose features to derive", TypeConverters.toString)

    def __init__(self, space: str = CELL_SPACE):
        super().__init__()
        self._setDefault(space=CELL_SPACE)
        self._set(space=space)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        space = self.getOrDefault(self.space)
        if space == CELL_SPACE:
            return add_op_counts(dataset, "arch_str", skip_present=True)
        if space == BLOCK_SPACE:
            derived = block_geometry_columns("block_name")
            missing = {k: v for k, v in derived.items() if k not in dataset.columns}
            return dataset.withColumns(missing) if missing else dataset
        return dataset


def encoder_stages(categorical, numeric, output: str = "features"):
    """Indexers (alphabetical, unseen kept), one-hot (the unseen slot dropped) and assembler."""
    categorical, numeric = list(categorical), list(numeric)
    stages, vectors = [], []
    if categorical:
        indexed = [f"{c}__index" for c in categorical]
        vectors = [f"{c}__onehot" for c in categorical]
        stages += [
            # One indexer for all categorical columns learns every vocabulary in a single pass.
            StringIndexer(inputCols=categorical, outputCols=indexed, handleInvalid="keep", stringOrderType="alphabetAsc"),
            OneHotEncoder(
                inputCols=indexed,
                outputCols=vectors,
                # The indexer's extra slot for unseen values is the last one; dropping it makes
                # an unseen category all zeros while every seen category keeps its indicator.
                dropLast=True,
            ),
        ]
    stages.append(VectorAssembler(inputCols=vectors + numeric, outputCol=output, handleInvalid="keep"))
    return stages


def feature_stages(spec: FeatureSpec, output: str = "features"):
    return [DeriveFeatures(spec.search_space), *encoder_stages(spec.categorical, spec.numeric, output)]


def predictor(spec: FeatureSpec, regressor) -> Pipeline:
    """The full predictor: feature derivation, encoding and ``regressor`` (reading ``features``)."""
    return Pipeline(stages=[*feature_stages(spec), regressor])


def grouped_by_features(rows: DataFrame, spec: FeatureSpec, *keys: str, label: str = "label") -> DataFrame:
    """``rows`` with equal features (and ``keys``) as one row: their mean label, weighted by their number.

    Several models can be fitted on the result, so the table and its names are read once for all of them.
    """
    grouped = DeriveFeatures(spec.search_space).transform(rows).groupBy(*spec.features, *keys)
    return grouped.agg(F.avg(label).alias(label), F.count(F.lit(1)).cast("double").alias(WEIGHT_COL))


def joined_if_small(rows: DataFrame, found: DataFrame, on) -> DataFrame:
    """``rows`` joined with the derived table ``found``, which is computed once and sent to all tasks when it is small."""
    ensure_checkpoint_dir(rows.sparkSession)
    found = found.checkpoint()
    return rows.join(F.broadcast(found) if found.count() <= BROADCAST_ROWS else found, on)


def score_by_features(rows: DataFrame, spec: FeatureSpec, models: dict[str, PipelineModel]) -> DataFrame:
    """``rows`` with one column per model, named by its key: the prediction of that model.

    Rows with equal features get equal predictions, so every combination of features is scored once.
    The features of ``rows`` must be present.
    """
    features = list(spec.features)
    derived = DeriveFeatures(spec.search_space).transform(rows)
    scored = derived.select(*features).distinct()
    for name, model in models.items():
        scored = model.transform(scored).select(*features, *[c for c in models if c in scored.columns], F.col("prediction").alias(name))
    # One key column: Spark checks separate keys for nulls first, and would parse every name once more for each.
    key = F.struct(*features).alias("_features")
    return joined_if_small(derived.select(*rows.columns, key), scored.select(key, *models), "_features").select(*rows.columns, *models)


def grouped_rows(estimator, encoded: DataFrame) -> DataFrame:
    """Training rows with equal features as one row: their mean label, weighted by their number.

    For squared loss this has the same optimum as the single rows, and the number of groups is
    bounded by the feature values that occur, not by the size of the table. Rows may be weighted already.
    """
    label = estimator.getOrDefault("labelCol")
    keys = [estimator.getOrDefault("featuresCol")]
    if estimator.hasParam("validationIndicatorCol") and estimator.isDefined("validationIndicatorCol"):
        keys.append(estimator.getOrDefault("validationIndicatorCol"))
    grouped = encoded.where(F.col(label).isNotNull()).groupBy(*keys)
    if WEIGHT_COL in encoded.columns:
        weight = F.sum(WEIGHT_COL)
        return grouped.agg((F.sum(F.col(label) * F.col(WEIGHT_COL)) / weight).alias(label), weight.alias(WEIGHT_COL))
    return grouped.agg(F.avg(label).alias(label), F.count(F.lit(1)).cast("double").alias(WEIGHT_COL))


def fit_pipeline(pipeline: Pipeline, rows: DataFrame) -> PipelineModel:
    """Fit the encoding stages on ``rows``, then the final estimator on cached encoded rows.

    Regressors with squared loss get grouped and weighted rows, which are few; forests draw
    single rows and so get them. The cache is released once the fit is done.
    """
    *prep, estimator = pipeline.getStages()
    prep_model = Pipeline(stages=prep).fit(rows)
    encoded = prep_model.transform(rows)
    if isinstance(estimator, RandomForestRegressor):
        cached = encoded.select(estimator.getOrDefault("featuresCol"), estimator.getOrDefault("labelCol")).persist()
        # Each partition sends the statistics of every node of every tree, however few rows it holds.
        training = cached.coalesce(1 + cached.count() // FOREST_ROWS_PER_PARTITION)
    else:
        cached = grouped_rows(estimator, encoded).persist()
        groups, total = cached.agg(F.count(F.lit(1)), F.sum(WEIGHT_COL)).first()
        # Training runs many small jobs, so its rows stay in few partitions, at most one for each core.
        boosted = isinstance(estimator, GBTRegressor)
        cores = max(1, rows.sparkSession.sparkContext.defaultParallelism)
        parts = min(1 + groups // (BOOSTED_GROUPS_PER_PARTITION if boosted else GROUPS_PER_PARTITION), cores)
        if boosted:
            # Each of boosting's jobs sends the whole plan behind its rows; a checkpoint has none.
            ensure_checkpoint_dir(rows.sparkSession)
            training = cached.repartition(parts).checkpoint()
        else:
            training = cached.coalesce(parts)
        estimator = estimator.copy({estimator.weightCol: WEIGHT_COL})
        if boosted and total:
            least = min(0.49, estimator.getMinInstancesPerNode() / total)
            estimator = estimator.copy({estimator.minInstancesPerNode: 1, estimator.minWeightFractionPerNode: least})
    try:
        fitted = estimator.fit(training)
    finally:
        cached.unpersist()
    return PipelineModel(stages=[*prep_model.stages, fitted])


def one_hot(train: DataFrame, score: DataFrame, column: str = "device") -> DataFrame:
    """Indicators of ``column`` learned from ``train``, applied to every row of ``score``."""
    model = Pipeline(stages=encoder_stages([column], [], output="_ind")).fit(train.select(column))
    return model.transform(score).withColumn("indicators", vector_to_array("_ind"))


def standardize(df: DataFrame, columns) -> DataFrame:
    """Centre ``columns`` and divide by their population std (0.0 where the std is 0).

    The means and deviations are one distributed aggregate; the scaling is a projection.
    """
    columns = list(columns)
    stats = df.agg(*[F.avg(c).alias(f"_m_{c}") for c in columns], *[F.stddev_pop(c).alias(f"_s_{c}") for c in columns])
    # A one-row table of moments.
    joined = df.crossJoin(F.broadcast(stats))
    scaled = {
        c: F.when(F.col(f"_s_{c}") != 0, (F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}")).otherwise(F.lit(0.0))
        for c in columns
    }
    return joined.withColumns(scaled).drop(*[f"_m_{c}" for c in columns], *[f"_s_{c}" for c in columns])


def feature_vectors(rows: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Unscaled feature arrays (indicators, then numeric features) fitted on ``rows``."""
    model = Pipeline(stages=feature_stages(spec)).fit(rows)
    return model.transform(rows).withColumn("features", vector_to_array("features"))
