"""Model jobs: encodings, the candidate regressors, saved-model scoring and diagnostics.

Scoring jobs use the best predictors saved by :func:`train_and_select`. When a folder's models
are not in the store yet, :func:`ensure_models` trains them once and later jobs reuse them;
loading a model that was never saved is an error (``ModelNotFoundError``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.functions.columns import geometry_complete
from costlens.models import experiments, field_models, regressors as R
from costlens.models.features import feature_vectors as encode_vectors
from costlens.models.features import one_hot as encode_one_hot
from costlens.models.features import fit_pipeline, grouped_by_features, predictor, score_by_features
from costlens.models.features import standardize as scale_columns
from costlens.models.store import load_model, model_exists, save_model
from costlens.models.training import holdout, train_and_select as fit_candidates
from costlens.models.training import run_parallel, usable_training_rows, with_early_stop_flag
from costlens.operators import blocks, cells, recommend as rec, tiers
from costlens.plans.common import input_version, path_exists, run_folder, write_parquet
from costlens.sources.csv_io import read_csv, write_csv
from costlens.sources.tables import Tables, table_path
from costlens.spec import BLOCK_SPACE, CELL_SPACE, CELL_SPEC, GEOMETRY_COLUMNS, spec_for

KEY_OUT = ("dataset", "arch_id", "device", "latency")


def models_folder(spark: SparkSession, base_dir: str) -> str:
    return run_folder(spark, "models", base_dir)


# ---------------------------------------------------------------- encodings


def one_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Device indicators learned from the cell table's devices, applied to every block row."""
    t = Tables(spark, base_dir)
    out = encode_one_hot(t.cell_results.where(F.col("device").isNotNull()), t.block_results)
    return out.select("block_id", "device", "indicators")


def standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric cell features centred and scaled by their population deviation."""
    rows = cells.usable_rows(Tables(spark, base_dir).cell_results)
    numeric = list(CELL_SPEC.numeric)
    scaled = scale_columns(rows.withColumns({c: F.col(c).cast("double") for c in numeric}), numeric)
    return scaled.select("dataset", "arch_id", "device", *numeric)


def feature_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unscaled feature arrays of the usable cell rows: indicators, then numeric features."""
    rows = cells.training_rows(Tables(spark, base_dir).cell_results, "latency")
    return encode_vectors(rows, CELL_SPEC).select("dataset", "arch_id", "device", "features", "latency")


# ---------------------------------------------------------------- candidate regressors


def linear_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares fitted latency of every usable cell row (fit on all of them)."""
    rows = usable_training_rows(Tables(spark, base_dir).cell_results, CELL_SPEC, "latency")
    model = fit_pipeline(predictor(CELL_SPEC, R.linear_regressor()), rows)
    return model.transform(rows).select(*KEY_OUT, F.col("prediction").alias("predicted_latency"))


def _holdout_predictions(spark, base_dir, make_regressor) -> DataFrame:
    rows = usable_training_rows(Tables(spark, base_dir).cell_results, CELL_SPEC, "latency")
    train, test = holdout(rows)
    groups = grouped_by_features(with_early_stop_flag(train), CELL_SPEC, R.VALIDATION_COL).persist()
    try:
        model = fit_pipeline(predictor(CELL_SPEC, make_regressor()), groups)
    finally:
        groups.unpersist()
    return score_by_features(test, CELL_SPEC, {"predicted_latency": model}).select(*KEY_OUT, "predicted_latency")


def boosted_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boosted-tree latency predictions of the held-out fifth of the usable cell rows."""
    return _holdout_predictions(spark, base_dir, lambda: R.boosted_regressor())


def mlp_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Neural-network latency predictions of the held-out fifth of the usable cell rows."""
    return _holdout_predictions(spark, base_dir, lambda: R.mlp_regressor(numeric_size=len(CELL_SPEC.numeric)))


def forest_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forest predictions of phone-measured block latency from geometry and the prediction."""
    return field_models.forest_model(Tables(spark, base_dir).field_results)


# ---------------------------------------------------------------- training and the model store


def train_and_select(spark: SparkSession, base_dir: str, search_space: str = CELL_SPACE, target: str = "latency") -> DataFrame:
    """Compare the three candidates on one hold-out, save the winner and write the run report."""
    spec = spec_for(search_space)
    table = Tables(spark, base_dir).__getattr__(spec.table)
    root = models_folder(spark, base_dir)
    report = run_folder(spark, f"run_reports/{spec.search_space}_{target}", base_dir)
    return fit_candidates(table, spec, target, root, report, dataset_name=f"{base_dir.rstrip('/')}/{spec.table}.parquet")


def ensure_models(spark: SparkSession, base_dir: str, search_space: str, targets) -> str:
    """Train and save the best predictor of each target that the store does not hold yet."""
    root = models_folder(spark, base_dir)
    missing = [t for t in targets if not model_exists(spark, root, search_space, t)]
    # Boosting is a long chain of small jobs, so the targets are trained side by side.
    run_parallel([lambda t=t: train_and_select(spark, base_dir, search_space, t) for t in missing])
    return root


def score_rows(spark: SparkSession, root: str, rows: DataFrame, search_space: str = CELL_SPACE) -> DataFrame:
    """Add ``predicted_latency`` and ``predicted_energy`` from the two saved predictors."""
    models = {f"predicted_{target}": load_model(spark, root, search_space, target) for target in ("latency", "energy")}
    return score_by_features(rows, spec_for(search_space), models)


def _drop_model_columns(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.endswith("__index") or c.endswith("__onehot") or c == "features"])


def score_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both predictions for every scorable cell row, from the saved best cell models."""
    root = ensure_models(spark, base_dir, CELL_SPACE, ("latency", "energy"))
    rows = cells.scorable_rows(Tables(spark, base_dir).cell_results)
    scored = score_rows(spark, root, rows)
    return scored.select("dataset", "arch_id", "device", "latency", "energy", "predicted_latency", "predicted_energy")


def recommend_scored(
    spark: SparkSession,
    base_dir: str,
    sort_by: str = "latency",
    max_latency: float | None = None,
    max_energy: float | None = None,
    device: str | None = None,
    dataset: str | None = None,
    top_n: int = 10,
    out_dir: str | None = None,
    model_root: str | None = None,
) -> DataFrame:
    """Score every complete configuration, then the top N under budgets; written with a header.

    A model store named by ``model_root`` must hold both models; the folder's own store trains
    them on first use.
    """
    root = model_root or ensure_models(spark, base_dir, CELL_SPACE, ("latency", "energy"))
    rows = cells.scorable_rows(Tables(spark, base_dir).cell_results)
    # Filter on device and dataset before scoring, so the models only see candidate rows.
    if device is not None:
        rows = rows.where(F.col("device") == F.lit(device))
    if dataset is not None:
        rows = rows.where(F.col("dataset") == F.lit(dataset))
    scored = score_rows(spark, root, rows)
    cand = rec.budget_filter(scored, max_latency, max_energy)
    out = rec.top_n(cand, rec.recommendation_order(sort_by), top_n).select(
        "position", "dataset", "arch_id", "device", "latency", "energy", "predicted_latency", "predicted_energy"
    )
    path = out_dir or run_folder(spark, "recommendations_scored", base_dir)
    write_csv(out.coalesce(1), path)
    return read_csv(spark, path, out.schema)


def recommend_blocks(
    spark: SparkSession,
    base_dir: str,
    sort_by: str = "latency",
    max_latency: float | None = None,
    max_energy: float | None = None,
    device: str | None = None,
    dataset: str | None = None,
    top_n: int = 10,
    compact: bool = False,
    out_dir: str | None = None,
    model_root: str | None = None,
) -> DataFrame:
    """Score every complete block, then the top N under budgets; written with a header.

    Blocks have no dataset, so a dataset filter is an error. ``compact`` leaves out the search
    space and the geometry. For ``model_root`` see :func:`recommend_scored`.
    """
    if dataset is not None:
        raise ValueError("blocks belong to no dataset; leave the dataset filter out")
    root = model_root or ensure_models(spark, base_dir, BLOCK_SPACE, ("latency", "energy"))
    rows = Tables(spark, base_dir).block_results.select("block_id", "device", "block_name").distinct()
    if device is not None:
        rows = rows.where(F.col("device") == F.lit(device))
    scored = score_rows(spark, root, blocks.with_geometry(rows).where(geometry_complete()), BLOCK_SPACE)
    order = rec.recommendation_order(sort_by, ("block_id", "device", "block_name"))
    best = rec.top_n(rec.budget_filter(scored, max_latency, max_energy), order, top_n).withColumn("search_space", F.lit(BLOCK_SPACE))
    long_only = () if compact else ("search_space",)
    geometry = () if compact else GEOMETRY_COLUMNS
    out = rec.select_present(best, ("position", *long_only, "block_id", "device", "predicted_latency", "predicted_energy", *geometry, "block_name"))
    path = out_dir or run_folder(spark, "recommendations_blocks", base_dir)
    write_csv(out.coalesce(1), path)
    return read_csv(spark, path, out.schema)


def model_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit, save, reload and score: the reloaded predictor must predict exactly as the fitted one."""
    t = Tables(spark, base_dir)
    rows = usable_training_rows(t.cell_results, CELL_SPEC, "latency")
    fitted = fit_pipeline(predictor(CELL_SPEC, R.linear_regressor()), rows)
    root = run_folder(spark, "roundtrip_models", base_dir)
    save_model(fitted, root, CELL_SPACE, "latency")
    reloaded = load_model(spark, root, CELL_SPACE, "latency")
    scorable = cells.scorable_rows(t.cell_results)
    before = fitted.transform(scorable).select("*", F.col("prediction").alias("predicted_before"))
    before = _drop_model_columns(before.drop("prediction"))
    both = reloaded.transform(before).withColumnRenamed("prediction", "predicted_after")
    return both.select("dataset", "arch_id", "device", "predicted_before", "predicted_after")


# ---------------------------------------------------------------- diagnostics


def compare_splits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boosted-tree errors under random, unseen-architecture and unseen-device hold-outs."""
    out = experiments.compare_splits(Tables(spark, base_dir).cell_results)
    return write_parquet(out, _splits_folder(spark, base_dir))


def _splits_folder(spark: SparkSession, base_dir: str) -> str:
    """Where the hold-out table of exactly these measurements lies."""
    return run_folder(spark, f"compare_splits/{input_version(spark, table_path(base_dir, 'cell_results'))}", base_dir)


def device_transfer_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boosted-tree latency errors on each device family when no version of it was in training."""
    out = experiments.family_transfer_errors(Tables(spark, base_dir).cell_results)
    return write_parquet(out, run_folder(spark, "device_transfer_errors", base_dir))


def split_headline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random-split and unseen-architecture MAE and the hardest unseen device.

    Reuses the hold-out table that :func:`compare_splits` wrote for the same, unchanged files.
    """
    path = _splits_folder(spark, base_dir)
    splits = spark.read.parquet(path) if path_exists(spark, path + "/_SUCCESS") else compare_splits(spark, base_dir)
    return experiments.split_headline(splits)


def permutation_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw cell features ranked by the MAE increase when shuffled, for the saved latency model."""
    root = ensure_models(spark, base_dir, CELL_SPACE, ("latency",))
    model = load_model(spark, root, CELL_SPACE, "latency")
    return experiments.permutation_importance(model, Tables(spark, base_dir).cell_results)


def cross_validate_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grouped out-of-fold forest quality for the four phone measurement targets."""
    return field_models.cross_validate_targets(Tables(spark, base_dir).field_results)


def select_field_candidates(
    spark: SparkSession, base_dir: str, benchmark_device: str = "kestrel_cpu_v2", per_tier: int = 8, out_dir: str | None = None
) -> DataFrame:
    """Score one benchmark device's blocks, cut them into tiers and pick ``per_tier`` per tier."""
    t = Tables(spark, base_dir)
    rows = blocks.device_slice(t.block_results, benchmark_device)
    root = ensure_models(spark, base_dir, BLOCK_SPACE, ("latency",))
    model = load_model(spark, root, BLOCK_SPACE, "latency")
    scored = _drop_model_columns(model.transform(rows)).withColumnRenamed("prediction", "predicted_latency")
    scored = scored.where(F.col("predicted_latency") > 0).withColumn("benchmark_device", F.col("device"))
    tiered = tiers.assign_tiers(scored)
    picked = tiers.tier_sample(
        tiered,
        order=["predicted_latency", "block_id"],
        out_cols=["block_id", "block_name", "benchmark_device", "latency_group", "predicted_latency"],
        k=per_tier,
    ).drop("position")
    return write_parquet(picked, out_dir or run_folder(spark, "field_candidates", base_dir))
