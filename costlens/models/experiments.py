"""Model diagnostics: hold-out strategies and permutation importance.

Each hold-out is one more fit of the same predictor. The default boosted trees are fitted for all
hold-outs in one Spark job (:mod:`costlens.models.holdout_trees`). Any other regressor is fitted from
a few driver threads, and Spark schedules their jobs side by side.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.columns import device_family
from costlens.models.features import fit_pipeline, predictor
from costlens.models.holdout_trees import SCHEMA as SPLIT_SCHEMA
from costlens.models.holdout_trees import holdout_errors
from costlens.models.training import error_metrics, fit_workers, holdout, run_parallel, usable_training_rows, with_early_stop_flag
from costlens.operators.cells import with_op_counts
from costlens.operators.splits import capped_sample, group_split, seeded_hash, split_flag
from costlens.spec import CELL_SPEC, DEFAULT_SEED, FeatureSpec


def _held_out_by(split: str, group=None):
    """One entry of the list of hold-outs that leave a row out of training."""
    return F.struct(F.lit(split).alias("split"), F.lit(group).cast("string").alias("test_group") if group is None else F.col(group).alias("test_group"))


def _fit_eval(spec, make_regressor, train: DataFrame, test: DataFrame):
    model = fit_pipeline(predictor(spec, make_regressor()), with_early_stop_flag(train))
    m = error_metrics(model.transform(test))
    return m


def compare_splits(
    table: DataFrame,
    spec: FeatureSpec = CELL_SPEC,
    target: str = "latency",
    make_regressor=None,
    seed: int = DEFAULT_SEED,
    workers: int | None = None,
) -> DataFrame:
    """Refit one model under a random row hold-out, an unseen-architecture hold-out and one
    unseen-device fold per device; one row of errors per hold-out."""
    spark = table.sparkSession
    if make_regressor is None:
        rows = with_early_stop_flag(usable_training_rows(table, spec, target))
        flagged = group_split(split_flag(rows, seed=seed), "arch_id", seed=seed)
        random = F.when(F.col("is_test"), _held_out_by("random"))
        architecture = F.when(F.col("role") == "test", _held_out_by("architecture"))
        tests = F.array_compact(F.array(random, architecture, _held_out_by("device", "device")))
        return spark.createDataFrame(holdout_errors(flagged.withColumn("tests", tests), spec).collect(), SPLIT_SCHEMA)  # one row per hold-out
    rows = usable_training_rows(table, spec, target).persist()
    flagged = split_flag(rows, seed=seed).persist()
    train, test = holdout(rows, flagged=flagged)
    grouped = group_split(rows, "arch_id", seed=seed).persist()
    arch_train = grouped.where(F.col("role") == "train").drop("role")
    arch_test = grouped.where(F.col("role") == "test").drop("role")
    devices = [r[0] for r in rows.select("device").distinct().orderBy("device").collect()]
    plans = [("random", None, train, test), ("architecture", None, arch_train, arch_test)]
    for d in devices:
        plans.append(("device", d, rows.where(F.col("device") != F.lit(d)), rows.where(F.col("device") == F.lit(d))))

    def task(p):
        name, group, tr, te = p
        return lambda: (name, group, tr.count(), te.count(), _fit_eval(spec, make_regressor, tr, te))

    results = run_parallel([task(p) for p in plans], workers or fit_workers(spark, len(plans)))
    out = [(n, g, ntr, nte, m["mae"], m["rmse"], m["mape_percent"]) for n, g, ntr, nte, m in results]
    rows.unpersist()
    flagged.unpersist()
    grouped.unpersist()
    return spark.createDataFrame(out, SPLIT_SCHEMA)


FAMILY_SCHEMA = (
    "family string, devices bigint, train_rows bigint, test_rows bigint, mae double, rmse double, mape_percent double"
)


def family_transfer_errors(
    table: DataFrame,
    spec: FeatureSpec = CELL_SPEC,
    target: str = "latency",
    make_regressor=None,
    workers: int | None = None,
) -> DataFrame:
    """Refit one model with each device family held out whole; one row of errors per family.

    A family is a device name without its ``_v<n>`` version suffix. Holding out every version
    of a family at once measures how the model carries over to new hardware rather than to a
    new version of hardware it has seen. The held-out devices' indicators encode as all zeros,
    as for any category unseen in training. Families are a short list (one entry per hardware
    line); each fit reads the whole table.
    """
    spark = table.sparkSession
    rows = usable_training_rows(table, spec, target).withColumn("_family", device_family("device")).persist()
    families = rows.groupBy("_family").agg(F.count_distinct("device").alias("_devices")).orderBy("_family").collect()
    if make_regressor is None:
        flagged = with_early_stop_flag(rows.drop("_family")).withColumn("_family", device_family("device"))
        errors = holdout_errors(flagged.withColumn("tests", F.array(_held_out_by("family", "_family"))), spec).collect()
        rows.unpersist()
        devices = {r["_family"]: r["_devices"] for r in families}
        return spark.createDataFrame([(e["test_group"], devices[e["test_group"]], *e[2:]) for e in errors], FAMILY_SCHEMA)

    def task(family: str, devices: int):
        train = rows.where(F.col("_family") != F.lit(family)).drop("_family")
        test = rows.where(F.col("_family") == F.lit(family)).drop("_family")
        return lambda: (family, devices, train.count(), test.count(), _fit_eval(spec, make_regressor, train, test))

    tasks = [task(r["_family"], int(r["_devices"])) for r in families]
    results = run_parallel(tasks, workers or fit_workers(spark, len(tasks)))
    rows.unpersist()
    out = [(f, d, ntr, nte, m["mae"], m["rmse"], m["mape_percent"]) for f, d, ntr, nte, m in results]
    return spark.createDataFrame(out, FAMILY_SCHEMA)


def split_headline(splits: DataFrame) -> DataFrame:
    """Random-split MAE, unseen-architecture MAE and the hardest unseen device."""
    dev = splits.where(F.col("split") == "device")
    return splits.agg(
        F.max(F.when(F.col("split") == "random", F.col("mae"))).alias("random_mae"),
        F.max(F.when(F.col("split") == "architecture", F.col("mae"))).alias("architecture_mae"),
    ).crossJoin(
        dev.agg(
            F.max_by("test_group", F.struct("mae", F.col("test_group"))).alias("worst_device"),
            F.max("mae").alias("worst_device_mae"),
        )
    )


RAW_CELL_FEATURES = ("dataset", "device") + CELL_SPEC.numeric


def permutation_importance(
    model: PipelineModel,
    table: DataFrame,
    spec: FeatureSpec = CELL_SPEC,
    target: str = "latency",
    cap: int = 5000,
    repeats: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Mean and population std over repeats of the MAE increase when one raw feature is shuffled.

    The sample is at most ``cap`` held-out rows (a bounded table). Each repeat's permutation
    is the order of a seeded hash of the row number; every (feature, repeat) copy of the sample
    takes its donor's value for that one feature, and all copies are scored in one pass. The
    importance is the mean per-row change of absolute error, so a constant feature gives 0.
    """
    rows = usable_training_rows(table, spec, target)
    _, test = holdout(rows, seed=seed)
    features = list(spec.categorical) + list(spec.numeric)
    sample = with_op_counts(capped_sample(test, test.columns, cap, seed)) if spec is CELL_SPEC else capped_sample(test, test.columns, cap, seed)
    # Number the bounded sample 0..m-1 in hash order.
    sample = sample.withColumn("_h", seeded_hash(test.columns, seed))
    sample = sample.withColumn("_i", F.row_number().over(Window.orderBy("_h", *test.columns)) - 1).drop("_h").persist()
    base = model.transform(sample).select("_i", F.abs(F.col("prediction") - F.col("label")).alias("_base_err"))
    order = sample.select("_i", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("_repeat"))
    shuffled = Window.partitionBy("_repeat").orderBy(F.xxhash64(F.lit(seed), "_repeat", "_i"), "_i")
    order = order.withColumn("_donor", F.row_number().over(shuffled) - 1)
    donors = sample.select(F.col("_i").alias("_donor"), F.struct(*features).alias("_from"))
    allcopies = sample.join(order, "_i").join(donors, "_donor").withColumn("_feature", F.explode(F.array(*[F.lit(f) for f in features])))
    allcopies = allcopies.withColumns({f: F.when(F.col("_feature") == f, F.col(f"_from.{f}")).otherwise(F.col(f)) for f in features}).drop("_from", "_donor")
    scored = model.transform(allcopies).select(
        "_i", "_feature", "_repeat", F.abs(F.col("prediction") - F.col("label")).alias("_err")
    )
    deltas = scored.join(base, "_i").withColumn("_delta", F.col("_err") - F.col("_base_err"))
    per_repeat = deltas.groupBy("_feature", "_repeat").agg(F.avg("_delta").alias("_inc"))
    per_feature = per_repeat.groupBy(F.col("_feature").alias("feature")).agg(
        F.avg("_inc").alias("importance_mean"), F.stddev_pop("_inc").alias("importance_std")
    )
    kinds = F.when(F.col("feature").isin(*spec.categorical), F.lit("categorical")).otherwise(F.lit("numeric"))
    out = per_feature.withColumn("feature_type", kinds)
    out = out.withColumn("position", F.row_number().over(Window.orderBy(F.desc("importance_mean"), "feature")).cast("bigint"))
    return out.select("position", "feature", "feature_type", "importance_mean", "importance_std")
