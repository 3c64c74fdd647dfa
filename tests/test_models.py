"""Model behaviour on made-up measurements whose answers are known in shape."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import functions as F

from costlens.models import regressors as R
from costlens.models.experiments import compare_splits, family_transfer_errors, permutation_importance
from costlens.models.holdout_trees import boosted_predictions
from costlens.models.features import fit_pipeline, grouped_by_features, predictor, score_by_features
from costlens.models.store import ModelNotFoundError, load_model
from costlens.models.training import train_and_select
from costlens.plans import modeling
from costlens.spec import BLOCK_SPEC, CELL_SPEC

OPS = ["avg_pool_3x3", "nor_conv_1x1", "nor_conv_3x3", "skip_connect", "none"]


def synthetic_cells(spark, n=1500, seed=7):
    """Made-up cell measurements: latency multiplies device, dataset and operation effects."""
    rng = np.random.default_rng(seed)
    devices = rng.choice(["dev_a", "dev_b", "dev_c"], n)
    datasets = rng.choice(["set_0", "set_1"], n)
    digits = rng.integers(0, 5, (n, 6))
    arch = ["|" + "|+|".join(f"{OPS[d[i]]}~{i}" for i in range(6)) + "|" for d in digits]
    conv = (digits == 2).sum(axis=1)
    dev_scale = pd.Series(devices).map({"dev_a": 1.0, "dev_b": 2.5, "dev_c": 4.0}).to_numpy()
    ds_scale = np.where(datasets == "set_0", 1.0, 1.8)
    latency = dev_scale * ds_scale * (1 + conv) + rng.normal(0, 0.05, n)
    pdf = pd.DataFrame(
        {
            "search_space": "cell_space", "dataset": datasets, "arch_id": np.arange(n), "device": devices,
            "latency": latency, "energy": latency * 2, "base_channels": 16, "num_cells": 5,
            "num_classes": np.where(datasets == "set_0", 10, 100), "arch_str": arch,
        }
    )
    return spark.createDataFrame(pdf)


def test_family_hold_out_matches_a_refit_per_family(spark):
    # Made-up device names: two versions of one family and a device without a version suffix.
    names = {"dev_a": "fam_x_v1", "dev_b": "fam_x_v2", "dev_c": "solo"}
    mapping = F.create_map(*[F.lit(v) for kv in names.items() for v in kv])
    cells = synthetic_cells(spark, n=600).withColumn("device", mapping[F.col("device")])
    got = {r["family"]: r for r in family_transfer_errors(cells, make_regressor=R.linear_regressor, workers=1).collect()}
    assert {f: r["devices"] for f, r in got.items()} == {"fam_x": 2, "solo": 1}
    pdf = cells.select("device").toPandas()
    family = pdf["device"].map(lambda d: re.sub(r"_v\d+$", "", d))
    labelled = cells.withColumn("label", F.col("latency"))
    for f, r in got.items():
        train = labelled.where(F.regexp_replace("device", r"_v\d+$", "") != f)
        test = labelled.where(F.regexp_replace("device", r"_v\d+$", "") == f)
        model = predictor(CELL_SPEC, R.linear_regressor()).fit(train)
        err = model.transform(test).select((F.col("prediction") - F.col("label")).alias("e")).toPandas()["e"]
        assert (r["train_rows"], r["test_rows"]) == (int((family != f).sum()), int((family == f).sum()))
        assert r["mae"] == pytest.approx(err.abs().mean(), rel=1e-6)
        assert r["rmse"] == pytest.approx(float(np.sqrt((err**2).mean())), rel=1e-6)


def test_mlp_beats_linear_and_survives_save_and_load(spark, scratch):
    cells = synthetic_cells(spark).withColumn("label", F.col("latency"))
    train, test = cells.where(F.col("arch_id") % 5 != 0), cells.where(F.col("arch_id") % 5 == 0)

    def mae(model):
        return model.transform(test).select(F.avg(F.abs(F.col("prediction") - F.col("label")))).first()[0]

    linear = predictor(CELL_SPEC, R.linear_regressor()).fit(train)
    mlp = predictor(CELL_SPEC, R.mlp_regressor(numeric_size=len(CELL_SPEC.numeric), maxEpochs=120, localEpochs=10)).fit(train)
    assert mae(mlp) < 0.7 * mae(linear)
    mlp.write().overwrite().save(f"{scratch}/mlp")
    again = PipelineModel.load(f"{scratch}/mlp")
    a = [r[0] for r in mlp.transform(test).orderBy("arch_id").select("prediction").collect()]
    b = [r[0] for r in again.transform(test).orderBy("arch_id").select("prediction").collect()]
    assert a == b


def test_linear_residuals_sum_to_zero_per_device(spark):
    cells = synthetic_cells(spark).withColumn("label", F.col("latency"))
    model = predictor(CELL_SPEC, R.linear_regressor()).fit(cells)
    sums = model.transform(cells).groupBy("device").agg(F.sum(F.col("label") - F.col("prediction")).alias("s")).collect()
    assert all(abs(r["s"]) < 1e-4 * cells.count() for r in sums)


def test_forest_stays_within_target_range_and_repeats(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame({"x1": rng.normal(size=300), "x2": rng.normal(size=300)})
    pdf["label"] = pdf.x1 * pdf.x2 + rng.normal(0, 0.1, 300)
    df = spark.createDataFrame(pdf)
    pipe = Pipeline(stages=[VectorAssembler(inputCols=["x1", "x2"], outputCol="features"), R.forest_regressor("label", trees=20)])
    p1 = [r[0] for r in pipe.fit(df).transform(df).select("prediction").collect()]
    p2 = [r[0] for r in pipe.fit(df).transform(df).select("prediction").collect()]
    assert p1 == p2
    assert min(p1) >= pdf.label.min() and max(p1) <= pdf.label.max()


def test_train_and_select_reports_one_winner_and_saves_it(spark, scratch):
    cells = synthetic_cells(spark, n=600)
    fast = {
        "linear_regression": lambda: R.linear_regressor(),
        "gradient_boosting": lambda: R.boosted_regressor(max_trees=15),
    }
    out = train_and_select(cells, CELL_SPEC, "latency", f"{scratch}/models", f"{scratch}/report", models=fast).collect()
    assert sum(r["best"] for r in out) == 1
    assert all(r["rmse"] >= r["mae"] for r in out)
    assert all(r["test_rows"] == int(np.ceil(0.2 * r["rows_used"])) for r in out)
    best = [r for r in out if r["best"]][0]
    assert best["mae"] == min(r["mae"] for r in out)
    assert load_model(spark, f"{scratch}/models", "cell_space", "latency") is not None
    with pytest.raises(ModelNotFoundError):
        load_model(spark, f"{scratch}/models", "cell_space", "energy")
    report = spark.read.json(f"{scratch}/report").first()
    assert report["best_model"] == best["model"] and len(report["results"]) == 2


def test_constant_feature_has_zero_importance(spark):
    cells = synthetic_cells(spark, n=800)
    model = predictor(CELL_SPEC, R.linear_regressor()).fit(cells.withColumn("label", F.col("latency")))
    out = {r["feature"]: r for r in permutation_importance(model, cells, cap=200, repeats=3).collect()}
    assert out["base_channels"]["importance_mean"] == 0.0 and out["num_cells"]["importance_mean"] == 0.0
    assert out["device"]["importance_mean"] > 0 and out["device"]["feature_type"] == "categorical"
    assert sorted(r["position"] for r in out.values()) == list(range(1, len(out) + 1))


def test_grouped_rows_fit_like_single_rows(spark):
    # Repeated made-up measurements with different labels.
    cells = synthetic_cells(spark, n=300).withColumn("copy", F.explode(F.array(*[F.lit(i) for i in range(4)])))
    rows = cells.withColumn("label", F.col("latency") + F.col("copy") * 0.1)
    for regressor in (R.linear_regressor(), R.boosted_regressor(max_trees=10, early_stopping=False)):
        plain = predictor(CELL_SPEC, regressor).fit(rows).transform(rows).orderBy("arch_id", "copy").toPandas()["prediction"]
        grouped = fit_pipeline(predictor(CELL_SPEC, regressor), rows).transform(rows).orderBy("arch_id", "copy").toPandas()["prediction"]
        assert np.abs(plain - grouped).mean() < 0.02 * plain.mean()


@pytest.mark.parametrize("regressor", [None, R.linear_regressor])
def test_splits_cover_every_device_with_exact_row_counts(spark, regressor):
    cells = synthetic_cells(spark, n=503)
    got = {(r["split"], r["test_group"]): r for r in compare_splits(cells, make_regressor=regressor, workers=2).collect()}
    sizes = {r["device"]: r["count"] for r in cells.groupBy("device").count().collect()}
    assert got.keys() == {("random", None), ("architecture", None)} | {("device", d) for d in sizes}
    assert got["random", None]["test_rows"] == got["architecture", None]["test_rows"] == 101
    assert all(got["device", d]["test_rows"] == n and got["device", d]["train_rows"] == 503 - n for d, n in sizes.items())


def test_boosted_hold_outs_predict_what_was_seen_and_not_new_devices(spark):
    cells = synthetic_cells(spark, n=3000)
    got = {(r["split"], r["test_group"]): r for r in compare_splits(cells).collect()}
    assert got["random", None]["mape_percent"] < 10 and got["architecture", None]["mape_percent"] < 10
    assert got["device", "dev_c"]["mape_percent"] > 20
    families = {r["family"]: r for r in family_transfer_errors(cells).collect()}
    assert families.keys() == {"dev_a", "dev_b", "dev_c"} and families["dev_a"]["devices"] == 1
    assert sum(r["test_rows"] for r in families.values()) == 3000


def test_boosted_predictions_split_on_categories_and_numbers():
    # Category 1 differs from both of its neighbours; the weight-0 rows are only predicted.
    category, number = np.repeat([0, 1, 2, 1], 4), np.tile([0, 1, 2, 3], 4)
    label = np.where(category == 1, 5.0, 1.0) + (number > 1)
    weight = np.repeat([30.0, 30.0, 30.0, 0.0], 4)
    got = boosted_predictions([category], [number], np.where(weight > 0, label, 0), weight, np.zeros(16, bool))
    assert np.allclose(got, label, atol=1e-3)
    assert np.isnan(boosted_predictions([category], [number], label, 0 * weight, np.zeros(16, bool))).all()


def test_blocks_are_recommended_within_caps(spark, scratch):
    # Made-up blocks; the first name does not parse.
    name = "ConvBlock_H{0}_W{0}_Cin16_Cout16_exp1_kernel3_stride1_group1"
    rows = [(i, d, 1.0 + i, 2.0 + i, name.format(8 + i) if i else "odd") for i in range(40) for d in ("dev_a", "dev_b")]
    table = spark.createDataFrame(rows, "block_id long, device string, latency double, energy double, block_name string")
    table.write.parquet(f"{scratch}/block_results.parquet")
    with pytest.raises(ModelNotFoundError):
        modeling.recommend_blocks(spark, scratch, model_root=f"{scratch}/none")
    with pytest.raises(ValueError):
        modeling.recommend_blocks(spark, scratch, dataset="shapes10")
    for target in ("latency", "energy"):
        train_and_select(table, BLOCK_SPEC, target, f"{scratch}/models", models={"linear_regression": R.linear_regressor})
    best = modeling.recommend_blocks(spark, scratch, max_latency=20.0, top_n=5, out_dir=f"{scratch}/out", model_root=f"{scratch}/models")
    assert best.columns == [
        "position", "search_space", "block_id", "device", "predicted_latency", "predicted_energy", "input_h", "input_w", "cin", "cout",
        "expansion", "kernel", "stride", "group", "block_name",
    ]
    got = best.orderBy("position").collect()
    assert [r["position"] for r in got] == [1, 2, 3, 4, 5] and got[0]["block_id"] == 1 and all(r["predicted_latency"] <= 20 for r in got)
    compact = modeling.recommend_blocks(spark, scratch, max_latency=0.001, compact=True, out_dir=f"{scratch}/out", model_root=f"{scratch}/models")
    assert compact.count() == 0 and "cin" not in compact.columns


def test_saved_models_score_every_row_as_they_did_when_fitted(spark, scratch):
    cells = synthetic_cells(spark, n=300)
    # Rows without a usable measurement are scored too, rows without features are not.
    more = cells.limit(20).withColumns({"arch_id": F.col("arch_id") + 1000, "latency": F.lit(-1.0), "energy": F.lit(None).cast("double")})
    cells.unionByName(more).unionByName(more.withColumn("arch_str", F.lit(None).cast("string"))).write.parquet(f"{scratch}/cell_results.parquet")
    root = modeling.models_folder(spark, scratch)
    for target in ("latency", "energy"):
        train_and_select(cells, CELL_SPEC, target, root, models={"linear_regression": R.linear_regressor})
    scored = modeling.score_targets(spark, scratch)
    assert scored.columns == ["dataset", "arch_id", "device", "latency", "energy", "predicted_latency", "predicted_energy"]
    got = scored.toPandas().sort_values("arch_id")
    assert len(got) == 320
    for target in ("latency", "energy"):
        alone = load_model(spark, root, "cell_space", target).transform(cells.unionByName(more)).orderBy("arch_id").toPandas()
        assert np.allclose(got[f"predicted_{target}"], alone.prediction)
    assert got.predicted_energy.mean() > 1.5 * got.predicted_latency.mean()  # energy is twice the latency
    best = modeling.recommend_scored(spark, scratch, top_n=3, device="dev_a").collect()
    lowest = got[(got.device == "dev_a") & (got.predicted_latency > 0) & (got.predicted_energy > 0)].predicted_latency.nsmallest(3)
    assert [r["predicted_latency"] for r in best] == pytest.approx(lowest.tolist())
    both = modeling.model_roundtrip(spark, scratch).toPandas()
    assert len(both) == 320 and (both.predicted_before == both.predicted_after).all() and both.predicted_before.nunique() > 10


def test_field_candidates_come_from_every_tier(spark, scratch):
    # Made-up blocks whose latency grows with their height; two names do not parse.
    name = "ConvBlock_H{0}_W8_Cin16_Cout16_exp1_kernel3_stride1_group1"
    rows = [(i, d, 1.0 + i, None, name.format(8 + i) if i > 1 else "odd") for i in range(32) for d in ("dev_a", "dev_b")]
    table = spark.createDataFrame(rows, "block_id long, device string, latency double, energy double, block_name string")
    table.write.parquet(f"{scratch}/block_results.parquet")
    train_and_select(table, BLOCK_SPEC, "latency", modeling.models_folder(spark, scratch), models={"linear_regression": R.linear_regressor})
    got = modeling.select_field_candidates(spark, scratch, "dev_b", per_tier=2, out_dir=f"{scratch}/out").toPandas()
    assert (got.benchmark_device == "dev_b").all()
    tiers = {tier: sorted(rows.block_id) for tier, rows in got.groupby("latency_group")}
    assert tiers["fast"] == [2, 3] and tiers["slow"] == [30, 31]
    assert len(tiers["medium"]) == 2 and all(12 <= i <= 21 for i in tiers["medium"])
    with pytest.raises(ValueError, match="dev_a, dev_b"):
        modeling.select_field_candidates(spark, scratch, "dev_c", out_dir=f"{scratch}/none")


def test_forests_train_few_rows_in_one_partition(spark):
    """Each partition sends the statistics of every node, so small tables must not be spread over many."""
    seen = []

    class Watched(RandomForestRegressor):
        def _fit(self, dataset):
            seen.append(dataset.rdd.getNumPartitions())
            return super()._fit(dataset)

    rows = spark.range(0, 200, 1, 40).select(F.col("id").cast("double").alias("x"), (F.col("id") * 2.0).alias("label"))
    stages = [VectorAssembler(inputCols=["x"], outputCol="features"), Watched(numTrees=2, maxDepth=2)]
    model = fit_pipeline(Pipeline(stages=stages), rows)
    assert seen == [1]
    assert model.transform(rows).count() == 200


def test_equal_features_are_scored_once_for_all_rows(spark):
    """Every row keeps its own columns and copies, and gets the prediction it would get alone."""
    rows = synthetic_cells(spark, n=300).withColumn("label", F.col("latency"))
    model = fit_pipeline(predictor(CELL_SPEC, R.linear_regressor()), grouped_by_features(rows, CELL_SPEC))
    single = predictor(CELL_SPEC, R.linear_regressor()).fit(rows)
    twice = rows.unionByName(rows)
    scored = score_by_features(twice, CELL_SPEC, {"a": model, "b": single})
    assert scored.columns == [*rows.columns, "a", "b"]
    assert scored.count() == 600
    alone = {r["arch_id"]: r["prediction"] for r in single.transform(rows).collect()}
    for r in scored.collect():
        assert r["a"] == pytest.approx(alone[r["arch_id"]], rel=1e-6, abs=1e-6)
        assert r["b"] == pytest.approx(alone[r["arch_id"]])


def test_scoring_does_not_parse_names_to_look_for_nulls(spark, scratch):
    synthetic_cells(spark, n=50).write.parquet(f"{scratch}/cells")
    rows = spark.read.parquet(f"{scratch}/cells").withColumn("label", F.col("latency"))
    model = predictor(CELL_SPEC, R.linear_regressor()).fit(rows)
    plan = score_by_features(rows, CELL_SPEC, {"a": model})._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1


def test_boosting_starts_from_stored_rows(spark):
    """Each of its many jobs would otherwise send the plan that made the rows."""
    seen = []

    class Watched(GBTRegressor):
        def _fit(self, dataset):
            seen.append(dataset._jdf.queryExecution().optimizedPlan().toString())
            return super()._fit(dataset)

    rows = spark.range(200).select(F.col("id").cast("double").alias("x"), (F.col("id") * 2.0).alias("label"))
    stages = [VectorAssembler(inputCols=["x"], outputCol="features"), Watched(maxIter=2, maxDepth=2)]
    assert fit_pipeline(Pipeline(stages=stages), rows).transform(rows).count() == 200
    assert len(seen) == 1 and "LogicalRDD" in seen[0] and "InMemoryRelation" not in seen[0]
