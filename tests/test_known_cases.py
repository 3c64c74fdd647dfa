"""Small cases with known answers for the per-row formulas, filters and statistics."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from costlens.functions.columns import block_geometry_columns, cost_feature_columns, device_id_from_model, op_count_columns, tops
from costlens.operators import cells, errors, field, recommend, tiers
from costlens.operators.ordering import average_ranks, exact_quantiles
from costlens.spec import GEOMETRY_COLUMNS

NAN = float("nan")


def test_op_counts_match_whole_names_only(spark):
    df = spark.createDataFrame([("|none~0|+|xnone~0|none~1|",), ("|dil_conv_3x3~0|",), (None,)], "arch_str string")
    rows = df.select(*op_count_columns().values()).collect()
    assert tuple(rows[0]) == (0, 0, 0, 0, 2)
    assert tuple(rows[1]) == (0, 0, 0, 0, 0)
    assert all(v is None for v in rows[2])


def test_block_names_parse_only_on_full_match(spark):
    valid = "ConvBlock_H07_W7_Cin8_Cout16_exp3_kernel3_stride2_group2"
    names = [(valid,), (valid + "_v2",), (valid + "\n",), ("convblock_h7_w7_cin8_cout16_exp3_kernel3_stride2_group2",), (None,)]
    df = spark.createDataFrame(names, "block_name string")
    rows = df.select(*block_geometry_columns().values()).collect()
    assert tuple(rows[0]) == (7, 7, 8, 16, 3, 3, 2, 2)
    for r in rows[1:]:
        assert all(v is None for v in r)


def _geometry(spark, rows):
    schema = ", ".join(f"`{g}` bigint" for g in GEOMETRY_COLUMNS)
    return spark.createDataFrame(rows, schema)


def test_cost_formulas(spark):
    df = _geometry(spark, [(7, 7, 8, 16, 3, 3, 2, 2), (7, 7, 8, 15, 3, 3, 2, 2), (7, None, 8, 16, 3, 3, 2, 2)])
    out = df.select(*[v.alias(k) for k, v in cost_feature_columns().items()]).collect()
    first = out[0].asDict()
    assert (first["output_h"], first["output_w"]) == (4, 4)
    assert (first["expand_macs"], first["spatial_macs"], first["estimated_macs"]) == (9408, 27648, 37056)
    assert first["estimated_params"] == 1920 and first["estimated_flops"] == 2 * 37056
    assert out[1]["effective_groups"] == 1
    assert out[2]["estimated_macs"] is None


def test_zero_time_gives_null_throughput_and_zero_ratio(spark):
    df = spark.createDataFrame([(1000, 0.0, 0.0, 10, 50)], "flops long, ms double, wall_total_ms double, cpu_total_ms long, runs long")
    assert df.select(tops("flops", "ms")).first()[0] is None
    snap = spark.createDataFrame(
        [("p", 1, 50, 0.0, 10, 1, 2, 3, 4, 5, 3)],
        "device_model string, block_id long, runs long, wall_total_ms double, cpu_total_ms long, pss_before_kb long, "
        "pss_after_kb long, java_heap_before_kb long, java_heap_after_kb long, native_heap_before_kb long, native_heap_after_kb long",
    )
    r = field.resource_usage(snap).first()
    assert r["cpu_wall_ratio"] == 0.0 and r["cpu_per_run_ms"] == 0.2 and r["native_heap_delta_kb"] == -2


def test_device_ids(spark):
    # Made-up phone model strings for the test.
    df = spark.createDataFrame([(" phone-B ",), ("***",), (None,), ("LG G8X ThinQ",), ("Redmi Note 9 Pro",), ("Phone A (2020)",)], "device_model string")
    got = [r[0] for r in df.select(device_id_from_model()).collect()]
    assert got == ["phone_b", "android_device", "android_device", "lg_g8x_thinq", "redmi_note_9_pro", "phone_a_2020"]


def test_training_rows_keep_only_positive_targets(spark):
    rows = [("d", 1, "dev", 16, 5, 10, "|none~0|", v) for v in (-1.0, 0.0, None, NAN, 2.0)]
    df = spark.createDataFrame(
        rows, "dataset string, arch_id long, device string, base_channels long, num_cells long, num_classes long, arch_str string, latency double"
    ).withColumn("energy", F.lit(None).cast("double"))
    kept = cells.training_rows(df, "latency").collect()
    assert [r["latency"] for r in kept] == [2.0]
    assert cells.scorable_rows(df).count() == 5


def test_budget_caps_are_inclusive_and_zero_is_dropped(spark):
    df = spark.createDataFrame([(5.0, 20.0), (0.0, 1.0), (5.1, 1.0), (NAN, 1.0)], "predicted_latency double, predicted_energy double")
    kept = recommend.budget_filter(df, max_latency=5.0, max_energy=20.0).collect()
    assert [tuple(r) for r in kept] == [(5.0, 20.0)]


def test_pooled_r2(spark):
    df = spark.createDataFrame([("m", 1.0, 11.0), ("m", 2.0, 12.0), ("m", 3.0, 13.0)], "model_tag string, latency double, predicted_latency double")
    df = df.withColumns(
        {"error": F.col("predicted_latency") - F.col("latency"), "absolute_error": F.abs(F.col("predicted_latency") - F.col("latency"))}
    ).withColumn("squared_error", F.col("error") * F.col("error"))
    r = errors.pooled_metrics(df).first()
    assert math.isclose(r["r2"], -149.0)


def test_constant_column_has_null_correlation(spark):
    rows = [(1, "a", "p", 5.0, 1.0), (2, "a", "p", 5.0, 2.0), (3, "a", "p", 5.0, 3.0)]
    df = spark.createDataFrame(rows, "block_id long, benchmark_device string, real_device string, predicted_latency double, measured_median_ms double")
    assert field.pearson(df).where("scope = 'overall'").first()["pearson"] is None


def test_quantiles_interpolate(spark):
    df = spark.createDataFrame([(v,) for v in (1.0, 2.0, 4.0, 10.0)], "v double")
    q = {r["quantile"]: r["value"] for r in exact_quantiles(df, [], "v", [0.25, 0.5, 0.9]).collect()}
    assert math.isclose(q[0.25], 1.75) and math.isclose(q[0.5], 3.0) and math.isclose(q[0.9], 8.2)


def test_average_ranks_share_ties(spark):
    df = spark.createDataFrame([(v,) for v in (1.0, 2.0, 2.0, 5.0, None)], "v double")
    ranks = sorted((r["v"] is None, r["v"] or 0, r["r"]) for r in average_ranks(df, [], "v", "r").collect())
    assert [r[2] for r in ranks] == [1.0, 2.5, 2.5, 4.0, None]


def test_tiers_keep_ties_together(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 2, 2, 3, 4, 5, 6, 7)], "predicted_latency double")
    counts = {r[0]: r[1] for r in tiers.assign_tiers(df).groupBy("latency_group").count().collect()}
    assert counts == {"fast": 4, "medium": 2, "slow": 3}


def test_tier_drift_compares_each_phone_with_its_own_edges(spark):
    rows = [
        ("p1", "fast", 1.0), ("p1", "slow", 2.0), ("p1", "medium", 3.0),
        # A uniformly slower phone keeps every block's tier.
        ("p2", "fast", 10.0), ("p2", "medium", 20.0), ("p2", "slow", 30.0),
        # Rows without a phone, a known tier or a finite measurement take no part.
        (None, "fast", 1.0), ("p1", "warp", 1.0), ("p1", None, 1.0), ("p1", "fast", NAN), ("p2", "slow", None),
    ]
    df = spark.createDataFrame(rows, "real_device string, latency_group string, measured_median_ms double")
    got = {
        (r["real_device"], r["predicted_tier"], r["measured_tier"]): (r["tier_shift"], r["rows"], r["phone_rows"], r["agreement"])
        for r in field.tier_drift(df).collect()
    }
    assert got == {
        ("p1", "fast", "fast"): (0, 1, 3, pytest.approx(1 / 3)),
        ("p1", "slow", "medium"): (-1, 1, 3, pytest.approx(1 / 3)),
        ("p1", "medium", "slow"): (1, 1, 3, pytest.approx(1 / 3)),
        ("p2", "fast", "fast"): (0, 1, 3, 1.0),
        ("p2", "medium", "medium"): (0, 1, 3, 1.0),
        ("p2", "slow", "slow"): (0, 1, 3, 1.0),
    }


def test_warmup_curve_divides_runs_by_the_timed_median(spark):
    import datetime as dt

    t0 = dt.datetime(2024, 1, 1)
    # Made-up timing runs: one block with two warm-up runs, three timed runs and a later run
    # outside the window; one copy of a run; a block whose timed runs all take 0 ns.
    ms = [10, 8, 2, 2, 4, 100]
    rows = [("Phone A", 1, i, ms[i] * 1_000_000, t0 + dt.timedelta(seconds=i)) for i in range(6)]
    rows.append(rows[2])
    rows += [("Phone A", 2, 10 + i, 0 if i >= 2 else 5, t0 + dt.timedelta(seconds=i)) for i in range(5)]
    runs = spark.createDataFrame(rows, "device_model string, block_id long, run_id long, elapsed_ns long, started_at timestamp")
    got = sorted(tuple(r) for r in field.warmup_curve(runs, warmup=2, timed=3).collect())
    assert got == [
        ("phone_a", 1, "warmup", 1, 5.0, 5.0),
        ("phone_a", 2, "warmup", 1, 4.0, 4.0),
        ("phone_a", 3, "timed", 1, 1.0, 1.0),
        ("phone_a", 4, "timed", 1, 1.0, 1.0),
        ("phone_a", 5, "timed", 1, 2.0, 2.0),
    ]


def test_upload_delays_count_each_run_once(spark):
    import datetime as dt

    t0 = dt.datetime(2024, 1, 1)
    # Made-up uploads: one after 10 s, one two days late, a copy of the first and one without an upload time.
    rows = [
        ("Phone A", 1, 1, 5, t0, t0 + dt.timedelta(seconds=10)),
        ("Phone A", 1, 2, 5, t0, t0 + dt.timedelta(days=2)),
        ("Phone A", 1, 1, 5, t0, t0 + dt.timedelta(seconds=10)),
        ("Phone A", 1, 3, 5, t0, None),
    ]
    runs = spark.createDataFrame(
        rows, "device_model string, block_id long, run_id long, elapsed_ns long, started_at timestamp, uploaded_at timestamp"
    )
    (r,) = field.upload_delays(runs).collect()
    assert (r["device_id"], r["runs"], r["late_runs"], r["late_share"]) == ("phone_a", 2, 1, 0.5)
    assert (r["median_delay_s"], r["max_delay_s"]) == ((10 + 172800) / 2, 172800.0)


def test_medium_tier_sample_comes_from_the_middle(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(9)], "id long, predicted_latency double").withColumns(
        {"latency_group": F.lit("medium"), "tier_ordinal": F.lit(1).cast("bigint")}
    )
    picked = tiers.tier_sample(df, ["predicted_latency", "id"], ["id"], k=4).orderBy("position").collect()
    assert [r["id"] for r in picked] == [2, 3, 4, 5]


def test_device_files_prefer_current_layout(spark):
    rows = [
        ("validation_a.csv", 1, 2.0), ("validation_a_v1.csv", 1, None), ("validation_b_v1.csv", 2, None), ("validation_b_v1.csv", 2, None),
    ]
    df = spark.createDataFrame(rows, "source_file string, block_id long, measured_std_ms double")
    for c, t in [("block_name", "string"), ("benchmark_device", "string"), ("latency_group", "string"), ("predicted_latency", "double"),
                 ("measured_mean_ms", "double"), ("measured_median_ms", "double"), ("measured_q90_ms", "double"),
                 ("cpu_per_run_ms", "double"), ("pss_delta_kb", "bigint"), ("real_device", "string")]:
        df = df.withColumn(c, F.lit(None).cast(t))
    out = sorted((r["device_id"], r["source_file"]) for r in field.ingest_device_files(df).collect())
    assert out == [("a", "validation_a.csv"), ("b", "validation_b_v1.csv"), ("b", "validation_b_v1.csv")]
    with pytest.raises(field.NoDeviceFilesError):
        field.ingest_device_files(df.limit(0))


def test_infinite_latencies_are_ranked(spark):
    inf, nan = float("inf"), float("nan")
    rows = [(1, "a", 1.0, 5.0), (2, "a", inf, 3.0), (3, "a", nan, 1.0), (4, "a", 2.0, None), (5, "a", 0.5, inf)]
    results = spark.createDataFrame(rows, "block_id long, real_device string, predicted_latency double, measured_median_ms double")
    ranks = {r["block_id"]: (r["predicted_rank"], r["measured_rank"]) for r in field.rank_agreement(results).collect()}
    assert ranks == {1: (2.0, 2.0), 2: (3.0, 1.0), 3: (None, None), 4: (None, None), 5: (1.0, 3.0)}
