"""Field validation: phone-measured block latency against benchmark predictions.

Inputs are per-phone result rows (``field_results``), raw timing runs (``field_runs``) and
counter snapshots (``field_snapshots``). NaN and infinities are missing values throughout.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.columns import clean, cost_feature_columns, device_id_from_model, finite, tops
from costlens.operators import tiers
from costlens.operators.ordering import average_ranks, distribution, exact_quantiles
from costlens.spec import GEOMETRY_COLUMNS, TIER_ORDER

COST_COLUMNS = (
    "expanded_channels", "output_h", "output_w", "effective_groups", "expand_macs", "spatial_macs",
    "estimated_macs", "estimated_flops", "estimated_params", "macs_per_input_pixel",
)


# ---------------------------------------------------------------- per-row derivations


def with_costs(df: DataFrame) -> DataFrame:
    return df.withColumns(cost_feature_columns())


def cost_features(results: DataFrame) -> DataFrame:
    return with_costs(results).select("block_id", "real_device", *COST_COLUMNS)


def throughput(results: DataFrame) -> DataFrame:
    flops = cost_feature_columns()["estimated_flops"]
    out = results.withColumn("estimated_flops", flops)
    return out.select(
        "block_id", "real_device", "estimated_flops",
        tops("estimated_flops", "measured_median_ms").alias("measured_tops"),
        tops("estimated_flops", "cpu_per_run_ms").alias("cpu_tops"),
    )


def with_errors(results: DataFrame, usable: Callable[[str], Column] = finite) -> DataFrame:
    """Clean predicted/measured latency and add error columns (NULL where either is missing)."""
    p, m = usable("predicted_latency"), usable("measured_median_ms")
    out = results.withColumns({"_pred": p, "_meas": m})
    err = F.col("_pred") - F.col("_meas")
    return out.withColumns(
        {
            "error": err,
            "absolute_error": F.abs(err),
            "squared_error": err * err,
            "percentage_error": F.when(F.col("_meas") != 0, 100.0 * F.abs(err) / F.col("_meas")),
        }
    )


def residuals(results: DataFrame) -> DataFrame:
    """Prediction errors per row, NULL for a NULL or NaN input; an infinite input has an infinite error."""
    e = with_errors(results, clean)
    return e.select(
        "block_id", "real_device", "predicted_latency", "measured_median_ms",
        F.col("error"), F.col("absolute_error"), F.col("squared_error"), F.col("percentage_error"),
    )


def resource_usage(snapshots: DataFrame) -> DataFrame:
    """Memory growth, CPU per run and CPU/wall ratio from before/after counter snapshots."""
    return snapshots.select(
        "device_model",
        "block_id",
        (F.col("pss_after_kb") - F.col("pss_before_kb")).alias("pss_delta_kb"),
        (F.col("java_heap_after_kb") - F.col("java_heap_before_kb")).alias("java_heap_delta_kb"),
        (F.col("native_heap_after_kb") - F.col("native_heap_before_kb")).alias("native_heap_delta_kb"),
        F.when(F.col("runs") > 0, F.col("cpu_total_ms").cast("double") / F.col("runs")).alias("cpu_per_run_ms"),
        F.when(F.col("wall_total_ms") > 0, F.col("cpu_total_ms").cast("double") / F.col("wall_total_ms"))
        .otherwise(F.lit(0.0))
        .alias("cpu_wall_ratio"),
    )


def normalize_device_ids(runs: DataFrame) -> DataFrame:
    """One row per distinct raw model string (NULL included) with its id and run count."""
    counted = runs.groupBy("device_model").agg(F.count(F.lit(1)).alias("runs"))
    return counted.select("device_model", device_id_from_model("device_model").alias("device_id"), F.col("runs").cast("bigint"))


def enrich_devices(results: DataFrame, phones: DataFrame) -> DataFrame:
    """Left join to phone metadata on ``real_device = device_id``.

    The phone table has one row per phone and is joined by key; AQE broadcasts it when its
    measured size is below the broadcast threshold and shuffles otherwise.
    """
    info = phones.select("device_id", "device_name", "android_model", "android_version", "hardware", "board_platform")
    joined = results.join(info, results["real_device"] == info["device_id"], "left")
    return joined.select(
        "block_id", "real_device", "measured_median_ms", "device_name", "android_model", "android_version",
        "hardware", "board_platform",
    )


# ---------------------------------------------------------------- timing runs

WARMUP_RUNS = 10
TIMED_RUNS = 50


def run_window(runs: DataFrame, warmup: int = WARMUP_RUNS, timed: int = TIMED_RUNS) -> DataFrame:
    """The first ``warmup + timed`` runs per (phone, block) by start, copies of a run once.

    Adds ``device_id``, the 1-based run position ``_n`` and ``ms``. ``row_number() <= warmup +
    timed`` is a per-group limit, so Spark keeps at most that many rows per group in each task
    before the shuffle (a group with millions of runs ships 60); later runs never enter the
    statistics.
    """
    unique = runs.dropDuplicates(["run_id"]).withColumn("device_id", device_id_from_model("device_model"))
    order = Window.partitionBy("device_id", "block_id").orderBy("started_at", "run_id")
    numbered = unique.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= warmup + timed)
    return numbered.withColumn("ms", F.col("elapsed_ns") / 1e6)


def timed_runs(runs: DataFrame, warmup: int = WARMUP_RUNS, timed: int = TIMED_RUNS) -> DataFrame:
    """Timed runs per (phone, block): the run window without its first ``warmup`` runs."""
    return run_window(runs, warmup, timed).where(F.col("_n") > warmup)


def _interpolated(sorted_values, p: float):
    """Quantile ``p`` of a sorted array, interpolated linearly at p * (n - 1)."""
    n = F.size(sorted_values)
    h = F.lit(float(p)) * (n - 1)
    lo = F.floor(h).cast("int")
    lo_v = F.element_at(sorted_values, lo + 1)
    hi_v = F.element_at(sorted_values, F.least(lo + 2, n))
    return F.when(n > 0, lo_v + (h - lo) * (hi_v - lo_v))


def timing_statistics(timed: DataFrame) -> DataFrame:
    """Per (phone, block) statistics of at most ``TIMED_RUNS`` runs.

    The group size is bounded by the timed-run window, so collecting a group's sorted run times
    is safe and gives exact interpolated quantiles in the same aggregate.
    """
    grouped = timed.groupBy("device_id", "block_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("timed_runs"),
        F.sum("ms").alias("sum_ms"),
        F.avg("ms").alias("mean_ms"),
        F.stddev_pop("ms").alias("std_ms"),
        F.min("ms").alias("min_ms"),
        F.max("ms").alias("max_ms"),
        F.sort_array(F.collect_list("ms")).alias("_sorted"),
    )
    s = F.col("_sorted")
    return grouped.withColumns(
        {
            "median_ms": _interpolated(s, 0.5),
            "q25_ms": _interpolated(s, 0.25),
            "q75_ms": _interpolated(s, 0.75),
            "q90_ms": _interpolated(s, 0.9),
        }
    ).drop("_sorted")


def field_timing_table(runs: DataFrame) -> DataFrame:
    return timing_statistics(timed_runs(runs)).select(
        "device_id", "block_id", "timed_runs", "sum_ms", "mean_ms", "median_ms", "std_ms", "q25_ms", "q75_ms",
        "q90_ms", "min_ms", "max_ms",
    )


def warmup_curve(runs: DataFrame, warmup: int = WARMUP_RUNS, timed: int = TIMED_RUNS) -> DataFrame:
    """Per phone and run position: how slow the run is relative to its block's timed median.

    Every run of the window is divided by the median of its (phone, block) timed runs, so
    blocks of any size compare; a position whose median ratio is still well above 1 after the
    warm-up runs means the warm-up is too short for that phone. Blocks whose timed median is
    not positive take no part. ``blocks`` counts the blocks with a run time at that position
    (a position without any gives no row); count, mean and exact median come from one table of
    distinct ratios, spread over many tasks when one phone holds most runs.
    """
    window = run_window(runs, warmup, timed)
    medians = timing_statistics(window.where(F.col("_n") > warmup)).select("device_id", "block_id", "median_ms")
    rel = (
        window.join(medians, ["device_id", "block_id"])
        .where(F.col("median_ms") > 0)
        .select("device_id", F.col("_n").cast("bigint").alias("run_position"), (F.col("ms") / F.col("median_ms")).alias("ratio"))
    )
    keys = ["device_id", "run_position"]
    dist = distribution(rel, keys, "ratio", {"median_ratio": 0.5})
    phase = F.when(F.col("run_position") <= warmup, F.lit("warmup")).otherwise(F.lit("timed"))
    return dist.select(
        *keys, phase.alias("phase"), F.col("count").alias("blocks"), F.col("mean").alias("mean_ratio"), "median_ratio"
    )


def spike_runs(runs: DataFrame, warmup: int = WARMUP_RUNS, timed: int = TIMED_RUNS) -> DataFrame:
    """Timed runs above the upper whisker of their (phone, block), with its median and whisker in ms.

    The whisker is the largest timed value within 1.5 interquartile ranges of the third quartile. A
    group has at most ``timed`` runs, so its sorted runs fit one array and no join is needed.
    """
    kept = timed_runs(runs, warmup, timed).where(F.col("elapsed_ns").isNotNull())
    groups = kept.groupBy("device_id", "block_id").agg(
        F.sort_array(F.collect_list(F.struct("elapsed_ns", "run_id", "started_at"))).alias("_runs")
    )
    values = F.col("_runs.elapsed_ns")
    q1, q3 = _interpolated(values, 0.25), _interpolated(values, 0.75)
    groups = groups.withColumns({"_median": _interpolated(values, 0.5), "_fence": q3 + 1.5 * (q3 - q1)})
    groups = groups.withColumn("_whisker", F.array_max(F.filter(values, lambda v: v <= F.col("_fence"))))
    spikes = groups.select(
        "device_id", "block_id", "_median", "_whisker",
        F.inline(F.filter("_runs", lambda r: r["elapsed_ns"] > F.col("_whisker"))),
    )
    return spikes.select(
        "device_id", "block_id", "run_id", "started_at",
        (F.col("elapsed_ns") / 1e6).alias("elapsed_ms"),
        (F.col("_median") / 1e6).alias("median_ms"),
        (F.col("_whisker") / 1e6).alias("upper_whisker_ms"),
    )


def upload_delays(runs: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Per phone: how long after a run started its upload arrived, counting each run once.

    ``runs`` counts runs with both timestamps; the mean, exact median, 90th and 99th percentile
    and the largest delay are in seconds, and ``late_runs`` / ``late_share`` count the runs that
    arrived more than ``late_after_hours`` after they started. The delay quantiles tell how long
    an incremental job must wait before a (phone, block) table stops changing.
    """
    unique = runs.dropDuplicates(["run_id"]).select(
        device_id_from_model("device_model").alias("device_id"),
        ((F.unix_micros("uploaded_at") - F.unix_micros("started_at")) / 1e6).alias("delay_s"),
    )
    probs = {"median_delay_s": 0.5, "q90_delay_s": 0.9, "q99_delay_s": 0.99}
    late = {"late_runs": F.col("delay_s") > F.lit(float(late_after_hours) * 3600.0)}
    dist = distribution(unique, ["device_id"], "delay_s", probs, counts_where=late)
    return dist.select(
        "device_id",
        F.col("count").alias("runs"),
        F.col("mean").alias("mean_delay_s"),
        *probs,
        F.col("max").alias("max_delay_s"),
        "late_runs",
        (F.col("late_runs") / F.col("count")).alias("late_share"),
    )


# ---------------------------------------------------------------- ranks and correlations


def complete_pairs(results: DataFrame) -> DataFrame:
    e = with_errors(results)
    return e.where(F.col("_pred").isNotNull() & F.col("_meas").isNotNull())


def with_ranks(df: DataFrame, by_device: bool = False, prefix: str = "") -> DataFrame:
    """Add average ranks of predicted and measured latency over complete pairs (per phone if asked).

    Adds ``<prefix>predicted_rank``, ``<prefix>measured_rank`` and ``<prefix>rank_difference``;
    rows outside a complete pair (or without a phone, per phone) get NULL ranks.
    """
    keys = ["real_device"] if by_device else []
    base = with_errors(df) if "_pred" not in df.columns else df
    ok = F.col("_pred").isNotNull() & F.col("_meas").isNotNull()
    if by_device:
        ok = ok & F.col("real_device").isNotNull()
    base = base.withColumns({"_rp": F.when(ok, F.col("_pred")), "_rm": F.when(ok, F.col("_meas"))})
    pr, mr = f"{prefix}predicted_rank", f"{prefix}measured_rank"
    ranked = average_ranks(base, keys, "_rp", pr)
    ranked = average_ranks(ranked, keys, "_rm", mr)
    return ranked.withColumn(f"{prefix}rank_difference", F.abs(F.col(pr) - F.col(mr))).drop("_rp", "_rm")


def rank_agreement(results: DataFrame, by_device: bool = False) -> DataFrame:
    """Average ranks of predicted and measured latency over complete pairs (per phone if asked).

    Infinities are ranked like other values; only NULL and NaN make a pair incomplete.
    """
    values = results.withColumns({"_pred": clean("predicted_latency"), "_meas": clean("measured_median_ms")})
    return with_ranks(values, by_device).select(
        "block_id", "real_device", "predicted_latency", "measured_median_ms", "predicted_rank", "measured_rank",
        "rank_difference",
    )


def _pearson(a: str, b: str):
    """Population covariance over the product of population deviations; NULL if either is constant."""
    return F.when(
        (F.count(F.lit(1)) >= 2) & (F.stddev_pop(a) != 0) & (F.stddev_pop(b) != 0),
        F.covar_pop(a, b) / (F.stddev_pop(a) * F.stddev_pop(b)),
    )


def _scoped(overall: DataFrame, per_device: DataFrame, cols) -> DataFrame:
    o = overall.select(F.lit("overall").alias("scope"), F.lit(None).cast("string").alias("device"), *cols)
    d = per_device.select(F.lit("device").alias("scope"), F.col("real_device").alias("device"), *cols)
    return o.unionByName(d)


def pearson(results: DataFrame) -> DataFrame:
    pairs = complete_pairs(results)
    aggs = [F.count(F.lit(1)).cast("bigint").alias("pairs"), _pearson("_pred", "_meas").alias("pearson")]
    overall = pairs.agg(*aggs)
    per_device = pairs.where(F.col("real_device").isNotNull()).groupBy("real_device").agg(*aggs)
    return _scoped(overall, per_device, ["pairs", "pearson"])


def _rank_pairs(pairs: DataFrame, keys) -> DataFrame:
    r = average_ranks(pairs, keys, "_pred", "_pr")
    return average_ranks(r, keys, "_meas", "_mr")


def spearman(results: DataFrame) -> DataFrame:
    pairs = complete_pairs(results).select("real_device", "_pred", "_meas")
    aggs = [F.count(F.lit(1)).cast("bigint").alias("pairs"), _pearson("_pr", "_mr").alias("spearman")]
    overall = _rank_pairs(pairs, []).agg(*aggs)
    devices = pairs.where(F.col("real_device").isNotNull())
    per_device = _rank_pairs(devices, ["real_device"]).groupBy("real_device").agg(*aggs)
    return _scoped(overall, per_device, ["pairs", "spearman"])


# ---------------------------------------------------------------- grouped summaries


def _medians(df: DataFrame, keys, columns: dict) -> DataFrame:
    """Exact medians of several columns per group in one pass: the columns are stacked into a
    long table keyed by their output name, so one distributed ordering serves all of them."""
    keys = list(keys)
    parts = F.array(
        *[F.struct(F.lit(name).alias("_name"), (finite(c) if isinstance(c, str) else c).alias("_v")) for name, c in columns.items()]
    )
    long = df.select(*keys, F.inline(parts))
    q = exact_quantiles(long, [*keys, "_name"], "_v", [0.5])
    aggs = [F.max(F.when(F.col("_name") == F.lit(name), F.col("value"))).alias(name) for name in columns]
    return q.groupBy(*keys).agg(*aggs) if keys else q.agg(*aggs)


def tier_summary(results: DataFrame) -> DataFrame:
    e = with_errors(results).where(F.col("latency_group").isNotNull())
    keys = ["latency_group"]
    counts = e.groupBy("latency_group").agg(F.count(F.lit(1)).alias("rows"))
    medians = {"median_predicted": F.col("_pred"), "median_measured": F.col("_meas"), "median_absolute_error": F.col("absolute_error")}
    med = counts.join(_medians(e, keys, medians), keys, "left")
    ordinal = F.coalesce(
        *[F.when(F.col("latency_group") == F.lit(t), F.lit(i)) for i, t in enumerate(TIER_ORDER)], F.lit(len(TIER_ORDER))
    )
    return med.withColumn(
        "position", F.row_number().over(Window.orderBy(ordinal, F.col("latency_group"))).cast("bigint")
    ).select("position", "latency_group", F.col("rows").cast("bigint"), "median_predicted", "median_measured", "median_absolute_error")


def tier_drift(results: DataFrame) -> DataFrame:
    """Per phone: how blocks move between their predicted tier and the tier their measurement gives.

    The predicted tier is the row's ``latency_group``. The measured tier cuts each phone's
    finite measured median latencies at that phone's own exact 1/3 and 2/3 quantiles, the rule
    that made the predicted tiers, so the comparison is one of order rather than scale: a phone
    that is uniformly slower than the benchmark device shows no drift. Rows without a phone, a
    known predicted tier or a finite measurement take no part. One row per (phone, predicted
    tier, measured tier) pair that occurs; ``tier_shift`` is measured minus predicted position
    (positive: slower on the phone than predicted), ``share`` the pair's part of the phone's
    rows and ``agreement`` the part of the phone's rows whose two tiers are equal.
    """
    rows = (
        results.withColumn("_meas", finite("measured_median_ms"))
        .where(F.col("real_device").isNotNull() & F.col("_meas").isNotNull() & F.col("latency_group").isin(*TIER_ORDER))
        .select("real_device", F.col("latency_group").alias("predicted_tier"), "_meas")
    )
    tagged = tiers.assign_tiers(rows, "_meas", ["real_device"], group_col="measured_tier", ordinal_col="_m_ord")
    pairs = tagged.groupBy("real_device", "predicted_tier", "measured_tier", "_m_ord").agg(F.count(F.lit(1)).alias("rows"))
    predicted_ord = F.coalesce(*[F.when(F.col("predicted_tier") == F.lit(t), F.lit(i)) for i, t in enumerate(TIER_ORDER)])
    # At most one row per tier pair, nine per phone, share this window.
    phone = Window.partitionBy("real_device")
    phone_rows = F.sum("rows").over(phone)
    agreeing = F.sum(F.when(F.col("_m_ord") == predicted_ord, F.col("rows")).otherwise(F.lit(0))).over(phone)
    return pairs.select(
        "real_device",
        "predicted_tier",
        "measured_tier",
        (F.col("_m_ord") - predicted_ord).cast("bigint").alias("tier_shift"),
        F.col("rows").cast("bigint").alias("rows"),
        (F.col("rows") / phone_rows).alias("share"),
        phone_rows.cast("bigint").alias("phone_rows"),
        (agreeing / phone_rows).alias("agreement"),
    )


def device_resource_summary(results: DataFrame) -> DataFrame:
    r = results.where(F.col("real_device").isNotNull())
    keys = ["real_device"]
    counts = r.groupBy("real_device").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    med = _medians(
        r,
        keys,
        {
            "median_latency_ms": "measured_median_ms",
            "median_cpu_per_run_ms": "cpu_per_run_ms",
            "median_pss_delta_kb": "pss_delta_kb",
            "median_native_heap_delta_kb": "native_heap_delta_kb",
        },
    )
    return counts.join(med, keys, "left").select(
        "real_device", "rows", "median_latency_ms", "median_cpu_per_run_ms", "median_pss_delta_kb", "median_native_heap_delta_kb"
    )


def device_agreement(results: DataFrame) -> DataFrame:
    r = results.where(F.col("real_device").isNotNull())
    keys = ["real_device"]
    counts = r.groupBy("real_device").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    pairs = complete_pairs(r)
    errs = pairs.groupBy("real_device").agg(
        F.avg("absolute_error").alias("mae"),
        F.sqrt(F.avg("squared_error")).alias("rmse"),
        _pearson("_pred", "_meas").alias("pearson"),
    )
    sp = _rank_pairs(pairs.select("real_device", "_pred", "_meas"), keys).groupBy("real_device").agg(
        _pearson("_pr", "_mr").alias("spearman")
    )
    med = _medians(r, keys, {"median_cpu_per_run_ms": "cpu_per_run_ms", "median_pss_delta_kb": "pss_delta_kb"})
    return (
        counts.join(errs, keys, "left")
        .join(sp, keys, "left")
        .join(med, keys, "left")
        .select("real_device", "rows", "mae", "rmse", "pearson", "spearman", "median_cpu_per_run_ms", "median_pss_delta_kb")
    )


SUMMARY_COLUMNS = (
    "measured_mean_ms", "measured_median_ms", "measured_std_ms", "measured_q25_ms", "measured_q75_ms",
    "measured_q90_ms", "measured_min_ms", "measured_max_ms", "cpu_total_ms", "cpu_per_run_ms", "cpu_wall_ratio",
    "pss_delta_kb", "java_heap_delta_kb", "native_heap_delta_kb", "pss_after_kb", "native_heap_after_kb",
)


def column_summary(results: DataFrame, columns=SUMMARY_COLUMNS) -> DataFrame:
    """Per column: count, mean, sample std, median, q25, q75, q90, min, max of finite values."""
    present_cols = [c for c in columns if c in results.columns]
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), finite(c).alias("value")) for c in present_cols])
    long = results.select(F.inline(pairs))
    stats = distribution(long, ["column_name"], "value", {"median": 0.5, "q25": 0.25, "q75": 0.75, "q90": 0.9})
    names = results.sparkSession.createDataFrame([(c,) for c in present_cols], "column_name string")
    return names.join(stats, "column_name", "left").select(
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        "mean", "std", "median", "q25", "q75", "q90", "min", "max",
    )


# ---------------------------------------------------------------- field result files


def phone_of_file(source_file: str = "source_file"):
    """Phone id of a result file name ``validation_<id>.csv`` or ``validation_<id>_v1.csv``."""
    return F.regexp_extract(F.col(source_file), r"^validation_(.+?)(_v1)?\.csv$", 1)


INGEST_COLUMNS = (
    "device_id", "source_file", "block_id", "block_name", "benchmark_device", "latency_group", "predicted_latency",
    "measured_mean_ms", "measured_median_ms", "measured_std_ms", "measured_q90_ms", "cpu_per_run_ms", "pss_delta_kb",
)


class NoDeviceFilesError(FileNotFoundError):
    """No per-phone result file was found."""


def ingest_device_files(results: DataFrame) -> DataFrame:
    """Keep each phone's preferred file: the current layout, else the older ``_v1`` layout.

    Rows of the chosen file are kept whole (repeats included); ``real_device`` becomes the
    phone id of the file. The choice is a per-phone aggregate joined back by key.
    """
    tagged = results.withColumns(
        {"device_id": phone_of_file(), "_older": F.col("source_file").rlike(r"_v1\.csv$")}
    ).where(F.col("device_id") != "")
    if tagged.isEmpty():
        raise NoDeviceFilesError("no per-phone result file found")
    choice = tagged.groupBy("device_id").agg(F.min(F.col("_older").cast("int")).alias("_choose_older"))
    kept = tagged.join(choice, "device_id").where(F.col("_older").cast("int") == F.col("_choose_older"))
    kept = kept.withColumn("real_device", F.col("device_id"))
    return kept.select(*INGEST_COLUMNS)


def manifest_records(results: DataFrame) -> DataFrame:
    """One typed manifest record per distinct candidate, naming its model file."""
    cols = ["real_device", "block_id", "block_name", "latency_group", "predicted_latency", *GEOMETRY_COLUMNS]
    distinct = results.select(*cols).distinct()
    return distinct.select(
        "real_device", "block_id", "block_name", "latency_group", "predicted_latency",
        F.format_string("models/block_%d.tflite", F.col("block_id")).alias("model_asset"),
        *[F.col(c).cast("bigint") for c in GEOMETRY_COLUMNS],
    )
