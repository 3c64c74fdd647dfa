"""Budgets that hold with a stated probability, and how many configurations a budget leaves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.columns import finite
from costlens.operators.ordering import positions

KEYS = ["dataset", "arch_id", "device"]
TARGETS = ("latency", "energy")
LEVELS = tuple(range(5, 101, 5))


def usable_predictions(predictions: DataFrame, model_tag: str) -> DataFrame:
    """One model's distinct predictions with both values finite and above 0."""
    rows = predictions.where(F.col("model_tag") == model_tag).distinct()
    return rows.where((finite("predicted_latency") > 0) & (finite("predicted_energy") > 0))


def measured_ratios(predictions: DataFrame, cells: DataFrame, model_tag: str) -> DataFrame:
    """``device, target, ratio, arch_id`` of measured to predicted values over all matching pairs."""
    predicted = predictions.where(F.col("model_tag") == model_tag).distinct()
    pairs = predicted.join(cells.select(*KEYS, *TARGETS), KEYS)
    both = [F.struct(F.lit(t).alias("target"), finite(t).alias("measured"), finite(f"predicted_{t}").alias("predicted")) for t in TARGETS]
    long = pairs.select("device", "arch_id", F.inline(F.array(*both))).where("measured > 0 and predicted > 0")
    return long.select("device", "target", "arch_id", (F.col("measured") / F.col("predicted")).alias("ratio"))


def safety_factors(ratios: DataFrame, probability: float) -> DataFrame:
    """``device, target, factor``: the ratio that a further measurement stays below with this probability.

    Of n ratios in ascending order it is number ceil(p (n + 1) / 100), as in split conformal prediction.
    Too few ratios for that number give no factor.
    """
    placed = positions(ratios.select("device", "target", "ratio"), ["device", "target"], ["ratio"])
    number = F.ceil(F.lit(probability) * (F.col("_n") + 1) / 100)
    hit = (F.col("_start") < number) & (number <= F.col("_start") + F.col("_cnt"))
    return placed.where(hit).select("device", "target", F.col("ratio").alias("factor"))


def held_out_coverage(ratios: DataFrame, probability: float) -> DataFrame:
    """Per device and target, the share of measurements below their safe value when a fifth is held out.

    Architectures are held out whole, so that no repeated measurement is on both sides.
    """
    out = F.pmod(F.xxhash64("arch_id"), F.lit(5)) == 0
    factors = safety_factors(ratios.where(~out), probability)
    held = ratios.where(out).join(factors, ["device", "target"])
    return held.groupBy("device", "target").agg(F.count(F.lit(1)).alias("measurements"), F.avg((F.col("ratio") <= F.col("factor")).cast("int")).alias("share_within"))


def safe_recommendations(
    predictions: DataFrame, ratios: DataFrame, model_tag: str, probability: float, max_latency: float, max_energy: float, top_n: int = 10
) -> DataFrame:
    """Per device, the ``top_n`` configurations whose predictions fit the budgets even times their safety factor."""
    factors = safety_factors(ratios, probability).groupBy("device")
    factors = factors.agg(*[F.max(F.when(F.col("target") == t, F.col("factor"))).alias(f"{t}_factor") for t in TARGETS])
    rows = usable_predictions(predictions, model_tag).join(factors, "device")
    rows = rows.withColumns({f"safe_{t}": F.col(f"predicted_{t}") * F.col(f"{t}_factor") for t in TARGETS})
    rows = rows.where((F.col("safe_latency") <= max_latency) & (F.col("safe_energy") <= max_energy))
    order = Window.partitionBy("device").orderBy("safe_latency", "safe_energy", "arch_id", "dataset", "scored_at")
    ranked = rows.withColumn("position", F.row_number().over(order)).where(F.col("position") <= top_n)
    names = ["dataset", "arch_id", "predicted_latency", "predicted_energy", "safe_latency", "safe_energy"]
    return ranked.select("device", F.col("position").cast("bigint").alias("position"), *names)


def budget_counts(predictions: DataFrame, model_tag: str, levels: tuple[int, ...] = LEVELS) -> DataFrame:
    """Per device and pair of budgets, how many configurations fit both.

    The budget at level s is the device's value number ceil(s n / 100) in ascending order. Every
    configuration is counted in the one grid cell whose budgets it just fits, and sums over the grid
    give the rest, so the grid and not the table decides the work after the first count.
    """
    rows = usable_predictions(predictions, model_tag)
    numbers = F.array(*[F.lit(s) for s in levels])
    budgets = None
    for target in TARGETS:
        value = f"predicted_{target}"
        placed = positions(rows.select("device", value), ["device"], [value])
        number = lambda s: F.ceil(s * F.col("_n") / 100)
        hits = F.filter(numbers, lambda s: (F.col("_start") < number(s)) & (number(s) <= F.col("_start") + F.col("_cnt")))
        own = placed.select("device", value, F.explode(hits).alias("level")).groupBy("device")
        own = own.agg(F.transform(F.sort_array(F.collect_list(F.struct("level", value))), lambda x: x[value]).alias(f"{target}_budgets"))
        budgets = own if budgets is None else budgets.join(own, "device")
    cell = lambda target: F.size(F.filter(f"{target}_budgets", lambda b: b < F.col(f"predicted_{target}")))
    counted = rows.join(budgets, "device").groupBy("device", cell("latency").alias("i"), cell("energy").alias("j")).count()
    grid = budgets.select("device", "energy_budgets", F.posexplode("latency_budgets").alias("i", "max_latency"))
    grid = grid.select("device", "i", "max_latency", F.posexplode("energy_budgets").alias("j", "max_energy"))
    grid = grid.join(counted, ["device", "i", "j"], "left").withColumn("count", F.coalesce("count", F.lit(0)))
    for along, across in (("i", "j"), ("j", "i")):
        upto = Window.partitionBy("device", across).orderBy(along).rowsBetween(Window.unboundedPreceding, 0)
        grid = grid.withColumn("count", F.sum("count").over(upto))
    level = lambda index: F.element_at(numbers, F.col(index) + 1).cast("bigint")
    return grid.select("device", level("i").alias("latency_level"), level("j").alias("energy_level"), "max_latency", "max_energy", F.col("count").alias("candidates"))
