"""Budget filters and top-N recommendations of configurations.

The filter is one conjunctive ``where`` that Catalyst pushes into the scan; the top-N is a
``TakeOrderedAndProject`` over a total order, so only N rows per task leave the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.columns import positive
from costlens.operators.ordering import prefix_min_before


def budget_filter(
    scored: DataFrame,
    max_latency: float | None = None,
    max_energy: float | None = None,
    device: str | None = None,
    dataset: str | None = None,
    model_tag: str | None = None,
) -> DataFrame:
    """Both predictions present and > 0, within the optional inclusive caps and exact filters."""
    cond = positive("predicted_latency") & positive("predicted_energy")
    if max_latency is not None:
        cond = cond & (F.col("predicted_latency") <= F.lit(float(max_latency)))
    if max_energy is not None:
        cond = cond & (F.col("predicted_energy") <= F.lit(float(max_energy)))
    if device is not None:
        cond = cond & (F.col("device") == F.lit(device))
    if dataset is not None:
        cond = cond & (F.col("dataset") == F.lit(dataset))
    if model_tag is not None:
        cond = cond & (F.col("model_tag") == F.lit(model_tag))
    return scored.where(cond)


def recommendation_order(sort_by: str = "latency", tie_breakers=("arch_id", "dataset", "device")):
    if sort_by not in ("latency", "energy"):
        raise ValueError("sort_by must be latency or energy")
    other = "energy" if sort_by == "latency" else "latency"
    return [
        F.col(f"predicted_{sort_by}").asc_nulls_last(),
        F.col(f"predicted_{other}").asc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in tie_breakers],
    ]


def top_n(candidates: DataFrame, order, n: int = 10) -> DataFrame:
    """The first ``n`` rows in ``order``, numbered from 1 (``position``)."""
    top = candidates.orderBy(*order).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def recommend(
    predictions: DataFrame,
    model_tag: str = "mlp_2026_05",
    sort_by: str = "latency",
    max_latency: float | None = None,
    max_energy: float | None = None,
    device: str | None = None,
    dataset: str | None = None,
    top: int = 10,
) -> DataFrame:
    """Top-N stored predictions of one model under budgets; fully equal rows count once."""
    cand = budget_filter(predictions, max_latency, max_energy, device, dataset, model_tag).select(
        "model_tag", "dataset", "arch_id", "device", "predicted_latency", "predicted_energy", "scored_at"
    ).distinct()
    order = recommendation_order(sort_by, ("arch_id", "dataset", "device", "scored_at"))
    return top_n(cand, order, top).select(
        "position", "dataset", "arch_id", "device", "predicted_latency", "predicted_energy"
    )


def recommendation_summary(recommendations: DataFrame) -> DataFrame:
    """Count and the two independent minimum predictions of a recommendation, after the cut."""
    return recommendations.agg(
        F.count(F.lit(1)).cast("bigint").alias("recommendations"),
        F.min("predicted_latency").alias("min_predicted_latency"),
        F.min("predicted_energy").alias("min_predicted_energy"),
    )


def budget_compliance(predictions: DataFrame, cells: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per model and device, how predicted compliance with the budgets compares with the measured one.

    ``budgets`` is one row of ``latency_budget, energy_budget``. Every prediction is paired with every
    complete positive measurement of its configuration. ``precision`` is the share of pairs predicted
    to fit that do, ``recall`` the share of fitting pairs that were predicted.
    """
    keys = ["dataset", "arch_id", "device"]
    measured = cells.where(positive("latency") & positive("energy")).select(*keys, "latency", "energy")
    predicted = predictions.select("model_tag", *keys, "predicted_latency", "predicted_energy")
    pairs = predicted.join(measured, keys).crossJoin(F.broadcast(budgets))
    within = lambda latency, energy: (F.col(latency) <= F.col("latency_budget")) & (F.col(energy) <= F.col("energy_budget"))
    says = positive("predicted_latency") & positive("predicted_energy") & within("predicted_latency", "predicted_energy")
    counts = pairs.select("model_tag", "device", says.alias("_says"), within("latency", "energy").alias("_is")).groupBy("model_tag", "device").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if("_says").alias("predicted_fit"),
        F.count_if("_is").alias("measured_fit"),
        F.count_if(F.col("_says") & F.col("_is")).alias("both_fit"),
    )
    share = lambda whole: F.when(F.col(whole) > 0, F.col("both_fit") / F.col(whole))
    return counts.select("*", share("predicted_fit").alias("precision"), share("measured_fit").alias("recall"))


def pareto_front(scored: DataFrame, keys=("device", "dataset")) -> DataFrame:
    """Configurations not dominated on (predicted latency, predicted energy) within each group.

    A point is dominated when another point of its group is no worse on both predictions and
    better on one. In (latency, energy) order a point survives exactly when every distinct point
    before it has a higher energy, so one prefix minimum per group decides the whole front.
    """
    keys = list(keys)
    cand = budget_filter(scored)
    front = prefix_min_before(cand, keys, ["predicted_latency"], "predicted_energy")
    front = front.where(F.col("_prior_min").isNull() | (F.col("_prior_min") > F.col("predicted_energy"))).drop("_prior_min")
    return cand.join(front, [*keys, "predicted_latency", "predicted_energy"], "left_semi")


def select_present(df: DataFrame, wanted) -> DataFrame:
    """Project to the ``wanted`` columns that exist, in that order (absent names are ignored)."""
    return df.select(*[c for c in wanted if c in df.columns])
