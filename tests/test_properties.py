"""Properties of the distributed helpers: exact against brute force, unchanged by partitioning."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from costlens.operators.ordering import average_ranks, exact_quantiles
from costlens.operators.splits import _greedy_pieces, capped_sample, group_kfold, group_split, random_split


def skewed_frame(spark, n=4000, seed=3):
    """One hot group with most rows, many repeated values and some NULLs."""
    rng = np.random.default_rng(seed)
    g = rng.choice(["hot", "b", "c", "d"], n, p=[0.7, 0.1, 0.1, 0.1])
    v = rng.integers(0, 60, n).astype(float)
    v[::53] = np.nan
    pdf = pd.DataFrame({"g": g, "v": v})
    df = spark.createDataFrame(pdf).withColumn("v", F.when(~F.isnan("v"), F.col("v")))
    return df, pdf


def test_quantiles_match_pandas_under_skew(spark):
    df, pdf = skewed_frame(spark)
    probs = [0.0, 0.1, 1 / 3, 0.5, 0.9, 0.99, 1.0]
    got = exact_quantiles(df.repartition(7), ["g"], "v", probs).toPandas()
    for (g, q), value in got.set_index(["g", "quantile"])["value"].items():
        expected = pdf[pdf.g == g].v.dropna().quantile(q)
        assert math.isclose(value, expected, rel_tol=1e-12, abs_tol=1e-12)


def test_ranks_match_pandas_and_sum_to_triangle(spark):
    df, pdf = skewed_frame(spark)
    got = average_ranks(df.repartition(5), ["g"], "v", "r").toPandas()
    for g, part in got.groupby("g"):
        ranks = part.r.dropna()
        n = len(ranks)
        assert math.isclose(ranks.sum(), n * (n + 1) / 2)
        expected = pdf[pdf.g == g].v.dropna().rank(method="average").sort_values().to_numpy()
        assert np.allclose(np.sort(ranks.to_numpy()), expected)


def _split_counts(df):
    return {r["role"]: r["count"] for r in df.groupBy("role").count().collect()}


def test_random_split_is_exact_and_partition_independent(spark):
    rows = [(i % 7, float(i % 5)) for i in range(11)] + [(1, 1.0)] * 6  # repeated rows on purpose
    df = spark.createDataFrame(rows, "k long, v double")
    n = df.count()
    a = random_split(df, ["k", "v"])
    b = random_split(df.repartition(3), ["k", "v"])
    assert _split_counts(a)["test"] == math.ceil(0.2 * n)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert a.count() == n
    eleven = spark.createDataFrame([(i,) for i in range(11)], "k long")
    assert _split_counts(random_split(eleven, ["k"])) == {"test": 3, "train": 8}


def test_group_split_holds_out_whole_groups(spark):
    df = spark.createDataFrame([(i % 13, i) for i in range(200)], "arch_id long, x long")
    out = group_split(df, "arch_id")
    roles = out.groupBy("arch_id").agg(F.countDistinct("role").alias("n"), F.first("role").alias("role"))
    assert roles.where("n > 1").count() == 0
    assert roles.where("role = 'test'").count() == math.ceil(0.2 * 13)


def test_capped_sample_size_and_repeatability(spark):
    df = spark.createDataFrame([(i % 50, float(i)) for i in range(300)], "k long, v double")
    a = capped_sample(df, ["k", "v"], cap=40)
    b = capped_sample(df.repartition(4), ["k", "v"], cap=40)
    assert a.count() == 40 and sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert capped_sample(df, ["k", "v"], cap=1000).count() == 300


def brute_force_greedy(sizes: dict, k: int) -> dict:
    loads = [0] * k
    out = {}
    for g, s in sorted(sizes.items(), key=lambda kv: (-kv[1], kv[0])):
        f = min(range(k), key=lambda i: (loads[i], i))
        out[g] = f
        loads[f] += s
    return out


def test_greedy_pieces_match_sequential_greedy():
    rng = np.random.default_rng(0)
    for _ in range(50):
        sizes = {g: int(s) for g, s in enumerate(rng.integers(1, 9, rng.integers(1, 40)))}
        k = min(6, len(sizes))
        expected = brute_force_greedy(sizes, k)
        classes = {}
        for g, s in sorted(sizes.items()):
            classes.setdefault(s, []).append(g)
        pieces = _greedy_pieces(sorted(((s, len(gs)) for s, gs in classes.items()), reverse=True), k)
        got = {}
        for s, a, e, folds in pieces:
            for j in range(a, e):
                got[classes[s][j]] = folds[(j - a) % len(folds)]
        assert got == expected


def test_group_kfold_keeps_groups_together(spark):
    rows = [(b, r) for b in range(17) for r in range(1 + b % 4)]
    df = spark.createDataFrame(rows, "block_id long, r long")
    out = group_kfold(df, "block_id", 6)
    assert out.groupBy("block_id").agg(F.countDistinct("fold").alias("n")).where("n > 1").count() == 0
    sizes = {b: 1 + b % 4 for b in range(17)}
    expected = brute_force_greedy(sizes, 6)
    fold_rows = sorted(r["count"] for r in out.groupBy("fold").count().collect())
    expected_rows = sorted(np.bincount([expected[b] for b, _ in rows], minlength=6))
    assert fold_rows == list(expected_rows)


def test_expand_copies_splits_heavy_rows_exactly(spark):
    from costlens.operators.splits import expand_copies

    df = spark.createDataFrame([("a", 1), ("b", 7), ("c", 23)], "k string, _cnt long")
    out = expand_copies(df, "_cnt", chunk=5).collect()
    got = {}
    for r in out:
        got.setdefault(r["k"], []).append(r["_copy"])
    assert {k: sorted(v) for k, v in got.items()} == {"a": [0], "b": list(range(7)), "c": list(range(23))}


def test_pareto_front_matches_all_pairs_check(spark):
    from costlens.operators.recommend import pareto_front

    rng = np.random.default_rng(5)
    n = 300
    pdf = pd.DataFrame(
        {
            "device": rng.choice(["d1", "d2"], n),
            "dataset": "s",
            "arch_id": np.arange(n),
            "predicted_latency": rng.integers(1, 20, n).astype(float),
            "predicted_energy": rng.integers(1, 20, n).astype(float),
        }
    )
    got = {r["arch_id"] for r in pareto_front(spark.createDataFrame(pdf).repartition(4)).collect()}
    expected = set()
    for i, a in pdf.iterrows():
        same = pdf[pdf.device == a.device]
        dominated = (
            (same.predicted_latency <= a.predicted_latency)
            & (same.predicted_energy <= a.predicted_energy)
            & ((same.predicted_latency < a.predicted_latency) | (same.predicted_energy < a.predicted_energy))
        ).any()
        if not dominated:
            expected.add(a.arch_id)
    assert got == expected


def test_random_split_sorts_only_the_rows_near_the_cut(spark, monkeypatch):
    from costlens.operators import splits

    sorted_rows = []

    def watched(df, keys, order):
        sorted_rows.append(df.count())
        return positions(df, keys, order)

    positions = splits.positions
    monkeypatch.setattr(splits, "positions", watched)
    df = spark.range(20_000).select((F.col("id") % 19_000).alias("k"))
    out = splits.random_split(df, ["k"])
    assert _split_counts(out) == {"test": 4000, "train": 16000}
    assert sum(sorted_rows) < 200
    whole = positions(df.withColumn("_h", splits.seeded_hash(["k"])), [], ["_h", "k"]).where("_start + _cnt <= 4000")
    assert whole.join(out.where("role = 'train'"), "k").isEmpty()
