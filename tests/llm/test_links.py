"""Components, near-duplicate documents and embedding links against brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from costlens.llm import embedding_links, near_duplicates
from costlens.llm.components import connected_components, local_components, whole_runs


def union_find(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


@pytest.mark.parametrize("edges", [
    [], [(3, 3)], [(i, i + 1) for i in range(60)], [(0, i) for i in range(1, 50)] + [(100, 101), (101, 100)],
    [(random.Random(i).randrange(300), random.Random(-i - 1).randrange(300)) for i in range(200)],
])
def test_components(spark, edges):
    expected = union_find([e for e in edges if e[0] != e[1]])
    got = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {r["node"]: r["component"] for r in got.collect()} == expected
    a, b = (np.array([e[k] for e in edges], int) for k in (0, 1))
    label = local_components(500, a, b)
    assert all(label[x] == y for x, y in union_find(edges).items())


def test_runs_are_never_split():
    keys = sorted(random.Random(1).choices(range(12), k=100))
    for size in (1, 3, 7, 100):
        batches = [pa.RecordBatch.from_pydict({"k": keys[i : i + size]}) for i in range(0, 100, size)]
        runs = [b.column("k").to_pylist() for b in whole_runs(batches, "k")]
        assert sum(runs, []) == keys and all(a[-1] != b[0] for a, b in zip(runs, runs[1:]))


def sets_of(text):
    w = [x for x in ("".join(c for c in p.lower() if c.isalnum()) for p in (text or "").split()) if x]
    return {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, min(len(w), 1)))}


def test_signatures_estimate_similarity():
    rng = random.Random(2)
    words = [f"w{i}" for i in range(400)]
    pairs = [" ".join(words), " ".join(words[:200] + words[200:][::-1]), "solo", "solo", None]
    shingles, counts, n = near_duplicates.distinct_shingles(pa.array(pairs))
    got = near_duplicates.probability_signatures(shingles, counts.astype(float), n, 2000)
    truth = len(sets_of(pairs[0]) & sets_of(pairs[1])) / len(sets_of(pairs[0]) | sets_of(pairs[1]))
    assert abs((got[0] == got[1]).mean() - truth) < 0.05
    assert (got[2] == got[3]).all() and rng


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(5000)]
    docs = [(1000, None), (1001, ""), (1002, "..."), (1003, "short text"), (1004, "Short, text"), (None, "short text")]
    for base in range(12):
        words = rng.choices(vocabulary, k=rng.choice([8, 40, 150, 900]))
        for copy in range(rng.choice([1, 2, 12])):
            edited = list(words)
            for _ in range(rng.randrange(0, 5)):
                edited[rng.randrange(len(words))] = rng.choice(vocabulary)
            docs.append((base * 20 + copy, " ".join(edited)))
    docs += [(2000 + i, docs[10][1]) for i in range(30)] + [docs[12]]
    named = [(d, sets_of(t)) for d, t in docs if d is not None]
    edges = [(a, b) for a, s in named for b, t in named if a < b and s and len(s & t) >= 0.8 * len(s | t) - 1e-9]
    expected = {d: d for d, _ in docs} | union_find(edges)
    frame = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, class_id int").repartition(5)
    got = near_duplicates.duplicate_classes(frame)
    assert {r["doc_id"]: r["class_id"] for r in got.collect()} == expected
    kept = near_duplicates.drop_near_duplicates(frame)
    assert kept.columns == frame.columns
    assert sorted({r["doc_id"] or -1 for r in kept.collect()}) == sorted({d or -1 for d, c in expected.items() if d == c})
    assert near_duplicates.duplicate_classes(frame.limit(0)).count() == 0


def test_repeated_passages_do_not_hide_near_duplicates(spark):
    docs = []
    for pair in range(10):
        shared = [f"w{pair}x{i}" for i in range(105)]
        docs += [(2 * pair, " ".join(shared)), (2 * pair + 1, " ".join(shared + [f"r{pair}x{i}" for i in range(20)] * 1000))]
    assert all(len(sets_of(a) & sets_of(b)) >= 0.8 * len(sets_of(a) | sets_of(b)) for (_, a), (_, b) in zip(docs[::2], docs[1::2]))
    got = near_duplicates.duplicate_classes(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r["doc_id"]: r["class_id"] for r in got.collect()} == {i: i - i % 2 for i in range(20)}


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 100)
    rng = random.Random(8)
    words = [f"w{i}" for i in range(60)]
    docs = [(i, " ".join(words[:k] + [f"x{rng.random()}"] + words[k + 1 :])) for i, k in enumerate([0, 59] * 20)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    assert {r["class_id"] for r in near_duplicates.duplicate_classes(frame).collect()} == {0}


@pytest.mark.parametrize("common", [0, 0.5, 0.7])
def test_close_vectors_meet_in_a_table_whatever_their_mean(common):
    rng = np.random.default_rng(6)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    own, noise = (unit(np.insert(rng.standard_normal((20_000, 63)), 0, 0, axis=1)) for _ in range(2))
    noise = unit(noise - own * (own * noise).sum(axis=1, keepdims=True))
    part = (0.935 - common) / (1 - common)  # cosine of a pair without the common direction
    a, b = (np.sqrt(1 - common) * x + np.sqrt(common) * np.eye(64)[0] for x in (own, part * own + np.sqrt(1 - part**2) * noise))
    assert np.allclose((a * b).sum(axis=1), 0.935)
    tables = embedding_links.HammingTables(a, 1_000_000, 0.93)
    assert (tables.strings(a[:5000]) == tables.strings(b[:5000])).any(axis=1).mean() > 0.98


def test_two_close_vectors_are_linked(spark):
    frame = spark.createDataFrame([(1, [1.0, 0.1], 0), (2, [1.0, -0.1], 0)], "vec_id long, embedding array<float>, label int")
    assert [r["n_links"] for r in embedding_links.embedding_classes(frame).collect()] == [1, 1]


@pytest.mark.parametrize("block", [1024, 16])
def test_embedding_links_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_links, "BLOCK", block)
    rng = np.random.default_rng(4)
    rows = []
    for label in (0, 1, None):
        for _ in range(40):
            centre = rng.standard_normal(24)
            for _ in range(rng.integers(1, 12)):
                rows.append(((centre + rng.standard_normal(24) * rng.choice([0.01, 0.2])).astype("f4").tolist(), label))
    rows += [rows[0]] * 50 + [(None, 0), ([0.0] * 24, 0), ([math.nan] * 24, 0), ([None] * 24, 0), ([math.inf] + [1.0] * 23, 0), ([1.0], 0)]
    data = [(i, v, label) for i, (v, label) in enumerate(rows)]
    sound = [(i, np.array(v, float), label) for i, v, label in data if v and len(v) == 24 and None not in v and np.isfinite(v).all() and any(v) and label is not None]
    unit = np.stack([v / np.linalg.norm(v) for _, v, _ in sound])
    labels, ids = np.array([x[2] for x in sound]), [x[0] for x in sound]
    close = (unit @ unit.T >= 0.93) & (labels[:, None] == labels) & ~np.eye(len(ids), dtype=bool)
    degree = {i: 0 for i, _, _ in data} | dict(zip(ids, close.sum(1).tolist()))
    components = {i: i for i in degree} | union_find([(ids[a], ids[b]) for a, b in np.argwhere(close)])
    frame = spark.createDataFrame(data, "vec_id long, embedding array<float>, label int").repartition(5)
    got = {r["vec_id"]: r for r in embedding_links.embedding_classes(frame).collect()}
    assert got.keys() == degree.keys()
    found = sum(r["n_links"] for r in got.values())
    assert 0.99 * sum(degree.values()) <= found <= sum(degree.values())
    assert all(r["n_links"] <= degree[i] and r["kept"] == (r["component_id"] == i) for i, r in got.items())
    assert np.mean([got[i]["component_id"] == c for i, c in components.items()]) > 0.99
    assert embedding_links.embedding_classes(frame.limit(0)).count() == 0


def test_vectors_of_every_length_and_of_repeated_ids_are_linked(spark):
    rng = np.random.default_rng(12)
    rows = [(100, [1.0, 2.0], 0), (101, [1.0, 2.0], 0), (102, [2.0, 4.1], 0), (103, [1.0, 2.0, 0.0], 0)]
    for i in range(60):
        rows.append((i, rng.standard_normal(3).tolist(), 0))
    a, b = [5.0, 0.1, 0.0], [0.0, -0.1, 5.0]
    rows += [(200, a, 1), (200, b, 1), (201, [5.0, 0.0, 0.0], 1), (202, [0.0, 0.0, 5.0], 1), (203, b, 1), (200, a, 1)]
    unit = lambda v: np.array(v) / np.linalg.norm(v)
    different = {(i, tuple(v), label) for i, v, label in rows}
    links = {i: 0 for i, _, _ in rows}
    edges = []
    for i, v, x in different:
        for j, w, y in different:
            if (i, v) != (j, w) and x == y and len(v) == len(w) and unit(v) @ unit(w) >= 0.93:
                links[i] += 1
                edges.append((i, j))
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)
    got = {r["vec_id"]: r for r in embedding_links.embedding_classes(frame).collect()}
    assert {i: r["n_links"] for i, r in got.items()} == links and links[200] == 3
    assert {i: r["component_id"] for i, r in got.items()} == {i: i for i in links} | union_find(edges)
