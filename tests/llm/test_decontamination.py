"""Contained benchmark items are found however they lie in a document; others are not."""

from __future__ import annotations

import random

import pyarrow as pa

from costlens.llm.decontamination import drop_contaminated, find_items
from costlens.llm.text import shingle_hashes, word_hashes


def words(rng, n):
    return [f"w{rng.randrange(10**6)}" for _ in range(n)]


def brute(docs, items, threshold=0.8):
    def shingles(text):
        w = [x for x in ("".join(c for c in p.lower() if c.isalnum()) for p in (text or "").split()) if x]
        return {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, min(len(w), 1)))}

    sets = [(d, shingles(t)) for d, t in docs]
    return sorted((d, i) for i, t in items for d, s in sets if (q := shingles(t)) and len(q & s) >= threshold * len(q) - 1e-9)


def test_hashes_follow_words():
    texts = pa.array(["The cat, sat\ton the  mat!", None, "", "the CAT sat on the mat", "one two", "| |", "One\nTwo."])
    hashes, counts = word_hashes(texts)
    assert counts.tolist() == [6, 0, 0, 6, 2, 0, 2]
    assert hashes[:6].tolist() == hashes[6:12].tolist()
    shingles, counts = shingle_hashes(texts)
    assert counts.tolist() == [2, 0, 0, 2, 1, 0, 1]
    assert shingles[:2].tolist() == shingles[2:4].tolist() and shingles[4] == shingles[5]


def test_short_items_and_scripts_without_blanks(spark):
    # Made-up items and documents.
    items = [(1, "Blue Whale"), (2, "seven red kites"), (3, "who wrote the letter"), (4, "whale"), (5, "法国的首都是哪座城市？"), (6, "เมืองหลวงของไทย"), (7, "東京"), (8, "blue whale!")]
    docs = [
        (1, "we saw a blue whale, and seven red kites"), (2, "blue and whale"), (3, "whale"), (4, "问题：法国的首都是哪座城市？答案是巴黎。"),
        (5, "คำถาม เมืองหลวงของไทยคืออะไร"), (6, "彼は東京に住んでいる"), (7, "京東"), (8, "tell me who wrote the letter"), (9, "blue"), (10, "whale seven"), (11, None),
    ]
    frame = spark.createDataFrame(docs, "doc_id long, text string").coalesce(1)
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = sorted((r["doc_id"], r["item_id"]) for r in find_items(frame, bench).collect())
    assert got == [(1, 1), (1, 2), (1, 8), (3, 4), (4, 5), (5, 6), (6, 7), (8, 3)]
    assert word_hashes(pa.array(["第3章 abc是、한국어 𠀀x", "é—ü"]))[1].tolist() == [8, 1]


def test_items_are_found_in_long_documents(spark):
    rng = random.Random(3)
    items = [(i, " ".join(words(rng, n))) for i, n in enumerate([5, 6, 9, 17, 33, 60, 200, 15, 15, 3])]
    items += [(90, None), (91, ""), (92, items[3][1])]
    docs = [(0, None), (1, ""), (2, " ".join(words(rng, 3000))), (3, items[9][1].upper())]
    for d, (_, text) in enumerate(items[:9], 10):
        w = text.split()
        around = words(rng, 4000)
        half = len(w) // 2
        docs.append((d, " ".join(around[:1237] + w + around[1237:])))  # in one piece
        docs.append((d + 100, " ".join(around[:37] + w[:half] + around[37:2000] + w[half:])))  # in two pieces
        edited = [*w[:-1], "changed"]
        docs.append((d + 200, " ".join(around + edited)))
    docs.append(docs[4])
    frame = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, item_id int").repartition(4)
    bench = spark.createDataFrame(items, "item_id long, text string")
    expected = brute(docs, items)
    assert len(expected) > 15
    assert sorted((r["doc_id"], r["item_id"]) for r in find_items(frame, bench).collect()) == expected
    kept = drop_contaminated(frame, bench)
    assert kept.columns == frame.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({d for d, _ in docs} - {d for d, _ in expected})
    assert find_items(frame, bench.limit(0)).count() == 0 and find_items(frame.limit(0), bench).count() == 0
