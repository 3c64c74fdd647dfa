"""Suffix-tree scores, collocations and ranked search against brute force on small made-up texts."""

from __future__ import annotations

import collections
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from costlens.llm import collocations, ranked_search, suffix_tree, words


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def made_up_texts(seed, n=160):
    """Texts of few words, with repeated passages, odd signs, nulls and empty ones."""
    rng = random.Random(seed)
    vocabulary = ["The", "of", "straße", "Éa", "éa", "x1", "don't", "a-b", "日本", "w"] + [f"v{i}" for i in range(30)]
    passage = " ".join(rng.choices(vocabulary, k=25))
    texts = [None, "", " \t\n", ". , ;", "The", "the\x0bthe\x0cof"]
    for _ in range(n):
        parts = rng.choices(vocabulary, weights=[40, 30, *[4] * (len(vocabulary) - 2)], k=rng.randrange(1, 60))
        text = "".join(p + rng.choice([" ", " ", " ", "  ", "\t", ", ", ". ", "\n"]) for p in parts)
        texts.append(text + passage if rng.random() < 0.3 else text)
    return texts


def test_words_are_cut_counted_and_told_apart():
    texts = made_up_texts(1) + ["x" * 5000, "ab ba aab aba baa abab"]
    found = words.Words(pa.array(texts), words.byte_set((32, 32), (9, 13)))
    expected = [re.findall(r"[^\x20\x09-\x0D]+", lower(t)) for t in texts]
    flat = sum(expected, [])
    assert found.per_text.tolist() == [len(x) for x in expected]
    assert found.strings(np.arange(len(flat))).to_pylist() == flat
    assert len(set(found.codes.tolist())) == len(set(flat)) == len(set(zip(flat, found.codes.tolist())))


def test_words_that_differ_in_one_byte_have_their_own_codes():
    """Made-up words of up to 40 bytes, also with null characters at their ends."""
    texts = ["a" * n + sign + "a" * m for n in range(20) for m in range(20) for sign in "bc\0é"] + ["a" * n for n in range(1, 41)]
    assert len(np.unique(words.Words(pa.array(texts), words.byte_set((32, 32))).codes)) == len(set(texts))


def test_codes_are_counted_exactly(spark):
    texts = made_up_texts(2)
    frame = spark.createDataFrame([(t,) for t in texts], "text string").repartition(7)
    counted = words.count_codes(frame, lambda batch: suffix_tree.tokens(batch.column("text"))[0], 3)
    codes, _ = suffix_tree.tokens(pa.array(texts))
    expected = {int(c): n for c, n in collections.Counter(codes.view(np.int64).tolist()).items() if n >= 3}
    assert {r["code"]: r["n"] for r in counted.collect()} == expected
    known = words.CodeFilter(counted)
    assert all(np.int64(c).view(np.uint64) in known for c in expected) and np.uint64(12345) not in known


def test_filters_are_as_large_as_their_codes_need(spark):
    codes = np.random.default_rng(6).integers(0, 2**63, 3000)
    for n in (0, 1, 3000):
        known = words.CodeFilter(spark.createDataFrame([(int(c),) for c in codes[:n]], "code long"))
        assert known.bits.nbytes <= 16 * max(n, 1) and known.has(codes[:n].astype(np.uint64)).all()
        others = np.random.default_rng(7).integers(0, 2**63, 100_000).astype(np.uint64)
        assert known.has(others).mean() < 0.002


@pytest.fixture(scope="module")
def tree(spark):
    texts = made_up_texts(3)
    frame = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    return texts, suffix_tree.SuffixTree(frame)


def test_next_words_add_up_to_one(tree):
    """After any context, known words, the end and one unknown word share the whole probability."""
    texts, model = tree
    terms = {r["code"]: (r["term"], r["weight"] or 0.0) for r in model.terms.collect()}
    codes, counts = suffix_tree.tokens(pa.array(texts))
    vocabulary = np.unique(codes)
    assert model.longest == suffix_tree.CONTEXT + 1 and len(terms) > len(vocabulary) + 50

    def log_probability(tokens):
        total = 0.0
        for size in range(1, model.longest + 1):
            _, runs = words.runs_of(np.array(tokens, np.uint64), np.array([len(tokens)]), size)
            found = [terms.get(c, (model.unknown if size == 1 else 0.0, 0.0)) for c in runs.view(np.int64).tolist()]
            total += sum(term for term, _ in found)
            if found:  # nothing follows the last run yet
                total -= found[-1][1]
        return total

    unknown = np.uint64(99)
    begins = np.cumsum(counts) - counts
    for start, n in [(begins[i], counts[i]) for i in range(6, 40)]:
        before = codes[start : start + min(n - 1, 3)].tolist()
        base = log_probability(before) if before else 0.0
        following = [math.exp(log_probability([*before, w]) - base) for w in [*vocabulary.tolist(), unknown]]
        assert math.isclose(sum(following), 1, rel_tol=1e-6)


@pytest.mark.parametrize("head", [1 << 20, 16, 0])
def test_scores_match_brute_force(spark, tree, monkeypatch, head):
    monkeypatch.setattr(suffix_tree, "HEAD", head)
    texts, model = tree
    rows = [(i, t) for i, t in enumerate([*texts, "never seen words", texts[20]])] + [(None, "the"), (3, "of")]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, score int").repartition(4)
    got = suffix_tree.score_documents(frame, model).collect()
    cut = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", lower(t)), None]
    seen = collections.Counter(w for t in texts for w in cut(t))
    total = sum(seen.values())
    assert model.tokens == total and len(got) == len(rows)
    root = lambda t: sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in cut(t))
    key = lambda x: tuple(-1 if v is None else v for v in x)
    expected = sorted(((i, len(cut(t)), sum(seen[w] > 0 for w in cut(t)), round(root(t), 6)) for i, t in rows), key=key)
    assert sorted(((r["doc_id"], r["n_tokens"], r["n_known"], round(r["root_score"], 6)) for r in got), key=key) == expected
    assert sum(r["score"] for r in got) > sum(r["root_score"] for r in got)


def test_looked_up_codes_travel_in_one_row_for_each_range():
    codes = np.random.default_rng(8).integers(0, 2**64, 5000, np.uint64)
    texts, places = np.arange(5000, dtype=np.uint32), {}
    for some in (slice(None), slice(0, 5000, 2)):  # two blocks with common codes
        rows = suffix_tree._by_range(codes[some], texts[some], 7, 12).to_pylist()
        assert [r["part"] for r in rows] == list(range(12))
        sent = {(c, t): r["part"] for r in rows for c, t in zip(np.frombuffer(r["codes"], np.uint64).tolist(), np.frombuffer(r["more"], np.uint32).tolist(), strict=True)}
        assert sent.keys() == set(zip(codes[some].tolist(), texts[some].tolist(), strict=True))
        places = places or sent
        assert sent.items() <= places.items()


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert suffix_tree.score_documents(docs, suffix_tree.SuffixTree(docs.select("text"))).count() == 0
    assert collocations.collocations(docs).count() == 0
    assert ranked_search.search_documents(docs, items).count() == 0
    assert ranked_search.search_documents(docs.union(spark.createDataFrame([(1, "a", "x")])), items.limit(0)).count() == 0


def expected_phrases(rows, least, share, top):
    of_lang, f = collections.Counter(), collections.Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            w = re.findall(r"[^\x20\x09]+", piece)
            of_lang[lang] += len(w)
            f.update((lang, tuple(w[i : i + k])) for k in (1, 2, 3) for i in range(len(w) - k + 1))
    candidates = {k: a for k, a in f.items() if a >= least and len(k[1]) > 1}
    inside = {(lang, q) for (lang, p), a in candidates.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= share * f[lang, q]}
    ranked = collections.defaultdict(list)
    for (lang, p), a in candidates.items():
        if (lang, p) not in inside:
            score, k = min((10**6 * a * a // (f[lang, p[:k]] * f[lang, p[k:]]), k) for k in range(1, len(p)))
            ranked[lang].append((-score, -a, " ".join(p).encode(), f[lang, p[:k]], f[lang, p[k:]]))
    return sorted((lang, i, p.decode(), -a, left, right, of_lang[lang], -s) for lang, x in ranked.items() for i, (s, a, p, left, right) in enumerate(sorted(x)[:top], 1))


@pytest.mark.parametrize("part, top", [(1_000_000, 2000), (40, 25)])
def test_collocations_match_brute_force(spark, monkeypatch, part, top):
    monkeypatch.setattr(collocations, "PART_PHRASES", part)
    rng = random.Random(4)
    rows = [(rng.choice(["en", "en", "en", "de", None, "und"]), t) for t in made_up_texts(5, 500)]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(5)
    got = sorted(tuple(r) for r in collocations.collocations(frame, top=top).collect())
    assert got == expected_phrases(rows, 10, 50, top) and len(got) > 50


def test_large_tries_find_every_phrase():
    rng = np.random.default_rng(7)
    codes = np.unique(rng.integers(1, 1 << 60, 3000).astype(np.uint64))
    phrases = np.unique(codes[rng.integers(0, len(codes), (60_000, 3)) * rng.integers(0, 2, (60_000, 3)) % len(codes)], axis=0)
    trie = collocations.PhraseTrie(phrases, np.arange(len(phrases)))
    sums = np.zeros(len(phrases), np.int64)
    trie.count(phrases.ravel(), np.full(len(phrases), 3), sums)
    wanted = {tuple(p[p != 0].tolist()) for p in phrases}
    inner = [tuple(p[k : k + n].tolist()) for p in phrases for k in range(3) for n in range(1, 4 - k)]
    assert sums.sum() == sum(run in wanted for run in inner) and sums.min() >= 1


def expected_documents(docs, items, top=10):
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(t))
    docs = [(i, collections.Counter(cut(t))) for i, t in docs]
    n_docs, total = sum(1 for _, c in docs if c), sum(sum(c.values()) for _, c in docs)
    df, out = collections.Counter(w for _, c in docs for w in c), []
    for item, text in items:
        scores = []
        for i, c in docs:
            m = 10 + 90 * sum(c.values()) * n_docs // total
            weight = lambda w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1)))
            score = sum(weight(w) * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in set(cut(text)) if w in c)
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("size, part", [(8192, 1 << 20), (20, 500)])
def test_ranked_search_matches_brute_force(spark, monkeypatch, size, part):
    monkeypatch.setattr(ranked_search, "RANGE", size)
    monkeypatch.setattr(ranked_search, "PART_BYTES", part)
    texts = made_up_texts(8, 300)
    docs = list(enumerate(texts + [texts[30]] * 40))
    random.Random(9).shuffle(docs)
    items = [(i, t) for i, t in enumerate(made_up_texts(10, 30))] + [(70, "the"), (71, "nowhere"), (72, texts[30])]
    frame = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, score int").repartition(3)
    got = ranked_search.search_documents(frame, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(tuple(r) for r in got.collect()) == expected_documents(docs, items)
