"""Collocations: phrases of two or three words that occur together far more often than apart.

1. Candidates. Codes of words, then of pairs of frequent words, then of runs of three words whose pairs are
   both frequent, are counted level by level. A phrase can't be more frequent than its parts, so no
   frequent phrase is lost.
2. Exact counts. The candidates become double-array tries, which are broadcast in parts of at most
   ``PART_PHRASES`` phrases. NumPy moves the states of all text positions at once, one symbol at a time,
   and counts the accepting states; a task sends one sum per phrase.
3. Scores. A phrase cut in two parts scores 1,000,000 a^2 / (l r), with its own count a and those of its
   parts; its lowest-scoring cut counts. A pair is dropped if a longer candidate holds it in at least
   ``SHARE`` percent of its occurrences.

Everything is counted per language; texts without one are the language ``und``. Words end at blanks and
tabs, and phrases don't cross ``.,;:!?`` or a line end. A-Z are lower-cased. Null texts hold no words.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlens.llm.near_duplicates import mix
from costlens.llm.storage import stored
from costlens.llm.text import ranges, text_slices
from costlens.llm.words import SLICE_BYTES, CodeFilter, CodeTable, Words, byte_set, count_codes, runs_of, text_tags
from costlens.sources.tables import read_table

LEAST = 10
SHARE = 50
TOP = 2000
PART_PHRASES = 1_000_000
_SIGNS = byte_set((10, 13), *[(ord(x), ord(x)) for x in ".,;:!?"])
_SEPARATORS = _SIGNS | byte_set((32, 32), (9, 9))
_COLUMNS = ["code", "first", "second", "third", "pair", "last_pair"]


def _language_codes(langs: pa.Array) -> np.ndarray:
    coded = langs.dictionary_encode()
    return pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)[coded.indices.to_numpy()]


def _words(batch: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words, their codes within their language, and the numbers of words between signs."""
    words = Words(batch.column("text"), _SEPARATORS)
    return words, mix(words.codes ^ np.repeat(_language_codes(batch.column("lang")), words.per_text)), words.breaks(_SIGNS)


def _runs(batch: pa.RecordBatch, size: int, known) -> np.ndarray:
    """Codes of all words, or tagged ones of the runs of ``size`` words whose shorter runs pass ``known``."""
    words, codes, counts = _words(batch)
    if size == 1:
        return codes
    at, runs = runs_of(codes, counts, size)
    begins, inner = runs_of(codes, counts, size - 1)
    may = np.zeros(len(codes), bool)
    may[begins] = known.value.has(inner)
    may = may[at] & may[at + 1]
    return runs[may] | text_tags(codes, words.per_text)[at[may]]


def _candidates(batches, wanted):
    """Phrases that pass the filters of their size: codes of the phrase and its parts, and its text.

    The second filter knows one text for each phrase, so that few others send the same phrase.
    """
    for batch in text_slices(batches, "text", SLICE_BYTES):
        words, codes, counts = _words(batch)
        owner, tags = np.repeat(np.arange(batch.num_rows), words.per_text), text_tags(codes, words.per_text)
        pairs = np.zeros(len(codes), np.uint64)
        begins, inner = runs_of(codes, counts, 2)
        pairs[begins] = inner
        for size, (known, sources) in enumerate(wanted, 2):
            at, runs = runs_of(codes, counts, size)
            found = np.flatnonzero(known.value.has(runs))
            found = found[sources.value.has(mix(runs[found] | tags[at[found]]))]
            _, first = np.unique(runs[found], return_index=True)
            at, runs = at[found[first]], runs[found[first]]
            nothing = np.zeros(len(at), np.uint64)
            third, last = (codes[at + 2], pairs[at + 1]) if size == 3 else (nothing, nothing)
            numbers = [runs, codes[at], codes[at + 1], third, pairs[at], last]
            text = pc.binary_join_element_wise(*[words.strings(at + k) for k in range(size)], " ")
            columns = [*(pa.array(x.view(np.int64)) for x in numbers), batch.column("lang").take(pa.array(owner[at])), text]
            yield pa.RecordBatch.from_arrays(columns, [*_COLUMNS, "lang", "phrase"])


class PhraseTrie:
    """A double-array trie of phrases given as rows of up to three word codes, 0 after the last word.

    A word is a number in the trie's vocabulary, written in ``digits`` bytes. State s has a child for the
    byte b at ``base[s] + b`` if ``check`` names s there.
    """

    def __init__(self, phrases: np.ndarray, codes: np.ndarray):
        vocabulary = np.unique(phrases[phrases != 0])
        self.vocabulary = CodeTable(vocabulary)
        self.digits = max(1, -(-len(vocabulary).bit_length() // 8))
        number = np.searchsorted(vocabulary, phrases)
        node, count, edges, ends = np.zeros(len(phrases), np.int64), 1, [], np.zeros(len(phrases), np.int64)
        for word in range(phrases.shape[1]):
            alive = np.flatnonzero(phrases[:, word])
            for digit in range(self.digits):
                edge, child = np.unique(node[alive] << 8 | (number[alive, word] >> 8 * digit & 255), return_inverse=True)
                edges.append(edge)
                node[alive] = count + child
                count += len(edge)
            ends[alive] = node[alive]
        edges = np.concatenate(edges) if edges else np.empty(0, np.int64)
        parent, symbol = edges >> 8, edges & 255
        base, size = self._bases(parent, symbol, count)
        place = np.concatenate([[0], base[parent] + symbol + 1])  # the root's place is 0
        self.base, self.check, self.phrase = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
        self.base[place] = base + 1
        self.check[place[1:]] = place[parent]
        self.phrase[place[ends]] = np.arange(len(phrases))
        self.codes = codes

    def _bases(self, parent: np.ndarray, symbol: np.ndarray, nodes: int) -> tuple[np.ndarray, int]:
        """Offsets at which the children of all nodes fall on different places, and the array's size.

        Nodes with most children come first. All open nodes try a random offset at once; those that
        meet a taken place, or a node before them, try again, and the array grows if few succeed.
        """
        degree = np.bincount(parent, minlength=nodes)
        first = np.cumsum(degree) - degree
        room, base, rng = 2 * len(parent) + 1024, np.zeros(nodes, np.int64), np.random.default_rng(3)
        taken = np.zeros(room, bool)
        open_ = np.argsort(-degree, kind="stable")[: np.count_nonzero(degree > 1)]
        while len(open_):
            batch = open_[: max(64, len(open_) // 4)]
            tried = rng.integers(0, room - 256, len(batch))
            places = np.repeat(tried, degree[batch]) + symbol[ranges(first[batch], degree[batch])]
            free = ~taken[places]
            _, earliest = np.unique(places, return_index=True)
            alone = np.zeros(len(places), bool)
            alone[earliest] = True
            starts = np.cumsum(degree[batch]) - degree[batch]
            fits = np.logical_and.reduceat(free & alone, starts)
            base[batch[fits]] = tried[fits]
            taken[places[np.repeat(fits, degree[batch])]] = True
            open_ = np.concatenate([batch[~fits], open_[len(batch) :]])
            if fits.mean() < 0.05:
                room += room // 4
                taken = np.append(taken, np.zeros(room - len(taken), bool))
        single = np.flatnonzero(degree == 1)
        places = np.flatnonzero(np.append(taken, np.zeros(len(single), bool)) == 0)[: len(single)]
        base[single] = places - symbol[first[single]]
        return base, int(max(len(taken), places.max(initial=0) + 1)) + 257

    def count(self, codes: np.ndarray, counts: np.ndarray, sums: np.ndarray) -> None:
        """Add to ``sums`` how often each phrase occurs."""
        number, known = self.vocabulary.find(codes)
        left = np.repeat(np.cumsum(counts), counts) - np.arange(len(codes))
        at, state = np.flatnonzero(known), np.zeros(np.count_nonzero(known), np.int64)
        for word in range(3):
            for digit in range(self.digits):
                after = self.base[state] + (number[at + word] >> 8 * digit & 255)
                alive = self.check[after] == state
                at, state = at[alive], after[alive]
            found = self.phrase[state]
            sums += np.bincount(found[found >= 0], minlength=len(sums))
            more = left[at] > word + 1
            at, state = at[more], state[more]
            more = known[at + word + 1]
            at, state = at[more], state[more]


def _trie_counts(batches, trie, languages):
    sums, words_of = np.zeros(len(trie.value.codes), np.int64), {}
    for batch in text_slices(batches, "text", SLICE_BYTES):
        words, codes, counts = _words(batch)
        trie.value.count(codes, counts, sums)
        if languages:
            langs, where = np.unique(_language_codes(batch.column("lang")), return_inverse=True)
            for lang, n in zip(langs.tolist(), np.bincount(where, words.per_text, len(langs)).astype(int).tolist(), strict=True):
                words_of[lang] = words_of.get(lang, 0) + n
    codes = np.concatenate([trie.value.codes[sums > 0], np.array(list(words_of), np.uint64)])
    n = np.concatenate([sums[sums > 0], np.array(list(words_of.values()), np.int64)])
    yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(n)], ["code", "n"])


def _built_trie(phrases: DataFrame) -> PhraseTrie:
    table = phrases.select(*_COLUMNS[:4]).toArrow()
    codes, *words = (table[c].to_numpy().view(np.uint64) for c in _COLUMNS[:4])
    return PhraseTrie(np.stack(words, axis=1), codes)


def count_phrases(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """``code, n``: exact counts of ``phrases`` (``code, first, second, third``) and of all words per language."""
    spark = texts.sparkSession
    parts = 1 + phrases.count() // PART_PHRASES
    counts = None
    for part in range(parts):  # each part is counted and stored before the next one is built
        trie = spark.sparkContext.broadcast(_built_trie(phrases.where(F.pmod(F.xxhash64("first"), F.lit(parts)) == part)))
        found = stored(texts.mapInArrow(partial(_trie_counts, trie=trie, languages=part == 0), "code long, n long").groupBy("code").agg(F.sum("n").alias("n")))
        trie.unpersist()
        counts = found if counts is None else counts.unionAll(found)
    return counts


def collocations(docs: DataFrame, *, text: str = "text", lang: str = "lang", least: int = LEAST, share: int = SHARE, top: int = TOP) -> DataFrame:
    """Each language's ``top`` phrases: ``lang, rank, phrase, a, l, r, n, score``.

    Ties go to the more frequent phrase, then to the smaller one in UTF-8 order.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text")).where("text is not null")
    broadcast = spark.sparkContext.broadcast
    known, wanted = broadcast(CodeFilter(count_codes(texts, partial(_runs, size=1, known=None), least))), []
    for size in (2, 3):
        counted = stored(count_codes(texts, partial(_runs, size=size, known=known), least, tagged=True))
        known = broadcast(CodeFilter(counted))
        wanted.append((known, broadcast(CodeFilter(counted, "source"))))
    found = texts.mapInArrow(partial(_candidates, wanted=wanted), ", ".join(f"{c} long" for c in _COLUMNS) + ", lang string, phrase string")
    phrases = stored(found.dropDuplicates(["code"]))
    words = phrases.select(F.explode(F.array("first", "second", "third")).alias("code")).where("code <> 0").distinct()
    wanted = phrases.select(*_COLUMNS[:4]).unionAll(words.select("code", F.col("code").alias("first"), F.lit(0).cast("long"), F.lit(0).cast("long")))
    counts = count_phrases(texts, stored(wanted))

    phrases = phrases.join(counts.withColumnRenamed("n", "a"), "code").where(F.col("a") >= least)
    inside = phrases.where("third <> 0").select(F.explode(F.array("pair", "last_pair")).alias("code"), "a")
    inside = inside.groupBy("code").agg(F.max("a").alias("longer"))
    phrases = phrases.join(inside, "code", "left").where(F.col("third").cast("boolean") | F.col("longer").isNull() | (F.lit(100) * F.col("longer") < F.lit(share) * F.col("a")))
    cut = lambda k, left, right: F.struct(F.lit(k).alias("k"), F.col(left).alias("left"), F.col(right).alias("right"))
    cuts = F.when(F.col("third") == 0, F.array(cut(1, "first", "second"))).otherwise(F.array(cut(1, "first", "last_pair"), cut(2, "pair", "third")))
    cuts = phrases.select("code", "lang", "phrase", "a", F.inline(cuts))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select(F.col("code").alias(side), F.col("n").alias(name)), side)
    exact = lambda name: F.col(name).cast("decimal(15,0)")
    cuts = cuts.withColumns({"over": F.lit(1_000_000).cast("decimal(7,0)") * (exact("a") * exact("a")), "under": exact("l") * exact("r")})
    cuts = cuts.withColumn("score", F.expr("over div under"))
    best = cuts.groupBy("code", "lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("best")).select("lang", "phrase", "a", "best.l", "best.r", "best.score")

    # First the best of each part of a language, then of the language.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    best = best.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(parts)))
    for keys in (["lang", "part"], ["lang"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= top)
    langs = texts.select("lang").distinct()
    totals = langs.mapInArrow(_named_languages, "lang string, code long").join(counts, "code").select("lang", "n")
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def _named_languages(batches):
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(_language_codes(batch.column("lang")).view(np.int64))], ["lang", "code"])


def frequent_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The strongest collocations of every language in the documents."""
    return collocations(read_table(spark, base_dir, "documents").select("lang", "text"))
