"""Language-model scores of documents from a probabilistic suffix tree over words.

The model predicts each word from the longest run of words before it that is a state of the tree. The
root predicts words by their frequency. A longer context becomes a state only if its own next-word
distribution diverges enough from that of the next shorter state: the log likelihood that it gains over
all its occurrences must exceed ``PENALTY`` * ln(N) for every next word that it lists.

A state s lists the words that follow it at least ``LEAST`` times, with (c - ``DISCOUNT``) / n(s), and
leaves the rest to its shorter state, in that state's proportions. Every state's probabilities therefore
add up to one, over all known words, the end of a text and one unknown word.

Because of this form, the log probability of a text is a plain sum over its words and runs of words: a
word adds its root probability, a run that is a state adds the weight it leaves to shorter contexts, and
a run listed by a state adds the difference. What no state lists adds nothing. Scoring is thus a lookup of
runs in the model's terms. The most frequent ``HEAD`` terms are broadcast, so frequent words never meet in
one task. All others are dealt into ranges of codes, one for each task, whatever the size of the model. Every
block of texts sends each task the codes of its range as one packed row and gets one row of sums back.

Texts are split at white space, A-Z lower-cased, and end with one end token. Null texts are empty ones.
Rows are scored one by one, also repeated ones. A row without a doc_id is scored but not learned from.
"""

from __future__ import annotations

from functools import partial
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.llm.near_duplicates import mix
from costlens.llm.storage import scratch, stored
from costlens.llm.text import text_slices
from costlens.llm.words import SLICE_BYTES, CodeFilter, CodeTable, Words, all_runs, byte_set, count_codes, packed_ranges, text_tags
from costlens.sources.tables import read_table

CONTEXT = 3
LEAST = 4
DISCOUNT = 0.5
PENALTY = 0.5
ROOT_EXTRA = 0.1
HEAD = 1 << 16  # their table fits a core's caches
FOLDS = 10
_WHITE = byte_set((32, 32), (9, 13))
_END = np.uint64(0x6A09E667F3BCC909)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words and ends, and their number per text."""
    words = Words(texts, _WHITE)
    ends = np.cumsum(words.per_text)
    return np.insert(words.codes, ends, _END), words.per_text + 1


def _frequent_runs(batch: pa.RecordBatch, size: int, known) -> np.ndarray:
    """Tagged codes of the runs of ``size`` tokens whose two shorter runs pass the filter ``known``."""
    codes, counts = tokens(batch.column("text"))
    (begins, inner), (at, runs) = islice(all_runs(codes, counts, size), size - 2, None)
    may = np.zeros(len(codes), bool)
    may[begins] = known.value.has(inner)
    may = may[at] & may[at + 1]
    return runs[may] | text_tags(codes, counts)[at[may]]


def _listed(batches, wanted):
    """The runs that pass the filters of their size, with their contexts and suffixes.

    The second filter knows one text for each run, so that few others send the same run.
    """
    for batch in text_slices(batches, "text", SLICE_BYTES):
        codes, counts = tokens(batch.column("text"))
        tags, shorter = text_tags(codes, counts), codes
        runs_by_size = islice(all_runs(codes, counts, len(wanted) + 1), 1, None)
        for size, (at, runs), (known, sources) in zip(count(2), runs_by_size, wanted, strict=False):
            kept = np.flatnonzero(known.value.has(runs))
            kept = kept[sources.value.has(mix(runs[kept] | tags[at[kept]]))]
            _, first = np.unique(runs[kept], return_index=True)
            kept = kept[first]
            columns = [x.view(np.int64) for x in (runs[kept], shorter[at[kept]], shorter[at[kept] + 1])]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(kept), size)), *map(pa.array, columns)], ["size", "code", "context", "suffix"])
            shorter = np.zeros(len(codes), np.uint64)
            shorter[at] = runs


class SuffixTree:
    """The terms of a model fitted to ``texts`` (column ``text``): ``code, n, root, weight, term``.

    ``n`` counts occurrences, ``root`` is the log probability of a word in the root and null for runs,
    ``weight`` is what a state leaves to shorter ones before the next word, and ``term`` is all that an
    occurrence adds to the log probability of its text.
    """

    def __init__(self, texts: DataFrame, context: int = CONTEXT, least: int = LEAST, penalty: float = PENALTY):
        with scratch(texts.sparkSession) as keep:
            self._fit(texts, context, least, penalty, keep)

    def _fit(self, texts: DataFrame, context: int, least: int, penalty: float, keep) -> None:
        spark = texts.sparkSession
        share = spark.sparkContext.broadcast
        words = keep(count_codes(texts, lambda batch: tokens(batch.column("text"))[0]))
        total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        mass = total + ROOT_EXTRA * (distinct + 1)
        self.tokens, self.unknown = total, float(np.log(ROOT_EXTRA / mass))
        words = words.withColumn("root", F.log((F.col("n") + ROOT_EXTRA) / mass))
        frequent, known, counted = words.where(F.col("n") >= least), [], []
        frequent_words = share(CodeFilter(frequent))
        for size in range(2, context + 2):
            before = known[-1][0] if known else frequent_words
            counted.append(keep(count_codes(texts, partial(_frequent_runs, size=size, known=before), least, tagged=True)))
            known.append((share(CodeFilter(counted[-1])), share(CodeFilter(counted[-1], "source"))))
        listed = keep(texts.mapInArrow(partial(_listed, wanted=known), "size long, code long, context long, suffix long"))
        for used in (frequent_words, *sum(known, ())):
            used.destroy()  # else every executor keeps its copy on disk

        no_number = F.lit(None).cast("double")
        terms = frequent.select("code", "n", "root", no_number.alias("weight"), F.col("root").alias("term"))
        shorter = frequent.select("code", "n", F.col("root").alias("p"))
        for size, runs in enumerate(counted, 2):
            own = listed.where(F.col("size") == size).select("code", "context", "suffix").distinct()
            runs = runs.select("code", "n").join(own, "code")
            runs = runs.join(shorter.select(F.col("code").alias("suffix"), F.col("p").alias("below")), "suffix")
            runs = runs.join(shorter.select(F.col("code").alias("context"), F.col("n").alias("seen")), "context")
            runs = keep(runs.withColumn("own", F.log((F.col("n") - DISCOUNT) / F.col("seen"))))
            states = runs.groupBy("context").agg(
                F.first("seen").alias("seen"),
                F.count("*").alias("listed"),
                F.sum("n").alias("following"),
                F.sum(F.exp("below")).alias("taken"),
                F.sum(F.col("n") * (F.col("own") - F.col("below"))).alias("gain"),
            )
            left = (F.col("seen") - F.col("following") + DISCOUNT * F.col("listed")) / F.col("seen")
            states = states.withColumn("weight", F.log(left / F.greatest(1 - F.col("taken"), F.lit(1e-12))))
            gain = F.col("gain") + (F.col("seen") - F.col("following")) * F.col("weight")
            states = states.where(gain > penalty * np.log(max(total, 2)) * F.col("listed"))
            runs = keep(runs.join(states.select("context", "weight"), "context", "left"))
            kept = runs.where("weight is not null")
            terms = terms.unionAll(kept.select("context", F.lit(None).cast("long"), no_number, "weight", "weight").distinct())
            term = F.coalesce(F.col("own") - F.col("weight") - F.col("below"), F.lit(0.0))
            terms = terms.unionAll(runs.select("code", "n", no_number, no_number, term))
            # The next level is compared with the probability after the longest state so far.
            shorter = runs.select("code", "n", F.when(F.col("weight").isNull(), F.col("below")).otherwise(F.col("own")).alias("p"))
        terms = terms.groupBy("code").agg(*[f(c).alias(c) for f, c in ((F.max, "n"), (F.max, "root"), (F.max, "weight"), (F.sum, "term"))])
        terms = terms.where("root is not null or term <> 0")
        rare = words.where(F.col("n") < least).select("code", "n", "root", no_number.alias("weight"), F.col("root").alias("term"))
        self.terms = stored(terms.unionAll(rare))
        self.longest, self.runs = context + 1, share(CodeFilter(self.terms.where("root is null")))


class _Head:
    """The terms that occur most often, at most ``HEAD`` of them."""

    def __init__(self, terms: DataFrame):
        size = F.floor(F.log2("n") * 8)  # at most 512 steps
        sizes = terms.groupBy(size.alias("size")).agg(F.count("*").alias("terms"), F.min("n").alias("least")).orderBy(F.desc("size")).collect()
        fits = int(np.searchsorted(np.cumsum([r["terms"] for r in sizes]), HEAD, "right"))
        self.least = least = sizes[fits - 1]["least"] if fits else None
        table = terms.where(F.col("n") >= least if least is not None else F.lit(False)).toArrow()
        codes = table["code"].to_numpy().view(np.uint64)
        self.find = CodeTable(codes).find
        self.root, self.term = (np.append(table[c].fill_null(0.0).to_numpy(), 0.0) for c in ("root", "term"))


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive stretches of ``counts`` values."""
    return np.bincount(np.repeat(np.arange(len(counts)), counts), values, len(counts))


def _by_range(codes: np.ndarray, more: np.ndarray, block: int, parts: int) -> pa.RecordBatch:
    """One packed row for each of ``parts`` ranges of codes, with what belongs to each code."""
    top = (codes >> np.uint64(48)).astype(np.uint16)
    order = np.argsort(top, kind="stable")
    ends = np.searchsorted(top[order].astype(np.int64) * parts >> 16, np.arange(parts + 1))
    some = np.flatnonzero(np.diff(ends))
    bounds = np.append(ends[some], len(codes))
    columns = [pa.array(some.astype(np.int32)), pa.array(np.full(len(some), block)), packed_ranges(codes[order], bounds), packed_ranges(more[order], bounds)]
    return pa.RecordBatch.from_arrays(columns, ["part", "block", "codes", "more"])


def _terms_by_range(batches, parts):
    """The terms as block -1; ``more`` has the root and the term of each code."""
    for batch in batches:
        values = [batch.column(c).fill_null(0.0).to_numpy() for c in ("root", "term")]
        pairs = np.column_stack(values).view(np.complex128).ravel()
        yield _by_range(batch.column("code").to_numpy().view(np.uint64), pairs, -1, parts)


def _score_heads(batches, head, runs, longest, parts):
    """Per block of texts what the broadcast terms add to each text, and all other codes with the texts they are in."""
    block = TaskContext.get().partitionId() << 32
    for batch in text_slices(batches, "text", SLICE_BYTES):
        codes, counts = tokens(batch.column("text"))
        at, found = head.value.find(codes)
        root, score = _sums(np.where(found, head.value.root[at], 0), counts), _sums(np.where(found, head.value.term[at], 0), counts)
        owner = np.repeat(np.arange(len(counts), dtype=np.uint32), counts)
        known = np.bincount(owner[found], minlength=len(counts))
        rest, of = [codes[~found]], [owner[~found]]
        for begins, inner in islice(all_runs(codes, counts, longest), 1, None):
            maybe = runs.value.has(inner)
            begins, inner = begins[maybe], inner[maybe]
            at, found = head.value.find(inner)
            score += np.bincount(owner[begins[found]], head.value.term[at[found]], len(counts))
            rest.append(inner[~found])
            of.append(owner[begins[~found]])
        sent = _by_range(np.concatenate(rest), np.concatenate(of), block, parts)
        texts = pa.StructArray.from_arrays([batch.column("doc_id"), *map(pa.array, (counts, known, root, score))], ["doc_id", "n_tokens", "known", "root", "score"])
        texts = pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts)
        yield sent.append_column("texts", pa.nulls(len(sent), texts.type))
        own = [pa.array([block % parts], pa.int32()), pa.array([block]), *[pa.nulls(1, pa.binary())] * 2, texts]
        yield pa.RecordBatch.from_arrays(own, [*sent.schema.names, "texts"])
        block += 1


def _look_up(batches):
    """Per block the number of known words, their root probabilities and all terms, summed for each text.

    The terms come first, as block -1. Only words have a root probability, which is below zero.
    """
    codes, values, find = [], [], None
    for batch in batches:
        sums = []
        for block, sent, more in zip(*(batch.column(c).to_pylist() for c in ("block", "codes", "more")), strict=True):
            if block < 0:
                codes.append(sent)
                values.append(more)
            elif sent is not None:
                if find is None:
                    find = CodeTable(np.frombuffer(b"".join(codes), np.uint64)).find
                    root, term = np.append(np.frombuffer(b"".join(values)).reshape(-1, 2), [[0, 0]], axis=0).T.copy()
                at, found = find(np.frombuffer(sent, np.uint64))
                at, of = at[found], np.frombuffer(more, np.uint32)[found]
                sums.append(np.stack([np.bincount(of, x) for x in (root[at] < 0, root[at], term[at])]).tobytes())
                continue
            sums.append(None)
        kept = pa.RecordBatch.from_arrays([batch.column("block"), pa.array(sums, pa.binary()), batch.column("texts")], ["block", "sums", "texts"])
        yield kept.filter(pc.greater_equal(kept.column("block"), 0))


def _added_up(block: pa.Table, unknown: float) -> pa.Table:
    """The scores of a block's texts."""
    texts = pc.list_flatten(block["texts"]).combine_chunks()
    doc_id, n, *own = texts.flatten()
    total = np.stack([x.to_numpy().astype(float) for x in own])
    for sums in filter(None, block["sums"].to_pylist()):
        more = np.frombuffer(sums).reshape(3, -1)
        total[:, : more.shape[1]] += more
    known, *scores = total
    scores = [(x + (n.to_numpy() - known) * unknown) / np.log(10) for x in scores]
    return pa.table([doc_id, n, pa.array(known.astype(np.int64)), *map(pa.array, scores)], ["doc_id", "n_tokens", "n_known", "root_score", "score"])


def score_documents(docs: DataFrame, tree: SuffixTree, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_tokens, n_known, root_score, score`` of every row; both scores are log10 probabilities.

    ``root_score`` is the one under the root alone. Columns of ``docs`` with other names are left out.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    head = _Head(tree.terms)
    least, head = head.least, spark.sparkContext.broadcast(head)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind, unknown = dict(rows.dtypes)["doc_id"], tree.unknown
    texts = f"texts array<struct<doc_id: {kind}, n_tokens: long, known: long, root: double, score: double>>"
    packed = "part int, block long, codes binary, more binary"
    sent = rows.mapInArrow(partial(_score_heads, head=head, runs=tree.runs, longest=tree.longest, parts=parts), f"{packed}, {texts}")
    rare = tree.terms if least is None else tree.terms.where(F.col("n") < least)
    rare = rare.select("code", "root", "term").mapInArrow(partial(_terms_by_range, parts=parts), packed)
    sent = sent.unionByName(rare, allowMissingColumns=True).repartitionById(parts, "part").sortWithinPartitions("block")
    sums = sent.mapInArrow(_look_up, f"block long, sums binary, {texts}")
    result = f"doc_id {kind}, n_tokens long, n_known long, root_score double, score double"
    scores = stored(sums.groupBy("block").applyInArrow(lambda block: _added_up(block, unknown), result))
    head.destroy()
    return scores


def held_out(doc_id: str) -> F.Column:
    """Whether a document belongs to the tenth that the model doesn't learn from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's log10 probability under a suffix tree fitted to nine tenths of the documents."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    tree = SuffixTree(docs.where(~held_out("doc_id")).select("text"))
    scores = score_documents(docs, tree)
    return scores.select(
        "doc_id", held_out("doc_id").alias("held_out"), "n_tokens", "n_known", F.lit(tree.tokens).cast("long").alias("train_tokens"), F.col("root_score").alias("base_score"), "score"
    )
