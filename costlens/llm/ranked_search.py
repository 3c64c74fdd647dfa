"""Ranked lexical search: the best documents for each of many items, by K2-treaps.

The search terms and a range of documents span a grid, in which a posting is a point with an impact: its
part of the document's score before the term's weight. A K2-treap halves the grid in both directions
down to single points. It keeps only cells that hold points, as four bits for the occupied quarters of each
cell, and each cell's largest impact.

A search goes down the document ranges, for ``ITEMS_AT_ONCE`` items together. Each of an item's terms follows its row's
path through the cells of a range, and the sum of its cells' impacts bounds the score of every document
there. The most promising ranges are opened first. Ranges that can't reach an item's ``TOP`` documents any
more are left closed, so the result is exact. Each range of ``RANGE`` documents is searched where it was read,
and only its best documents are shuffled.

Scores are integers. With N documents that hold a term, L terms in them, n terms in the document, df
documents with the term and tf occurrences, a term adds w * ((10^9 tf) div (1000 tf + 8 m)), where
w = floor(1000 ln((2N + 2) / (2 df + 1))) and m = 10 + (90 n N) div L. Terms are runs of ASCII letters, digits
and all other characters beyond ASCII; only A-Z are lower-cased.

Items are searched in parts of bounded size, each in its own pass. An item without terms, or whose terms no
document holds, finds nothing; repeated items are answered once per row. Equal scores rank by doc_id;
documents without one are left out.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlens.llm.storage import stored
from costlens.llm.text import ranges, text_slices
from costlens.llm.words import SLICE_BYTES, Words, byte_set
from costlens.sources.tables import read_table

TOP = 10
RANGE = 8192
DIVE = 8
ITEMS_AT_ONCE = 16
PART_BYTES = 1 << 20
_SEPARATORS = byte_set((0, 47), (58, 64), (91, 96), (123, 127))
_BITS = np.array([bin(x).count("1") for x in range(16)])


def postings(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, term (as positions) and number of occurrences of all ``terms``, and all words per text."""
    words = Words(texts, _SEPARATORS)
    at = np.minimum(np.searchsorted(terms, words.codes), len(terms) - 1)
    found = terms[at] == words.codes
    owner = np.repeat(np.arange(len(texts)), words.per_text)
    pairs, tf = np.unique(owner[found] * len(terms) + at[found], return_counts=True)
    return pairs // len(terms), pairs % len(terms), tf, words.per_text


class Treap:
    """Points (row, column, impact) of a square grid as a compressed quadtree of largest impacts."""

    def __init__(self, row: np.ndarray, column: np.ndarray, impact: np.ndarray):
        self.levels = max(1, int(max(row.max(initial=0), column.max(initial=0))).bit_length())
        code = np.zeros(len(row), np.int64)
        for bit in range(self.levels):  # the quarters on the way to a point, two bits each
            code |= (column >> bit & 1) << 2 * bit | (row >> bit & 1) << 2 * bit + 1
        order = np.argsort(code)
        code, impact = code[order], impact[order].astype(np.int32)
        quarters, largest = [np.zeros(len(code), np.uint8)], [impact]
        while len(quarters) <= self.levels:
            parent = code >> 2
            first = np.flatnonzero(np.concatenate([[True], parent[1:] != parent[:-1]]))
            quarters.append(np.bitwise_or.reduceat(np.left_shift(1, code & 3), first).astype(np.uint8))
            impact = np.maximum.reduceat(impact, first)
            largest.append(impact)
            code = parent[first]
        self.quarters, self.largest = (np.concatenate(x[::-1]) for x in (quarters, largest))
        self.child = 1 + np.cumsum(_BITS[self.quarters]) - _BITS[self.quarters]

    def children(self, cells: np.ndarray, quarter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which cells have this quarter, and its cell."""
        mask = self.quarters[cells]
        has = (mask >> quarter & 1).astype(bool)
        return has, self.child[cells[has]] + _BITS[mask[has] & (1 << quarter[has]) - 1]


class Ranges:
    """Document ranges waiting for some items: their cells of all terms, one range after another."""

    def __init__(self, item, level, start, bound, size, cell, term):
        self.item, self.level, self.start, self.bound, self.size, self.cell, self.term = item, level, start, bound, size, cell, term

    def where(self, which: np.ndarray) -> Ranges:
        inner = np.repeat(which, self.size)
        return Ranges(*(x[which] for x in (self.item, self.level, self.start, self.bound, self.size)), self.cell[inner], self.term[inner])

    def __add__(self, other: Ranges) -> Ranges:
        return Ranges(*(np.concatenate([a, b]) for a, b in zip(vars(self).values(), vars(other).values(), strict=True)))


def _rank_in_item(item: np.ndarray, score: np.ndarray, then: np.ndarray) -> np.ndarray:
    """Positions from 0 within each item by descending score, then by ascending ``then``."""
    order = np.lexsort((then, -score, item))
    sizes = np.bincount(item)
    rank = np.empty(len(item), np.int64)
    rank[order] = ranges(np.zeros(len(sizes), np.int64), sizes)
    return rank


def search(treap: Treap, items: np.ndarray, rows: np.ndarray, weights: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Item, column and score of the ``top`` columns of every item.

    Entry i says that item ``items[i]``, in ascending order, asks for row ``rows[i]`` with this weight.
    """
    names, size = np.unique(items, return_counts=True)
    zero = np.zeros(len(names), np.int64)
    waiting = Ranges(names, zero, zero, np.full(len(names), np.inf), size, np.zeros(len(items), np.int64), np.arange(len(items)))
    found_item, found_start, found_score = zero[:0], zero[:0], np.empty(0)
    least, least_start = np.zeros(items.max(initial=0) + 1), np.full(items.max(initial=0) + 1, -1)
    width, steps = DIVE, 0
    while len(waiting.item):
        chosen = _rank_in_item(waiting.item, waiting.bound, waiting.start) < width
        opened, waiting = waiting.where(chosen), waiting.where(~chosen)
        owner = np.repeat(np.arange(len(opened.item)), opened.size)
        bit = treap.levels - 1 - opened.level
        upper = rows[opened.term] >> bit[owner] & 1
        for half in (0, 1):
            has, cell = treap.children(opened.cell, 2 * upper + half)
            of, term = owner[has], opened.term[has]
            bound = np.bincount(of, weights[term] * treap.largest[cell].astype(np.int64), len(opened.item))  # whole numbers below 2^53
            size = np.bincount(of, minlength=len(opened.item))
            new = Ranges(opened.item, opened.level + 1, opened.start + (half << bit), bound, size, cell, term).where(size > 0)
            done = new.level == treap.levels
            found_item, found_start, found_score = (
                np.concatenate(x) for x in ((found_item, new.item[done]), (found_start, new.start[done]), (found_score, new.bound[done]))
            )
            waiting += new.where(~done)
        rank = _rank_in_item(found_item, found_score, found_start)
        last = rank == top - 1
        least[found_item[last]], least_start[found_item[last]] = found_score[last], found_start[last]
        found_item, found_start, found_score = (x[rank < top] for x in (found_item, found_start, found_score))
        open_ = (waiting.bound > least[waiting.item]) | (waiting.bound == least[waiting.item]) & (waiting.start < least_start[waiting.item])
        waiting = waiting.where(open_)
        steps += 1
        width *= 1 if steps < treap.levels else 2
    return found_item, found_start, found_score.astype(np.int64)


def _statistics(batches, terms, whole):
    """Documents per term; under -1 the number of documents with any term, under -2 that of all terms."""
    df, n, total = np.zeros(len(terms.value), np.int64), 0, 0
    for batch in text_slices(batches, "text", SLICE_BYTES):
        _, term, _, per_text = postings(batch.column("text"), terms.value)
        df += np.bincount(term, minlength=len(df))
        n, total = n + np.count_nonzero(per_text), total + int(per_text.sum())
    some = np.flatnonzero(df)
    names, sums = (np.append(some, [-1, -2]), np.append(df[some], [n, total])) if whole else (some, df[some])
    yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(sums)], ["term", "n"])


def _best_in_ranges(batches, query, top):
    terms, row_of, items, rows, weights, n_docs, total = query.value
    held, docs = [], 0

    def found():
        ids = np.concatenate([x[0] for x in held])
        begins = np.cumsum([0, *(len(x[0]) for x in held)])
        column = np.concatenate([x[1] + b for x, b in zip(held, begins[:-1], strict=True)])
        row, impact = (np.concatenate([x[k] for x in held]) for k in (2, 3))
        order = np.argsort(ids, kind="stable")  # columns in the order of doc_id
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        treap = Treap(row, place[column], impact) if len(row) else None
        bounds = np.searchsorted(items, np.arange(0, items[-1] + 1 + ITEMS_AT_ONCE, ITEMS_AT_ONCE))
        parts = [search(treap, items[a:b], rows[a:b], weights[a:b], top) for a, b in zip(bounds[:-1], bounds[1:], strict=True) if a < b and treap]
        result = [np.concatenate(x) for x in zip(*parts, strict=True)] if parts else [order[:0]] * 3
        return pa.RecordBatch.from_arrays([pa.array(result[0]), pa.array(ids[order][result[1]]), pa.array(result[2])], ["item", "doc_id", "score"])

    for batch in text_slices(batches, "text", SLICE_BYTES):
        text, term, tf, per_text = postings(batch.column("text"), terms)
        middle = 10 + 90 * per_text * n_docs // max(total, 1)
        held.append((batch.column("doc_id").to_numpy(), text, row_of[term], 1_000_000_000 * tf // (1000 * tf + 8 * middle[text])))
        docs += batch.num_rows
        if docs >= RANGE:
            yield found()
            held, docs = [], 0
    if held:
        yield found()


def search_documents(
    docs: DataFrame, items: DataFrame, *, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text", top: int = TOP
) -> DataFrame:
    """``item_id, rank, doc_id, score`` of every item's ``top`` documents with a score above 0."""
    spark = docs.sparkSession
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    asked = items.select(F.col(item_id).alias("item_id"), F.col(text).alias("text")).where("text is not null")
    asked = stored(asked.withColumn("item", F.monotonically_increasing_id()))
    parts = 1 + (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES
    best, n_docs, total = None, 0, 0
    for part in range(parts):
        table = asked.where(F.pmod(F.xxhash64("item"), F.lit(parts)) == part).select("item", "text").toArrow()
        words = Words(table["text"].combine_chunks(), _SEPARATORS)
        terms = np.unique(words.codes)
        if not len(terms):
            continue
        owner = np.repeat(np.arange(len(table)), words.per_text)
        asks = np.unique(owner * len(terms) + np.searchsorted(terms, words.codes))
        known = spark.sparkContext.broadcast(terms)
        counts = texts.mapInArrow(partial(_statistics, terms=known, whole=best is None), "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
        counts = {r["term"]: r["n"] for r in counts.collect()}  # one row per term of this part
        if best is None:
            n_docs, total = counts.pop(-1), counts.pop(-2)
        df = np.array([counts.get(k, 0) for k in range(len(terms))])
        weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * df + 1))).astype(np.int64)
        row_of = np.argsort(np.argsort(df, kind="stable"))  # by frequency, so that cells join terms that are alike
        item, term = asks // len(terms), asks % len(terms)
        query = spark.sparkContext.broadcast((terms, row_of, item, row_of[term], weights[term], n_docs, total))
        found = stored(texts.where("doc_id is not null").mapInArrow(partial(_best_in_ranges, query=query, top=top), "item long, doc_id long, score long"))
        numbers = spark.createDataFrame(pa.table({"item": pa.array(np.arange(len(table))), "asked": table["item"]}))
        found = found.join(F.broadcast(numbers), "item").select(F.col("asked").alias("item"), "doc_id", "score")
        best = found if best is None else best.unionAll(found)
    if best is None:
        return asked.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc("doc_id"))
    ranked = best.where("score > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(asked.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return search_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
