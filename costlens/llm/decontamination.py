"""Benchmark decontamination: find short test items inside long documents.

An item is found when a document contains at least ``threshold`` of the item's distinct five-word
shingles. A MinHash signature of a whole long document says nothing about a short item, so the
search is partitioned by size: items of 2^(c-1) to 2^c shingles are compared with consecutive
document blocks of 2^c shingles. Each of ``HASHES`` functions then hits an item that is present
with probability 0.3 or more, however the item is spread over blocks, and a document misses a
contained item with probability below 1e-5. Every hit is verified by the exact containment in the
whole document.

Documents are only read, never shuffled. The items' index is broadcast in parts of bounded size,
so a larger benchmark means more passes and not more memory.

An item of two to four words is found wherever a document has these words in a row. A single word
says nothing about where it comes from, so an item of one word matches only a document that consists
of just that word. Null or empty texts, on either side, have no shingles and match nothing. Repeated
items and documents are reported once per row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlens.llm.storage import stored
from costlens.llm.text import ranges, text_slices, word_hashes, word_runs, word_shingles
from costlens.sources.tables import read_table

THRESHOLD = 0.8
HASHES = 32
PART_BYTES = 16 << 20
_MULTIPLIERS = np.random.default_rng(11).integers(1 << 62, (1 << 63) - 1, HASHES, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)


class ItemIndex:
    """MinHash values of benchmark items by size class, with their exact shingle sets."""

    def __init__(self, texts: list[str], threshold: float):
        words, n_words = word_hashes(pa.array(texts, pa.string()))
        hashes, counts = word_shingles(words, n_words)
        ends = np.cumsum(counts)
        self.threshold = threshold
        self.items = [np.unique(hashes[e - n : e]) for e, n in zip(ends, counts, strict=True)]
        self.short = {}
        for size in (2, 3, 4):
            members = np.flatnonzero(n_words == size)
            if len(members):
                runs = word_runs(words, n_words, size)[0][(np.cumsum(np.maximum(n_words - size + 1, 0)) - 1)[members]]
                order = np.argsort(runs)
                known = np.zeros(1 << 20, bool)
                known[runs & np.uint64(0xFFFFF)] = True
                self.short[size] = known, runs[order], members[order]
        sizes = np.array([0 if 2 <= n <= 4 else len(x) for x, n in zip(self.items, n_words, strict=True)], int)
        self.classes = {}
        for level in sorted({int(n - 1).bit_length() for n in sizes if n}):
            members = [i for i, n in enumerate(sizes) if n and int(n - 1).bit_length() == level]
            minima = np.array([[(self.items[i] * m).min() for m in _MULTIPLIERS] for i in members])
            known = np.zeros(1 << 20, bool)
            known[(minima & np.uint64(0xFFFFF)).ravel()] = True
            order = np.argsort(minima, axis=0)
            self.classes[level] = (known, np.take_along_axis(minima, order, 0), np.array(members)[order])

    def search(self, texts: pa.Array) -> list[tuple[int, int, int]]:
        """(text position, item position, shared shingles) of every contained item."""
        words, n_words = word_hashes(texts)
        hits = self._search_short(words, n_words)
        hashes, counts = word_shingles(words, n_words)
        if not len(hashes) or not self.classes:
            return hits
        found: set[tuple[int, int]] = set()
        starts = np.cumsum(counts) - counts
        for k, multiplier in enumerate(_MULTIPLIERS):
            level, minima, blocks, first = 0, hashes * multiplier, counts, starts
            for wanted, (known, values, members) in self.classes.items():
                if wanted > level:  # blocks of the next sizes are unions of these blocks
                    step = 1 << (wanted - level)
                    merged = -(-blocks // step)
                    at = ranges(np.zeros(len(merged), int), merged) * step + np.repeat(first, merged)
                    minima, blocks, level = np.minimum.reduceat(minima, at), merged, wanted
                    first = np.cumsum(blocks) - blocks
                maybe = np.flatnonzero(known[minima & np.uint64(0xFFFFF)])
                low = np.searchsorted(values[:, k], minima[maybe], "left")
                n = np.searchsorted(values[:, k], minima[maybe], "right") - low
                document = np.searchsorted(first + blocks, np.repeat(maybe, n), "right")
                found.update(zip(document.tolist(), members[ranges(low, n), k].tolist(), strict=True))
        sets = {}
        for text, item in sorted(found):
            if text not in sets:
                sets = {text: np.unique(hashes[starts[text] : starts[text] + counts[text]])}
            shared = len(np.intersect1d(self.items[item], sets[text], assume_unique=True))
            if shared >= self.threshold * len(self.items[item]) - 1e-9:
                hits.append((text, item, shared))
        return hits

    def _search_short(self, words: np.ndarray, n_words: np.ndarray) -> list[tuple[int, int, int]]:
        found = set()
        for size, (known, values, members) in self.short.items():
            runs, counts = word_runs(words, n_words, size)
            maybe = np.flatnonzero(known[runs & np.uint64(0xFFFFF)])
            low = np.searchsorted(values, runs[maybe], "left")
            n = np.searchsorted(values, runs[maybe], "right") - low
            document = np.searchsorted(np.cumsum(counts), np.repeat(maybe, n), "right")
            found.update(zip(document.tolist(), members[ranges(low, n)].tolist(), strict=True))
        return [(text, item, 1) for text, item in sorted(found)]


def _item_parts(benchmark: DataFrame, item_id: str, text: str) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of the items in parts of about ``PART_BYTES``."""
    items = benchmark.select(F.col(item_id).alias("item"), F.col(text).alias("text")).where(F.col("text").isNotNull())
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // PART_BYTES
    for part in range(parts if size else 0):
        rows = items.where(F.pmod(F.xxhash64("text", "item"), F.lit(parts)) == part).collect()
        yield [r["item"] for r in rows], [r["text"] for r in rows]


def find_items(
    docs: DataFrame, benchmark: DataFrame, *, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text", threshold: float = THRESHOLD
) -> DataFrame:
    """One row per document and contained item: ``doc_id, item_id, shared, containment``."""
    spark = docs.sparkSession
    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema[doc_id].dataType),
            T.StructField("item_id", benchmark.schema[item_id].dataType),
            T.StructField("shared", T.LongType()),
            T.StructField("containment", T.DoubleType()),
        ]
    )
    found = None
    for ids, texts in _item_parts(benchmark, item_id, text):
        shared_index = spark.sparkContext.broadcast((ids, ItemIndex(texts, threshold)))

        def search(batches, shared_index=shared_index):
            names, index = shared_index.value
            for batch in text_slices(batches, "text"):
                hits = index.search(batch.column("text"))
                documents, items, shared = zip(*hits, strict=True) if hits else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(documents, pa.int64())),
                        pa.array([names[i] for i in items]).cast(item_type),
                        pa.array(shared, pa.int64()),
                        pa.array([n / len(index.items[i]) for i, n in zip(items, shared, strict=True)], pa.float64()),
                    ],
                    ["doc_id", "item_id", "shared", "containment"],
                )

        item_type = pa.string() if isinstance(schema["item_id"].dataType, T.StringType) else pa.int64()
        part = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(search, schema)
        found = part if found is None else found.unionAll(part)
    return spark.createDataFrame([], schema) if found is None else found


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, item_id: str = "item_id", text: str = "text", threshold: float = THRESHOLD
) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns.

    What one part of the benchmark leaves is stored before the next part's turn, so that a task never
    holds more than one part.
    """
    for number, (_, texts) in enumerate(_item_parts(benchmark, item_id, text)):
        docs = stored(docs) if number else docs
        shared_index = docs.sparkSession.sparkContext.broadcast(ItemIndex(texts, threshold))

        def clean(batches, shared_index=shared_index):
            for batch in text_slices(batches, text):
                keep = np.ones(batch.num_rows, bool)
                keep[[hit[0] for hit in shared_index.value.search(batch.column(text))]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def benchmark_leaks(spark, base_dir: str) -> DataFrame:
    """Benchmark items found in the documents: ``doc_id, item_id, shared, containment``."""
    return find_items(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
