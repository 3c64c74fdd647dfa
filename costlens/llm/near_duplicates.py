"""Near-duplicate documents: ProbMinHash signatures, banding, exact verification.

1. Every document gets a ProbMinHash signature of its five-word shingles, weighted by
   1 + ln(count). Each shingle is a Poisson process of arrivals whose rate is its weight; an
   arrival hits a random position of the signature, and the earliest one there wins. Processes end
   once no later arrival can win. Two signatures agree at a position with the probability Jaccard
   similarity of the documents. Documents that repeat shingles get a second signature with equal
   weights, for which that is the Jaccard similarity of the sets, however often they repeat.
2. Documents with equal shingles are one candidate. The others become candidates of each other
   if a band of ``ROWS`` positions agrees; at a similarity of 0.8 one of ``BANDS`` bands does with
   probability 0.9999. Bands are linked to one member each, never pair by pair, and the connected
   groups are the candidate groups.
3. Inside a group all pairs are compared by the exact Jaccard similarity of their shingle sets, in
   blocks of bounded size, so a group with very many members spreads over many tasks. Only links
   that join two classes leave a task.

Documents without any word (null, empty, only signs) are duplicates of nothing. Rows with the same
doc_id count as one document; rows without one are compared with nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.llm.components import connected_components, local_components, run_starts, whole_runs
from costlens.llm.storage import stored
from costlens.llm.text import ranges, shingle_hashes, text_slices
from costlens.sources.tables import read_table

SIMILARITY = 0.8
BANDS, ROWS = 25, 5
BLOCK_SHINGLES = 30_000
_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def mix(x: np.ndarray) -> np.ndarray:
    """A well-scrambled 64-bit number for every 64-bit number."""
    x = x + _A
    x ^= x >> np.uint64(30)
    x *= _B
    x ^= x >> np.uint64(27)
    x *= _C
    x ^= x >> np.uint64(31)
    return x


def distinct_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of every text in ascending order, their counts, and their number per text."""
    hashes, n = shingle_hashes(texts)
    ends = np.cumsum(n)
    for start, end in zip(ends - n, ends, strict=True):
        hashes[start:end].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[(ends - n)[n > 0]] = True
    at = np.flatnonzero(new)
    per_text = np.diff(np.searchsorted(at, np.concatenate([[0], ends])))
    return hashes[at], np.diff(np.append(at, len(hashes))), per_text


def probability_signatures(shingles: np.ndarray, weights: np.ndarray, per_text: np.ndarray, size: int) -> np.ndarray:
    """ProbMinHash signatures (texts x ``size``) of weighted shingle sets, texts without any stay 0."""
    texts = np.repeat(np.arange(len(per_text)), per_text)
    earliest = np.full(len(per_text) * size, np.inf)
    winner = np.zeros(len(per_text) * size, np.uint64)
    time, state = np.zeros(len(shingles)), shingles
    while len(state):
        state = mix(state)
        time = time - np.log1p(-(state >> np.uint64(32)).astype(float) / 2**32) / weights
        slot = texts * size + (((state & np.uint64(0xFFFFFFFF)) * np.uint64(size)) >> np.uint64(32)).astype(np.int64)
        np.minimum.at(earliest, slot, time)
        won = time == earliest[slot]
        winner[slot[won]] = shingles[won]
        going = time < earliest.reshape(-1, size).max(axis=1)[texts]
        texts, time, state, weights, shingles = (x[going] for x in (texts, time, state, weights, shingles))
    return winner.reshape(-1, size)


def _bands(signatures: np.ndarray) -> np.ndarray:
    bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(signatures), 1))
    for row in range(ROWS):
        bands = mix(bands ^ signatures[:, row::ROWS])
    return bands


def _signatures(batches):
    for batch in text_slices(batches, "text"):
        shingles, counts, n = distinct_shingles(batch.column("text"))
        bands = np.tile(_bands(probability_signatures(shingles, 1 + np.log(counts), n, BANDS * ROWS)), 2)
        repeating = np.bincount(np.repeat(np.arange(len(n)), n), counts > 1, len(n)) > 0
        own = np.repeat(repeating, n)  # for the other texts both signatures are the same
        bands[repeating, BANDS:] = _bands(probability_signatures(shingles[own], np.ones(own.sum()), n[repeating], BANDS * ROWS))
        new = np.ones(bands.shape, bool)
        new[:, BANDS:] = bands[:, BANDS:] != bands[:, :BANDS]
        # Two sums over all shingles stand for the whole set with its counts.
        totals = np.zeros((2, len(shingles) + 1), np.uint64)
        for k in range(2):
            np.cumsum(mix(shingles ^ _B * np.uint64(k)) * counts.astype(np.uint64), out=totals[k, 1:])
        ends = np.concatenate([[0], np.cumsum(n)])
        totals = np.diff(totals[:, ends], axis=1)
        some = np.flatnonzero(n)
        offsets = pa.array(np.concatenate([[0], np.cumsum(new[some].sum(axis=1))]), pa.int32())
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").take(pa.array(some)),
                pa.array(totals[0, some].view(np.int64)),
                pa.array(totals[1, some].view(np.int64)),
                pa.array(n[some], pa.int64()),
                pa.ListArray.from_arrays(offsets, pa.array(bands[some][new[some]].view(np.int64))),
            ],
            ["doc_id", "f1", "f2", "n", "bands"],
        )


def _shingle_rows(batches):
    for batch in text_slices(batches, "text"):
        shingles, _, n = distinct_shingles(batch.column("text"))
        ends = pa.array(np.concatenate([[0], np.cumsum(n)]), pa.int32())
        columns = [batch.column("doc_id"), batch.column("group"), batch.column("blocks")]
        yield pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(ends, pa.array(shingles.view(np.int64)))], ["doc_id", "group", "blocks", "shingles"])


def similar_sets(shingles: np.ndarray, n: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of sets (as positions) with at least this Jaccard similarity, by an inverted index."""
    owner = np.repeat(np.arange(len(n)), n)
    order = np.argsort(shingles, kind="stable")
    starts = run_starts(shingles[order])
    first, length = np.empty(len(shingles), np.int64), np.empty(len(shingles), np.int64)
    first[order], length[order] = np.repeat(starts[:-1], np.diff(starts)), np.repeat(np.diff(starts), np.diff(starts))
    owners, ends, a, b = owner[order], np.cumsum(n), [], []
    for i in range(len(n)):
        own = slice(ends[i] - n[i], ends[i])
        shared = np.bincount(owners[ranges(first[own], length[own])], minlength=len(n))
        close = np.flatnonzero(shared >= similarity * (n + n[i] - shared) - 1e-9)
        close = close[close > i]
        a.append(np.full(len(close), i))
        b.append(close)
    return np.concatenate(a), np.concatenate(b)


def _links(similarity):
    def links(batches):
        for batch in whole_runs(batches, "cell"):
            starts = run_starts(batch.column("cell").to_numpy())
            for start, end in zip(starts[:-1], starts[1:], strict=True):
                if end - start < 2:
                    continue
                rows = batch.slice(start, end - start)
                lists, ids = rows.column("shingles"), rows.column("doc_id").to_numpy()
                n = np.diff(lists.offsets.to_numpy())
                pairs = similar_sets(lists.flatten().to_numpy().view(np.uint64), n, similarity)
                label = local_components(len(n), *pairs)
                joined = np.flatnonzero(label != np.arange(len(n)))
                yield pa.RecordBatch.from_arrays([pa.array(ids[joined]), pa.array(ids[label[joined]])], ["a", "b"])

    return links


def duplicate_classes(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, class_id`` of every document; the class is named by its smallest doc_id."""
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    named = rows.where("doc_id is not null")
    signed = stored(named.mapInArrow(_signatures, "doc_id long, f1 long, f2 long, n long, bands array<long>"))

    distinct = signed.groupBy("f1", "f2", "n", "bands").agg(F.min("doc_id").alias("first"))
    copies = signed.join(distinct.select("f1", "f2", "first"), ["f1", "f2"]).where("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))

    banded = distinct.select("first", "n", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("first").alias("hub"), F.max("first").alias("last")).where("hub <> last")
    maybe = banded.join(hubs, "band").select(F.col("first").alias("a"), F.col("hub").alias("b"))
    groups = connected_components(maybe)

    # A group is cut into blocks of about a task's average load; every two blocks meet in one cell.
    sized = groups.join(distinct.groupBy(F.col("first").alias("node")).agg(F.max("n").alias("n")), "node")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total = sized.agg(F.sum("n")).first()[0] or 0
    blocks = sized.groupBy("component").agg(F.ceil(F.sum("n") / max(BLOCK_SHINGLES, total // parts)).cast("int").alias("blocks"))
    members = groups.join(blocks, "component").select(F.col("node").alias("doc_id"), F.col("component").alias("group"), "blocks")
    sets = named.join(members, "doc_id").mapInArrow(_shingle_rows, "doc_id long, group long, blocks int, shingles array<long>")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    met = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.withColumns({"low": F.least(own, "other"), "high": F.greatest(own, "other")})
    # The cells of one group go to different tasks in turn.
    task = F.pmod(F.pmod(F.xxhash64("group"), F.lit(parts)) + F.col("low").cast("long") * F.col("blocks") + F.col("high"), F.lit(parts)).cast("int")
    cells = met.select("doc_id", "shingles", F.xxhash64("group", "low", "high").alias("cell"), task.alias("task"))
    cells = cells.repartitionById(parts, "task").sortWithinPartitions("cell")
    links = cells.mapInArrow(_links(similarity), "a long, b long")
    classes = connected_components(links.unionAll(copies))
    every = rows.select(F.col("doc_id")).distinct()
    return every.join(classes, every["doc_id"] == classes["node"], "left").select("doc_id", F.coalesce("component", "doc_id").alias("class_id"))


def drop_near_duplicates(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One document of each class, the one with the smallest doc_id, with all its columns."""
    others = duplicate_classes(docs, doc_id=doc_id, text=text, similarity=similarity).where("doc_id <> class_id")
    return docs.join(others.select(F.col("doc_id").alias(doc_id)), doc_id, "left_anti")


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the class of near-duplicates it belongs to: ``doc_id, class_id``."""
    return duplicate_classes(read_table(spark, base_dir, "documents"))
