"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

A rotation is learned (ITQ: alternate between binary codes and the orthogonal map that fits them
best) that turns vectors into balanced binary codes with few flipped bits between close vectors.
Codes are cut into short bit strings, and each string is one table: vectors of the same label
that agree in any whole table are candidates, reranked by the cosine of the original vectors in
double precision. The string length follows the logarithm of the number of vectors, so tables
stay sparse. Tables are added, with bits of further rotations, until the wanted share of pairs at the
threshold meets in one of them. That is measured on pairs made from the sample, as close pairs lie
further apart once the mean is subtracted. If ``MOST_TABLES`` are too few, strings get shorter, down to
none, where all vectors of a label are compared.

A pair that meets in several tables counts in the first one only, so links are summed without
ever being listed. Equal vectors are searched once and counted with their copies. A table cell with
very many vectors is cut into blocks that meet pairwise in separate tasks.

Vectors that are null, zero, or hold null or non-finite components, and those without a label, are
linked with nothing. Only vectors of the same length are compared; each length has its own tables.
A repeated vec_id is one row of the result, with the links of all its different vectors.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.llm.components import connected_components, local_components, run_starts, whole_runs
from costlens.llm.storage import stored
from costlens.sources.tables import read_table

COSINE = 0.93
RECALL = 0.99
SAMPLE_NUMBERS = 1 << 21
ITERATIONS = 30
PAIRS = 4096
MOST_TABLES = 128
BLOCK = 1024


class HammingTables:
    """Rotations fitted on a sample of vectors, and the bit strings they give."""

    def __init__(self, sample: np.ndarray, rows: int, cosine: float, recall: float = RECALL):
        unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
        self.mean = unit.mean(axis=0)
        self.bits = min(max(8, math.ceil(math.log2(max(rows, 2))) - 4), 30)
        _, _, axes = np.linalg.svd(unit - self.mean, full_matrices=False)
        axes = axes[:64].T
        rng, maps, self.tables = np.random.default_rng(5), [], 0
        one, other = self._pairs(unit, cosine, rng)
        same = np.empty((len(one), 0), bool)
        while not self.tables:
            maps.append(axes @ self._rotation((unit - self.mean) @ axes, rng))
            same = np.concatenate([same, (one @ maps[-1] > 0) == (other @ maps[-1] > 0)], axis=1)
            self.tables = self._tables_needed(same, recall)
            while not self.tables and same.shape[1] >= MOST_TABLES * self.bits:
                self.bits -= 1
                self.tables = self._tables_needed(same, recall)
        self.maps = np.concatenate(maps, axis=1)[:, : self.bits * self.tables]

    def _pairs(self, unit: np.ndarray, cosine: float, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
        """Centred pairs at this cosine: a vector of the sample, and it turned about the mean towards others."""
        vectors, b, c = unit[rng.integers(len(unit), size=(3, PAIRS))]
        own, away = vectors - self.mean, b - c
        length = np.linalg.norm(own, axis=1, keepdims=True)
        away -= own * (own * away).sum(axis=1, keepdims=True) / np.maximum(length, 1e-9) ** 2
        size = np.linalg.norm(away, axis=1, keepdims=True)
        away *= np.where(size > 1e-9, length / np.maximum(size, 1e-9), 0)
        low, high = np.zeros((len(own), 1)), np.full((len(own), 1), math.pi)
        for _ in range(30):
            angle = (low + high) / 2
            turned = np.cos(angle) * own + np.sin(angle) * away
            found = turned + self.mean
            closer = (vectors * found).sum(axis=1, keepdims=True) > cosine * np.linalg.norm(found, axis=1, keepdims=True)
            low, high = np.where(closer, angle, low), np.where(closer, high, angle)
        return own, turned

    def _tables_needed(self, same: np.ndarray, recall: float) -> int:
        """The least number of tables in which enough pairs meet, given their equal bits; 0 if there are too few bits."""
        if not self.bits:
            return 1
        tables = same.shape[1] // self.bits
        met = same[:, : tables * self.bits].reshape(len(same), tables, self.bits).all(axis=2)
        enough = np.flatnonzero(np.logical_or.accumulate(met, axis=1).mean(axis=0) >= recall)
        return int(enough[0]) + 1 if len(enough) else 0

    @staticmethod
    def _rotation(centred: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        rotation = np.linalg.qr(rng.standard_normal((centred.shape[1],) * 2))[0]
        for _ in range(ITERATIONS):
            left, _, right = np.linalg.svd(np.where(centred @ rotation > 0, 1.0, -1.0).T @ centred)
            rotation = (left @ right).T
        return rotation

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """The bit strings (vectors x tables) as integers."""
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        bits = ((unit - self.mean) @ self.maps > 0).reshape(len(vectors), self.tables, self.bits)
        return (bits @ (1 << np.arange(self.bits))).astype(np.int32)


def _matrix(column: pa.ListArray, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)


def _pairs_in_cells(cosine: float, size: int):
    """Per row of a sorted stream of table cells: its links there and the least row they reach."""

    def pairs(batches):
        for batch in whole_runs(batches, "cell"):
            keys, n = batch.column("cell").to_numpy(), batch.num_rows
            longest = int(np.diff(run_starts(keys)).max())
            if longest < 2:
                continue
            vectors = _matrix(batch.column("vector"), size)
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            codes = batch.column("strings").flatten().to_numpy().reshape(n, -1)
            ids, copies, table = (batch.column(c).to_numpy() for c in ("node", "copies", "table"))
            block, cut = batch.column("block").to_numpy(), batch.column("cut").to_numpy(zero_copy_only=False)
            earlier = np.arange(codes.shape[1])
            found_a, found_b = [], []
            for step in range(1, longest):
                a = np.flatnonzero(keys[step:] == keys[:-step])
                if not len(a):
                    break
                b = a + step
                close = np.einsum("ij,ij->i", vectors[a], vectors[b]) >= cosine
                a, b = a[close], b[close]
                # Count a pair in the first table where it meets, and where its two blocks meet.
                new = ~((codes[a] == codes[b]) & (earlier < table[a, None])).any(axis=1)
                new &= ~cut[a] | (block[a] != block[b])
                found_a.append(a[new])
                found_b.append(b[new])
            a, b = np.concatenate(found_a), np.concatenate(found_b)
            links = np.bincount(a, copies[b], n) + np.bincount(b, copies[a], n)
            some = np.flatnonzero(links)
            label = local_components(n, a, b)[some]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[some]), pa.array(links[some].astype(np.int64)), pa.array(ids[label])], ["node", "links", "other"]
            )

    return pairs


def _links_of_length(distinct: DataFrame, size: int, count: int, cosine: float) -> DataFrame:
    """``node, links, other`` over the different vectors of one length (``node, copies, vector, label``)."""
    sample = distinct.orderBy("h1").limit(max(64, SAMPLE_NUMBERS // size)).select("vector").toArrow()["vector"].combine_chunks()
    index = distinct.sparkSession.sparkContext.broadcast(HammingTables(_matrix(sample, size), count, cosine))

    def strings(batches):
        for batch in batches:
            codes = index.value.strings(_matrix(batch.column("vector"), size))
            ends = pa.array(np.arange(len(codes) + 1) * index.value.tables, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("node", "copies", "vector", "label")), pa.ListArray.from_arrays(ends, pa.array(codes.ravel()))],
                ["node", "copies", "vector", "label", "strings"],
            )

    kind = dict(distinct.dtypes)
    coded = distinct.select("node", "copies", "vector", "label").mapInArrow(
        strings, f"node long, copies long, vector {kind['vector']}, label {kind['label']}, strings array<int>"
    )
    spread = coded.select("*", F.posexplode("strings").alias("table", "string")).withColumn("home", F.xxhash64("label", "table", "string"))
    large = spread.select("home").groupBy("home").count().where(F.col("count") > BLOCK).select("home", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.coalesce("blocks", F.lit(1))).cast("int")
    spread = spread.join(large, "home", "left").withColumn("block", own)
    spread = spread.withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)))
    cells = spread.select(
        "node", "copies", "vector", "strings", "table", "block", (F.col("block") != F.col("other")).alias("cut"),
        F.xxhash64("home", F.least("block", "other"), F.greatest("block", "other")).alias("cell"),
    )
    cells = cells.repartition("cell").sortWithinPartitions("cell")
    return stored(cells.mapInArrow(_pairs_in_cells(cosine, size), "node long, links long, other long"))


def embedding_classes(
    vectors: DataFrame, *, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label", cosine: float = COSINE
) -> DataFrame:
    """Per vec_id: ``n_links``, the smallest vec_id reachable (``component_id``), and ``kept`` if that is itself."""
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    sound = F.forall("vector", number) & F.exists("vector", lambda x: x != 0)
    sound = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound)
    sound = sound.select("vec_id", "label", "vector", F.xxhash64("label", "vector").alias("h1"), F.xxhash64("vector", "label").alias("h2"))
    distinct = sound.groupBy("h1", "h2").agg(
        F.min("vec_id").alias("first"), F.count_distinct("vec_id").alias("copies"), F.first("vector").alias("vector"), F.first("label").alias("label")
    )
    distinct = stored(distinct.withColumn("node", F.monotonically_increasing_id()))
    found = None
    for size, count in distinct.groupBy(F.size("vector")).count().collect():  # one row per vector length
        own = _links_of_length(distinct.where(F.size("vector") == size), size, count, cosine)
        found = own if found is None else found.unionAll(own)
    ids = rows.select("vec_id").distinct()
    if found is None:
        return ids.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    heads = distinct.select("h1", "h2", "node", "first", "copies").join(links, "node", "left")
    members = sound.select("vec_id", "h1", "h2").distinct().join(heads, ["h1", "h2"])
    counted = members.groupBy("vec_id").agg(F.sum(F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    name = distinct.select("node", "first")
    other = name.select(F.col("node").alias("other"), F.col("first").alias("b"))
    edges = found.join(name, "node").join(other, "other").select(F.col("first").alias("a"), "b").unionAll(members.select("vec_id", "first"))
    classes = connected_components(edges).withColumnRenamed("node", "vec_id")
    component = F.coalesce("component", "vec_id")
    return ids.join(counted, "vec_id", "left").join(classes, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept")
    )


def embedding_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links, component and keeper of every embedding with equal labels."""
    return embedding_classes(read_table(spark, base_dir, "embeddings"))
