"""Line deduplication over levelled sorted runs of line hashes.

A line counts as repeated if its key (trimmed, A-Z lower-cased, at least ``MIN_CHARS`` characters)
is found in ``MIN_DOCS`` documents or more. Repeated lines are dropped everywhere but in the
document with the largest doc_id that holds them.

The hashes of lines are kept as in a log-structured store. Documents arrive in batches; each batch
is anti-joined with the keys that the runs already know as repeated, and what is left becomes a new
sorted run. When a level holds ``FANOUT`` runs they are merged into one run of the next level. Keys
that recur everywhere are therefore stored only until they are settled.

A null text is one empty line and stays null. Rows that repeat a doc_id count as one document.
Rows without a doc_id pass through unchanged and don't count.
"""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlens.session import output_path
from costlens.sources.tables import read_table

MIN_CHARS = 20
MIN_DOCS = 3
BATCHES = 4
FANOUT = 3
_SPACE = " \t\n\x0b\f\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(_SPACE)), _UPPER, _UPPER.lower())


class LineRuns:
    """Sorted runs of ``h1, h2, n_docs, keeper`` in levels below one folder."""

    def __init__(self, spark: SparkSession, folder: str, min_docs: int = MIN_DOCS, fanout: int = FANOUT):
        self.spark, self.folder, self.min_docs, self.fanout = spark, folder, min_docs, fanout
        self.levels: list[list[str]] = []

    def _write(self, run: DataFrame, level: int) -> None:
        path = f"{self.folder}/level-{level}-{uuid.uuid4().hex}"
        run.sortWithinPartitions("h1", "h2").write.parquet(path)
        self.levels += [[] for _ in range(level + 1 - len(self.levels))]
        self.levels[level].append(path)

    def _merged(self, paths: list[str]) -> DataFrame:
        runs = self.spark.read.parquet(*paths)
        return runs.groupBy("h1", "h2").agg(F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper"))

    def repeated(self) -> DataFrame | None:
        """Keys found in at least ``min_docs`` documents so far, with the document that keeps them."""
        paths = [path for level in self.levels for path in level]
        return self._merged(paths).where(F.col("n_docs") >= self.min_docs) if paths else None

    def add(self, lines: DataFrame) -> None:
        """Add a batch of ``h1, h2, doc_id``; its documents must not have come in an earlier one."""
        run = lines.select("h1", "h2", "doc_id").distinct().groupBy("h1", "h2").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
        settled = self.repeated()
        if settled is not None:  # a settled key only matters again if a larger doc_id holds it
            settled = settled.select("h1", "h2", F.col("keeper").alias("settled"))
            run = run.join(settled, (run["h1"] == settled["h1"]) & (run["h2"] == settled["h2"]) & (F.col("keeper") <= F.col("settled")), "left_anti")
        self._write(run, 0)
        level = 0
        while len(self.levels[level]) >= self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._write(self._merged(full), level + 1)
            level += 1


def _with_keeper(lines: DataFrame, repeated: DataFrame, total: int) -> DataFrame:
    """The repeated ones among ``total`` lines, with the document that keeps them.

    A key that fills more than a task's share of the lines would keep one task busy for long. There are fewer
    such keys than tasks, so they are broadcast, and their lines stay where they are.
    """
    share = total // int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys, repeated = ["h1", "h2"], repeated.select("h1", "h2", "n_docs", "keeper")
    frequent = F.broadcast(repeated.where(F.col("n_docs") > share))
    rest = lines.join(frequent, keys, "left_anti").join(repeated.where(F.col("n_docs") <= share), keys)
    return lines.join(frequent, keys).unionAll(rest)


@F.pandas_udf(T.StringType())
def _without_lines(text: pd.Series, dropped: pd.Series) -> pd.Series:
    def cut(whole, numbers):
        if numbers is None:
            return None
        gone = set(numbers)
        return "\n".join(line for i, line in enumerate(whole.split("\n")) if i not in gone)

    return pd.Series([cut(a, b) for a, b in zip(text, dropped, strict=True)], dtype=object)


def drop_repeated_lines(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS, batches: int = BATCHES
) -> DataFrame:
    """The documents without their repeated lines, plus ``n_lines`` (before) and ``n_dropped``."""
    spark = docs.sparkSession
    folder = output_path(spark, "line-runs", uuid.uuid4().hex)
    version = F.xxhash64(F.col(text))
    split = F.split(F.col(text), "\n", -1)
    key = line_key(F.col("line"))
    lines = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("doc_id"), version.alias("version"), F.posexplode(split).alias("number", "line"))
    lines = lines.where(F.char_length(key) >= min_chars)
    lines.select("doc_id", "version", "number", F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2")).write.parquet(f"{folder}/lines")
    lines = spark.read.parquet(f"{folder}/lines")

    runs = LineRuns(spark, folder, min_docs)
    low, high, total = lines.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    step = 0 if low is None else (high - low) // batches + 1
    for k in range(batches if step else 0):  # largest documents first: their keys settle with the right keeper
        runs.add(lines.where(F.col("doc_id").between(high - (k + 1) * step + 1, high - k * step)))

    taken = {c.lower() for c in docs.columns}
    names = {name: next(x for i in range(99) if (x := f"_{name}{i}").lower() not in taken) for name in ("doc", "version", "dropped")}
    repeated = runs.repeated()
    if repeated is None:
        dropped, out = F.lit(None).cast("array<int>"), docs
    else:
        gone = _with_keeper(lines, repeated, total).where(F.col("doc_id") < F.col("keeper")).groupBy("doc_id", "version")
        gone = gone.agg(F.collect_set("number").alias(names["dropped"])).withColumnsRenamed({"doc_id": names["doc"], "version": names["version"]})
        out = docs.join(gone, (docs[doc_id] == gone[names["doc"]]) & (version == gone[names["version"]]), "left")
        dropped = F.col(names["dropped"])
    shorter = _without_lines(F.when(dropped.isNotNull(), F.col(text)), dropped)
    kept = F.when(dropped.isNull(), F.col(text)).otherwise(shorter)
    return out.select(
        *[kept.alias(c) if c == text else F.col(c) for c in docs.columns if c not in ("n_lines", "n_dropped")],
        F.coalesce(F.size(split), F.lit(1)).cast("long").alias("n_lines"),
        F.coalesce(F.size(dropped), F.lit(0)).cast("long").alias("n_dropped"),
    )


def deduplicated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: lines before, lines dropped, and the digest of the remaining text."""
    rest = drop_repeated_lines(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return rest.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
