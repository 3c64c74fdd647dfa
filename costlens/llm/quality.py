"""Quality classifier: perplexity under an n-gram model of trusted text.

The model is an interpolated modified Kneser-Ney model over UTF-8 bytes, counted on all documents
labelled as good and not toxic, but for a fifth that is held out. An n-gram of up to five bytes
fits one integer, whose upper bytes are its context and whose lower bytes are its suffix. Counts,
context totals and lower-order probabilities are sharded by these integers and joined in Spark.

Scoring looks every position of a text up in the finished model. The model is broadcast in parts
of at most ``PART_ENTRIES`` entries; parts are divided by the byte before the predicted one, so one
part holds all that a position needs. A larger model means more passes through the same stream of
documents and not more memory.

Two perplexities per byte are taken of a document: that of the whole text, which shows junk, and that
of its least likely ``WINDOW`` bytes (``peak``), which shows single words that trusted text doesn't use,
such as insults. A document is rejected if either exceeds its limit, which is the ``QUANTILE`` of the
held-out trusted documents of its language. Documents without a language count as one language.

* The longer a text, the less likely are its least likely bytes, also in clean text. Such an extreme of
  many windows follows Gumbel's distribution, whose logarithmic scale is read off the spread of the
  held-out documents; the limit of ``peak`` rises by this scale with the logarithm of the length, from
  the median length on.
* Fewer than 1 / (1 - ``QUANTILE``) documents don't reach up to the quantile. The limits then lie above
  the largest value, by the tail of an exponential distribution with the documents' spread.
* A language with fewer than ``LEAST_HELD_OUT`` held-out documents has no limits, and its documents are
  accepted. So are null and empty texts, which have no perplexity.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlens.llm.storage import stored
from costlens.llm.text import text_slices
from costlens.sources.tables import read_table

ORDER = 5
QUANTILE = 0.995
WINDOW = 8
PART_ENTRIES = 2_000_000
HELD_OUT = 5
LEAST_HELD_OUT = 10
_KEPT_COUNTS = 1 << 21


def ngram_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of the texts the integer of the n-gram that ends there, and bytes per text.

    The predicted byte is the lowest one. Zeros stand before the start of a text.
    """
    texts = pc.fill_null(texts.cast(pa.string()), "")
    lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    start = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset]
    body = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[start : start + lengths.sum()].astype(np.int64)
    codes, first = body.copy(), (np.cumsum(lengths) - lengths)[lengths > 0]
    for back in range(1, ORDER):
        before = np.zeros_like(body)
        before[back:] = body[:-back] if len(body) > back else 0
        for k in range(back):  # the text's first bytes have nothing, or less, before them
            at = first + k
            before[at[at < len(body)]] = 0
        codes |= before << (8 * back)
    return codes, lengths


def _count(batches):
    codes, counts = np.empty(0, np.int64), np.empty(0, np.int64)

    def rows():
        return pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts)], ["gram", "n"])

    for batch in text_slices(batches, "text"):
        new, n = np.unique(ngram_codes(batch.column("text"))[0], return_counts=True)
        codes, where = np.unique(np.concatenate([codes, new]), return_inverse=True)
        counts = np.bincount(where, np.concatenate([counts, n])).astype(np.int64)
        if len(codes) > _KEPT_COUNTS:
            yield rows()
            codes, counts = codes[:0], counts[:0]
    yield rows()


def kneser_ney(grams: DataFrame, order: int = ORDER) -> DataFrame:
    """Model entries ``order, kind, code, value`` from n-gram counts ``gram, n``.

    ``kind`` 0 is the log probability of a seen n-gram, 1 the log weight that its context leaves to
    lower orders.
    """
    tables = [stored(grams.groupBy("gram").agg(F.sum("n").alias("n")))]
    for k in range(order - 1, 0, -1):  # lower orders count the different bytes before an n-gram
        tables.append(stored(tables[-1].groupBy(F.col("gram").bitwiseAND((1 << 8 * k) - 1).alias("gram")).agg(F.count("*").alias("n"))))
    entries, lower = None, None
    for k, table in enumerate(reversed(tables), 1):
        once, twice, thrice, more = (x or 0 for x in table.agg(*[F.count_if(F.col("n") == i) for i in (1, 2, 3, 4)]).first())
        share = once / (once + 2 * twice) if once else 0.5
        d1, d2, d3 = (
            min(max(i - (i + 1) * share * high / low, 0.1 * i), 0.9 * i) if low and high else 0.5 * i
            for i, low, high in ((1, once, twice), (2, twice, thrice), (3, thrice, more))
        )
        discount = F.when(F.col("n") == 1, d1).when(F.col("n") == 2, d2).otherwise(d3)
        table = table.select("gram", "n", F.shiftright("gram", 8).alias("context"), discount.alias("discount"))
        contexts = table.groupBy("context").agg(F.sum("n").alias("total"), F.sum("discount").alias("left"))
        table = table.join(contexts, "context")
        if lower is None:
            rest = F.lit(1 / 256)
        else:
            table = table.withColumn("suffix", F.col("gram").bitwiseAND((1 << 8 * (k - 1)) - 1)).join(lower, "suffix")
            rest = F.col("p_lower")
        probability = (F.col("n") - F.col("discount") + F.col("left") * rest) / F.col("total")
        table = stored(table.select("gram", probability.alias("p")))
        lower = table.select(F.col("gram").alias("suffix"), F.col("p").alias("p_lower"))
        each = table.select(F.lit(k).alias("order"), F.lit(0).alias("kind"), F.col("gram").alias("code"), F.log("p").alias("value"))
        weights = contexts.select(F.lit(k), F.lit(1), "context", F.log(F.col("left") / F.col("total")))
        entries = each.unionAll(weights) if entries is None else entries.unionAll(each).unionAll(weights)
    return entries


class ModelPart:
    """The model entries for some values of the byte before the predicted one."""

    def __init__(self, entries: pd.DataFrame, previous: np.ndarray):
        self.previous = previous  # per byte value, whether this part holds it
        self.keys = (entries["order"].to_numpy(np.int64) * 2 + entries["kind"].to_numpy(np.int64)) << 48 | entries["code"].to_numpy(np.int64)
        self.values = np.append(entries["value"].to_numpy(np.float32), np.float32(0))

    @functools.cached_property
    def index(self) -> pd.Index:
        return pd.Index(self.keys)

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "index"}

    def _find(self, order: int, kind: int, codes: np.ndarray) -> np.ndarray:
        return self.index.get_indexer((order * 2 + kind) << 48 | codes)

    def log_probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Per n-gram its log probability, or 0 if another part is in charge of it."""
        out = np.zeros(len(codes), np.float32)
        open_ = np.flatnonzero(self.previous[(codes >> 8) & 255])
        for order in range(ORDER, 0, -1):
            code = codes[open_] & ((1 << 8 * order) - 1)
            at = self._find(order, 0, code)
            out[open_] += self.values[at]
            open_, code = open_[at < 0], code[at < 0]
            out[open_] += self.values[self._find(order, 1, code >> 8)]
        out[open_] -= math.log(256)
        return out


def _parts(entries: DataFrame) -> list[ModelPart]:
    """The model in parts of bounded size; a part is read only when its turn comes."""
    before = F.when(F.col("kind") == 1, F.col("code")).otherwise(F.shiftright("code", 8)).bitwiseAND(255)
    entries = stored(entries.withColumn("previous", F.when(F.col("order") > 1, before).otherwise(-1).cast("int")))
    sizes = dict(entries.groupBy("previous").count().collect())
    groups, room = [[]], PART_ENTRIES
    for byte in range(256):
        if groups[-1] and sizes.get(byte, 0) > room:
            groups.append([])
            room = PART_ENTRIES
        groups[-1].append(byte)
        room -= sizes.get(byte, 0)
    spark = entries.sparkSession
    parts = []
    for group in groups:
        own = entries.where(F.col("previous").isin(-1, *group)).select("order", "kind", "code", F.col("value").cast("float").alias("value"))
        parts.append(spark.sparkContext.broadcast(ModelPart(own.toArrow().to_pandas(), np.isin(np.arange(256), group))))
    return parts


def _perplexities(logs: np.ndarray, lengths: np.ndarray) -> list[pa.Array]:
    """Per text the perplexity of all its bytes and that of its least likely ``WINDOW`` bytes."""
    sums = np.concatenate([[0], np.cumsum(logs, dtype=float)])
    ends = np.cumsum(lengths)
    starts, some = ends - lengths, lengths > 0
    after = np.arange(1, len(logs) + 1)
    before = np.maximum(after - WINDOW, np.repeat(starts, lengths))  # a window stays inside its text
    peak = np.zeros(len(lengths))
    if some.any():
        peak[some] = np.minimum.reduceat(sums[after] - sums[before], starts[some]) / WINDOW
    mean = (sums[ends] - sums[starts]) / np.maximum(lengths, 1)
    return [pa.array(np.exp(-x), mask=~some) for x in (mean, peak)]


def add_perplexity(docs: DataFrame, parts: list, *, text: str = "text") -> DataFrame:
    """Add ``perplexity`` and ``peak`` per byte of every text, null for null and empty texts.

    Every part of the model adds its share of the log probabilities, which pass from one part to the
    next as one binary value per text.
    """
    out = docs.drop("perplexity", "peak")
    kept = list(out.schema)
    for number, part in enumerate(parts):
        last = number == len(parts) - 1
        added = [T.StructField(x, T.DoubleType()) for x in ("perplexity", "peak")] if last else [T.StructField("perplexity", T.BinaryType())]
        schema = T.StructType([*kept, *added])

        def score(batches, part=part, first=number == 0, last=last, names=schema.names):
            for batch in text_slices(batches, text, 4 << 20):
                codes, lengths = ngram_codes(batch.column(text))
                logs = part.value.log_probabilities(codes)
                if not first:
                    logs = logs + np.frombuffer(b"".join(batch.column("perplexity").to_pylist()), np.float32)
                if last:
                    new = _perplexities(logs, lengths)
                else:
                    offsets = np.concatenate([[0], np.cumsum(lengths * 4)]).astype(np.int32)
                    new = [pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(logs)])]
                yield pa.RecordBatch.from_arrays([*batch.columns[: len(names) - len(new)], *new], names)

        out = out.mapInArrow(score, schema)
    return out


def _limits(known: DataFrame, quantile: float) -> DataFrame:
    """Per language the logarithms of both limits, and how the second one rises with a text's length.

    ``known`` has ``lang, perplexity, peak, size`` of held-out documents. A text of ``size`` bytes has
    the limits ``exp(top)`` and ``exp(peak_top + rise * ln(max(size, usual) / usual))``.
    """
    known = known.select("lang", F.log("perplexity").alias("all"), F.log("peak").alias("worst"), F.log("size").alias("length"))
    spread = F.stddev_pop("worst") / F.sqrt(F.lit(math.pi**2 / 6) + F.var_pop("length"))
    shapes = known.groupBy("lang").agg(F.count("*").alias("n"), spread.alias("rise"), F.percentile_approx("length", 0.5, 10_000).alias("usual"))
    shapes = shapes.where(F.col("n") >= LEAST_HELD_OUT).withColumnRenamed("lang", "known_lang")
    known = known.join(F.broadcast(shapes), F.col("lang").eqNullSafe(F.col("known_lang")))
    known = known.withColumn("worst", F.col("worst") - F.col("rise") * F.greatest(F.col("length") - F.col("usual"), F.lit(0)))
    beyond = F.greatest(-F.log(F.first("n") * (1 - quantile)), F.lit(0))
    tops = [(F.percentile_approx(x, quantile, 10_000) + beyond * F.stddev_pop(x)).alias(name) for x, name in (("all", "top"), ("worst", "peak_top"))]
    return known.groupBy("lang").agg(*tops, F.first("rise").alias("rise"), F.first("usual").alias("usual"))


def classify(
    docs: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", quantile: float = QUANTILE
) -> DataFrame:
    """The documents with ``perplexity``, ``peak``, their thresholds ``limit`` and ``peak_limit``, and ``accepted``."""
    good = labels.groupBy(F.col("doc_id").alias("labelled")).agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
    # Hash tables of ids, so that texts are neither sorted nor, however few labels there are, joined in another way.
    good = good.where("quality = 1 and coalesce(toxic, 0) = 0").select("labelled").hint("shuffle_hash")
    slim = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    held_out = F.pmod(F.xxhash64("doc"), F.lit(HELD_OUT)) == 0
    trusted = lambda which: slim.where(which).join(good, F.col("doc") == F.col("labelled"), "left_semi")
    parts = _parts(kneser_ney(trusted(~held_out).select("text").mapInArrow(_count, "gram long, n long")))

    known = add_perplexity(trusted(held_out), parts).where("perplexity is not null")
    known = stored(known.select("lang", "perplexity", "peak", F.octet_length("text").alias("size")))
    found = _limits(known, quantile).collect()  # one row per language
    out = add_perplexity(docs.drop("limit", "peak_limit", "accepted"), parts, text=text)

    def of_language(name):
        own = [F.lit(x) for row in found if row["lang"] is not None for x in (row["lang"], row[name])]
        unknown = F.lit(next((row[name] for row in found if row["lang"] is None), None)).cast("double")
        named = F.try_element_at(F.create_map(*own), F.coalesce(F.col(lang), F.lit(""))) if own else F.lit(None).cast("double")
        return F.when(F.col(lang).isNull(), unknown).otherwise(named)

    longer = F.greatest(F.log(F.octet_length(text)) - of_language("usual"), F.lit(0))
    out = out.withColumn("limit", F.exp(of_language("top")))
    out = out.withColumn("peak_limit", F.exp(of_language("peak_top") + of_language("rise") * longer))
    usual = (F.col("perplexity") <= F.col("limit")) & (F.col("peak") <= F.col("peak_limit"))
    return out.withColumn("accepted", F.coalesce(usual, F.lit(True)))


def accepted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier accepts, with their own columns, whatever their names."""
    own = [f"own_{name}" for name in docs.columns]
    rated = classify(docs.toDF(*own), labels, doc_id="own_doc_id", text="own_text", lang="own_lang")
    return rated.where("accepted").select(*own).toDF(*docs.columns)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document its two perplexities, their limits in its language and whether it is accepted."""
    docs = classify(read_table(spark, base_dir, "documents").select("doc_id", "lang", "text"), read_table(spark, base_dir, "labels"))
    return docs.select("doc_id", "lang", "perplexity", "limit", "peak", "peak_limit", "accepted")
