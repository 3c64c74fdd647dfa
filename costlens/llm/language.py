"""Language identification with error-correcting output codes.

Every language has a codeword of plus and minus bits. One binary classifier per bit, linear in the
frequencies of letter trigrams, tells the languages with a plus from those with a minus. A text's
language is the one whose codeword lies nearest to the classifiers' outputs, each bit's loss
weighted by how reliably its classifier tells that language (loss-weighted decoding). As codewords
differ in several bits, single wrong classifiers are corrected. A text is flagged as ambiguous if
the second nearest codeword is almost as near.

The classifiers are fitted on labelled texts, at most ``PER_LANGUAGE`` on average for each language,
drawn by a hash of the id. One half gives the trigram counts, the other half the reliabilities.
Texts that are null or have no letter, and all texts if nothing could be learned, get ``und``.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlens.llm.text import text_slices
from costlens.sources.tables import read_table

UNKNOWN = "und"
PER_LANGUAGE = 4000
BUCKETS = 1 << 15
AMBIGUOUS = 0.75
# Bytes as the classifiers see them: letters of any script as they are, all else a blank.
_LETTERS = np.where((np.arange(256) > 127) | np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyz")), np.arange(256), 32).astype(np.uint32)


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams of the lower-cased texts, without those of blanks only, and their number per text."""
    texts = pc.binary_join_element_wise("", pc.fill_null(pc.utf8_lower(texts.cast(pa.string())), ""), "", " ")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    body = _LETTERS[np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]] if len(texts) else np.zeros(0, np.uint32)
    if len(body) < 3:
        return np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
    # Every text starts and ends with a blank, so a trigram across two texts ends in two blanks or starts so.
    whole = body[:-2] << 16 | body[1:-1] << 8 | body[2:]
    kept = (body[1:-1] != 32) | ((body[:-2] != 32) & (body[2:] != 32))
    ends = np.concatenate([[0], np.cumsum(kept), [0, 0]])
    ends[-2:] = ends[-3]
    grams = (whole[kept] * np.uint32(0x9E3779B1)) >> np.uint32(32 - 15)
    return grams.astype(np.int64), np.diff(ends[offsets - offsets[0]])


def codewords(languages: int) -> np.ndarray:
    """Codewords (languages x bits) of -1 and 1 whose least distance is the best of many draws."""
    bits = min(2 ** (languages - 1) - 1, math.ceil(10 * math.log2(languages))) if languages < 12 else math.ceil(10 * math.log2(languages))
    rng, best = np.random.default_rng(languages), None
    if languages < 12:
        every = [[1, *(1 if k >> i & 1 else -1 for i in range(languages - 1))] for k in range(2 ** (languages - 1) - 1)]
    for _ in range(200):
        if languages < 12:
            code = np.array([every[i] for i in rng.choice(len(every), bits, replace=False)]).T
        else:
            code = rng.permuted(np.tile(np.where(np.arange(languages) % 2, 1, -1)[:, None], bits), axis=0)
        distance = (bits - code @ code.T) // 2 + np.eye(languages, dtype=int) * bits
        if best is None or distance.min() > best[0]:
            best = distance.min(), code
    return best[1]


class CodeModel:
    """Bit classifiers and codewords of the learned languages."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        self.code = codewords(len(languages)) if len(languages) > 1 else np.ones((len(languages), 1), int)
        shares = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        smooth = 0.1 / BUCKETS
        plus, minus = ((self.code == sign).astype(float) for sign in (1, -1))
        each = [(side.T @ shares) / np.maximum(side.sum(axis=0), 1)[:, None] + smooth for side in (plus, minus)]
        self.weights = np.log(each[0] / each[1]).T.astype(np.float32)
        self.reliability = np.ones(self.code.shape)

    def outputs(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Mean classifier outputs (texts x bits) and whether a text has any letter."""
        grams, n = trigrams(texts)
        sums = np.zeros((len(n), self.weights.shape[1]))
        ends = np.cumsum(n)
        for bit in range(self.weights.shape[1]):
            running = np.concatenate([[0], np.cumsum(self.weights[:, bit][grams], dtype=float)])
            sums[:, bit] = running[ends] - running[ends - n]
        letters = pc.fill_null(pc.match_substring_regex(texts.cast(pa.string()), r"\p{L}"), False).to_numpy(zero_copy_only=False)
        return sums / np.maximum(n, 1)[:, None], letters & bool(self.languages)

    def decode(self, outputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nearest and second nearest language, and the share of the nearest in the two."""
        weight = self.reliability / self.reliability.sum(axis=1, keepdims=True)
        # Logistic loss of every bit, for every codeword.
        loss = np.stack([(np.logaddexp(0, -8 * outputs * code) * w).sum(axis=1) for code, w in zip(self.code, weight, strict=True)], axis=1)
        order = np.argsort(loss, axis=1, kind="stable")
        first, second = order[:, 0], order[:, min(1, loss.shape[1] - 1)]
        at = np.arange(len(loss))
        gap = loss[at, second] - loss[at, first]
        return first, second, np.where(first == second, 1.0, 1 / (1 + np.exp(-4 * gap)))


def _sample(docs: DataFrame, label: str, doc_id: str, per_language: int) -> tuple[DataFrame, list[str]]:
    sizes = {row[0]: row[1] for row in docs.where(F.col(label).isNotNull()).groupBy(label).count().collect()}  # one row per language
    languages = sorted(sizes)
    if not languages:
        return docs.limit(0), []
    share = F.create_map(*[F.lit(x) for name in languages for x in (name, min(1.0, per_language / sizes[name]))])
    draw = F.pmod(F.xxhash64(F.lit("sample"), F.col(doc_id)), F.lit(1 << 20)) / float(1 << 20)
    number = F.create_map(*[F.lit(x) for i, name in enumerate(languages) for x in (name, i)])
    chosen = docs.where(F.col(label).isNotNull()).where(draw < share[F.col(label)])
    half = F.pmod(F.xxhash64(F.lit("half"), F.col(doc_id)), F.lit(2)).cast("int")
    return chosen.select(number[F.col(label)].alias("language"), F.col("text"), half.alias("half")), languages


def fit_languages(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", per_language: int = PER_LANGUAGE) -> CodeModel:
    """Fit the classifiers on labelled documents."""
    slim = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("label"))
    sample, languages = _sample(slim, "label", "id", per_language)

    def count(batches):
        table = np.zeros(len(languages) * BUCKETS, np.int64)
        for batch in text_slices(batches, "text"):
            grams, n = trigrams(batch.column("text"))
            table += np.bincount(np.repeat(batch.column("language").to_numpy().astype(np.int64), n) * BUCKETS + grams, minlength=len(table))
        some = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(table[some])], ["cell", "n"])

    counts = np.zeros(len(languages) * BUCKETS)
    if languages:
        cells = sample.where("half = 0").select("language", "text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        counts[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    model = CodeModel(languages, counts.reshape(-1, BUCKETS))
    if len(languages) < 2:
        return model
    fitted = docs.sparkSession.sparkContext.broadcast(model)

    def check(batches):
        for batch in text_slices(batches, "text"):
            outputs, known = fitted.value.outputs(batch.column("text"))
            language = batch.column("language").to_numpy()[known]
            right = (outputs[known] * fitted.value.code[language] > 0).astype(np.int64)
            for i in np.unique(language):
                of = right[language == i]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i] * of.shape[1], pa.int32()), pa.array(range(of.shape[1]), pa.int32()), pa.array(of.sum(axis=0)), pa.array([len(of)] * of.shape[1])],
                    ["language", "bit", "right", "n"],
                )

    rows = sample.where("half = 1").select("language", "text").mapInArrow(check, "language int, bit int, right long, n long")
    for row in rows.groupBy("language", "bit").agg((F.sum("right") + 1) / (F.sum("n") + 2)).collect():
        model.reliability[row[0], row[1]] = row[2]
    return model


def predict_languages(docs: DataFrame, model: CodeModel, *, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1), ``runner_up`` and ``ambiguous``. Only ``text`` is read."""
    fitted = docs.sparkSession.sparkContext.broadcast(model)
    new = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("runner_up", T.StringType())]
    old = [f for f in docs.schema if f.name not in ("lang_pred", "score", "runner_up", "ambiguous")]

    def predict(batches):
        names = np.array([*fitted.value.languages, UNKNOWN], dtype=object)
        for batch in text_slices(batches, text, 4 << 20):
            outputs, known = fitted.value.outputs(batch.column(text))
            if len(names) > 1:
                first, second, score = fitted.value.decode(outputs)
            else:
                first = second = score = np.zeros(len(known), int)
            first, second = (np.where(known, x, len(names) - 1) for x in (first, second))
            columns = [pa.array(names[first], pa.string()), pa.array(np.where(known, score, 0.0), pa.float64()), pa.array(names[second], pa.string())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [f.name for f in [*old, *new]])

    out = docs.select(*[f.name for f in old]).mapInArrow(predict, T.StructType([*old, *new]))
    return out.withColumn("ambiguous", (F.col("lang_pred") != UNKNOWN) & (F.col("score") < AMBIGUOUS))


def fold(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """A fixed fold of every id: the CRC-32 of its decimal digits modulo ``folds``."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the documents outside fold 0."""
    docs = read_table(spark, base_dir, "documents").withColumn("held_out", F.coalesce(fold() == 0, F.lit(False)))
    model = fit_languages(docs.where(~F.col("held_out")))
    return predict_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")
