"""Byte-level BPE encoding and decoding of whole texts, long ones by tree concatenation.

Texts of up to ``LEAF_CHARS`` characters are encoded where they are read. Longer texts are cut
into leaves that Spark deals out over the cluster, so one huge text is encoded in parallel. The
ids of neighbouring leaves are then joined pairwise, as in a tree: a window of tokens around each
join is encoded again, and grows until its outer tokens are the ones both sides already have.
In BPE a sequence is the encoding of its text exactly if every two neighbouring tokens are, so
the joined ids equal those of encoding the whole text at once.

A null text counts as an empty one and has no ids. Rows keep their count and repeat if repeated.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlens.llm.encoding import text_encoder, tokenizer_content, tokenizer_file
from costlens.llm.text import text_slices
from costlens.sources.tables import read_table

LEAF_CHARS = 1 << 16
WINDOW = 16
BYTE_BPE = "byte_bpe_50k.json"


class TokenBytes:
    """The bytes behind every id of a byte-level vocabulary."""

    def __init__(self, content: str):
        self.encoder = text_encoder(content)
        tokenizer = self.encoder.tokenizer
        # Byte-level vocabularies write the printable Latin-1 characters as themselves and the
        # other bytes, in order, as the characters from U+0100 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        added = {i: token.content.encode() for i, token in tokenizer.get_added_tokens_decoder().items()}
        self.of = [b""] * (max(tokenizer.get_vocab().values()) + 1)
        for token, i in tokenizer.get_vocab().items():
            self.of[i] = added.get(i) or bytes(byte_of[c] for c in token)

    def decode(self, ids) -> str:
        return b"".join([self.of[i] for i in ids]).decode("utf-8", "replace")

    def _splits_character(self, ids: list[int], at: int) -> bool:
        return 0 < at < len(ids) and self.of[ids[at]][0] & 0xC0 == 0x80

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The ids of the joined text of two encoded texts."""
        size = WINDOW
        while left and right:
            i, j = max(0, len(left) - size), min(len(right), size)
            while self._splits_character(left, i):
                i -= 1
            while self._splits_character(right, j):
                j += 1
            window = self.encoder.tokenizer.encode(self.decode(left[i:] + right[:j]), add_special_tokens=False).ids
            agree = size // 4
            if (i == 0 or window[:agree] == left[i : i + agree]) and (j == len(right) or window[-agree:] == right[j - agree : j]):
                return left[:i] + window + right[j:]
            size *= 2
        return left + right

    def concatenate(self, parts: list[list[int]]) -> list[int]:
        """Join neighbouring parts pairwise until one is left."""
        while len(parts) > 1:
            parts = [self.join(*parts[k : k + 2]) if k + 1 < len(parts) else parts[k] for k in range(0, len(parts), 2)]
        return parts[0] if parts else []


@functools.lru_cache(maxsize=2)
def token_bytes(content: str) -> TokenBytes:
    return TokenBytes(content)


def encode_texts(docs: DataFrame, tokenizer: str, *, doc_id: str = "doc_id", text: str = "text", leaf_chars: int = LEAF_CHARS) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every row, as the tokenizer file encodes its text."""
    spark = docs.sparkSession
    content = spark.sparkContext.broadcast(tokenizer_content(tokenizer))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    schema = T.StructType([rows.schema["doc_id"], T.StructField("ids", T.ArrayType(T.IntegerType()))])

    def encode(batches):
        encoder = text_encoder(content.value)
        for batch in text_slices(batches, "text"):
            ids, n = encoder.encode(batch.column("text"))
            offsets = pa.array(np.concatenate([[0], np.cumsum(n)]), pa.int32())
            others = [name for name in batch.schema.names if name != "text"]
            columns = [batch.column(name) for name in others] + [pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, [*others, "ids"])

    def concatenate(leaves: pd.DataFrame) -> pd.DataFrame:
        parts = [part.tolist() for part in leaves.sort_values("leaf")["ids"]]
        return pd.DataFrame({"doc_id": leaves["doc_id"].iloc[:1], "ids": [token_bytes(content.value).concatenate(parts)]})

    whole = rows.where(F.length("text") <= leaf_chars).mapInArrow(encode, schema)
    leaf = F.explode(F.sequence(F.lit(0), F.floor((F.length("text") - 1) / leaf_chars).cast("int")))
    leaves = (
        rows.where(F.length("text") > leaf_chars)
        .withColumn("row", F.monotonically_increasing_id())
        .select("*", leaf.alias("leaf"))
        .withColumn("text", F.col("text").substr(F.col("leaf") * leaf_chars + 1, F.lit(leaf_chars)))
        .repartition("row", "leaf")
        .mapInArrow(encode, T.StructType([schema["doc_id"], T.StructField("row", T.LongType()), T.StructField("leaf", T.IntegerType()), schema["ids"]]))
    )
    return whole.unionAll(leaves.groupBy("row").applyInPandas(concatenate, schema))


def decode_ids(encoded: DataFrame, tokenizer: str, *, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add ``text``: the text behind the array column ``ids``, special tokens included."""
    content = encoded.sparkSession.sparkContext.broadcast(tokenizer_content(tokenizer))
    schema = T.StructType([*[f for f in encoded.schema if f.name != text], T.StructField(text, T.StringType())])

    def decode(batches):
        of = token_bytes(content.value).of
        for batch in batches:
            texts = [None if x is None else b"".join([of[i] for i in x]).decode("utf-8", "replace") for x in _lists(batch.column(ids))]
            columns = [batch.column(f.name) for f in schema[:-1]]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string())], [f.name for f in schema])

    return encoded.mapInArrow(decode, schema)


def _lists(column: pa.ListArray):
    """The lists of an Arrow column one by one, without holding all of them as Python objects."""
    for value in column:
        yield value.values.to_numpy().tolist() if value.is_valid else None


def bpe_round_trip(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Per document: number of ids and digests of the ids and of the text decoded from them."""
    return token_digests(read_table(spark, base_dir, "documents"), tokenizer)


def token_digests(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of every document."""
    path = tokenizer or tokenizer_file(BYTE_BPE)
    return decode_ids(encode_texts(docs, path), path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
