"""Token ids in bit-packed binary files, readable in parallel and by random access.

Every id takes ``width`` bits, the fewest that hold the vocabulary, lowest bit first. A document
starts a new block of eight ids, so blocks take ``width`` whole bytes and NumPy unpacks any run of
documents at once. A file holds, in this order:

* the packed ids of its documents;
* the index: per document three little-endian signed 64-bit integers, its doc_id, the offset of
  its first byte and its number of ids;
* the tail: number of documents and ``width``, both as little-endian signed 64-bit integers.

Files are numbered in ascending order of doc_id, and so are the documents in each. A null doc_id
sorts first and is stored as the least integer. Repeated ids are ordered by text. Null texts count
as empty; every document ends with the end id.
"""

from __future__ import annotations

import re
import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlens.llm.encoding import text_encoder, tokenizer_content, tokenizer_file
from costlens.llm.text import ranges, text_slices
from costlens.session import output_path
from costlens.sources.tables import read_table

WORD_BPE = "word_bpe_49k.json"
END_ID = 2
_NO_ID = np.iinfo(np.int64).min
_READ_IDS = 1 << 21


def pack(ids: np.ndarray, width: int) -> bytes:
    """Ids as consecutive fields of ``width`` bits; the last byte is filled with zeros."""
    bits = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(bits[:, :width].ravel(), bitorder="little").tobytes()


def unpack(data: bytes, width: int) -> np.ndarray:
    """All whole fields of ``width`` bits as unsigned 32-bit integers."""
    n = len(data) * 8 // width
    bits = np.zeros((n, 32), np.uint8)
    bits[:, :width] = np.unpackbits(np.frombuffer(data, np.uint8), count=n * width, bitorder="little").reshape(n, width)
    return np.packbits(bits, axis=1, bitorder="little").view("<u4").ravel()


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", uri))


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, uri: str):
        store, path = _store(uri)
        self.file = store.open_input_file(path)
        n, self.width = (int(x) for x in np.frombuffer(self._read(self.file.size() - 16, 16), "<i8"))
        self.index = np.frombuffer(self._read(self.file.size() - 16 - 24 * n, 24 * n), "<i8").reshape(n, 3)

    def _read(self, offset: int, size: int) -> bytes:
        self.file.seek(offset)
        return self.file.read(size)

    def ids(self, first: int, count: int = 1) -> np.ndarray:
        """The ids of ``count`` documents from the one at position ``first`` on."""
        rows = self.index[first : first + count]
        if not len(rows):
            return np.empty(0, np.uint32)
        blocks = -(-rows[:, 2] // 8)
        filled = unpack(self._read(int(rows[0, 1]), int(blocks.sum()) * self.width), self.width)
        return filled[ranges((np.cumsum(blocks) - blocks) * 8, rows[:, 2])]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, *, doc_id: str = "doc_id", text: str = "text", end_id: int = END_ID) -> DataFrame:
    """Encode all texts, write them below ``folder`` and return the list of files.

    ``folder`` is a path or URI that every executor reaches. A task writes under a name of its own
    and then renames the file, so a repeated task replaces its file by an equal one. The list
    (``file, part, n_docs, n_tokens``) is itself stored below ``folder``.
    """
    spark = docs.sparkSession
    content = spark.sparkContext.broadcast(tokenizer_content(tokenizer))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def write(batches):
        encoder = text_encoder(content.value)
        width = int(max(*encoder.tokenizer.get_vocab().values(), end_id)).bit_length()
        store, root = _store(folder)
        store.create_dir(root, recursive=True)
        part = TaskContext.get().partitionId()
        own, name = f"{root}/{uuid.uuid4().hex}.part", f"part-{part:06d}.ids"
        index, offset = [], 0
        with store.open_output_stream(own) as out:
            for batch in text_slices(batches, "text"):
                ids, n = encoder.encode(batch.column("text"))
                blocks = -(-(n + 1) // 8)
                first = np.cumsum(blocks) - blocks
                filled = np.zeros(blocks.sum() * 8, np.uint32)
                filled[ranges(first * 8, n)] = ids
                filled[first * 8 + n] = end_id
                out.write(pack(filled, width))
                names = batch.column("doc_id").cast(pa.int64()).fill_null(_NO_ID).to_numpy()
                index.append(np.stack([names, offset + first * width, n + 1], axis=1))
                offset += int(blocks.sum()) * width
            rows = np.concatenate(index) if index else np.empty((0, 3), np.int64)
            out.write(rows.astype("<i8").tobytes() + np.array([len(rows), width], "<i8").tobytes())
        store.move(own, f"{root}/{name}")
        yield pa.RecordBatch.from_pydict({"file": [name], "part": [part], "n_docs": [len(rows)], "n_tokens": [int(rows[:, 2].sum())]})

    ordered = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).repartitionByRange(parts, "doc_id")
    files = ordered.sortWithinPartitions("doc_id", "text").mapInArrow(write, "file string, part long, n_docs long, n_tokens long")
    files.write.parquet(f"{folder}/files.parquet")
    return spark.read.parquet(f"{folder}/files.parquet")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the files below ``folder``: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before it. ``ids`` is binary: unsigned 32-bit
    little-endian integers, as ``numpy.frombuffer(ids, "<u4")`` reads them.
    """
    files = spark.read.parquet(f"{folder}/files.parquet")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(batches):
        for batch in batches:
            for name, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist(), strict=True):
                file = TokenFile(f"{folder}/{name}")
                ends = np.cumsum(file.index[:, 2])
                first = 0
                while first < len(ends):
                    before = int(ends[first - 1]) if first else 0
                    stop = max(first + 1, int(np.searchsorted(ends, before + _READ_IDS, "right")))
                    ids, rows = file.ids(first, stop - first), file.index[first:stop]
                    cuts = np.concatenate([[0], ends[first:stop] - before])
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(rows[:, 0], pa.int64(), mask=rows[:, 0] == _NO_ID),
                            pa.array(start + before + cuts[:-1], pa.int64()),
                            pa.array(rows[:, 2], pa.int64()),
                            pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer((cuts * 4).astype(np.int32)), pa.py_buffer(ids)]),
                        ],
                        ["doc_id", "start", "n_tokens", "ids"],
                    )
                    first = stop

    dealt = files.select("file", "start").repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    return dealt.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def packed_token_ids(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as packed ids and read them back: position, length and CRC-32 of each."""
    folder = output_path(spark, "token-files", uuid.uuid4().hex)
    write_token_files(read_table(spark, base_dir, "documents"), folder, tokenizer or tokenizer_file(WORD_BPE))
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
