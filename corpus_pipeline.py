"""From raw documents to tokens: a training corpus in five stages.

Each stage takes the documents its predecessor kept, as ``(spark, docs, base_dir)``, and returns a
DataFrame, which is stored as Parquet before the next stage reads it. All but the last keep the
columns of the documents. ``base_dir`` holds the other tables (``labels``, ``benchmark``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.llm import bpe, decontamination, line_dedup, near_duplicates, quality
from costlens.session import output_path
from costlens.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose perplexity under the model of trusted text is usual for their language."""
    return quality.accepted_documents(docs, read_table(spark, base_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, without the lines that other documents repeat. Those left without any text go."""
    own = [f"own_{name}" for name in docs.columns]
    rest = line_dedup.drop_repeated_lines(docs.toDF(*own), doc_id="own_doc_id", text="own_text")
    rest = rest.where((F.col("n_dropped") == 0) | F.col("own_text").rlike(r"\S")).select(*own).toDF(*docs.columns)
    return rest.withColumn("n_chars", F.char_length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, base_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every remaining document."""
    return bpe.encode_texts(docs, bpe.tokenizer_file(bpe.BYTE_BPE))


STAGES = [
    ("quality", keep_good_documents),
    ("repeated lines", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run all stages over the ``documents`` below ``base_dir``; returns ``doc_id, ids``."""
    docs = read_table(spark, base_dir, "documents")
    folder = output_path(spark, "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
