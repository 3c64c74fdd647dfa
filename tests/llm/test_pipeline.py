"""The whole pipeline over small made-up tables."""

from __future__ import annotations

import random

import tokenizers

import corpus_pipeline
from costlens.llm import bpe


def test_one_whole_document_of_each_group_is_left(spark, scratch):
    rng = random.Random(6)
    line = lambda: " ".join(f"w{rng.randrange(9000)}" for _ in range(12))
    copied, near, item = [line() for _ in range(6)], [line() for _ in range(40)], line()
    docs = {i: "\n".join(copied) for i in range(5)}
    docs |= {10 + i: " ".join([*near[:39], line()]) for i in range(4)}
    docs |= {20 + i: "\n".join(line() for _ in range(8)) for i in range(5)}
    docs |= {30: f"{line()}\n{item}\n{line()}", 31: "", 32: None}
    rows = [(i, t, "en", "web", len(t or ""), 7) for i, t in docs.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, n_lines int").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(20, 25)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    tokens = tokenizers.Tokenizer.from_file(bpe.tokenizer_file(bpe.BYTE_BPE))
    left = {r["doc_id"]: tokens.decode(r["ids"], skip_special_tokens=False) for r in corpus_pipeline.run(spark, scratch).collect()}
    assert left == {i: docs[i] or "" for i in (4, 10, 20, 21, 22, 23, 24, 31, 32)}
