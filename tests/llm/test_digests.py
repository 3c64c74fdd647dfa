"""The jobs over the documents table return the digests that whole texts give one by one."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from costlens.llm import bpe, decontamination, language, token_files
from costlens.llm.encoding import tokenizer_file

LINE = "This line is found in every document"
# Made-up texts, addresses and numbers.
TEXTS = [
    None, "", "\n", f"{LINE}\nmail a.b@c.org or +1 (988) 555-2485", f"  {LINE.upper()}\t\nhost 10.0.0.1, card 4111 1111 1111 1111", "été 日本 🙂 x@y.z",
    *[f"{LINE}\ndocument {i} says hello to user{i}@mail.org\n{'A second common line of text' if i % 9 == 0 else ''}" for i in range(60)],
]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("documents"))
    rows = [(i, t, "en" if t else None, "web", len(t or "")) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


def test_tokens(spark, folder):
    whole = Tokenizer.from_file(tokenizer_file(bpe.BYTE_BPE))
    for r in bpe.bpe_round_trip(spark, folder).collect():
        ids = whole.encode(TEXTS[r["doc_id"]] or "", add_special_tokens=False).ids
        assert (r["n_tokens"], r["ids_sha256"]) == (len(ids), sha(",".join(map(str, ids))))
        assert r["decoded_sha256"] == sha(whole.decode(ids, skip_special_tokens=False))


def test_packed_tokens(spark, folder):
    words, start = Tokenizer.from_file(tokenizer_file(token_files.WORD_BPE)), 0
    for r in token_files.packed_token_ids(spark, folder).orderBy("doc_id").collect():
        ids = [*words.encode(TEXTS[r["doc_id"]] or "", add_special_tokens=False).ids, 2]
        assert tuple(r) == (r["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_held_out_documents(spark, folder):
    got = {r["doc_id"]: (r["held_out"], r["lang_pred"]) for r in language.document_languages(spark, folder).collect()}
    assert got == {i: (zlib.crc32(str(i).encode()) % 5 == 0, "en" if any(c.isalpha() for c in t or "") else "und") for i, t in enumerate(TEXTS)}


def test_benchmark_in_parts(spark, folder, monkeypatch):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    items = [(1, "document 7 says hello to user7@mail.org"), (2, "document 31 says hello to user31@mail.org"), (3, "nobody ever wrote these words here"), (4, "été 日本")]
    monkeypatch.setattr(decontamination, "PART_BYTES", 40)
    kept = decontamination.drop_contaminated(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(range(len(TEXTS))) - {5, 6 + 7, 6 + 31}
