"""Encoding, decoding and packed files equal what the tokenizers library gives for whole texts."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from costlens.llm import bpe, token_files
from costlens.llm.encoding import text_encoder, tokenizer_content, tokenizer_file

# Made-up texts with control strings, odd spaces and long runs, to stress the cuts.
ODD = [
    None, "", " ", "\n\n\n", "a", "it's  fine\t b  c  d", "x<|endoftext|> y <|endoftext|>", "été la  \r\n été",
    "a" * 5000, "ab " * 3000, "日本語のテキスト。" * 300, "́ é e", "1234567890" * 200, "🙂🙃 " * 50, "!?!?" * 900, " " * 3000 + "end",
]
PARTS = st.sampled_from(["a", "b", " ", "  ", "\n", "\t", "'s", "'", "é", "日", "🙂", "12", "!!", "<|endoftext|>", "the", " ", "word"])


@pytest.fixture(scope="module")
def byte_bpe():
    path = tokenizer_file(bpe.BYTE_BPE)
    return Tokenizer.from_file(path), bpe.token_bytes(tokenizer_content(path))


@settings(max_examples=300, deadline=None)
@given(st.lists(PARTS, max_size=60), st.integers(1, 40))
def test_pieces_and_joined_leaves_encode_like_whole_texts(byte_bpe, parts, leaf):
    tokenizer, tokens = byte_bpe
    text = "".join(parts)
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert tokens.encoder.encode(pa.array([text]))[0].tolist() == expected
    leaves = [tokenizer.encode(text[i : i + leaf], add_special_tokens=False).ids for i in range(0, len(text), leaf)]
    assert tokens.concatenate(leaves) == expected
    assert tokens.decode(expected) == tokenizer.decode(expected, skip_special_tokens=False) == text


@settings(max_examples=100, deadline=None)
@given(st.lists(PARTS, max_size=60))
def test_word_level_pieces_encode_like_whole_texts(parts):
    path = tokenizer_file(token_files.WORD_BPE)
    text = "".join(parts)
    ids, _ = text_encoder(tokenizer_content(path)).encode(pa.array([text]))
    assert ids.tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids if text else not len(ids)


def test_long_texts_are_encoded_in_leaves(spark, byte_bpe):
    tokenizer, _ = byte_bpe
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)] + [(None, "a b", "x")] * 2, "doc_id long, text string, ids string")
    path = tokenizer_file(bpe.BYTE_BPE)
    got = bpe.decode_ids(bpe.encode_texts(docs, path, leaf_chars=700), path).collect()
    assert sorted((r["doc_id"] or -1, r["ids"], r["decoded"]) for r in got) == sorted(
        (-1 if i is None else i or -1, tokenizer.encode(t or "", add_special_tokens=False).ids, t or "") for i, t in [*enumerate(ODD), (None, "a b"), (None, "a b")]
    )
    assert bpe.token_digests(docs.limit(0)).count() == 0


@settings(max_examples=50, deadline=None)
@given(st.integers(1, 32), st.lists(st.integers(0, 2**32 - 1), max_size=50))
def test_packing_is_reversible(width, ids):
    ids = np.array(ids, np.uint64) % (1 << width)
    assert token_files.unpack(token_files.pack(ids, width), width)[: len(ids)].tolist() == ids.tolist()


def test_token_files_round_trip(spark, scratch):
    path = tokenizer_file(token_files.WORD_BPE)
    tokenizer = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(7 * i % 16, t) for i, t in enumerate(ODD)] + [(None, "b"), (3, "a b")], "doc_id long, text string")
    token_files.write_token_files(docs, f"{scratch}/t", path)
    got = [tuple(r) for r in token_files.read_token_files(spark, f"{scratch}/t").orderBy("start").collect()]
    rows = sorted(((r["doc_id"], r["text"]) for r in docs.collect()), key=lambda r: (-1 if r[0] is None else r[0], r[1] or ""))
    start, expected = 0, []
    for doc, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, token_files.END_ID], "<u4")
        expected.append((doc, start, len(ids), ids.tobytes()))
        start += len(ids)
    assert [(a, b, c, zlib.crc32(d)) for a, b, c, d in got] == [(a, b, c, zlib.crc32(d)) for a, b, c, d in expected]


def test_token_files_of_an_empty_table(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(docs, f"{scratch}/t", tokenizer_file(token_files.WORD_BPE))
    assert token_files.read_token_files(spark, f"{scratch}/t").count() == 0
