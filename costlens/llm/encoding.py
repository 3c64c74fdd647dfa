"""Batch encoding of texts with a tokenizers file, each distinct word once.

The file's content travels to the tasks as one broadcast string, so only the Spark driver has to
reach its path.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from costlens.llm.text import ranges, token_pieces

TOKENIZER_DIR = "TOKENIZER_DIR"
KNOWN_WORDS = 700_000
_WORDS_AT_ONCE = 20_000


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer below the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ[TOKENIZER_DIR], name)


def tokenizer_content(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


class TextEncoder:
    """Encodes columns of texts to the ids the tokenizer gives for the whole texts.

    Texts are cut where no token can span the cut (see :func:`token_pieces`). The first
    ``KNOWN_WORDS`` different pieces, which hold the frequent ones, are remembered.
    """

    def __init__(self, content: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words = pa.array([], pa.string())
        self.ids, self.starts, self.lengths = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)

    def _learn(self, words: pa.StringArray) -> None:
        ids, lengths = [self.ids], [self.lengths]
        for at in range(0, len(words), _WORDS_AT_ONCE):
            encoded = self.tokenizer.encode_batch_fast(words[at : at + _WORDS_AT_ONCE].to_pylist(), add_special_tokens=False)
            each = [e.ids for e in encoded]
            lengths.append(np.fromiter(map(len, each), np.int64, len(each)))
            ids.append(np.fromiter((i for x in each for i in x), np.int32, lengths[-1].sum()))
        self.words = pa.concat_arrays([self.words, words])
        self.ids, self.lengths = np.concatenate(ids), np.concatenate(lengths)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, one text after another, and the number of ids per text."""
        pieces, per_text = token_pieces(texts)
        coded = pieces.dictionary_encode()
        rows = pc.index_in(coded.dictionary, value_set=self.words)
        if rows.null_count:
            self._learn(coded.dictionary.filter(rows.is_null()))
            rows = pc.index_in(coded.dictionary, value_set=self.words)
        which = rows.to_numpy(zero_copy_only=False)[coded.indices.to_numpy()]
        n = self.lengths[which]
        ends = np.concatenate([[0], np.cumsum(n)])[np.concatenate([[0], np.cumsum(per_text)])]
        ids = self.ids[ranges(self.starts[which], n)]
        if len(self.words) > KNOWN_WORDS:
            self.words, self.ids = self.words[:KNOWN_WORDS], self.ids[: self.starts[KNOWN_WORDS]]
            self.starts, self.lengths = self.starts[:KNOWN_WORDS], self.lengths[:KNOWN_WORDS]
        return ids, np.diff(ends)


@functools.lru_cache(maxsize=2)
def text_encoder(content: str) -> TextEncoder:
    """The process's encoder for a tokenizer, with what it remembers from earlier tasks."""
    return TextEncoder(content)
