"""Arrow and NumPy helpers that work on whole columns of text inside Spark tasks.

A column of texts is one byte buffer with offsets. The helpers cut that buffer into words without
copying it, so each distinct word of a slice is normalised, hashed or encoded once and the
results are spread back over its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20
_PRIME = np.uint64(0x9E3779B97F4A7C15)
_NO_WORD = np.uint64(0x5851F42D4C957F2D)
# First and last code points of scripts that put no blanks between words.
_UNSPACED = np.array(
    [
        (0x0E00, 0x109F),  # Thai, Lao, Tibetan, Burmese
        (0x1780, 0x17FF),  # Khmer
        (0x1950, 0x19FF),  # Tai Le, New Tai Lue
        (0x1A20, 0x1AAF),  # Tai Tham
        (0x3005, 0x3007),  # signs used like Han characters
        (0x3040, 0x312F),  # Hiragana, Katakana, Bopomofo
        (0x31A0, 0x31FF),
        (0x3400, 0x4DBF),  # Han
        (0x4E00, 0x9FFF),
        (0xA980, 0xA9FF),  # Javanese, Burmese
        (0xAA60, 0xAADF),  # Burmese, Tai Viet
        (0xF900, 0xFAFF),  # Han
        (0xFF66, 0xFF9F),  # Katakana
        (0x1AFF0, 0x1B16F),
        (0x20000, 0x3FFFF),  # Han
    ]
)


def text_slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds at most ``max_bytes`` of text, or one text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Buffer]:
    texts = pc.fill_null(texts.cast(pa.string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2] or pa.py_buffer(b"")
    return offsets, np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], data


def _pieces(starts: np.ndarray, offsets: np.ndarray, data: pa.Buffer) -> tuple[pa.StringArray, np.ndarray]:
    """The strings that begin at ``starts`` and how many of them each text has."""
    bounds = np.append(starts, offsets[-1]).astype(np.int32)
    pieces = pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds), data)
    return pieces, np.diff(np.searchsorted(starts, offsets))


def token_pieces(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Cut texts before a blank or line break that follows a visible character.

    No pre-token of a byte-level or word-level BPE tokenizer spans such a place, so the pieces
    encode to exactly the ids of the whole text. Returns the pieces and their number per text.
    """
    offsets, body, data = _buffers(texts)
    blank = (body == 32) | (body == 10)
    # Visible: ASCII 33 to 126, or a two-byte character from U+00C0 on (none of those is a space).
    ascii_visible = (body > 32) & (body < 127)
    cut = np.zeros(len(body), bool)
    cut[1:] = blank[1:] & (ascii_visible[:-1] | (body[:-1] > 127))
    wide = np.flatnonzero(cut[1:] & (body[:-1] > 127)) + 1
    lead = body[np.maximum(wide - 2, 0)]
    cut[wide[(wide < 2) | (lead < 0xC3) | (lead > 0xDF)]] = False
    cut[(offsets[:-1] - offsets[0])[np.diff(offsets) > 0]] = True
    return _pieces(np.flatnonzero(cut) + offsets[0], offsets, data)


def _unspaced(body: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the characters of scripts without blanks start and end in UTF-8 bytes."""
    at = np.flatnonzero(body >= 0xE0)  # they all have three or four bytes
    lead, *rest = (body.take(at + k, mode="clip").astype(np.int64) for k in range(4)) if len(at) else [at] * 4
    a, b, c = (x & 63 for x in rest)
    long = lead >= 0xF0
    point = np.where(long, (lead & 7) << 18 | a << 12 | b << 6 | c, (lead & 15) << 12 | a << 6 | b)
    own = np.searchsorted(_UNSPACED[:, 0], point, "right") - 1
    own = (own >= 0) & (point <= _UNSPACED[own, 1])
    return at[own], (at + 3 + long)[own]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of every text, and the number of words per text.

    Words are separated by white space, lower-cased, and reduced to letters, marks and digits;
    what is empty after that is no word. In scripts without blanks every character is a word.
    """
    offsets, body, data = _buffers(texts)
    space = (body == 32) | ((body >= 9) & (body <= 13))
    cut = space.copy()
    cut[1:] &= ~space[:-1]
    first, after = _unspaced(body)
    cut[first] = True
    cut[after[after < len(body)]] = True
    cut[(offsets[:-1] - offsets[0])[np.diff(offsets) > 0]] = True
    pieces, per_text = _pieces(np.flatnonzero(cut) + offsets[0], offsets, data)
    coded = pieces.dictionary_encode()
    plain = pc.replace_substring_regex(pc.utf8_lower(coded.dictionary), r"[^\p{L}\p{M}\p{N}]+", "")
    hashes = pd.util.hash_array(plain.to_numpy(zero_copy_only=False), categorize=False)
    is_word = pc.greater(pc.binary_length(plain), 0).to_numpy(zero_copy_only=False)
    which = coded.indices.to_numpy()
    kept = is_word[which]
    ends = np.concatenate([[0], np.cumsum(kept)])[np.concatenate([[0], np.cumsum(per_text)])]
    return hashes[which[kept]], np.diff(ends)


def shingle_hashes(texts: pa.Array, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all runs of ``size`` words, in text order, and their number per text.

    A text with fewer words, but at least one, has a single shingle made of all its words.
    """
    return word_shingles(*word_hashes(texts), size)


def word_shingles(words: np.ndarray, counts: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """``shingle_hashes`` of texts whose words are hashed already."""
    short = (counts > 0) & (counts < size)
    if short.any():  # fill short texts up, so that every text with words has a whole shingle
        filled = np.where(short, size, counts)
        out = np.full(filled.sum(), _NO_WORD)
        shift = np.cumsum(filled) - filled - (np.cumsum(counts) - counts)
        out[np.arange(len(words)) + np.repeat(shift, counts)] = words
        words, counts = out, filled
    return word_runs(words, counts, size)


def word_runs(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and their number per text; shorter texts have none."""
    n = np.maximum(counts - size + 1, 0)
    if not n.any():
        return words[:0], n
    rolled = words[: len(words) - size + 1].copy()
    for k in range(1, size):
        rolled *= _PRIME
        rolled += words[k : len(words) - size + 1 + k]
    rolled ^= rolled >> np.uint64(29)
    rolled *= _PRIME
    rolled ^= rolled >> np.uint64(32)
    first = np.cumsum(counts) - counts
    return rolled[ranges(first, n)], n


def ranges(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """``first[i], first[i] + 1, ...`` with ``n[i]`` numbers for each i, one after another."""
    return np.arange(n.sum()) + np.repeat(first - (np.cumsum(n) - n), n)
