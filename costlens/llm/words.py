"""Words of whole text columns as 64-bit codes, and exact counts of very many codes.

A text column is one byte buffer. Its words are found, lower-cased and hashed by a few NumPy passes over
that buffer, without making a string of any word. Strings are cut out only for the words asked for.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.llm.near_duplicates import mix
from costlens.llm.text import ranges, text_slices

FILTER_BITS = 27
SHARDS_PER_TASK = 8
SLICE_BYTES = 1 << 21  # small enough for a core's caches
_HELD_CODES = 1 << 22
_TAG = np.uint64(0xFFFF)
_SHIFTS = (64 - FILTER_BITS, 16)
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)  # masks for the first n of eight bytes


def byte_set(*spans: tuple[int, int]) -> np.ndarray:
    """Which of the 256 byte values lie in one of the spans (first, last)."""
    values = np.arange(256)
    return np.logical_or.reduce([(values >= low) & (values <= high) for low, high in spans])


class Words:
    """The words between ASCII separators of every text, A-Z lower-cased; null texts have none.

    ``codes`` has the words of all texts one after another and ``per_text`` their number in each text.
    """

    def __init__(self, texts: pa.Array, separators: np.ndarray):
        texts = pc.fill_null(texts.cast(pa.string()), "")
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        body = bytes(memoryview(texts.buffers()[2] or b"")[offsets[0] : offsets[-1]]).translate(_LOWER)
        offsets -= offsets[0]
        self.body = np.frombuffer(body, np.uint8)
        inside = np.frombuffer(body.translate((~separators).tobytes()), bool)
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        some = np.diff(offsets) > 0
        first, last = offsets[:-1][some], offsets[1:][some] - 1
        begins[first], ends[last] = inside[first], inside[last]
        self.starts = np.flatnonzero(begins)
        self.per_text = np.diff(np.searchsorted(self.starts, offsets))
        self._lengths = np.flatnonzero(ends) + 1 - self.starts
        self.codes = self._hashed(np.ndarray(len(body) + 1, "<u8", body + bytes(8), strides=(1,)))

    def _hashed(self, eights: np.ndarray) -> np.ndarray:
        """Codes of the words, from the eight bytes that start at each byte of the texts."""
        sums = mix(eights[self.starts] & _FIRST_BYTES[np.minimum(self._lengths, 8)]) + self._lengths.astype(np.uint64)
        long = np.flatnonzero(self._lengths > 8)
        if len(long):
            n = (self._lengths[long] - 1) // 8
            place = ranges(np.ones_like(n), n)
            left = np.repeat(self._lengths[long], n) - 8 * place
            further = eights[np.repeat(self.starts[long], n) + 8 * place] & _FIRST_BYTES[np.minimum(left, 8)]
            sums[long] += np.add.reduceat(mix(further ^ mix(place.astype(np.uint64))), np.cumsum(n) - n)
        return mix(sums)

    def strings(self, which: np.ndarray) -> pa.Array:
        """The words at these positions of ``codes``."""
        lengths = self._lengths[which]
        letters = self.body[ranges(self.starts[which], lengths)]
        bounds = np.append(0, np.cumsum(lengths)).astype(np.int32)
        return pa.StringArray.from_buffers(len(lengths), pa.py_buffer(bounds), pa.py_buffer(letters))

    def breaks(self, signs: np.ndarray) -> np.ndarray:
        """Numbers of words in runs that neither a sign of this byte set nor the end of a text cuts."""
        passed = np.cumsum(signs[self.body])[self.starts] if len(self.starts) else self.starts
        new = np.ones(len(self.starts), bool)
        new[1:] = passed[1:] != passed[:-1]
        begins = np.cumsum(self.per_text) - self.per_text
        new[begins[self.per_text > 0]] = True
        return np.diff(np.append(np.flatnonzero(new), len(new)))


def text_tags(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For every code a number below 65,536 that tells its text from most others, whatever its batch."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes)])
    ends = np.cumsum(counts)
    return np.repeat(mix(sums[ends] - sums[ends - counts]) & _TAG, counts)


def count_codes(rows: DataFrame, codes: Callable[[pa.RecordBatch], np.ndarray], at_least: int = 1, tagged: bool = False) -> DataFrame:
    """``code, n`` of all codes that ``codes`` gives for the batches of ``rows``, if n >= ``at_least``.

    A task sums its own codes first and sends each range of codes as one packed row, so a shuffled code
    takes little more than its eight bytes, and a frequent one is sent once per task. The receiving
    tasks hold one range at a time.

    The lowest 16 bits of ``tagged`` codes are no part of them but the tag of their text. They come back
    in a column ``source``, which names one text that has the code: ``mix`` of the code with that tag.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = parts * SHARDS_PER_TASK
    whole = ~_TAG if tagged else ~np.uint64(0)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [np.empty(0, np.uint64)], 0
        for batch in text_slices(batches, "text", SLICE_BYTES):
            held.append(codes(batch))
            n += len(held[-1])
            if n >= _HELD_CODES:
                yield packed(np.concatenate(held))
                held, n = [held[0]], 0
        yield packed(np.concatenate(held))

    def packed(found: np.ndarray) -> pa.RecordBatch:
        found.sort()
        first = _first_of_runs(found & whole)
        counts, found = np.diff(np.append(first, len(found))), found[first]
        shard = ((found >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)
        ends = np.searchsorted(shard, np.arange(shards + 1, dtype=np.uint64))
        some = np.flatnonzero(np.diff(ends))
        bounds = np.append(ends[some], len(found))
        numbers = [pa.array(x.astype(np.int32)) for x in (some % parts, some)]
        return pa.RecordBatch.from_arrays([*numbers, packed_ranges(found, bounds), packed_ranges(counts.astype(np.uint32), bounds)], ["task", "shard", "codes", "counts"])

    def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, []
        for batch in batches:
            for shard, *row in zip(*(batch.column(c).to_pylist() for c in ("shard", "codes", "counts")), strict=True):
                if shard != current and held:
                    yield unpacked(held)
                    held = []
                current = shard
                held.append(row)
        if held:
            yield unpacked(held)

    def unpacked(held: list) -> pa.RecordBatch:
        found, counts = (np.frombuffer(b"".join(x), kind) for x, kind in zip(zip(*held, strict=True), (np.uint64, np.uint32), strict=True))
        order = np.argsort(found)
        found, counts = found[order], counts[order].astype(np.int64)
        first = _first_of_runs(found & whole)
        found, counts = found[first], np.add.reduceat(counts, first)
        found, counts = found[counts >= at_least], counts[counts >= at_least]
        columns = [found & whole, counts, mix(found)] if tagged else [found, counts]
        return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in columns], names)

    names = ["code", "n", "source"][: 2 + tagged]
    sent = rows.mapInArrow(pack, "task int, shard int, codes binary, counts binary")
    sent = sent.repartitionById(parts, "task").sortWithinPartitions("shard").select("shard", "codes", "counts")
    return sent.mapInArrow(summed, ", ".join(f"{name} long" for name in names))


def packed_ranges(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value for each range of ``values`` between two neighbours in ``bounds``."""
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer((bounds * values.itemsize).astype(np.int32)), pa.py_buffer(values)])


def _first_of_runs(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.empty(0, np.int64)


class CodeTable:
    """Positions of codes in a list of distinct ones, found by their leading bits."""

    def __init__(self, codes: np.ndarray):
        self.order = np.argsort(codes)
        self.codes = np.append(codes[self.order], np.uint64(2**64 - 1))
        self.order = np.append(self.order, 0)
        self.shift = np.uint64(64 - max(len(codes), 2).bit_length())
        self.first = np.searchsorted(self.codes[:-1], np.arange(1 << 64 - int(self.shift), dtype=np.uint64) << self.shift)

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the codes, and which of them are in the list at all."""
        at = self.first[codes >> self.shift]
        behind = np.flatnonzero(self.codes[at] < codes)
        while len(behind):
            at[behind] += 1
            behind = behind[self.codes[at[behind]] < codes[behind]]
        return self.order[at], (self.codes[at] == codes) & (at < len(self.codes) - 1)


class CodeFilter:
    """A bitmap that holds all given codes and, the fuller it is, some others too.

    A code has two bits in it, one for its first and one for its middle part. The bitmap has at most
    2 ** ``FILTER_BITS`` bits, and fewer for few codes, as every executor stores a copy of it.
    """

    def __init__(self, codes: DataFrame, column: str = "code"):
        places = F.array(*[F.shiftrightunsigned(F.col(column), shift).bitwiseAND((1 << FILTER_BITS) - 1) for shift in _SHIFTS])
        found = codes.select(F.explode(places).alias("place"), F.expr("1L").alias("one"))
        found = found.groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(one, cast(place & 63 as int))")).alias("bits")).toArrow()
        self.bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
        self.bits[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
        used = max(1, int(np.bitwise_count(self.bits).sum()))
        while len(self.bits) > used:  # one half laid over the other; still at most one bit in 32 is set
            self.bits = self.bits[: len(self.bits) // 2] | self.bits[len(self.bits) // 2 :]

    def __contains__(self, code: int) -> bool:
        return bool(self.has(np.array([code], np.uint64))[0])

    def _bit(self, codes: np.ndarray, shift: int) -> np.ndarray:
        at = codes >> np.uint64(shift) & np.uint64(64 * len(self.bits) - 1)
        return (self.bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)

    def has(self, codes: np.ndarray) -> np.ndarray:
        found = self._bit(codes, _SHIFTS[0])
        found[found] = self._bit(codes[found], _SHIFTS[1])
        return found


def runs_of(codes: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of ``size`` codes starts inside stretches of ``counts`` codes, and the run's own code.

    The code of a run of two or more ends in 16 zero bits, which leave room for a tag.
    """
    *_, longest = all_runs(codes, counts, size)
    return longest


def all_runs(codes: np.ndarray, counts: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``runs_of`` for every size from 1 to ``longest``."""
    first, joined = np.cumsum(counts) - counts, codes
    yield np.arange(len(codes)), codes
    for size in range(2, longest + 1):
        joined = mix(joined[:-1] * np.uint64(3) ^ codes[size - 1 :]) & ~_TAG  # also across stretches, which ``at`` leaves out
        at = ranges(first, np.maximum(counts - size + 1, 0))
        yield at, joined[at]
