"""Whole columns of text as byte arrays, for numpy code inside Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def row_runs(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cuts batches into runs of rows with about `max_bytes` of text, to bound a task's memory.

    Rows are never cut: a longer text is a run of its own.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        start, held = 0, 0
        for i, size in enumerate(sizes.tolist()):
            if held and held + size > max_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < len(sizes):
            yield batch.slice(start)


_kept: dict = {}


def kept_by_worker(key: Hashable, make: Callable):
    """An object that a Python worker keeps for its next tasks. A worker keeps one, to bound its memory."""
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and the offsets where each text begins (null: empty)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    held = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data is not None and bounds[-1] > bounds[0] else np.zeros(0, np.uint8)
    return held, bounds - bounds[0]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class SpanHashes:
    """64-bit hashes of any spans of a row of codes, each in constant time, from polynomial prefix sums.

    Equal spans have equal hashes wherever they stand, in any task and run. Codes are 64-bit; bytes
    get codes first, another set of them for each `seed`.
    """

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, codes: np.ndarray, seed: int = 0):
        if len(SpanHashes._powers) <= len(codes):
            n = len(codes) * 5 // 4 + 2
            for name, base in (("_powers", _BASE), ("_inverses", _BASE_INVERSE)):
                factors = np.full(n, base, np.uint64)
                factors[0] = 1
                setattr(SpanHashes, name, np.cumprod(factors, dtype=np.uint64))
        if codes.dtype == np.uint8:
            codes = mixed(np.arange(1, 257, dtype=np.uint64) + np.uint64(seed << 16))[codes]
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * SpanHashes._powers[:len(codes)], dtype=np.uint64, out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of codes[start:end] for every pair."""
        return mixed((self.sums[ends] - self.sums[starts]) * SpanHashes._inverses[starts])


_WORD_BYTES = np.zeros(256, bool)
_WORD_BYTES[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


class Words:
    """All words of a column of texts: runs of letters and digits, lower-cased.

    Only A-Z are lower-cased, so places in the bytes are those of the texts. `starts` and `ends` are
    such places, `owners` the row of each word, `first` the number of words before each row, and
    `hashes` a 64-bit hash of each word.
    """

    def __init__(self, texts: pa.Array):
        data, self.offsets = text_bytes(texts)
        data = _LOWER[data]
        inside = np.concatenate([[False], _WORD_BYTES[data], [False]])
        begins, stops = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
        edges = self.offsets[1:-1]
        split = edges[inside[edges] & inside[edges + 1]]  # no word reaches over two texts
        begins[split] = stops[split] = True
        self.data = data
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(stops)
        self.owners = np.searchsorted(self.offsets, self.starts, "right") - 1
        self.first = np.searchsorted(self.starts, self.offsets)
        self.hashes = SpanHashes(data).of(self.starts, self.ends)

    def runs(self, length: int) -> np.ndarray:
        """Hashes of every run of `length` words, by its first word; runs reach over texts too."""
        n = max(0, len(self.hashes) - length + 1)
        found = np.zeros(n, np.uint64)
        for i in range(length):
            found = found * _BASE + self.hashes[i:i + n]
        return mixed(found)


class HashFilter:
    """A bitmap that tells which hashes may belong to a set.

    It has 16 bits or more for each hash, so that one in 64 of the others passes, up to 128 MB. Beyond
    that more pass: with `bits` bits and a set of n hashes, about 2n / bits of the others, squared.
    """

    LEAST, MOST = 1 << 26, 1 << 30

    def __init__(self, hashes: DataFrame, bits: int | None = None):
        """`hashes` has one long column, and should be stored: it is read twice unless `bits` is given."""
        bits = bits or min(self.MOST, max(self.LEAST, 1 << (16 * hashes.count()).bit_length()))
        page = 32768
        h = F.col(hashes.columns[0])
        slots = hashes.select(F.explode(F.array(F.pmod(h, F.lit(bits)), F.pmod(F.shiftright(h, 32), F.lit(bits)))).alias("slot"))
        pages = slots.groupBy(F.expr(f"slot div {page}").alias("page")).agg(F.bitmap_construct_agg(F.col("slot") % page).alias("bits"))
        self.bits = bits
        self.bitmap = np.zeros(bits // 8, np.uint8)
        for row in pages.toLocalIterator():  # bits / 8 bytes at most
            self.bitmap[row.page * page // 8:(row.page + 1) * page // 8] = np.frombuffer(row.bits, np.uint8)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each of some signed or unsigned 64-bit hashes may be in the set."""
        signed = hashes.view(np.int64)
        found = np.ones(len(signed), bool)
        for slots in (signed % self.bits, (signed >> 32) % self.bits):
            found &= self.bitmap[slots >> 3] >> (slots & 7).astype(np.uint8) & 1 > 0
        return found
