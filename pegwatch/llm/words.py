"""Word hashes of whole Arrow text columns, computed with numpy on their UTF-8 bytes.

A word is a maximal run of bytes outside ``[\\x20\\x09-\\x0D]``, with A-Z lower-cased. Each word becomes a
64-bit hash, so tasks handle flat arrays instead of Python strings. Texts are read in slices of a few
megabytes, whatever the batch size, which bounds a task's memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_WINDOW = 1 << 18
_SEED = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x9E3779B97F4A7C15 | 1
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_FIRST = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)  # masks of a number's first letters


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    up = _powers(_BASE, _WINDOW)
    down = _powers(pow(_BASE, -1, 1 << 64), _WINDOW)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n <= len(cls.up):
            return cls.up, cls.down
        return _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)


def rolling_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, ``n`` of each at least."""
    return _Powers.upto(n)


def text_slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows that hold about ``limit`` bytes of text (one row at least)."""
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    if not len(sizes):
        return
    part = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    for start, end in zip(cuts, cuts[1:]):
        yield batch.slice(start, end - start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string or binary column, end to end, and the offsets of its rows; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column, in order, and the offsets of each row's words.

    Row ``i`` has the words ``hashes[offsets[i]:offsets[i + 1]]``; null and blank texts have none.
    """
    data, rows = text_bytes(texts)
    if not len(data):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(rows), dtype=np.int64)
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = rows[1:-1][rows[1:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    ends = inside
    ends[:-1] &= ~inside[1:]
    edges = edges[edges > 0] - 1
    ends[edges] = ~_SPACE[data[edges]]
    sizes = np.flatnonzero(ends) + 1 - starts
    # Eight letters are read as one number; each eight of a word are scrambled with their place before they are added up.
    letters = np.zeros(len(data) + 8, dtype=np.uint8)
    np.take(_LOWER, data, out=letters[:-8])
    eights = np.ndarray(len(data) + 1, dtype="<u8", buffer=letters, strides=(1,))
    hashes = mix((eights[starts] & _FIRST[np.minimum(sizes, 8)]) + _SEED)
    long = np.flatnonzero(sizes > 8)
    if len(long):
        more = (sizes[long] - 1) // 8
        begin = np.cumsum(more) - more
        place = np.arange(1, more.sum() + 1) - np.repeat(begin, more)
        left = np.minimum(np.repeat(sizes[long], more) - 8 * place, 8)
        further = eights[np.repeat(starts[long], more) + 8 * place] & _FIRST[left]
        hashes[long] += np.add.reduceat(mix(further + mix(place.astype(np.uint64) + _SEED)), begin)
    return mix(hashes + sizes.astype(np.uint64)), np.searchsorted(starts, rows)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within a row, in order, and the row of each.

    A row with fewer words, but at least one, has its whole sequence as its only shingle.
    """
    lengths = np.diff(offsets)
    total = len(words)
    value = np.zeros(total, dtype=np.uint64)
    row = np.repeat(np.arange(len(lengths)), lengths)
    left = np.repeat(offsets[1:], lengths) - np.arange(total)
    for k in range(n):
        there = left > k
        ahead = np.zeros(total, dtype=np.uint64)
        ahead[: total - k] = words[k:]
        value = np.where(there, mix(value * np.uint64(3) + ahead + np.uint64(k + 1)), value)
    keep = (left >= n) | ((np.arange(total) == np.repeat(offsets[:-1], lengths)))
    return value[keep], row[keep]
