"""Vectorized scanning of Arrow text batches: words, lines, hashes and shingles.

Every function works on whole texts.  A batch is cut into blocks of whole
texts (``blocks``), so the working memory of a task follows the block size,
or the longest single text, and not the batch.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
# The C library's call that returns freed memory to the system, where it has one.
_TRIM = getattr(ctypes.CDLL(None), "malloc_trim", None)


def release_memory() -> None:
    """Give back what Arrow and the C library keep of freed memory.

    Spark reuses its Python workers, so an idle one would hold the peak of its last task.
    """
    pa.default_memory_pool().release_unused()
    if _TRIM:
        _TRIM(0)

_M1 = np.uint64(0x9E3779B97F4A7C15)
_M2 = np.uint64(0xBF58476D1CE4E5B9)
_M3 = np.uint64(0x94D049BB133111EB)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """Boolean table of 256 entries, true for the bytes in the inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for lo, hi in ranges:
        table[lo : hi + 1] = True
    return table


# Words are runs of digits, letters and non-ASCII characters.
ALNUM_WORDS = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
# Words are runs of anything but ASCII white space.
SPACED_WORDS = ~byte_class((0x20, 0x20), (0x09, 0x0D))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * _M2
    h = (h ^ (h >> np.uint64(27))) * _M3
    return h ^ (h >> np.uint64(31))


class Texts:
    """A block of texts in one byte buffer, each followed by a line feed.

    ``buf`` starts with a line feed as well, so every text is enclosed by a
    byte that ends words and lines.  ``starts`` and ``ends`` are the byte
    ranges of the texts in ``buf``; a null text is an empty range.
    """

    def __init__(self, raw: np.ndarray, offsets: np.ndarray, first: int, lower: bool):
        self.first = first
        self.size = len(offsets) - 1
        lengths = np.diff(offsets)
        self.starts = offsets[:-1] - offsets[0] + np.arange(1, self.size + 1)
        self.ends = self.starts + lengths
        buf = np.full(int(lengths.sum()) + self.size + 9, 10, dtype=np.uint8)
        if len(lengths):
            for s, e, o in zip(self.starts.tolist(), self.ends.tolist(), offsets[:-1].tolist()):
                buf[s:e] = raw[o : o + e - s]
        self.buf = _LOWER[buf] if lower else buf
        self.used = len(buf) - 8

    def runs(self, member: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Byte ranges of the maximal runs of bytes in the class ``member``."""
        inside = member[self.buf[: self.used]]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        return edges[0::2], edges[1::2]

    def per_text(self, starts: np.ndarray) -> np.ndarray:
        """Positions in sorted ``starts`` at which each text begins, and the total at the end."""
        return np.append(np.searchsorted(starts, self.starts), len(starts))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hash of each byte range, eight bytes at a time."""
        eight = np.ndarray(shape=(len(self.buf) - 7,), dtype="<u8", buffer=self.buf.data, strides=(1,))
        left = ends - starts
        h = left.astype(np.uint64) * _M1 + _M3
        at, which = starts, None
        while True:
            x = eight[at]
            short = left < 8
            shift = np.where(short, 64 - 8 * left, 0).astype(np.uint64)
            x = np.where(left > 0, x << shift, np.uint64(0))
            if which is None:
                h = mix(h ^ x)
            else:
                h[which] = mix(h[which] ^ x)
            more = np.flatnonzero(left > 8)
            if not len(more):
                return h
            which = more if which is None else which[more]
            at, left = at[more] + 8, left[more] - 8


def column(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; nulls become empty texts."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if values.null_count:
        values = values.fill_null("" if not pa.types.is_binary(values.type) else b"")
    wide = pa.types.is_large_string(values.type) or pa.types.is_large_binary(values.type)
    _, offsets, data = values.buffers()
    kind = np.int64 if wide else np.int32
    if offsets is None or not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    off = np.frombuffer(offsets, dtype=kind)[values.offset : values.offset + len(values) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw, off


def blocks(values: pa.Array, lower: bool = False, block_bytes: int = BLOCK_BYTES) -> Iterator[Texts]:
    """Cut a text column into blocks of whole texts of about ``block_bytes``; freed memory is given back at the end."""
    raw, off = column(values)
    n, i = len(off) - 1, 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(off, off[i] + block_bytes, side="right")) - 1)
        yield Texts(raw, off[i : j + 1], i, lower)
        i = j
    release_memory()


def windows(h: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` consecutive hashes; one entry per start position."""
    n = len(h) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    acc = h[:n].copy()
    for t in range(1, width):
        acc *= _M1
        acc += h[t : n + t]
    return mix(acc)


def window_starts(bounds: np.ndarray, width: int) -> np.ndarray:
    """True for the positions whose window of ``width`` items stays in its text.

    ``bounds`` holds the first item of each text and the total at the end.
    """
    n = int(bounds[-1])
    keep = np.ones(n + 1, dtype=np.int8)
    counts = np.diff(bounds)
    cut = np.minimum(counts, width - 1)
    step = np.zeros(n + 1, dtype=np.int32)
    np.add.at(step, bounds[1:] - cut, 1)
    np.add.at(step, bounds[1:], -1)
    keep = np.cumsum(step)[:n] == 0
    return keep


def shingle_sets(texts: Texts, words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text: hashes sorted by text, and the bounds per text.

    A text of fewer than ``width`` words has its whole word sequence as its
    only shingle; a text without words has none.
    """
    s, e = texts.runs(words)
    bounds = texts.per_text(s)
    h = texts.hashes(s, e)
    counts = np.diff(bounds)
    valid = window_starts(bounds, width)
    rolled = windows(h, width)
    text_of = np.repeat(np.arange(texts.size), counts)
    full = np.flatnonzero(valid[: len(rolled)])
    grams, owner = rolled[full], text_of[full]
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        extra = np.empty(len(short), np.uint64)
        for i, t in enumerate(short.tolist()):
            part = h[bounds[t] : bounds[t + 1]]
            extra[i] = windows(part, len(part))[0] ^ np.uint64(len(part))
        grams, owner = np.concatenate([grams, extra]), np.concatenate([owner, short])
        order = np.argsort(owner, kind="stable")
        grams, owner = grams[order], owner[order]
    first = np.searchsorted(owner, np.arange(texts.size + 1))
    parts, sizes = [], np.zeros(texts.size + 1, np.int64)
    for t in range(texts.size):
        a, b = first[t], first[t + 1]
        if b > a:
            own = np.sort(grams[a:b])
            own = own[np.append(True, own[1:] != own[:-1])]
            parts.append(own)
            sizes[t + 1] = len(own)
    return (np.concatenate(parts) if parts else np.zeros(0, np.uint64)), np.cumsum(sizes)
