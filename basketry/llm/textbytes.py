"""Words, lines and windows of many texts at once, as numpy arrays.

Column functions written in Python receive texts as Arrow arrays.  The helpers
here work on the UTF-8 bytes of such an array directly, a bounded slice at a
time, so no text becomes a Python string and memory stays flat however many
texts a batch holds.  A NULL text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
# White space as the regular expression [\x20\x09-\x0D] has it.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Everything in ASCII but letters separates plain words; other alphabets stay whole.
IS_NOT_LETTER = np.zeros(256, bool)
IS_NOT_LETTER[:128] = [not chr(b).isalpha() for b in range(128)]

_BASE = 0x9E3779B97F4A7C15
_rng = np.random.Generator(np.random.PCG64(20240229))
BYTE_CODES = _rng.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FOLDED_CODES = BYTE_CODES.copy()
FOLDED_CODES[65:91] = BYTE_CODES[97:123]
_WINDOW_CODES = _rng.integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class _Powers:
    """Powers of the hash base and of its inverse, modulo 2**64, as far as asked for."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            room = max(n, SLICE_BYTES + 1)
            self.up, self.down = (np.cumprod(np.r_[np.uint64(1), np.full(room - 1, b, np.uint64)], dtype=np.uint64)
                                  for b in (_BASE, pow(_BASE, -1, 1 << 64)))
        return self.up[:n], self.down[:n]


_powers = _Powers()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Slice(NamedTuple):
    """Consecutive texts: their bytes, and where each text starts and ends in them."""

    data: np.ndarray
    offsets: np.ndarray


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[Slice]:
    """The texts in order, in slices of about ``most`` bytes and at least one text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, pa.scalar("" if not pa.types.is_binary(texts.type) else b"", texts.type))
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, ends, data = texts.buffers()
    kind = np.dtype(np.int64 if wide else np.int32)
    if not len(texts):
        return
    offsets = np.frombuffer(ends, kind, len(texts) + 1, texts.offset * kind.itemsize).astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        last = min(last, len(texts))
        yield Slice(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def prefix_codes(data: np.ndarray, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """Running hash of the bytes; `span_codes` reads any span's hash off it."""
    up, _ = _powers.upto(len(data) + 1)
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * up[:-1], out=out[1:])
    return out


def span_codes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit code of each span of bytes; equal spans have equal codes wherever they stand."""
    _, down = _powers.upto(len(prefix))
    return mix((prefix[ends] - prefix[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def gram_codes(data: np.ndarray, size: int) -> np.ndarray:
    """A code of the ``size`` bytes from each position on, evenly spread in its high bits."""
    if len(data) < size:
        return np.zeros(0, np.uint64)
    prefix = prefix_codes(data)
    return (prefix[size:] - prefix[:-size]) * _powers.upto(len(data) - size + 1)[1]


class Words(NamedTuple):
    """Words of a slice; those of text ``i`` are ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def words(part: Slice, separators: np.ndarray = IS_SPACE) -> Words:
    """Maximal runs of bytes that are not separators, within each text."""
    solid = ~separators[part.data]
    n = len(solid)
    after = np.zeros(n + 1, bool)
    after[1:] = solid
    before = np.zeros(n + 1, bool)
    before[:n] = solid
    cuts = part.offsets
    begins, stops = before & ~after, after & ~before
    inner = cuts[(cuts > 0) & (cuts < n)]
    begins[inner] = before[inner]
    stops[inner] = after[inner]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return Words(starts, ends, np.searchsorted(starts, cuts))


def windows(codes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of every ``size`` consecutive words within a text.

    Returns the codes, the index of each window's first word, and ``bounds``
    of the windows by text.
    """
    counts = np.maximum(np.diff(bounds) - size + 1, 0)
    out_bounds = np.r_[0, np.cumsum(counts)]
    if not out_bounds[-1]:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), out_bounds
    total = np.zeros(len(codes) - size + 1, np.uint64)
    for j in range(size):
        total += codes[j:len(codes) - size + 1 + j] * _WINDOW_CODES[j]
    first = np.arange(out_bounds[-1]) + np.repeat(bounds[:-1] - out_bounds[:-1], counts)
    return mix(total[first]), first, out_bounds


def owner(bounds: np.ndarray) -> np.ndarray:
    """For each item in ``bounds``, the index of its text."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def totals(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` within each text."""
    running = np.r_[0, np.cumsum(flags, dtype=np.int64)]
    return running[bounds[1:]] - running[bounds[:-1]]
