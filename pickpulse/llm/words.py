"""Vectorised word hashing over Arrow text arrays.

Python tasks that look at every word of a corpus (language, toxicity, benchmark
overlap) read the UTF-8 bytes of a whole batch as one numpy array: words are runs of
bytes from a byte class, and each gets a 64-bit polynomial hash from prefix sums.
No Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

#: Byte to byte: A-Z lower-cased, all else as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Byte classes (after lower-casing): letters, and letters with digits. Every byte of a
#: non-ASCII character counts as part of a word.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[97:123] = True
LETTERS[128:] = True
ALPHANUMERIC = LETTERS.copy()
ALPHANUMERIC[48:58] = True


class Words(NamedTuple):
    """The words of a batch, in order: where each lies in `data`, its row and its hash."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    code: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and their n + 1 offsets; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def release_memory() -> None:
    """Hand freed memory back to the system.

    A Python worker outlives its task, and the allocators would keep the task's memory while other workers need it.
    """
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def in_slices(texts: pa.Array, size: int = 4 << 20) -> Iterator[pa.Array]:
    """The texts in order, in slices of about `size` bytes, so that memory doesn't follow the batch.

    What the slices' work took is released after the last one.
    """
    _, bounds = text_bytes(texts)
    at = 0
    while at < len(texts):
        upto = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, side="right")) - 1)
        yield texts.slice(at, upto - at)
        at = upto
    release_memory()


def mix(code: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit codes over all their bits."""
    code = code ^ (code >> np.uint64(32))
    code = code * np.uint64(0xD6E8FEB86659FD93)
    return code ^ (code >> np.uint64(29))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte ranges, given in order of their starts."""
    out = np.empty(len(start), dtype=np.uint64)
    powers = np.zeros(0, dtype=np.uint64)
    at = 0
    while at < len(start):
        upto = max(at + 1, int(np.searchsorted(start, start[at] + _BLOCK)))
        first, last = start[at], end[upto - 1]
        if len(powers) < last - first + 1:
            size = max(int(last - first) + 1, _BLOCK + 256)
            powers = np.full(size, _BASE, dtype=np.uint64)
            inverse = np.full(size, _INVERSE, dtype=np.uint64)
            powers[0] = inverse[0] = 1
            np.cumprod(powers, out=powers)
            np.cumprod(inverse, out=inverse)
        sums = np.zeros(last - first + 1, dtype=np.uint64)
        np.cumsum((data[first:last].astype(np.uint64) + np.uint64(1)) * powers[: last - first], out=sums[1:])
        a, b = start[at:upto] - first, end[at:upto] - first
        out[at:upto] = (sums[b] - sums[a]) * inverse[a]
        at = upto
    return mix(out)


def split_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """All words of a batch of texts: maximal runs of `word_bytes` after A-Z are lower-cased."""
    raw, bounds = text_bytes(texts)
    data = LOWER[raw]
    inside = word_bytes[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    filled = np.flatnonzero(np.diff(bounds))
    heads, tails = bounds[filled], bounds[filled + 1] - 1
    opens[heads] = inside[heads]
    closes[tails] = inside[tails]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    row = np.searchsorted(bounds, start, side="right") - 1
    return Words(data, start, end, row, hash_spans(data, start, end))
