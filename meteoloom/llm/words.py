"""Words of whole Arrow batches as numpy arrays.

Executors cut and hash the words of thousands of texts at once instead of
looping over strings. A word is a run of bytes without ASCII white space, or
without other bytes that a caller names.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 2 << 20  # of text worked on at once; longer texts come alone
_BLOCK = 1 << 17  # bytes hashed at once, which take some thirty times the room

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = np.random.default_rng(20_240_101).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_LOWER = _BYTE.copy()
_LOWER[65:91] = _BYTE[97:123]  # A-Z hash like a-z
_STEP = 0x9E3779B97F4A7C15 | 1
_BACK = pow(_STEP, -1, 2**64)


def _powers(base: int, count: int) -> np.ndarray:
    """1, base, base**2 and so on, modulo 2**64."""
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


_UP, _DOWN = _powers(_STEP, _BLOCK), _powers(_BACK, _BLOCK)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


@dataclass(frozen=True)
class Words:
    """The words of some texts. ``first`` has, for each text, the number of
    its first word, and at the end the number of all words."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self, lower: bool = True) -> np.ndarray:
        """A 64-bit hash of each word (unsigned, never 0); ASCII capitals
        count as small letters if ``lower``."""
        codes, own = _LOWER if lower else _BYTE, np.zeros(len(self.start), np.uint64)
        at = 0
        while at < len(own):
            low = self.start[at]
            stop = max(at + 1, int(np.searchsorted(self.end, low + _BLOCK, "right")))
            data = self.data[low:self.end[stop - 1]]
            up = _UP if len(data) <= _BLOCK else _powers(_STEP, len(data))  # one very long word
            sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(codes[data] * up[:len(data)], out=sums[1:])
            start = self.start[at:stop] - low
            own[at:stop] = (sums[self.end[at:stop] - low] - sums[start]) * _DOWN[start]
            at = stop
        return mix(own + (self.end - self.start).astype(np.uint64)) | np.uint64(1)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes in a row, and where each text starts, with the
    total length at the end. Null texts are empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or bounds[0] == bounds[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(bounds), np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def split_words(texts: pa.Array, gaps: np.ndarray = _SPACE) -> Words:
    """The words between ``gaps``, which tells of each byte whether it is one."""
    data, bounds = text_bytes(texts)
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = gaps[data]
    begins = np.zeros(len(data) + 1, bool)
    begins[bounds] = True
    start = np.flatnonzero(~space[1:-1] & (space[:-2] | begins[:-1]))
    end = np.flatnonzero(~space[1:-1] & (space[2:] | begins[1:])) + 1
    return Words(data, start, end, np.searchsorted(start, bounds))


def pieces(batches: Iterator[pa.RecordBatch], text: str = "text", most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in pieces of about ``most`` bytes of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, bounds = text_bytes(batch.column(text))
        at = 0
        while at < batch.num_rows:
            stop = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most, "right")) - 1)
            yield batch.slice(at, stop - at)
            at = stop


def shingles(words: Words, hashes: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of ``size`` words, and the number of the word it
    starts at. A text with fewer words has one shingle of all of them."""
    counts = words.counts
    left = np.repeat(words.first[1:], counts) - np.arange(len(hashes))  # words from here to the text's end
    begins = np.zeros(len(hashes), bool)
    begins[words.first[:-1][counts > 0]] = True
    at = np.flatnonzero((left >= size) | begins)
    total = np.zeros(len(at), np.uint64)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    for k in range(size):
        total = total * np.uint64(_STEP) + np.where(left[at] > k, padded[at + k], np.uint64(0))
    return mix(total), at
