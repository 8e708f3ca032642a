"""Words of many texts at once: split, hash and count with numpy.

Tasks get texts as Arrow columns. The UTF-8 bytes of a few hundred texts lie
side by side there, so one pass of array operations finds all their words. A
word is known by a 64-bit hash of its bytes that is the same on every
machine. Work goes on in slices of about ``SLICE`` bytes, so memory stays
bounded however many or long the texts are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Flags of the 256 byte values, true for those in the closed ranges."""
    flags = np.zeros(256, bool)
    for low, high in ranges:
        flags[low:high + 1] = True
    return flags


#: Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = byte_set((0x20, 0x20), (0x09, 0x0D))
#: Everything in ASCII but digits and letters.
NOT_ALPHANUMERIC = byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
NEW_LINE = byte_set((0x0A, 0x0A))
SAME = np.arange(256, dtype=np.uint8)
#: A-Z to a-z, all other bytes as they are.
LOWER = np.where(byte_set((0x41, 0x5A)), SAME + 32, SAME).astype(np.uint8)


@dataclass
class Words:
    """Words of consecutive texts: hashes, and where each text's words begin.

    ``bounds`` has one entry more than there are texts; text i has the words
    ``hashes[bounds[i]:bounds[i + 1]]``. ``text_of`` is the text of each word.
    ``data`` and ``cuts`` are the texts' bytes and where each text begins;
    ``starts`` and ``ends`` are the words' places in them.
    """

    data: np.ndarray
    cuts: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes of consecutive texts and their bounds, about SLICE bytes at a time; null counts as empty."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE, "right")) - 1)
        yield data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the flags between neighbouring bounds."""
    total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return total[bounds[1:]] - total[bounds[:-1]]


def runs(data: np.ndarray, cuts: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of bytes that are no separators, within each text."""
    word = ~separators[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    inner = cuts[(cuts > 0) & (cuts < len(data))]
    first[inner] = word[inner]
    last[inner - 1] = word[inner - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def split(data: np.ndarray, cuts: np.ndarray, separators: np.ndarray, fold: np.ndarray = SAME) -> Words:
    """The runs between separators as words."""
    starts, ends = runs(data, cuts, separators)
    return Words(data, cuts, _hashes(data, starts, ends, fold), starts, ends, np.searchsorted(starts, cuts))


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: np.ndarray) -> np.ndarray:
    """Hash of each run of bytes."""
    return _run_hashes(data, starts, ends, fold, ())[0]


def prefix_hashes(words: Words, sizes: tuple[int, ...], fold: np.ndarray = SAME) -> list[np.ndarray]:
    """Hashes of the words, then for each size those of their first ``size`` bytes (of shorter words: the whole)."""
    return _run_hashes(words.data, words.starts, words.ends, fold, sizes)


def _run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: np.ndarray,
                sizes: tuple[int, ...]) -> list[np.ndarray]:
    """Polynomial hashes from running sums over blocks that end between runs."""
    out = [np.empty(len(starts), np.uint64) for _ in range(len(sizes) + 1)]
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + 2 * SLICE, "right")))
        high = int(ends[to - 1])
        powers, inverse = power_tables(high - int(low))
        total = np.zeros(high - int(low) + 1, np.uint64)
        np.cumsum((fold[data[low:high]].astype(np.uint64) + np.uint64(1)) * powers[:len(total) - 1], out=total[1:])
        first, last = starts[at:to] - low, ends[at:to] - low
        before, scale = total[first], inverse[first]
        for k, size in enumerate((0, *sizes)):
            out[k][at:to] = mix((total[np.minimum(first + size, last) if size else last] - before) * scale)
        at = to
    return out


def power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse, at least ``size`` of them."""
    global _powers
    if len(_powers[0]) < size:
        def powers(base: int) -> np.ndarray:
            factors = np.full(max(size, 2 * SLICE), base, np.uint64)
            factors[0] = 1
            return np.cumprod(factors, dtype=np.uint64)
        _powers = powers(_BASE), powers(_INVERSE)
    return _powers


def text_hash(word: str) -> int:
    """The hash that ``split`` gives the word."""
    data = np.frombuffer(word.encode(), np.uint8)
    return int(_hashes(data, np.array([0]), np.array([len(data)]), SAME)[0])


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``size`` words within a text, and the bounds of each text's runs.

    A text with fewer words has one run, all its words; one without words has none.
    """
    counts = words.counts
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate(([0], np.cumsum(runs)))
    at = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], runs)
    padded = np.concatenate((words.hashes, np.zeros(size, np.uint64)))
    short = np.repeat(np.where(counts < size, counts, size), runs)
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        part = padded[at + k] * np.uint64(pow(_BASE, k + 1, 1 << 64) | 1)
        total += np.where(k < short, part, np.uint64(k + 1))
    return mix(total), bounds
