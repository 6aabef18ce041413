"""Words of whole Arrow text columns as numpy arrays.

Texts are taken in slices of bounded size, so that memory does not grow with a
batch; a text longer than a slice is a slice of its own. Words are runs of
bytes of a given class and are known by 64-bit hashes, equal on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_BYTES = np.arange(256)
#: A-Z to a-z; every other byte stays.
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 0x20, _BYTES).astype(np.uint8)
#: Bytes that are not ASCII white space (blank, \t, \n, \v, \f, \r).
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Digits, ASCII letters and every byte of a character beyond ASCII.
LETTER_OR_DIGIT = (
    ((_BYTES >= 0x30) & (_BYTES <= 0x39))
    | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
    | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
    | (_BYTES >= 0x80)
)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


@lru_cache(maxsize=4)
def _powers(n: int) -> np.ndarray:
    steps = np.full(n, 0x9E3779B97F4A7C13, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class Words(NamedTuple):
    """Words of some texts in order; text i has those from first[i] to first[i + 1]."""

    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    sums: np.ndarray
    begin: np.ndarray

    def text_of(self) -> np.ndarray:
        """Index of the text of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def prefix_hash(self, n_bytes: int) -> np.ndarray:
        """Hash of each word's first bytes; of the whole word if it has no more."""
        upto = self.begin + np.minimum(n_bytes, self.end - self.start)
        return mixed(self.sums[upto] - self.sums[self.begin])


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, row after the last, UTF-8 bytes, bounds of each text in them); null is empty."""
    n = len(texts)
    if not n:
        return
    wide = pa.types.is_large_string(texts.type)
    kind = np.dtype(np.int64 if wide else np.int32)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, kind, n + 1, texts.offset * kind.itemsize).astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    lo = 0
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(bounds, bounds[lo] + most, "right")) - 1)
        hi = min(hi, n)
        yield lo, hi, raw[bounds[lo] : bounds[hi]], bounds[lo : hi + 1] - bounds[lo]
        lo = hi


def split_words(data: np.ndarray, bounds: np.ndarray, in_word: np.ndarray, lower: bool = True) -> Words:
    """Words of the texts in data: runs of bytes that in_word marks, by byte value or by place."""
    keep = in_word[data] if len(in_word) == 256 else in_word
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before = np.zeros(len(data) + 1, bool)
    before[1:] = keep
    before &= ~edge
    start = np.flatnonzero(keep & ~before[:-1])
    after = np.zeros(len(data), bool)
    after[:-1] = keep[1:]
    after &= ~edge[1:]
    end = np.flatnonzero(keep & ~after) + 1
    size = end - start
    begin = np.cumsum(size) - size
    letters = data[keep]
    if lower:
        letters = LOWER[letters]
    place = np.arange(len(letters)) - np.repeat(begin, size)
    longest = int(size.max()) if len(size) else 1
    sums = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum(_CODES[letters] * _powers(1 << longest.bit_length())[place], out=sums[1:])
    return Words(np.searchsorted(start, bounds), start, end, mixed(sums[begin + size] - sums[begin]), sums, begin)


def hash_words(text: str, in_word: np.ndarray = LETTER_OR_DIGIT) -> np.ndarray:
    """Hashes of one text's words, as split_words gives them."""
    data = np.frombuffer(text.encode(), np.uint8)
    return split_words(data, np.array([0, len(data)]), in_word).hash


def look_up(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Place of each hash in the sorted array known, or -1."""
    if not len(known):
        return np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, at, -1)
