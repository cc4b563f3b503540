"""Whole texts of an Arrow batch as one byte array, with vectorised words and hashes.

The operators that look at every byte or word of a corpus work on slices of
Arrow batches: the texts of a slice lie one after the other in a single
``uint8`` array, and each step below is one numpy pass over it. No Python
object is made per text or word.

Hashes are polynomials modulo 2**64 over random 64-bit values, so the hash of
any stretch comes from two prefix sums. Equal stretches have equal hashes at
every position and in every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at a time; a longer single text makes a slice of its own.
SLICE_BYTES = 2_000_000

_RANDOM = np.random.default_rng(20240501)
_BYTE_VALUES = _RANDOM.integers(1, 2**64, 256, dtype=np.uint64)
_BASE = int(_RANDOM.integers(0, 2**63, dtype=np.uint64)) * 2 + 1
_BASE_INVERSE = pow(_BASE, -1, 2**64)

#: ASCII letters to lower case, all other bytes unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words that end at ASCII white space.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes of words made of digits, lower-case ASCII letters and all non-ASCII characters.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[0x30:0x3A] = True
ALPHANUMERIC[0x61:0x7B] = True
ALPHANUMERIC[0x80:] = True

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """The first ``n`` or more powers of ``base`` modulo 2**64."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        table[0] = 1
        table = _powers[base] = np.cumprod(table)
    return table


def mixed(h: np.ndarray) -> np.ndarray:
    """Hashes with every bit spread over all 64 (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Stretches:
    """Hashes of stretches of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        self._sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values * _power_table(_BASE, n + 1)[:n], out=self._sums[1:])
        self._inverse = _power_table(_BASE_INVERSE, n + 1)

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each stretch ``[start, end)``."""
        return mixed((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def grams(self, k: int) -> np.ndarray:
        """Hash of the ``k`` values from each position on, as far as they fit."""
        n = len(self._sums) - k
        if n <= 0:
            return np.zeros(0, dtype=np.uint64)
        return mixed((self._sums[k:] - self._sums[:n]) * self._inverse[:n])


@dataclass
class Texts:
    """Rows ``first`` .. ``first + n`` of a batch; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of :class:`Texts`; those of text i are ``first[i]`` .. ``first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray


def sliced_texts(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of a string column, whole and in order; a null counts as an empty text."""
    column = column.cast(pa.large_string()).fill_null("").cast(pa.large_binary())
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield Texts(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def words(texts: Texts, word_bytes: np.ndarray, lower: bool = False) -> Words:
    """Longest runs of ``word_bytes`` inside each text, with a hash of each word."""
    data = LOWER[texts.data] if lower else texts.data
    inside = word_bytes[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[texts.offsets] = True
    same = inside[1:] & inside[:-1] & ~edge[1:-1]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~same
    last[:-1] &= ~same
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = Stretches(_BYTE_VALUES[data]).between(starts, ends)
    return Words(starts, ends, np.searchsorted(starts, texts.offsets), hashes)


def byte_values(texts: Texts) -> np.ndarray:
    """The 64-bit value that stands for each byte in hashes."""
    return _BYTE_VALUES[texts.data]


@dataclass
class Runs:
    """Consecutive windows that share their anchor (see :func:`anchored_runs`)."""

    row: np.ndarray      # text of the run, as a position in the slice
    start: np.ndarray    # element of the slice where the first window starts
    count: np.ndarray    # number of windows
    anchor: np.ndarray   # element where the anchor starts
    anchor_hash: np.ndarray
    piece_hash: np.ndarray  # of all elements that the windows cover


def anchored_runs(values: np.ndarray, first: np.ndarray, window: int, gram: int) -> Runs:
    """Split all windows of each text into runs with a common anchor.

    The anchor of a window is its ``gram``-element stretch with the smallest
    hash, the leftmost of equal ones. It depends on nothing but the window's
    content: two equal windows, wherever they are, have equal anchors at equal
    distances. So repeated windows can be found by comparing only pieces with
    the same anchor, one piece for about every ``window / 2`` elements.

    ``first``: where each text's elements start in ``values``, and the end.
    """
    n = len(values) - window + 1
    stretches = Stretches(values)
    if n <= 0:
        empty = np.zeros(0, dtype=np.int64)
        return Runs(empty, empty, empty, empty, empty.astype(np.uint64), empty.astype(np.uint64))
    grams = stretches.grams(gram)
    low = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    width, span = window - gram + 1, 1
    while span * 2 <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    low = np.minimum(low[:n], low[width - span:width - span + n])
    anchor = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    lengths = np.diff(first)
    starts_here = np.maximum(lengths - window + 1, 0)
    has = np.flatnonzero(starts_here)
    if len(has) == 0:
        return anchored_runs(values[:0], first[:1], window, gram)
    new = np.zeros(n + 1, dtype=bool)
    new[1:n] = anchor[1:] != anchor[:-1]
    new[first[has]] = True
    valid = np.zeros(n + 1, dtype=np.int8)
    valid[first[has]] += 1
    stop = first[has] + starts_here[has]
    new[stop] = True
    np.add.at(valid, stop, -1)
    inside = np.cumsum(valid, dtype=np.int8)[:n] > 0
    begin = np.flatnonzero(new)
    begin = begin[begin < n]
    count = np.diff(np.append(begin, n))
    keep = inside[begin]
    begin, count = begin[keep], count[keep]
    at = anchor[begin]
    return Runs(np.searchsorted(first, begin, side="right") - 1, begin, count, at, grams[at],
                stretches.between(begin, begin + count - 1 + window))
