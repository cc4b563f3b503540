"""Sets of word shingles of whole texts, and their min-max signatures."""

from __future__ import annotations

import numpy as np

from creamline.llm.textbytes import NOT_SPACE, Stretches, Texts, mixed, words

_RANDOM = np.random.default_rng(20240502)


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ascending, and where each text's begin.

    Words are lower-cased (ASCII letters) and end at ASCII white space. A text
    with fewer than ``size`` words has one shingle, all its words; one without
    words has none.
    """
    found = words(texts, NOT_SPACE, lower=True)
    n = np.diff(found.first)
    stretches = Stretches(found.hashes)
    many = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    row = np.repeat(np.arange(len(n)), many)
    start = found.first[row] + np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many)
    hashes = stretches.between(start, start + np.minimum(n[row], size))
    sort = np.lexsort((hashes, row))
    hashes, row = hashes[sort], row[sort]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    hashes, row = hashes[new], row[new]
    return hashes, np.searchsorted(row, np.arange(len(n) + 1))


class MinMaxHash:
    """Signatures that keep both the smallest and the largest value of each permutation.

    Two sets agree in either with the probability of their Jaccard similarity,
    so a signature of 2n values takes n evaluations per shingle.
    """

    def __init__(self, bands: int, rows: int):
        self.bands, self.rows = bands, rows
        n = -(-bands * rows // 2)
        self.factors = _RANDOM_FACTORS[:n]
        if n > len(_RANDOM_FACTORS):
            raise ValueError(f"at most {2 * len(_RANDOM_FACTORS)} signature values")

    def band_hashes(self, hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """One hash per band of each nonempty set; sets are ``hashes[first[i]:first[i + 1]]``."""
        begin = first[:-1]
        signature = np.empty((2 * len(self.factors), len(begin)), dtype=np.uint64)
        for i, factor in enumerate(self.factors):
            values = hashes * factor
            values ^= values >> np.uint64(32)
            values *= factor
            signature[2 * i] = np.minimum.reduceat(values, begin)
            signature[2 * i + 1] = np.maximum.reduceat(values, begin)
        out = np.empty((len(begin), self.bands), dtype=np.uint64)
        for band in range(self.bands):
            # a stride over the signature keeps both values of a permutation out of one band
            h = np.full(len(begin), band + 1, dtype=np.uint64)
            for row in range(self.rows):
                h = mixed(h ^ signature[row * self.bands + band]) * np.uint64(0x9E3779B97F4A7C15)
            out[:, band] = h
        return out


_RANDOM_FACTORS = _RANDOM.integers(0, 2**63, 512, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
