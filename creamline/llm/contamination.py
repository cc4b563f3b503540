"""Find passages of benchmark items in documents.

Words are lower-cased runs of ASCII letters, digits and non-ASCII characters.
A window is ``window`` consecutive words of an item; an item with fewer words
is one window as a whole. A document word is hit if it lies inside an
occurrence of a window.

The search is a set join with a prefix filter. The shingles of the items are
ordered by how often they occur in the corpus. Since a window has to be
contained whole, one necessary shingle is enough to find it: its rarest. Only
document positions with that shingle are candidates; they must leave room for
the words before and after it, and are then compared word by word.

Items are sent to the tasks in blocks of bounded size, one pass over the
documents for each block, so any number of items works. Documents are never
shuffled when there is one block.

Null and empty texts have no words; without items nothing is hit. Repeated rows
and null ids are documents like any other. Item ids are compared as strings; the
windows of an item with a null id are found too, but add no name. Other columns
are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creamline.llm.pieces import ROW_KEY, keyed
from creamline.llm.storage import stored
from creamline.llm.textbytes import ALPHANUMERIC, Stretches, Words, sliced_texts, words

#: Bytes of item texts that are sent to the tasks at a time.
BLOCK_BYTES = 16_000_000

#: Words of a shingle; shorter windows are a shingle as a whole.
SHINGLE = 3

FOUND = "doc_id long, text_key long, n_words long, hit_words array<int>, items array<string>"


class Windows:
    """The different windows of a block of items, with the items that have each."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        column = pa.array([text for _, text in items], pa.string())
        owners: dict[bytes, set[str]] = {}
        for texts in sliced_texts(column):
            found = words(texts, ALPHANUMERIC, lower=True)
            for i in range(len(texts)):
                mine = found.hashes[found.first[i]:found.first[i + 1]]
                name = items[texts.first + i][0]
                for start in range(max(len(mine) - window, 0) + 1 if len(mine) else 0):
                    owners.setdefault(mine[start:start + window].tobytes(), set()).update([] if name is None else [name])
        self.words = [np.frombuffer(w, dtype=np.uint64) for w in owners]
        self.items = [sorted(names) for names in owners.values()]
        self.length = np.array([len(w) for w in self.words], dtype=np.int64)

    def shingles(self) -> list[np.ndarray]:
        return [Stretches(w).grams(min(SHINGLE, len(w))) for w in self.words]


def shingle_positions(found: Words, size: int, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where shingles of ``size`` words stand that are in the sorted array ``wanted``, and which."""
    grams = Stretches(found.hashes).grams(size)
    sieve = np.zeros(1 << 16, dtype=bool)
    sieve[wanted & np.uint64(0xFFFF)] = True
    at = np.flatnonzero(sieve[grams & np.uint64(0xFFFF)])
    which = np.minimum(np.searchsorted(wanted, grams[at]), len(wanted) - 1)
    same = wanted[which] == grams[at]
    return at[same], which[same]


def shingle_counts(docs: DataFrame, by_size: dict[int, np.ndarray]) -> dict[int, int]:
    """Occurrences in all documents of the shingles in ``by_size``; never more entries than those."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {size: np.zeros(len(wanted), dtype=np.int64) for size, wanted in by_size.items()}
        for batch in batches:
            for texts in sliced_texts(batch.column("text")):
                found = words(texts, ALPHANUMERIC, lower=True)
                for size, wanted in by_size.items():
                    totals[size] += np.bincount(shingle_positions(found, size, wanted)[1], minlength=len(wanted))
        for size, wanted in by_size.items():
            some = totals[size] > 0
            yield pa.RecordBatch.from_arrays([pa.array(wanted[some].view(np.int64)), pa.array(totals[size][some])],
                                             names=["shingle", "n"])

    counted = docs.select("text").mapInArrow(scan, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    return {r["shingle"] % 2**64: r["n"] for r in counted.collect()}


def hits(docs: DataFrame, windows: Windows) -> DataFrame:
    """Per document the words hit by ``windows``, and the items they come from."""
    shingles = windows.shingles()
    size = np.minimum(windows.length, SHINGLE)
    by_size = {int(n): np.unique(np.concatenate([g for g, s in zip(shingles, size) if s == n])) for n in np.unique(size)}
    counts = shingle_counts(docs, by_size) if by_size else {}
    rarest = [min(range(len(g)), key=lambda i: (counts.get(int(g[i]), 0), int(g[i]))) for g in shingles]
    probe = np.array([g[i] for g, i in zip(shingles, rarest)], dtype=np.uint64)
    before = np.array(rarest, dtype=np.int64)
    tables = []
    for n in by_size:
        mine = np.flatnonzero(size == n)
        mine = mine[np.argsort(probe[mine], kind="stable")]
        keys, first = np.unique(probe[mine], return_index=True)
        tables.append((n, keys, np.append(first, len(mine)), mine))
    content = np.concatenate(windows.words) if windows.words else np.zeros(0, dtype=np.uint64)
    content_at = np.cumsum(windows.length) - windows.length
    length, items = windows.length, windows.items

    def occurrences(found: Words) -> tuple[np.ndarray, np.ndarray]:
        """First word and number of each window that occurs in the texts."""
        starts, numbers = [], []
        owner = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
        for n, keys, first, mine in tables:
            at, which = shingle_positions(found, n, keys)
            many = first[which + 1] - first[which]
            number = mine[np.repeat(first[which] - (np.cumsum(many) - many), many) + np.arange(many.sum())]
            row = np.repeat(owner[at], many)
            start = np.repeat(at, many) - before[number]
            fits = (start >= found.first[row]) & (start + length[number] <= found.first[row + 1])
            start, number = start[fits], number[fits]
            for i in range(int(length.max())):
                checked = i < length[number]
                same = np.ones(len(start), dtype=bool)
                same[checked] = found.hashes[start[checked] + i] == content[content_at[number[checked]] + i]
                start, number = start[same], number[same]
            starts.append(start)
            numbers.append(number)
        none = np.zeros(0, dtype=np.int64)
        return np.concatenate([none, *starts]), np.concatenate([none, *numbers])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in sliced_texts(batch.column("text")):
                found = words(texts, ALPHANUMERIC, lower=True)
                start, number = occurrences(found)
                edges = np.zeros(len(found.hashes) + 1, dtype=np.int64)
                np.add.at(edges, start, 1)
                np.add.at(edges, start + length[number], -1)
                hit = np.flatnonzero(np.cumsum(edges[:-1]) > 0)
                row = np.searchsorted(found.first, hit, side="right") - 1
                hit_words = pa.ListArray.from_arrays(pa.array(np.searchsorted(hit, found.first).astype(np.int32)),
                                                     pa.array((hit - found.first[row]).astype(np.int32)))
                names: list[set[str]] = [set() for _ in range(len(texts))]
                for i, w in set(zip((np.searchsorted(found.first, start, side="right") - 1).tolist(), number.tolist())):
                    names[i].update(items[w])
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(texts.first, len(texts)) for c in ROW_KEY), pa.array(np.diff(found.first)),
                     hit_words, pa.array([sorted(x) for x in names], pa.list_(pa.string()))],
                    names=[c.split()[0] for c in FOUND.split(", ")])

    return docs.mapInArrow(scan, FOUND)


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: ``doc_id``, ``text_key``, ``n_words``, ``hit_words`` (positions) and ``items``."""
    docs = keyed(docs)
    items = (benchmark.where("text is not null")
             .select(F.col("item_id").cast("string").alias("item_id"), "text").distinct())
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes) or 1
    if blocks > 1:
        items = stored(items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))), "items")
    else:
        items = items.withColumn("block", F.lit(0))
    found = [hits(docs, Windows([(r["item_id"], r["text"]) for r in items.where(F.col("block") == b).collect()], window))
             for b in range(blocks)]
    if blocks == 1:
        return found[0]
    together = (reduce(DataFrame.unionByName, found).groupBy(*ROW_KEY)
                .agg(F.count(F.lit(1)).alias("rows"), F.first("n_words").alias("n_words"),
                     F.array_sort(F.array_distinct(F.flatten(F.collect_list("hit_words")))).alias("hit_words"),
                     F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")))
    return (together.withColumn("copy", F.explode(F.sequence(F.lit(1), (F.col("rows") / blocks).cast("int"))))
            .drop("copy", "rows"))
