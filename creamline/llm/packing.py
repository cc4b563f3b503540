"""Pack tokenised documents into sequences of fixed length, as few as best-fit decreasing makes.

A document is its token ids and one closing id. Only documents longer than a
sequence are cut; their first piece takes what is left over, the others are
full. Pieces go, longest first, into the open sequence with the least room
that still holds them.

The rule looks at lengths alone, and there are no more different lengths than
tokens in a sequence. So the packing of the whole corpus follows from the
number of pieces of each length, a table of bounded size: equal pieces are
placed together, and a segment tree over the remaining capacities finds the
tightest open sequences. Tasks then look up the place of each piece by its
length and its rank among equal lengths. No text or piece goes to the driver.

A null text counts as empty and gives a piece that holds the closing id alone.
Repeated rows and null ids are documents like any other. An empty table gives
an empty result. Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creamline.llm.storage import stored

#: How byte-level tokenizers of this kind split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""

#: White space of such length overflows the regex engine where more text follows it.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")

PIECES = "doc_id long, piece int, start long, length int, ids_crc32 long, ids binary, task int, nth long"


@lru_cache(maxsize=1)
def byte_level_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary of a ``tokenizers`` file, ready to encode fast.

    Such files write each byte as a printable character: itself where it has
    one, else a character from 256 on.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in content["model"]["vocab"].items()
             if token not in special}
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def token_ids(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Token ids of a text.

    The last character of a run of white space goes with what follows, so a
    text can be cut before it without a change, unless a special token follows.
    """
    special = tuple(encoding.special_tokens_set)
    cuts = [run.end() - 1 for run in LONG_SPACE.finditer(text)
            if run.end() < len(text) and not text.startswith(special, run.end())]
    return [i for a, b in zip([0, *cuts], [*cuts, len(text)]) for i in encoding.encode(text[a:b], allowed_special="all")]


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, closing_id: int = 0,
                 with_ids: bool = False) -> DataFrame:
    """Pieces of whole documents, numbered by length inside each task.

    ``ids`` holds the token ids as little-endian 32-bit numbers if asked for.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_level_encoding(tokenizer_file)
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            rows, out = [], []
            for row, text in enumerate(batch.column("text")):
                ids = np.array(token_ids(encoding, text.as_py() or "") + [closing_id], dtype="<u4")
                stop = (len(ids) - 1) % capacity + 1
                start = piece = 0
                while start < len(ids):
                    part = ids[start:stop].tobytes()
                    length = stop - start
                    out.append((piece, start, length, zlib.crc32(part), part if with_ids else None, task, seen[length]))
                    rows.append(row)
                    seen[length] += 1
                    start, stop, piece = stop, stop + capacity, piece + 1
            columns = list(zip(*out)) or [[]] * 7
            types = [pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), *map(pa.array, columns, types)],
                names=[c.split()[0] for c in PIECES.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, PIECES)


class OpenSequences:
    """Numbered sequences by remaining capacity, with a segment tree to find the tightest."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.any_below = bytearray(2 * self.leaves)
        self.ranges: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def _mark(self, room: int, present: bool) -> None:
        node = self.leaves + room
        self.any_below[node] = present
        while node > 1:
            node //= 2
            self.any_below[node] = self.any_below[2 * node] or self.any_below[2 * node + 1]

    def add(self, room: int, first: int, count: int) -> None:
        if room and count:
            self.ranges[room].append((first, count))
            self._mark(room, True)

    def take(self, room: int) -> tuple[int, int]:
        taken = self.ranges[room].pop()
        if not self.ranges[room]:
            self._mark(room, False)
        return taken

    def tightest(self, length: int) -> int:
        """The least remaining capacity of at least ``length``; 0 if there is none."""
        node = self.leaves + length
        while not self.any_below[node]:
            while node & 1:
                node //= 2
            if node == 0:
                return 0
            node += 1
        while node < self.leaves:
            node = 2 * node if self.any_below[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit decreasing over ``counts`` pieces of each length.

    Rows of (length, first rank, first sequence, pieces per sequence, offset):
    pieces from that rank on fill the sequences from that number on, each with
    so many pieces, from that offset on.
    """
    bins, new, plan = OpenSequences(capacity), 0, []
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = bins.tightest(length)
            if room:
                first, count = bins.take(room)
            else:
                room, first = capacity, new
                count = -(-left // (capacity // length))
                new += count
            each = room // length
            full = min(count, left // each)
            plan.append((length, rank, first, each, capacity - room))
            bins.add(room - each * length, first, full)
            rank, left = rank + full * each, left - full * each
            if full < count and left:
                bins.add(room - left * length, first + full, 1)
                full, left = full + 1, 0
            bins.add(room, first + full, count - full)
    return np.array(plan, dtype=np.int64).reshape(-1, 5)


def packed(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, closing_id: int = 0,
           with_ids: bool = False) -> DataFrame:
    """Every piece with its ``sequence_id`` and its ``offset`` there."""
    pieces = stored(token_pieces(docs, tokenizer_file, capacity, closing_id, with_ids), "token-pieces")
    tasks = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = stored(tasks.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))), "piece-counts")
    counts = {r["length"]: r["n"] for r in tasks.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = best_fit(counts, capacity)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sort = np.lexsort((plan[:, 1], plan[:, 0]))
        lengths, ranks, sequences, each, offsets = plan[sort].T
        begin = np.searchsorted(lengths, np.arange(capacity + 2))
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("rank").to_numpy()
            at = np.empty(len(length), dtype=np.int64)
            by_length = np.argsort(length, kind="stable")
            edges = np.searchsorted(length[by_length], np.arange(capacity + 2))
            for n in np.unique(length):
                mine = by_length[edges[n]:edges[n + 1]]
                at[mine] = begin[n] + np.searchsorted(ranks[begin[n]:begin[n + 1]], rank[mine], side="right") - 1
            nth = rank - ranks[at]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32", "ids")),
                 pa.array(sequences[at] + nth // each[at]), pa.array(offsets[at] + nth % each[at] * length)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "ids", "sequence_id", "offset"])

    ranked = (pieces.join(tasks.drop("n"), ["length", "task"])
              .select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "ids",
                      (F.col("before") + F.col("nth")).alias("rank")))
    out = ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary, "
                                   "sequence_id long, offset long")
    return out if with_ids else out.drop("ids")
