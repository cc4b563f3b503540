"""Remove byte strings that occur more than once anywhere in a corpus.

Every byte covered by a ``window``-byte string that also starts at another
place (in any document, the same one included) is removed. Texts are UTF-8
bytes, matches never cross documents, and all strings are judged on the input.

How it works:

1. Every document is cut into pieces around anchors, and copies of a piece are
   counted (:mod:`creamline.llm.pieces`). All windows of a piece with copies
   are repeated.
2. A piece without copies can still share some windows with other pieces of
   the same anchor. Those pieces form a small collection, for which the
   Burrows-Wheeler order is built column by column: each round puts one more
   symbol in front of every piece and updates the sorted order of the
   collection and the common prefixes of neighbours. A window is repeated if
   it shares ``window`` bytes with a neighbour.

Since equal windows stand at the same distance from their anchor, each round
only has to order the suffixes of one column, so the arrays of a round replace
those of the round before.

Null and empty texts have nothing to remove. An empty table gives an empty
result. Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creamline.llm.pieces import (ROW_KEY, contested_pieces, distinct_pieces, keyed, merged_spans, runs, same_row,
                                  with_content)
from creamline.llm.storage import discard, stored
from creamline.llm.textbytes import Stretches, Texts, byte_values, sliced_texts

SPANS = "doc_id long, text_key long, start int, stop int"

#: Pieces ordered together in one task; about 800 bytes each at a window of 400.
COLLECTION_PIECES = 50_000


def repeated_starts(data: np.ndarray, offsets: np.ndarray, anchor: np.ndarray, windows: np.ndarray,
                    window: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows that also occur in another piece of the collection.

    Piece i is ``data[offsets[i]:offsets[i + 1]]``, has its anchor at
    ``anchor[i]`` and a window from each of its first ``windows[i]`` bytes on.
    Returns the piece and the start of each repeated window.

    ``order`` holds the pieces sorted by what follows the current column, and
    ``parting`` the column in which each piece differs from the one before it.
    """
    lengths = np.diff(offsets)
    left = anchor.max(initial=0) - anchor
    right = left + lengths
    order = np.zeros(0, dtype=np.int64)
    parting = np.zeros(0, dtype=np.int32)
    by_right = np.argsort(-right, kind="stable")
    joined = 0
    found_piece, found_start = [], []
    for column in range(int(right.max(initial=0)) - 1, -1, -1):
        more = joined
        while more < len(by_right) and right[by_right[more]] == column + 1:
            more += 1
        if more > joined:
            order = np.concatenate([by_right[joined:more], order])
            parting = np.concatenate([np.full(more - joined, column + 1, dtype=np.int32), parting])
            if len(parting) > more - joined:
                parting[more - joined] = column + 1
            joined = more
        active = np.flatnonzero(left[order] <= column)
        if len(active) == 0:
            order, parting = order[:0], parting[:0]
            continue
        pieces = order[active]
        symbols = data[offsets[pieces] + column - left[pieces]]
        sort = np.argsort(symbols, kind="stable")
        symbols, at = symbols[sort], active[sort]
        alike = np.flatnonzero(symbols[1:] == symbols[:-1]) + 1
        fresh = np.full(len(at), column, dtype=np.int32)
        fresh[alike] = _range_minima(parting, at[alike - 1] + 1, at[alike] + 1)
        order, parting = order[at], fresh
        shared = np.maximum(parting, np.append(parting[1:], 0)) - column >= window
        hit = order[shared]
        start = column - left[hit]
        keep = start < windows[hit]
        found_piece.append(hit[keep])
        found_start.append(start[keep])
    if not found_piece:
        return order, order
    return np.concatenate(found_piece), np.concatenate(found_start)


def _range_minima(values: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """Smallest of ``values[lo:hi]`` for each pair, by minima over powers of two."""
    out = np.empty(len(lo), dtype=values.dtype)
    level = np.frexp(hi - lo)[1] - 1
    minima = values
    for k in range(int(level.max(initial=-1)) + 1):
        if k:
            half = 1 << (k - 1)
            minima = np.minimum(minima[:-half], minima[half:])
        mine = np.flatnonzero(level == k)
        if len(mine):
            out[mine] = np.minimum(minima[lo[mine]], minima[hi[mine] - (1 << k)])
    return out


def _spans(rows: pa.RecordBatch, piece: np.ndarray, start: np.ndarray, window: int) -> pa.RecordBatch:
    """Spans covered by windows, one for consecutive starts in a piece."""
    sort = np.lexsort((start, piece))
    piece, start = piece[sort], start[sort]
    new = np.ones(len(piece), dtype=bool)
    new[1:] = (piece[1:] != piece[:-1]) | (start[1:] != start[:-1] + 1)
    last = np.append(new[1:], True)[:len(new)]
    base = rows.column("start").to_numpy()[piece[new]]
    at = pa.array(piece[new])
    return pa.RecordBatch.from_arrays(
        [*(rows.column(c).take(at) for c in ROW_KEY),
         pa.array((base + start[new]).astype(np.int32)),
         pa.array((base + start[last] + window).astype(np.int32))], names=["doc_id", "text_key", "start", "stop"])


def _ordered_collections(window: int):
    """Task function: spans of repeated windows of pieces sorted by anchor."""
    def solve(rows: pa.RecordBatch) -> pa.RecordBatch:
        pieces = rows.column("piece")
        _, offsets, data = pieces.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int32)[pieces.offset:pieces.offset + len(pieces) + 1]
        piece, start = repeated_starts(np.frombuffer(data, dtype=np.uint8), offsets.astype(np.int64),
                                       rows.column("anchor").to_numpy(), rows.column("windows").to_numpy(), window)
        single = rows.column("copies").to_numpy()[piece] == 1
        return _spans(rows, piece[single], start[single], window)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if batch.num_rows == 0:
                continue
            held.append(batch)
            if sum(b.num_rows for b in held) < COLLECTION_PIECES:
                continue
            rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            anchors = rows.column("anchor_hash").to_numpy()
            whole = int(np.flatnonzero(anchors != anchors[-1])[-1]) + 1 if (anchors != anchors[-1]).any() else 0
            if whole:
                yield solve(rows.slice(0, whole))
            held = [rows.slice(whole)]
        if held:
            yield solve(pa.Table.from_batches(held).combine_chunks().to_batches()[0])

    return scan


def _window_hashes(window: int):
    """Task function: one row per window of each piece."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = batch.column("piece").cast(pa.large_binary())
            offsets = np.frombuffer(pieces.buffers()[1], dtype=np.int64)[pieces.offset:pieces.offset + len(pieces) + 1]
            data = np.frombuffer(pieces.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
            offsets = offsets - offsets[0]
            count = batch.column("windows").to_numpy().astype(np.int64)
            row = np.repeat(np.arange(len(count)), count)
            at = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            start = offsets[row] + at
            hashes = Stretches(byte_values(Texts(0, data, offsets))).between(start, start + window)
            rows = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(rows) for c in (*ROW_KEY, "anchor_hash", "copies")),
                 pa.array((batch.column("start").to_numpy()[row] + at).astype(np.int32)),
                 pa.array(hashes.view(np.int64))],
                names=["doc_id", "text_key", "anchor_hash", "copies", "start", "window_hash"])

    return scan


def repeated_byte_spans(docs: DataFrame, window: int = 400, gram: int = 32,
                        collection_pieces: int = COLLECTION_PIECES) -> DataFrame:
    """Byte spans covered by repeated strings: ``doc_id``, ``text_key``, ``removed``.

    Only documents that lose something have a row. Anchors with more than
    ``collection_pieces`` different pieces are not gathered in one task: their
    windows are counted one by one in a distributed aggregation instead, with
    the same result.
    """
    docs = keyed(docs)
    found = stored(runs(docs, "byte", window, gram), "byte-runs")
    pieces = stored(distinct_pieces(found), "byte-pieces")
    copied = stored(found.join(pieces.where("copies > 1").select("anchor_hash", "piece_hash"),
                               ["anchor_hash", "piece_hash"], "left_semi")
                    .select(*ROW_KEY, "start", (F.col("start") + F.col("windows") - 1 + window).alias("stop")), "byte-copies")
    discard(found)
    wanted = contested_pieces(pieces).withColumn("length", F.col("windows") - 1 + window)
    contested = stored(with_content(docs, wanted, lambda texts: (texts.data, texts.offsets), T.BinaryType()),
                       "byte-contested")
    discard(pieces)
    gathered = (contested.where(F.col("rivals") <= collection_pieces).repartition("anchor_hash")
                .sortWithinPartitions("anchor_hash").mapInArrow(_ordered_collections(window), SPANS))
    single = contested.where(F.col("rivals") > collection_pieces).mapInArrow(
        _window_hashes(window), "doc_id long, text_key long, anchor_hash long, copies long, start int, window_hash long")
    key = ["anchor_hash", "window_hash"]
    spread = (single.where("copies = 1").join(single.groupBy(*key).count().where("count > 1").select(*key), key, "left_semi")
              .select(*ROW_KEY, "start", (F.col("start") + window).alias("stop")))
    return merged_spans(copied.unionByName(gathered).unionByName(spread))


def without_repeated_bytes(docs: DataFrame, window: int = 400, gram: int = 32,
                           collection_pieces: int = COLLECTION_PIECES) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``removed`` spans and the ``kept`` bytes.

    ``kept`` is binary, since a removed string may begin or end inside a
    character.
    """
    spans = repeated_byte_spans(docs, window, gram, collection_pieces)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in sliced_texts(batch.column("text")):
                lists = batch.column("removed").slice(texts.first, len(texts))
                row = np.repeat(np.arange(len(texts)), lists.value_lengths().fill_null(0).to_numpy())
                start, stop = (x.to_numpy() for x in lists.flatten().flatten())
                edges = np.zeros(len(texts.data) + 1, dtype=np.int8)
                edges[texts.offsets[row] + start] += 1
                np.add.at(edges, texts.offsets[row] + stop, -1)
                keep = np.cumsum(edges[:-1], dtype=np.int8) == 0
                offsets = np.concatenate([[0], np.cumsum(keep)])[texts.offsets].astype(np.int32)
                kept = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets),
                                                                       pa.py_buffer(texts.data[keep])])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(texts.first, len(texts)), pa.array(np.diff(texts.offsets)), lists, kept],
                    names=["doc_id", "n_bytes", "removed", "kept"])

    return same_row(keyed(docs), spans, "left").mapInArrow(
        cut, "doc_id long, n_bytes long, removed array<struct<start: int, stop: int>>, kept binary")
