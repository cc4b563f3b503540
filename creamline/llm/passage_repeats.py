"""Remove passages that an earlier document already has.

A window is ``window`` consecutive words (split at ASCII white space) of one
document. A word is removed if it lies in a window that also stands in a
document with a smaller id; windows are judged on the input.

Repeated windows are found by level-wise doubling. The first, short length is
that of the anchors (:mod:`creamline.llm.pieces`). Windows that are repeated at
one length are extended to twice that length, up to ``window``; all others are
given up. At each level the hashes are counted with partial sums before the
shuffle, so a passage in a large part of the corpus does not meet in one task,
and copies of a whole piece count as one from the start.

Null and empty texts have no words. A null id counts as larger than any other;
rows with the same id do not take words from each other. Columns other than
``doc_id`` and ``text`` are ignored, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creamline.llm.pieces import (ROW_KEY, contested_pieces, distinct_pieces, elements, keyed, merged_spans, runs,
                                  same_row, with_content)
from creamline.llm.storage import discard, stored
from creamline.llm.textbytes import NOT_SPACE, sliced_texts, words

PIECE_KEY = ["anchor_hash", "piece_hash"]


def _rank(doc_id: str) -> Column:
    return F.coalesce(F.col(doc_id), F.lit(2**63 - 1))


def extended(pieces: DataFrame, length: int, longer: int, gram: int) -> DataFrame:
    """Windows of ``longer`` words around the anchor whose inner window of
    ``length`` words is among the starts in ``alive``."""
    first = F.greatest(F.lit(0), F.col("anchor") + gram - longer)
    last = F.least(F.col("anchor"), F.col("length") - longer)
    starts = F.filter(F.sequence(first, last), lambda p: F.array_contains(
        "alive", F.least(F.col("anchor"), p + (longer - length))))
    return (pieces.select(*PIECE_KEY, *ROW_KEY, "start", "piece", F.explode(starts).alias("at"))
            .select(*PIECE_KEY, *ROW_KEY, "start", "at",
                    F.xxhash64(F.slice("piece", F.col("at") + 1, longer)).alias("window_hash")))


def doubled(pieces: DataFrame, window: int, gram: int) -> DataFrame:
    """Windows of ``window`` words that a piece of an earlier document has too."""
    length, level = gram, pieces.withColumn("alive", F.array("anchor"))
    while True:
        longer = min(2 * length, window)
        found = stored(extended(level, length, longer, gram), f"windows-{longer}")
        key = ["anchor_hash", "window_hash"]
        owners = (found.groupBy(*key).agg(F.min(_rank("doc_id")).alias("lowest"), F.max(_rank("doc_id")).alias("highest"))
                  .where("lowest < highest"))
        found = found.join(owners, key)
        if longer == window:
            return found.where(_rank("doc_id") > F.col("lowest"))
        alive = found.groupBy(*PIECE_KEY).agg(F.collect_set("at").alias("alive"))
        length, level = longer, pieces.join(alive, PIECE_KEY)


def repeated_word_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Word spans that an earlier document has: ``doc_id``, ``text_key``, ``removed``."""
    gram = -(-window // 4)
    docs = keyed(docs)
    found = stored(runs(docs, "word", window, gram), "word-runs")
    pieces = stored(distinct_pieces(found), "word-pieces")
    placed = stored(found.join(pieces.select(*PIECE_KEY, _rank("place.doc_id").alias("lowest")), PIECE_KEY)
                    .select(*PIECE_KEY, *ROW_KEY, "start", "windows", "lowest"), "placed-runs")
    discard(found)
    copied = (placed.where(_rank("doc_id") > F.col("lowest"))
              .select(*ROW_KEY, "start", (F.col("start") + F.col("windows") - 1 + window).alias("stop")))
    wanted = contested_pieces(pieces).withColumn("length", F.col("windows") - 1 + window)
    contested = stored(with_content(docs, wanted, lambda texts: elements(texts, "word"), T.ArrayType(T.LongType())),
                       "word-contested")
    discard(pieces)
    shared = (placed.where(_rank("doc_id") == F.col("lowest")).select(*PIECE_KEY, *ROW_KEY, "start")
              .join(doubled(contested, window, gram).select(*PIECE_KEY, "at"), PIECE_KEY)
              .select(*ROW_KEY, (F.col("start") + F.col("at")).alias("start"),
                      (F.col("start") + F.col("at") + window).alias("stop")))
    return merged_spans(copied.unionByName(shared))


def without_repeated_passages(docs: DataFrame, window: int = 50, one_space: bool = False,
                              carry: list[str] | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``removed`` word spans and the ``kept`` text.

    ``carry``: columns of ``docs`` to return as they are, in the struct ``carried``.

    ``one_space``: join the kept words by single spaces; otherwise the white
    space of the text stays, and a removed word takes along what follows it.
    """
    spans = repeated_word_spans(docs, window)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in sliced_texts(batch.column("text")):
                found = words(texts, NOT_SPACE)
                lists = batch.column("removed").slice(texts.first, len(texts))
                row = np.repeat(np.arange(len(texts)), lists.value_lengths().fill_null(0).to_numpy())
                start, stop = (found.first[row] + x.to_numpy() for x in lists.flatten().flatten())
                data = texts.data
                edges = np.zeros(len(data) + 1, dtype=np.int8)
                if one_space:
                    gone = np.zeros(len(found.starts) + 1, dtype=np.int8)
                    np.add.at(gone, start, 1)
                    np.add.at(gone, stop, -1)
                    kept = np.flatnonzero(np.cumsum(gone[:-1], dtype=np.int8) == 0)
                    owner = np.searchsorted(found.first, kept, side="right")
                    more = np.zeros(len(kept), dtype=np.int64)
                    more[:-1] = owner[1:] == owner[:-1]
                    data = data.copy()
                    data[found.ends[kept[more > 0]]] = 0x20
                    np.add.at(edges, found.starts[kept], 1)
                    np.add.at(edges, found.ends[kept] + more, -1)
                    keep = np.cumsum(edges[:-1], dtype=np.int8) > 0
                else:
                    ends = texts.offsets[row + 1]
                    after = np.append(found.starts, len(data))[stop]
                    np.add.at(edges, found.starts[start], 1)
                    np.add.at(edges, np.minimum(after, ends), -1)
                    keep = np.cumsum(edges[:-1], dtype=np.int8) == 0
                offsets = np.concatenate([[0], np.cumsum(keep)])[texts.offsets].astype(np.int32)
                text = pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(offsets),
                                                                       pa.py_buffer(data[keep])])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(texts.first, len(texts)), pa.array(np.diff(found.first)), lists, text,
                     *(batch.column(c).slice(texts.first, len(texts)) for c in carried)],
                    names=["doc_id", "n_words", "removed", "kept", *carried])

    more = {"carried": F.struct(*map(F.col, carry))} if carry else {}
    carried = list(more)
    rows = same_row(keyed(docs, **more), spans, "left")
    schema = (T.StructType().add("doc_id", "long").add("n_words", "long").add(rows.schema["removed"]).add("kept", "string"))
    return rows.mapInArrow(cut, T.StructType([*schema, *(rows.schema[c] for c in carried)]))
