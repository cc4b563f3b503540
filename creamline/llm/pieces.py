"""Find repeated windows by comparing only pieces of text with a common anchor.

Shared by the byte-wise and the word-wise removal of repeated passages. Every
window of a text has an anchor that depends on its content alone
(:func:`creamline.llm.textbytes.anchored_runs`); a *piece* is what a run of
windows with one anchor covers. Equal windows lie in pieces with equal anchors,
at the same distance from them.

Rows are identified by ``doc_id`` and ``text_key`` (a hash of the text), so rows
that share an id but not a text are told apart, and repeated rows get the same
spans. Rows with a null id are documents like any other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creamline.llm.textbytes import NOT_SPACE, Texts, anchored_runs, byte_values, sliced_texts, words

ROW_KEY = ["doc_id", "text_key"]

RUNS = ("doc_id long, text_key long, start int, windows int, anchor int, "
        "anchor_hash long, piece_hash long")


def keyed(docs: DataFrame, **more: Column) -> DataFrame:
    """``doc_id``, ``text_key`` and ``text`` of documents, and the columns ``more``; others are left out."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text",
                       *(column.alias(name) for name, column in more.items()))


def elements(texts: Texts, unit: str) -> tuple[np.ndarray, np.ndarray]:
    """Hash values of the bytes or words of the texts, and where each text's begin."""
    if unit == "byte":
        return byte_values(texts), texts.offsets
    found = words(texts, NOT_SPACE)
    return found.hashes, found.first


def runs(docs: DataFrame, unit: str, window: int, gram: int) -> DataFrame:
    """Runs of windows with a common anchor in ``keyed`` documents.

    ``start`` and ``anchor`` count elements from the start of the text and of
    the run.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in sliced_texts(batch.column("text")):
                values, first = elements(texts, unit)
                found = anchored_runs(values, first, window, gram)
                rows = pa.array(texts.first + found.row)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").take(rows), batch.column("text_key").take(rows),
                    pa.array((found.start - first[found.row]).astype(np.int32)),
                    pa.array(found.count.astype(np.int32)),
                    pa.array((found.anchor - found.start).astype(np.int32)),
                    pa.array(found.anchor_hash.view(np.int64)),
                    pa.array(found.piece_hash.view(np.int64)),
                ], names=[c.split()[0] for c in RUNS.split(", ")])

    return docs.mapInArrow(scan, RUNS)


def same_row(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on the identity of a document row, null ids included."""
    right = right.withColumnsRenamed({c: f"_{c}" for c in ROW_KEY})
    on = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ROW_KEY]
    return left.join(right, on, how).drop(*[f"_{c}" for c in ROW_KEY])


def distinct_pieces(found: DataFrame) -> DataFrame:
    """One row per different piece: its number of copies and its first place.

    Copies are counted before rows are shuffled, so a passage that a large
    part of the corpus shares costs no more than any other.
    """
    place = F.struct("doc_id", "text_key", "start", "windows", "anchor")
    return (found.groupBy("anchor_hash", "piece_hash")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min(F.struct(F.col("doc_id").isNull(), place.alias("place")))["place"].alias("place")))


def contested_pieces(pieces: DataFrame) -> DataFrame:
    """Pieces whose anchor also stands in a different piece, with the number of such pieces."""
    groups = (pieces.groupBy("anchor_hash").agg(F.count(F.lit(1)).alias("rivals"))
              .where("rivals > 1"))
    return pieces.join(groups, "anchor_hash").select("anchor_hash", "piece_hash", "copies", "rivals", "place.*")


def with_content(docs: DataFrame, wanted: DataFrame, content: Callable[[Texts], tuple], kind: T.DataType) -> DataFrame:
    """Add to each piece of ``wanted`` what it holds, cut from its document.

    ``content`` gives the elements of a slice of texts and where each text's
    begin; ``kind`` is the type of the new column ``piece``. A document's pieces
    travel together as one list, no longer than the document.
    """
    columns = [c for c in wanted.columns if c not in ROW_KEY]
    listed = wanted.groupBy(*ROW_KEY).agg(F.collect_list(F.struct(*columns)).alias("wanted"))
    both = same_row(docs, listed)
    schema = wanted.select(*ROW_KEY, *columns).schema.add("piece", kind)
    window_at = columns.index("length")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in sliced_texts(batch.column("text")):
                values, first = content(texts)
                lists = batch.column("wanted").slice(texts.first, len(texts))
                fields = lists.flatten().flatten()
                row = np.repeat(np.arange(len(texts)), np.diff(lists.offsets.to_numpy()))
                start = first[row] + fields[columns.index("start")].to_numpy()
                length = fields[window_at].to_numpy()
                ends = np.cumsum(length, dtype=np.int64)
                flat = values[np.arange(ends[-1] if len(ends) else 0)
                              + np.repeat(start - (ends - length), length)]
                offsets = np.concatenate([[0], ends]).astype(np.int32)
                if isinstance(kind, T.BinaryType):
                    piece = pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(offsets),
                                                                             pa.py_buffer(flat)])
                else:
                    piece = pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64)))
                rows = pa.array(texts.first + row)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).take(rows) for c in ROW_KEY), *fields, piece],
                    names=[f.name for f in schema.fields])

    return both.mapInArrow(cut, schema)


def merged_spans(spans: DataFrame) -> DataFrame:
    """The spans of each document as one sorted list ``removed`` without overlaps.

    Spans that touch become one.
    """
    spans = spans.groupBy(*ROW_KEY).agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("spans")
            start, stop = (x.to_numpy().astype(np.int64) for x in lists.flatten().flatten())
            row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            shift = row * (int(stop.max(initial=0)) + 1)
            reach = np.maximum.accumulate(stop + shift)
            new = np.ones(len(start), dtype=bool)
            new[1:] = (start[1:] + shift[1:] > reach[:-1]) | (row[1:] != row[:-1])
            last = np.append(new[1:], True)
            offsets = np.concatenate([[0], np.cumsum(np.bincount(row[new], minlength=len(lists)))])
            merged = pa.StructArray.from_arrays([pa.array(start[new].astype(np.int32)),
                                                 pa.array((reach - shift)[last].astype(np.int32))],
                                                names=["start", "stop"])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ROW_KEY),
                 pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), merged)],
                names=[*ROW_KEY, "removed"])

    return spans.mapInArrow(merge, "doc_id long, text_key long, removed array<struct<start: int, stop: int>>")
