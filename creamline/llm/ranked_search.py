"""Rank documents for queries by the words they share (BM25 in whole numbers).

A term is a run of ASCII letters, digits and non-ASCII characters, in lower case
(ASCII letters). A document's score for a query is the sum over the query's terms,
once each, of a weight that falls with the number of documents holding the term,
times a share that grows with its occurrences and falls with the document's length.

One pass over the texts writes an inverted index, in segments of bounded size: for
each term of the queries, the documents that hold it and how often. The counts of
all segments give the weights. Each segment is then searched term at a time, the
rarest first. A term opens accumulators for the documents that hold it, as long as
a document with none of the terms before could still be among the best ``k``. Once
the bounds of the remaining terms add up to less than the k-th partial score, no
more are opened; those that can still reach it are completed exactly. The k-th
score of the segments before counts too, so most of a task's segments start with a
high bar. What is left, at most ``k`` documents per query and segment, is ranked.

Queries are sent to the tasks in blocks of bounded size, with one pass over the
documents for each block, so any number works.

Null and empty texts have no terms: such a document is never found, and such a query
finds nothing. Queries with the same id are one query with the terms of all; those
with a null id are queries of their own, whose results have a null id. Repeated rows
and null ids are documents like any other; among equal scores the smaller id comes
first and null last. Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creamline.llm.storage import stored
from creamline.llm.textbytes import ALPHANUMERIC, sliced_texts, words

#: Bytes of query texts that are sent to the tasks at a time.
BLOCK_BYTES = 16_000_000

#: Bytes of text in a segment of the index; a longer text makes a segment of its own.
SEGMENT_BYTES = 32_000_000

#: Documents of a segment with their lengths in terms, the number of documents holding each of ``terms``, and for
#: one term after the other those documents and the term's occurrences in them.
SEGMENT = ("n_documents long, n_terms long, doc_ids array<long>, lengths array<long>, terms array<long>, "
           "holding array<long>, holders array<int>, occurrences array<int>")

FOUND = "query int, doc_id long, score long"

#: Stands for a null id, which comes after all others.
NO_ID = 2**63 - 1


@dataclass
class Query:
    """Terms of a query, the rarest first, and their weights."""

    terms: np.ndarray
    weights: np.ndarray


def query_terms(texts: list[str]) -> list[np.ndarray]:
    """Different terms of each text, as sorted hashes."""
    out = []
    for part in sliced_texts(pa.array(texts, pa.string())):
        found = words(part, ALPHANUMERIC, lower=True)
        out += [np.unique(found.hashes[a:b]) for a, b in zip(found.first, found.first[1:])]
    return out


def index(docs: DataFrame, wanted: np.ndarray, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Segments of an inverted index over the terms in the sorted array ``wanted``."""
    sieve = np.zeros(1 << 20, dtype=bool)
    sieve[wanted & np.uint64(0xFFFFF)] = True

    def postings(texts) -> tuple[np.ndarray, ...]:
        """Lengths of the texts; document, term and occurrences of each posting."""
        found = words(texts, ALPHANUMERIC, lower=True)
        at = np.flatnonzero(sieve[found.hashes & np.uint64(0xFFFFF)])
        term = np.minimum(np.searchsorted(wanted, found.hashes[at]), len(wanted) - 1)
        same = wanted[term] == found.hashes[at]
        doc = np.searchsorted(found.first, at[same], side="right") - 1
        pair, n = np.unique(doc * len(wanted) + term[same], return_counts=True)
        return np.diff(found.first), *np.divmod(pair, len(wanted)), n

    def segment(ids: list[pa.Array], parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        begin = np.cumsum([0, *(len(p[0]) for p in parts)])
        length, doc, term, n = (np.concatenate(x) for x in zip(*((p[0], p[1] + b, *p[2:]) for p, b in zip(parts, begin))))
        sort = np.argsort(term, kind="stable")
        terms, holding = np.unique(term, return_counts=True)
        lists = [pa.concat_arrays(ids), pa.array(length), pa.array(wanted[terms].view(np.int64)), pa.array(holding),
                 pa.array(doc[sort].astype(np.int32)), pa.array(n[sort].astype(np.int32))]
        return pa.RecordBatch.from_arrays(
            [pa.array([np.count_nonzero(length)]), pa.array([length.sum()]),
             *(pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in lists)],
            names=[c.split()[0] for c in SEGMENT.split(", ")])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, parts, size = [], [], 0
        for batch in batches:
            for texts in sliced_texts(batch.column("text")):
                if size and size + len(texts.data) > segment_bytes:
                    yield segment(ids, parts)
                    ids, parts, size = [], [], 0
                ids.append(batch.column("doc_id").slice(texts.first, len(texts)))
                parts.append(postings(texts))
                size += len(texts.data)
        if parts:
            yield segment(ids, parts)

    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id")
    return docs.select(doc_id, "text").mapInArrow(scan, SEGMENT)


class Segment:
    """A segment of the index, ready to be searched."""

    def __init__(self, row: dict[str, np.ndarray], n_documents: int, n_terms: int):
        self.doc_ids, self.terms, self.holders = row["doc_ids"], row["terms"].view(np.uint64), row["holders"]
        self.first = np.append(0, np.cumsum(row["holding"]))
        # the documents' lengths in percent of the mean, drawn towards it by a tenth
        length = 100 - 90 + 90 * row["lengths"] * n_documents // n_terms
        n = row["occurrences"].astype(np.int64)
        #: What a posting adds to a score for each unit of its term's weight.
        self.share = 1_000_000_000 * n // (1000 * n + 8 * length[self.holders])
        self.most = np.maximum.reduceat(self.share, self.first[:-1])

    def best(self, query: Query, k: int, bar: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents that may be among the best ``k`` if those score at least ``bar``, with their scores."""
        at = np.minimum(np.searchsorted(self.terms, query.terms), len(self.terms) - 1)
        here = self.terms[at] == query.terms
        at, weights = at[here], query.weights[here]
        left = np.append(np.cumsum((weights * self.most[at])[::-1])[::-1], 0)  # what the terms from each on can add
        scores = np.zeros(len(self.doc_ids), dtype=np.int64)
        n = 0
        while n < len(at) and left[n] >= bar:
            if left[n] < left[0] - left[n] and len(scores) >= k:
                bar = max(bar, int(np.partition(scores, -k)[-k]))
                if left[n] < bar:
                    break
            self._add(scores, at[n], weights[n])
            n += 1
        for i in range(n, len(at)):
            self._add(scores, at[i], weights[i], (scores > 0) & (scores + left[i] >= bar))
        found = np.flatnonzero(scores >= max(bar, 1))
        return self.doc_ids[found], scores[found]

    def _add(self, scores: np.ndarray, term: int, weight: int, only: np.ndarray | None = None) -> None:
        """Add a term to the scores of the documents that hold it; each stands once in its postings."""
        mine = slice(self.first[term], self.first[term + 1])
        holders, share = self.holders[mine], self.share[mine]
        if only is not None:
            some = only[holders]
            holders, share = holders[some], share[some]
        scores[holders] += weight * share


def found_by(segments: DataFrame, queries: list[np.ndarray], k: int) -> DataFrame:
    """For each query, documents of all segments that hold the best ``k``; at most ``k`` from each task."""
    size = segments.agg(F.sum("n_documents").alias("documents"), F.sum("n_terms").alias("terms")).first()
    n_documents, n_terms = size["documents"] or 0, size["terms"] or 0
    held = segments.select(F.explode(F.arrays_zip("terms", "holding")).alias("t")).groupBy("t.terms")
    held = {r["terms"] % 2**64: r["n"] for r in held.agg(F.sum("t.holding").alias("n")).collect()}
    ranked = []
    for terms in queries:
        terms = sorted((held[t], t) for t in terms.tolist() if t in held)
        weights = [math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1))) for n, _ in terms]
        ranked.append(Query(np.array([t for _, t in terms], dtype=np.uint64), np.array(weights, dtype=np.int64)))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, dtype=np.int64)
        best = [(none, none)] * len(ranked)
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].values.to_numpy() for name in batch.schema.names[2:]}
                if not len(row["terms"]):
                    continue
                segment = Segment(row, n_documents, n_terms)
                for q, query in enumerate(ranked):
                    ids, scores = best[q]
                    more_ids, more_scores = segment.best(query, k, int(scores[-1]) if len(scores) == k else 0)
                    if len(more_ids):
                        ids, scores = np.append(ids, more_ids), np.append(scores, more_scores)
                        first = np.lexsort((ids, -scores))[:k]
                        best[q] = ids[first], scores[first]
        ids, scores = (np.concatenate([none, *x]) for x in zip((none, none), *best))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best)), [len(s) for _, s in best]).astype(np.int32)),
             pa.array(ids, mask=ids == NO_ID), pa.array(scores)], names=[c.split()[0] for c in FOUND.split(", ")])

    return segments.mapInArrow(scan, FOUND)


def ranked(docs: DataFrame, queries: DataFrame, k: int = 10, block_bytes: int = BLOCK_BYTES,
           segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """The best ``k`` documents of each query with a score above 0: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``queries`` has an ``item_id`` and a ``text``.
    """
    texts = queries.where("text is not null").select("item_id", "text").distinct()
    blocks = -(-(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes) or 1
    own = F.when(F.col("item_id").isNull(), F.col("text"))
    asked = (texts.groupBy("item_id", own.alias("own")).agg(F.concat_ws(" ", F.collect_list("text")).alias("text"))
             .withColumn("block", F.pmod(F.xxhash64("item_id", "own"), F.lit(blocks))))
    if blocks > 1:
        asked = stored(asked, "queries")
    found = []
    for block in range(blocks):
        mine = asked.where(F.col("block") == block).select("item_id", "text").toArrow()
        terms = query_terms(mine["text"].to_pylist())
        segments = stored(index(docs, np.unique(np.concatenate([np.zeros(0, np.uint64), *terms])), segment_bytes), "index")
        names = docs.sparkSession.createDataFrame(mine.select(["item_id"]).append_column(
            "query", pa.array(range(len(mine)), pa.int32())))
        best = found_by(segments, terms, k).join(names, "query")
        found.append(best.withColumn("block", F.lit(block)))
    order = Window.partitionBy("block", "query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score"))
