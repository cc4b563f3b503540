"""Group documents whose word shingles are nearly the same.

Two documents are linked if the Jaccard similarity of their shingle sets is at
least ``similarity``; groups are what links connect.

1. Documents with equal sets are one from the start.
2. Min-max hashing: signatures keep the smallest and the largest value under
   each permutation, which halves the hash evaluations. Documents that agree in
   a whole band of their signatures become neighbours. At 40 bands of 6 values,
   a pair of similarity 0.8 is missed with a probability of 5 in a million.
3. Neighbourhoods, the connected parts of that relation, are solved exactly on
   full sets: shingle occurrences are counted through an inverted index, so no
   list of pairs is made. Large neighbourhoods are split into blocks, and each
   pair of blocks is a group of its own.

A text without words is linked with nothing. Rows with the same id count as one
document; rows with a null id stand alone (null ``component_id``, kept). An
empty table gives an empty result. Columns other than ``doc_id`` and ``text``
are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creamline.llm.components import components
from creamline.llm.shingles import MinMaxHash, shingle_sets
from creamline.llm.storage import stored
from creamline.llm.textbytes import mixed, sliced_texts

#: Shingles compared in one group at most, unless a single pair of documents has more.
GROUP_SHINGLES = 4_000_000

#: Ids are hashed to so many slots to leave most documents without neighbours out of the
#: shuffle of texts. The slots in use are broadcast, never more than these.
SLOTS = 2**20


def signed_sets(docs: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, a hash of the whole set, and the hashes of its bands."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minmax = MinMaxHash(bands, rows)
        for batch in batches:
            for texts in sliced_texts(batch.column("text")):
                hashes, first = shingle_sets(texts, size)
                n = np.diff(first)
                full = np.flatnonzero(n)
                set_key = np.zeros(len(n), dtype=np.uint64)
                signed = np.zeros((0, bands), dtype=np.uint64)
                if len(full):
                    begin = np.append(first[:-1][full], len(hashes))
                    set_key[full] = mixed(np.add.reduceat(mixed(hashes), begin[:-1]))
                    signed = minmax.band_hashes(hashes, begin)
                offsets = np.concatenate([[0], np.cumsum((n > 0) * bands)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(texts.first, len(texts)), pa.array(n), pa.array(set_key.view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(signed.reshape(-1).view(np.int64)))],
                    names=["doc_id", "n_shingles", "set_key", "bands"])

    return docs.mapInArrow(scan, "doc_id long, n_shingles long, set_key long, bands array<long>")


def linked_rows(hashes: np.ndarray, first: np.ndarray, similarity: int) -> np.ndarray:
    """For each set the least position it is connected to by links of ``similarity`` percent."""
    n = np.diff(first)
    root = np.arange(len(n))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    _, token = np.unique(hashes, return_inverse=True)
    row = np.repeat(np.arange(len(n)), n)
    postings = row[np.argsort(token, kind="stable")]
    many = np.bincount(token)
    begin = np.cumsum(many) - many
    for i in range(len(n) - 1):
        mine = token[first[i]:first[i + 1]]
        mine = mine[many[mine] > 1]
        if len(mine) == 0:
            continue
        length = many[mine]
        at = np.repeat(begin[mine] - (np.cumsum(length) - length), length) + np.arange(length.sum())
        shared = np.bincount(postings[at], minlength=len(n))
        linked = np.flatnonzero(100 * shared >= similarity * (n[i] + n - shared))
        for j in linked[linked > i]:
            a, b = top(i), top(j)
            root[max(a, b)] = min(a, b)
    return np.array([top(i) for i in range(len(n))])


def _solved_groups(size: int, similarity: int):
    """Task function: links inside each group of texts; rows come sorted by group."""
    def solve(rows: pa.RecordBatch) -> pa.RecordBatch:
        parts = [shingle_sets(texts, size) for texts in sliced_texts(rows.column("text"))]
        hashes = np.concatenate([h for h, _ in parts])
        first = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(f) for _, f in parts]))])
        group = rows.column("group").to_numpy()
        edges = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1], [True]]))
        root = np.arange(len(group))
        for a, b in zip(edges[:-1], edges[1:]):
            if b - a > 1:
                root[a:b] = a + linked_rows(hashes[first[a]:first[b]], first[a:b + 1] - first[a], similarity)
        linked = np.flatnonzero(root != np.arange(len(group)))
        doc = rows.column("doc_id")
        return pa.RecordBatch.from_arrays([doc.take(pa.array(linked)), doc.take(pa.array(root[linked]))], names=["a", "b"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if batch.num_rows == 0:
                continue
            group = batch.column("group").to_numpy()
            if held and group[0] != held[-1].column("group")[-1].as_py():
                yield solve(pa.Table.from_batches(held).combine_chunks().to_batches()[0])
                held = []
            whole = int(np.flatnonzero(group != group[-1])[-1]) + 1 if group[0] != group[-1] else 0
            if whole:
                yield solve(pa.Table.from_batches([*held, batch.slice(0, whole)]).combine_chunks().to_batches()[0])
                held = []
            held.append(batch.slice(whole))
        if held:
            yield solve(pa.Table.from_batches(held).combine_chunks().to_batches()[0])

    return scan


def near_duplicates(docs: DataFrame, size: int = 5, similarity: int = 80, bands: int = 40, rows: int = 6,
                    group_shingles: int = GROUP_SHINGLES) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id of the group; that document is kept.
    ``similarity`` is in percent.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(signed_sets(docs, size, bands, rows), "signatures")
    sets = signed.where("doc_id is not null and n_shingles > 0")
    owner = sets.groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("owner"), F.first("bands").alias("bands"))
    owner = stored(owner, "distinct-sets")
    band = owner.select(F.col("owner").alias("doc_id"), F.posexplode("bands").alias("band", "hash"))
    hubs = band.groupBy("band", "hash").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last")
    near = components(band.join(hubs, ["band", "hash"]).select(F.col("doc_id").alias("a"), F.col("hub").alias("b")))
    member = near.select(F.col("a").alias("doc_id"), F.col("b").alias("hood")).unionByName(
        near.select(F.col("b").alias("doc_id"), F.col("b").alias("hood")).distinct())
    member = stored(member.join(owner.select(F.col("owner").alias("doc_id"), "set_key", "n_shingles"), "doc_id"), "members")
    blocks = F.greatest(F.lit(1), F.ceil(2 * F.sum("n_shingles") / group_shingles)).cast("int")
    member = (member.join(member.groupBy("hood").agg(F.when(F.sum("n_shingles") > group_shingles, blocks).otherwise(1)
                                                     .alias("blocks")), "hood")
              .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .where("blocks = 1 or other != block")
              .select("doc_id", F.xxhash64("hood", F.least("block", "other"), F.greatest("block", "other")).alias("group")))
    member = stored(member, "groups")
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS))
    slots = member.select(slot.alias("slot")).distinct()
    needed = docs.withColumn("slot", slot).join(F.broadcast(slots), "slot", "left_semi").drop("slot")
    links = (needed.join(member, "doc_id").repartition("group").sortWithinPartitions("group", "doc_id")
             .mapInArrow(_solved_groups(size, similarity), "a long, b long"))
    same_id = sets.join(owner.select("set_key", "n_shingles", "owner"), ["set_key", "n_shingles"])
    grouped = components(links.unionByName(same_id.select(F.col("doc_id").alias("a"), F.col("owner").alias("b"))))
    return (signed.select("doc_id", "n_shingles").join(grouped.withColumnsRenamed({"a": "doc_id", "b": "least"}), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"),
                    F.col("least").isNull().alias("kept")))
