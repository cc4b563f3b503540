"""Exact top-k search by inner product, as a Voronoi join.

1. Every vector goes to the cell of its nearest pivot; a cell is summed up by its
   size and its radius, the largest distance to the pivot.
2. Each query is answered in its own cell. Its k-th best score there is a bound
   that any better vector has to beat.
3. No vector x of a cell with pivot p and radius r scores more than
   ``q.p + |q| r``. The query is sent only to the cells where that reaches its
   bound, and solved there. The best of all cells are the result.

Cells are split into blocks of bounded size, and the queries of a block into
groups, so neither a crowded cell (many equal vectors) nor many queries meet in
one task.

Vectors are turned into whole numbers first (``floor(scale * x)``), so scores are
exact and ties are real; they go to the smaller id. Sums must stay below 2**49.
Null vectors, vectors with null or non-finite components, and rows with null ids
take no part. Shorter vectors count as padded with zeros. Repeated ids are
candidates of their own, but no row is a candidate for its own id. A query is an
id with a vector: copies of its row ask once, and an id with different vectors has
the ``k`` best for each of them, ranked from 1 each time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creamline.llm.storage import stored

BEST = "query_id long, query_key long, vec_id long, score long"

#: Vectors that a task holds at a time, and queries that one task answers over them.
BLOCK_ROWS = 16_384
QUERY_ROWS = 65_536


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id`` and ``x``, the scaled vector as whole numbers, of all usable rows."""
    x = F.transform("embedding", lambda v: F.floor(v.cast("double") * scale))
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
            .select(F.col("vec_id").cast("long").alias("vec_id"), x.cast("array<double>").alias("x")))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors of a list column as rows, padded with zeros."""
    length = column.value_lengths().to_numpy()
    flat = column.flatten().to_numpy()
    if len(length) and (length == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(length), width))
    out[np.arange(width) < length[:, None]] = flat
    return out


def in_cells(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """The vectors with their nearest pivot ``cell`` and their ``distance`` to it."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squares = (pivots**2).sum(axis=1)
        for batch in batches:
            x = _matrix(batch.column("x"), pivots.shape[1])
            cell = (squares - 2 * x @ pivots.T).argmin(axis=1) if len(x) else np.zeros(0, dtype=np.int64)
            distance = np.sqrt(((x - pivots[cell])**2).sum(axis=1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("x"), pa.array(cell.astype(np.int32)), pa.array(distance)],
                names=["vec_id", "x", "cell", "distance"])

    return vectors.mapInArrow(scan, "vec_id long, x array<double>, cell int, distance double")


def _best_in_blocks(width: int, k: int):
    """Task function: the k best vectors of a block for each query.

    Rows come sorted by ``place``, the vectors of a place before its queries.
    """
    def answer(ids: np.ndarray, data: np.ndarray, batch: pa.RecordBatch) -> pa.RecordBatch:
        query_ids = batch.column("vec_id").to_numpy()
        n = len(ids)
        found = [np.zeros(0, dtype=np.int64)] * 4
        if n:
            scores = _matrix(batch.column("x"), width) @ data.T
            order = scores.astype(np.int64) * n + np.arange(n - 1, -1, -1)
            order[query_ids[:, None] == ids] = np.iinfo(np.int64).min
            top = np.argpartition(order, n - k, axis=1)[:, n - k:] if n > k else np.broadcast_to(np.arange(n), order.shape)
            row = np.repeat(np.arange(len(query_ids)), top.shape[1])
            column = top.reshape(-1)
            other = query_ids[row] != ids[column]
            row, column = row[other], column[other]
            found = [query_ids[row], batch.column("query_key").to_numpy()[row], ids[column],
                     scores[row, column].astype(np.int64)]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["query_id", "query_key", "vec_id", "score"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, ids, data = None, [], []
        for batch in batches:
            places = batch.column("place").to_numpy()
            query = batch.column("is_query").to_numpy(zero_copy_only=False)
            edges = np.flatnonzero((places[1:] != places[:-1]) | (query[1:] != query[:-1])) + 1
            for a, b in zip(np.append(0, edges), np.append(edges, len(places))):
                if a == b:
                    continue
                if places[a] != place:
                    place, ids, data = places[a], [], []
                part = batch.slice(a, b - a)
                if not query[a]:
                    ids.append(part.column("vec_id").to_numpy())
                    data.append(_matrix(part.column("x"), width))
                    continue
                if len(ids) > 1:
                    ids, data = [np.concatenate(ids)], [np.concatenate(data)]
                for start in range(0, len(part), 256):
                    yield answer(ids[0] if ids else np.zeros(0, dtype=np.int64), data[0] if data else np.zeros((0, width)),
                                 part.slice(start, 256))

    return scan


def _below(n: Column) -> Column:
    """The numbers from 0 to n - 1."""
    return F.sequence(F.lit(0).cast("long"), n.cast("long") - 1)


def _solved(cells: DataFrame, queries: DataFrame, sizes: np.ndarray, width: int, k: int) -> DataFrame:
    """Best vectors per query and block; ``queries`` has a row for each cell to be searched."""
    asked = np.zeros(len(sizes), dtype=np.int64)
    for r in queries.groupBy("cell").count().collect():
        asked[r["cell"]] = r["count"]
    blocks = F.array([F.lit(int(n)) for n in -(-sizes // BLOCK_ROWS)])[F.col("cell")]
    groups = F.array([F.lit(int(n)) for n in -(-asked // QUERY_ROWS)])[F.col("cell")]
    place = F.xxhash64("cell", "block", "query_group").alias("place")
    data = (cells.where(groups > 0).withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks))
            .withColumn("query_group", F.explode(_below(groups)))
            .select(place, F.lit(False).alias("is_query"), "vec_id", F.lit(0).cast("long").alias("query_key"), "x"))
    asking = (queries.where(blocks > 0).withColumn("query_group", F.pmod(F.xxhash64("vec_id"), groups))
              .withColumn("block", F.explode(_below(blocks)))
              .select(place, F.lit(True).alias("is_query"), "vec_id", "query_key", "x"))
    return (data.unionByName(asking).repartition("place").sortWithinPartitions("place", "is_query", "vec_id")
            .mapInArrow(_best_in_blocks(width, k), BEST))


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, pivots: int = 32) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the k best vectors per query.

    ``is_query``: condition on ``vec_id`` that picks the queries.
    """
    usable = stored(whole_vectors(vectors, scale), "vectors")
    chosen = usable.orderBy(F.xxhash64("vec_id", "x")).limit(pivots).collect()
    if not chosen:
        return usable.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width = usable.agg(F.max(F.size("x"))).first()[0]
    centres = np.unique(np.array([r["x"] + [0.0] * (width - len(r["x"])) for r in chosen]).reshape(-1, width), axis=0)
    cells = stored(in_cells(usable, centres), "cells")
    sizes, radius = np.zeros(len(centres), dtype=np.int64), np.zeros(len(centres))
    for r in cells.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("distance").alias("radius")).collect():
        sizes[r["cell"]], radius[r["cell"]] = r["n"], r["radius"]

    padded = F.concat("x", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("x")))
    queries = stored(cells.where(is_query).select("vec_id", F.xxhash64(padded).alias("query_key"), padded.alias("x"), "cell")
                     .distinct(), "queries")
    home = stored(_ranked(_solved(cells, queries, sizes, width, k), k), "home-cells")
    bound = home.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), "query_key", F.col("score").alias("bound"))

    def reaching(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"), width)
            most = x @ centres.T + np.sqrt((x**2).sum(axis=1))[:, None] * radius * (1 + 1e-9) + 1e-6
            needed = most >= batch.column("bound").fill_null(np.iinfo(np.int64).min).to_numpy()[:, None]
            needed &= sizes > 0
            needed[np.arange(len(x)), batch.column("cell").to_numpy()] = False
            row, cell = np.nonzero(needed)
            at = pa.array(row)
            yield pa.RecordBatch.from_arrays([*(batch.column(c).take(at) for c in ["vec_id", "query_key", "x"]),
                                              pa.array(cell.astype(np.int32))], names=["vec_id", "query_key", "x", "cell"])

    further = stored(queries.join(bound, ["vec_id", "query_key"], "left")
                     .mapInArrow(reaching, "vec_id long, query_key long, x array<double>, cell int"), "further-cells")
    away = _solved(cells, further, sizes, width, k)
    return _ranked(home.drop("rank").unionByName(away), k).select("query_id", "rank", "vec_id", "score")
