"""Top-k search against all inner products."""

import math
import random

import pytest
from pyspark.sql import functions as F

from creamline.llm import nearest_vectors
from creamline.llm.nearest_vectors import nearest


@pytest.mark.parametrize("block_rows", [16_384, 30])
def test_matches_all_inner_products(spark, monkeypatch, block_rows):
    """Invented vectors in clusters, many of them equal, and some that take no part."""
    monkeypatch.setattr(nearest_vectors, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(nearest_vectors, "QUERY_ROWS", 10)
    rng = random.Random(4)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, [c + rng.gauss(0, 0.1) for c in rng.choice(centres)]) for i in range(300)]
    rows += [(i, centres[0]) for i in range(300, 400)]
    unusable = [(500, None), (505, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (510, [math.nan] * 6), (515, [math.inf] * 6), (None, centres[1])]
    vectors = spark.createDataFrame(rows + unusable, "vec_id long, embedding array<double>").withColumn("cell", F.lit(0))
    out = nearest(vectors, F.col("vec_id") % 5 == 0, k=7, pivots=8).collect()
    whole = {i: [math.floor(64 * v) for v in x] for i, x in rows}
    wanted = []
    for q in range(0, 400, 5):
        best = sorted((-sum(a * b for a, b in zip(whole[q], whole[i])), i) for i in whole if i != q)[:7]
        wanted += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in out) == wanted


def test_few_vectors_and_none(spark):
    vectors = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5]), (2, [0.25, 3.0])], "vec_id long, embedding array<double>")
    out = nearest(vectors, F.col("vec_id") == 0).collect()
    assert sorted(tuple(r) for r in out) == [(0, 1, 1, 64 * 32), (0, 2, 2, 64 * 16)]
    assert nearest(vectors.limit(0), F.lit(True)).collect() == []


def test_repeated_queries(spark):
    """An invented query that occurs three times, once padded, and one id with two vectors."""
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (0, [1.0])] + [(5, [1.0, 0.0]), (5, [0.0, 1.0])]
    rows += [(i, [i / 64, -i / 64]) for i in range(10, 20)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    out = nearest(vectors, F.col("vec_id") < 6, k=4, pivots=3).collect()
    got = sorted(tuple(r) for r in out)
    assert [r for r in got if r[0] == 0] == [(0, 1, 5, 4096), (0, 2, 19, 1216), (0, 3, 18, 1152), (0, 4, 17, 1088)]
    assert [r for r in got if r[0] == 5] == sorted([*((5, i, 0, 4096) for i in (1, 2, 3)), (5, 4, 19, 1216),
                                                    *((5, i, 0, 0) for i in (1, 2, 3)), (5, 4, 10, -640)])
