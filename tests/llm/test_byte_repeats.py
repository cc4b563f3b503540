"""Removal of repeated byte strings against a count of every window."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from creamline.llm.byte_repeats import without_repeated_bytes


def expected(rows, window):
    texts = [(t or "").encode() for _, t in rows]
    seen = Counter(b[i:i + window] for b in texts for i in range(len(b) - window + 1))
    out = []
    for (doc_id, _), b in zip(rows, texts):
        gone = set()
        for i in range(len(b) - window + 1):
            if seen[b[i:i + window]] > 1:
                gone.update(range(i, i + window))
        spans = sum(i - 1 not in gone for i in gone)
        out.append((-1 if doc_id is None else doc_id, len(b), len(gone), spans,
                    bytes(x for i, x in enumerate(b) if i not in gone)))
    return sorted(out)


def made_up_rows(seed):
    """Invented texts: passages shared in part, loops, copies, empty and null texts."""
    rng = random.Random(seed)
    text = lambda n, letters="abcdé ": "".join(rng.choice(letters) for _ in range(n))
    passages = [text(rng.randint(20, 90)) for _ in range(6)]
    rows = []
    for i in range(60):
        parts = [text(rng.randint(0, 40))]
        for _ in range(rng.randint(0, 3)):
            p = rng.choice(passages)
            parts += [p[rng.randint(0, 10):len(p) - rng.randint(0, 10)], text(rng.randint(0, 30))]
        rows.append((i, "".join(parts)))
    rows += [(100, "a" * 70), (101, "ab" * 40), (102, None), (103, ""), (104, rows[3][1]), (None, rows[4][1]),
             (105, text(19)), (5, rows[5][1]), (6, text(50))]
    return rows


@pytest.mark.parametrize("collection_pieces", [50_000, 2])
def test_matches_count_of_all_windows(spark, collection_pieces):
    for seed in (1, 2):
        rows = made_up_rows(seed)
        docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("removed", F.lit("x"))
        out = without_repeated_bytes(docs.repartition(5), window=20, gram=4, collection_pieces=collection_pieces)
        got = sorted((-1 if r.doc_id is None else r.doc_id, r.n_bytes, sum(s.stop - s.start for s in r.removed or []),
                      len(r.removed or []), bytes(r.kept)) for r in out.collect())
        assert got == expected(rows, 20)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert without_repeated_bytes(docs).collect() == []
