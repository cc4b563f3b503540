"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from creamline.llm.ranked_search import ranked


def terms(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall("[0-9a-z\x80-\U0010ffff]+", lower)


def expected(docs, items, k):
    docs = [(i, Counter(terms(t))) for i, t in docs]
    some = [c for _, c in docs if c]
    n_docs, total = len(some), sum(sum(c.values()) for c in some)
    held = Counter(t for c in some for t in c)
    queries = {}
    for item, text in set(items):
        queries.setdefault((item, text if item is None else ""), set()).update(terms(text))
    out = []
    for (item, _), words in queries.items():
        scores = []
        for doc, counts in docs:
            m = 10 + 90 * sum(counts.values()) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[w] + 1)))
                        * (10**9 * counts[w] // (1000 * counts[w] + 8 * m)) for w in words if counts[w])
            if score:
                scores.append((-score, doc is None, doc))
        out += [(item, rank, doc, -s) for rank, (s, _, doc) in enumerate(sorted(scores, key=lambda x: (x[0], x[1], x[2] or 0))[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("block_bytes, segment_bytes", [(16_000_000, 32_000_000), (1500, 900)])
def test_matches_scoring_every_document(spark, block_bytes, segment_bytes):
    """Invented words, a few of them in most texts; some texts are equal, so scores tie."""
    rng = random.Random(4)
    vocabulary = [f"W{i}é" if i % 3 else f"w{i}" for i in range(200)]
    weights = [1 / (i + 1) for i in range(200)]
    text = lambda n: ", ".join(rng.choices(vocabulary, weights, k=n))
    docs = [(i, text(rng.choice([0, 3, 10, 40, 200]))) for i in range(400)]
    docs += [(500 + i, docs[i][1]) for i in range(50)] + [(600, None), (601, "..."), (None, docs[3][1]), docs[5], docs[5]]
    items = [(i, text(rng.randint(1, 30))) for i in range(40)]
    items += [(50, None), (51, ""), (52, "unheard of"), (None, text(5)), (None, text(6)), items[0], (1, text(4))]
    found = ranked(spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, item_id string").repartition(3),
                   spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, doc_id int"),
                   7, block_bytes, segment_bytes)
    assert sorted([tuple(r) for r in found.collect()], key=str) == expected(docs, items, 7)


def test_without_documents_or_queries(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked(docs.limit(0), items).collect() == []
    assert ranked(docs, items.limit(0)).collect() == []
