"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import pytest
from pyspark.sql import functions as F

from creamline.llm import components as C
from creamline.llm.components import components
from creamline.llm.near_duplicates import near_duplicates


def expected(rows, size):
    sets, root = {}, {}
    for doc, text in rows:
        w = re.findall("[^ \t-\r]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))
        sets[doc] = {tuple(w[i:i + size]) for i in range(max(len(w) - size, 0) + 1)} if w else set()
        root[doc] = doc

    def top(x):
        return x if root[x] == x else top(root[x])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return sorted((d, len(sets[d]), top(d), top(d) == d) for d in sets)


@pytest.mark.parametrize("group_shingles", [4_000_000, 900])
def test_matches_comparison_of_all_pairs(spark, group_shingles):
    """Invented texts: families of near copies by a few changed words, copies, short and empty texts."""
    rng = random.Random(7)
    word = lambda: rng.choice("aé bcd EF gh ijk l mn op q rst".split()) + str(rng.randint(0, 9))
    rows, doc = [], 0
    for _ in range(12):
        base = [word() for _ in range(rng.randint(3, 120))]
        for _ in range(rng.randint(1, 14)):
            w = list(base)
            for _ in range(rng.randint(0, 3)):
                w[rng.randrange(len(w))] = word()
            rows.append((doc, " ".join(w)))
            doc += 1
    rng.shuffle(rows)
    rows += [(900, None), (901, ""), (902, " \n"), (903, "two words"), (904, "Two  WORDS"), (905, rows[0][1]), (906, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("group", F.lit(0)).repartition(3)
    out = near_duplicates(docs, size=4, group_shingles=group_shingles).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in out) == expected(rows, 4)


def test_null_and_repeated_ids(spark):
    docs = spark.createDataFrame([(1, "a b c"), (None, "a b c"), (2, "x y z"), (2, "a b c")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicates(docs).collect())
    assert got == [(0, None, True), (1, 1, True), (2, 1, False), (2, 1, False)]
    assert near_duplicates(docs.limit(0)).collect() == []


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7)]
    got = {r.a: r.b for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 61)} | {101: 100}


def test_no_query_of_the_components_holds_more_than_one_step(spark, monkeypatch):
    """A step joins the edges once; plans of several steps grow with every reading of the one before."""
    joins = []

    def stored(df, name, stored=C.stored):
        joins.append(df._jdf.queryExecution().optimizedPlan().toString().count("Join "))
        return stored(df, name)

    monkeypatch.setattr(C, "stored", stored)
    edges = spark.createDataFrame([(5, 4), (4, 3), (3, 9), (7, 7), (8, 6)], "a long, b long")
    assert sorted(tuple(r) for r in components(edges).collect()) == [(4, 3), (5, 3), (8, 6), (9, 3)]
    assert max(joins) == 1
