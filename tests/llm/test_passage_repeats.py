"""Removal of repeated passages against a table of every window."""

import random
import re

import pytest
from pyspark.sql import functions as F

from creamline.llm.passage_repeats import without_repeated_passages

LAST = 2**63 - 1


def expected(rows, window):
    split = [(LAST if d is None else d, re.findall("[^ \t-\r]+", t or "")) for d, t in rows]
    first = {}
    for doc, words in split:
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            first[key] = min(first.get(key, LAST), doc)
    out = []
    for doc, words in split:
        gone = set()
        for i in range(len(words) - window + 1):
            if first[tuple(words[i:i + window])] < doc:
                gone.update(range(i, i + window))
        out.append((doc, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out)


def made_up_rows(seed):
    """Invented texts that share passages in part, with loops, copies, empty and null texts."""
    rng = random.Random(seed)
    text = lambda n, words=("la", "le", "été", "on", "x"): [rng.choice(words) for _ in range(n)]
    passages = [text(rng.randint(10, 60)) for _ in range(6)]
    rows = []
    for i in rng.sample(range(60), 60):
        parts = text(rng.randint(0, 20))
        for _ in range(rng.randint(0, 3)):
            p = rng.choice(passages)
            parts += p[rng.randint(0, 5):len(p) - rng.randint(0, 5)] + text(rng.randint(0, 9))
        rows.append((i, rng.choice([" ", "\n", " \t "]).join(parts) + rng.choice(["", " ", "\n"])))
    return rows + [(100, "a " * 40), (101, "b " + "a " * 30), (102, None), (103, ""), (104, rows[3][1]), (105, "  "),
                   (None, rows[4][1]), (rows[5][0], rows[5][1]), (rows[6][0], " ".join(passages[0]))]


@pytest.mark.parametrize("window", [10, 7])
def test_matches_table_of_all_windows(spark, window):
    rows = made_up_rows(window)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("kept", F.lit(1))
    out = without_repeated_passages(docs.repartition(5), window, one_space=True).collect()
    got = sorted((LAST if r.doc_id is None else r.doc_id, r.n_words,
                  sum(s.stop - s.start for s in r.removed or []), r.kept) for r in out)
    assert got == expected(rows, window)


def test_white_space_stays(spark):
    """Invented texts; the shared passage goes with the space behind it."""
    docs = spark.createDataFrame([(1, "a b c d e"), (2, "x\n\ny a b c d e\nz  w"), (3, " u \n v ")], "doc_id long, text string")
    got = {r.doc_id: r.kept for r in without_repeated_passages(docs, 5).collect()}
    assert got == {1: "a b c d e", 2: "x\n\ny z  w", 3: " u \n v "}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert without_repeated_passages(docs).collect() == []
