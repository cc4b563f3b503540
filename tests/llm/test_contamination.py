"""Search for benchmark passages against a comparison with every window."""

import random
import re

import pytest

from creamline.llm.contamination import contamination


def split(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall("[0-9a-z\x80-\U0010ffff]+", lower)


def expected(rows, items, window):
    windows = {}
    for item, text in items:
        w = split(text)
        for i in range(max(len(w) - window, 0) + 1 if w else 0):
            windows.setdefault(tuple(w[i:i + window]), set()).add(str(item))
    out = []
    for doc, text in rows:
        w, hit, names = split(text), set(), set()
        for i in range(len(w)):
            for n in {len(x) for x in windows}:
                if tuple(w[i:i + n]) in windows and i + n <= len(w):
                    hit.update(range(i, i + n))
                    names |= windows[tuple(w[i:i + n])]
        out.append((-1 if doc is None else doc, len(w), sorted(hit), sorted(names)))
    return sorted(out)


@pytest.mark.parametrize("block_bytes", [1_000_000, 700])
def test_matches_comparison_with_all_windows(spark, block_bytes):
    """Invented items and texts, with short, empty, null and repeated ones."""
    rng = random.Random(3)
    text = lambda n: [rng.choice(["La", "le", "ÉTÉ", "on", "x1", "über"]) for _ in range(n)]
    items = [(i, " ".join(text(rng.randint(4, 30)))) for i in range(20)]
    items += [(20, "one two"), (21, "Single"), (22, ""), (23, None), (24, items[0][1]), (25, "... !")]
    rows = []
    for i in range(80):
        parts = text(rng.randint(0, 15))
        for _ in range(rng.randint(0, 2)):
            w = (rng.choice(items)[1] or "").split()
            parts += w[rng.randint(0, 3):] + text(rng.randint(0, 9))
        rows.append((i, ", ".join(parts)))
    rows += [(90, None), (91, ""), (92, "one; TWO three single"), (93, "one"), (None, rows[3][1]), rows[4], rows[4]]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    out = contamination(docs, spark.createDataFrame(items, "item_id long, text string"), 6, block_bytes).collect()
    got = sorted((-1 if r.doc_id is None else r.doc_id, r.n_words, r.hit_words, r.items) for r in out)
    assert got == expected(rows, items, 6)


def test_without_items_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.hit_words, r.items) for r in contamination(docs, items).collect()] == [(2, [], [])]
    assert contamination(docs.limit(0), items).collect() == []


def test_item_without_an_id(spark):
    """Its passage is hit, without a name."""
    docs = spark.createDataFrame([(1, "so one two three it is"), (2, "four five")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "one two three"), (7, "four five")], "item_id long, text string")
    got = {r.doc_id: (r.hit_words, r["items"]) for r in contamination(docs, items).collect()}
    assert got == {1: ([1, 2, 3], []), 2: ([0, 1], ["7"])}
