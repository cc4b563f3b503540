"""Language and quality classifiers on held-out texts."""

import random

import numpy as np
from pyspark.sql import functions as F

from creamline.llm.language_id import languages
from creamline.llm.quality import FIGURES, WORDING, estimated_prior, scored

#: Made-up syllables that stand for languages.
SYLLABLES = {"aa": ["ka", "ro", "mi", "çe"], "bb": ["sch", "ung", "ü", "ber"], "cc": ["ты", "но", "ка", "ле"]}


def made_up_texts(rng, n):
    for i in range(n):
        lang = rng.choice(list(SYLLABLES))
        word = lambda: "".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4)))
        yield i, lang, " ".join(word() for _ in range(rng.randint(1, 60))).capitalize() + "."


def test_languages_of_held_out_texts(spark):
    rows = [(i, text, lang) for i, lang, text in made_up_texts(random.Random(1), 300)]
    odd = [(900, None, "aa"), (901, "", "bb"), (902, "12 !?", None), (903, rows[0][1], None), (None, rows[1][1], None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string").withColumn("score", F.lit("x"))
    out = {r.doc_id: (r.lang_pred, r.score) for r in languages(docs, F.col("doc_id") % 3 != 0, sample_rows=60).collect()}
    assert len(out) == 305
    held = [(lang, *out[i]) for i, _, lang in rows if i % 3 == 0]
    assert sum(a == b for a, b, _ in held) >= 0.97 * len(held)
    assert all(0 <= s <= 1 for _, s in out.values())
    assert out[900] == out[901] == out[902] == ("und", 0.0)
    assert out[903][0] == rows[0][2] and out[None][0] == rows[1][2]


def test_languages_without_anything_to_learn(spark):
    docs = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    assert [tuple(r) for r in languages(docs, F.lit(True)).collect()] == [(1, "und", 0.0)]
    assert languages(docs.limit(0), F.lit(True)).collect() == []


def test_quality_of_held_out_texts(spark):
    """Every fourth invented text is made poor: shouting, or one word again and again."""
    rng = random.Random(2)
    rows, labels = [], []
    for i, _, text in made_up_texts(rng, 400):
        good = i % 4 > 0
        if not good:
            text = text.upper().replace(" ", "!! ") + "!!" if i % 8 else "ka " * 40
        rows.append((i, text))
        labels.append((i, int(good)))
    docs = spark.createDataFrame(rows + [(900, None), (901, ""), (None, "ka")], "doc_id long, text string")
    labels = spark.createDataFrame(labels + [(1, 1), (5, None), (None, 1)], "doc_id long, quality int")
    out = {r.doc_id: r.score for r in scored(docs, labels, F.col("doc_id") % 3 != 0).collect()}
    assert len(out) == 403 and all(0 <= s <= 1 for s in out.values())
    held = [i for i, _ in rows if i % 3 == 0]
    assert sum((out[i] >= 0.5) == (i % 4 > 0) for i in held) >= 0.93 * len(held)


def test_quality_without_labels_or_texts(spark):
    docs = spark.createDataFrame([(1, "abc"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {tuple(r) for r in scored(docs, labels, F.lit(True)).collect()} == {(1, 0.5), (2, 0.5)}
    assert scored(docs.limit(0), labels, F.lit(True)).collect() == []


def test_quality_by_wording_alone(spark):
    """Invented texts of equal shape; the poor ones use other words, and the judged ones are no fair sample."""
    rng = random.Random(7)
    syllables = ["ka", "ro", "mi", "te", "lu", "so"]
    vocabulary = sorted({"".join(rng.choice(syllables) for _ in range(3)) for _ in range(160)})
    usual, poor = vocabulary[::2], vocabulary[1::2]
    text = lambda good: " ".join(rng.choice(usual if good or rng.random() < 0.6 else poor) for _ in range(rng.randint(30, 80)))
    rows = [(i, text(i % 4 > 0)) for i in range(2400)]
    labels = [(i, int(i % 4 > 0)) for i in range(2400) if i % 4 < 2]  # half of them are good, three in four of all
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = scored(docs, spark.createDataFrame(labels, "doc_id long, quality int"), F.col("doc_id") % 3 != 0).collect()
    held = [r for r in out if r.doc_id % 3 == 0]
    assert sum((r.score >= 0.5) == (r.doc_id % 4 > 0) for r in held) >= 0.95 * len(held)


def test_share_of_good_texts_is_estimated_from_unlabelled_ones():
    rng = np.random.default_rng(5)
    figures = lambda n, level: np.clip(rng.normal(level, 0.05, (n, len(FIGURES + WORDING))), 0, 1)
    for share in (0.2, 0.5, 0.9):
        good = int(4000 * share)
        values = np.concatenate([figures(2000, 0.5), figures(good, 0.5), figures(4000 - good, 0.3)])
        order, positive = rng.permutation(6000), np.arange(6000) < 2000
        assert abs(estimated_prior(values[order], positive[order], ~positive[order]) - share) <= 0.05
