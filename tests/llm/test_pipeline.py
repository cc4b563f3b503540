"""The whole pipeline over small invented tables with nulls, copies, junk and benchmark passages."""

import random

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, scratch):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice(["ka", "ro", "mi", "le", "on", "t"]) for _ in range(rng.randint(1, 4)))
    text = lambda n: " ".join(word() for _ in range(n))
    passage, item = text(70), text(20)
    rows = [(i, text(rng.randint(60, 120))) for i in range(60)]
    rows += [(100, rows[3][1]), (101, text(30) + " " + passage + " " + text(30)), (102, text(30) + "\n" + passage + "\n" + text(20)),
             (103, text(40) + " " + item + " " + text(40)), (104, "SHOUT!! " * 60), (105, "JUNK!! " * 50)]
    docs = spark.createDataFrame([(i, t, "aa", "made up", len(t)) for i, t in rows] + [(None, text(50), None, None, None)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 1, 0) for i in range(0, 60, 2)] + [(104, 0, 0), (105, 0, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    frame = spark.read.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, frame, scratch)
        assert out.dtypes == frame.dtypes
        out.write.parquet(path := f"{scratch}/stage-{stage.__name__}")
        frame = spark.read.parquet(path)
    left = {r.doc_id: r for r in frame.collect()}
    assert set(left) == {*range(60), 101, 102, None}
    assert all(left[i].text == t for i, t in rows[:60])
    assert passage in left[101].text and passage not in left[102].text
    assert left[102].n_chars == len(left[102].text)
    packed = corpus_pipeline.STAGES[-1][1](spark, frame, scratch)
    assert packed.where("piece = 0").count() == len(left)


def test_rows_with_null_and_repeated_ids_are_judged_by_their_text(spark, scratch):
    """Invented documents: junk, near copies and benchmark passages without an id, or with that of a clean text."""
    rng = random.Random(9)
    text = lambda n: " ".join("".join(rng.choice(["ka", "ro", "mi", "le", "on", "t"]) for _ in range(rng.randint(1, 4))) for _ in range(n))
    good, item = [text(rng.randint(60, 120)) for _ in range(60)], text(20)
    junk, copy, leak = "SHOUT!! " * 60, good[7] + " ka", text(40) + " " + item + " " + text(40)
    rows = [*enumerate(good), (100, "JUNK!! " * 50), (101, "NOISE!! " * 55)]
    rows += [(i, t) for t in (junk, copy, leak) for i in (None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = [(i, 1, 0) for i in range(0, 60, 2)] + [(100, 0, 0), (101, 0, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(None, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    left = lambda stage: sorted(((r.doc_id, r.text) for r in stage(spark, docs, scratch).collect()), key=str)
    without = lambda *gone: sorted((r for r in rows if r[1] not in gone), key=str)
    assert left(corpus_pipeline.good_documents) == without(junk, rows[60][1], rows[61][1])
    assert left(corpus_pipeline.without_benchmark_items) == without(leak)
    one = left(corpus_pipeline.one_of_each_group)
    assert [i for i, t in one if t in (good[7], copy)] == [5]
    assert sorted(t for _, t in one) == sorted({t for _, t in rows} - {good[7]})
