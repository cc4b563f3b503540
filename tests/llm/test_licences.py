"""Licence scan: notices and texts between other lines, and near misses."""

from creamline.llm.licences import TEXTS, WHOLE_TEXTS, licences


def test_notices_and_texts(spark):
    """Invented documents around real licence wording."""
    mit = TEXTS["MIT"][0]
    rows = [
        (1, "some words here\nLicensed under the Apache License, Version 2.0.\nmore words"),
        (2, "Copyright (c) 1999 Somebody\n\n" + mit.replace("        ", "") + "\n\nand so on, in other words"),
        (3, "Released under the MIT licence terms of an unrelated product that we describe here at length"),
        (4, "LICENSED UNDER CC BY-NC 4.0"), (5, None), (6, ""), (7, "license"), (None, "All rights reserved."),
        (4, "released, under the MIT -- License!\nAll rights reserved."),
    ]
    out = licences(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    got = [(r.doc_id, [(x.licence, x.first_line, x.last_line) for x in r.licences]) for r in out]
    assert got[0] == (1, [("Apache-2.0", 1, 1)])
    assert ("MIT", 2, 11) in got[1][1]
    assert got[2:] == [(3, []), (4, [("CC-BY-NC-4.0", 0, 0)]), (5, []), (6, []), (7, []), (None, [("Proprietary", 0, 0)]),
                       (4, [("MIT", 0, 0), ("Proprietary", 1, 1)])]


def test_empty_table(spark):
    assert licences(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_notices_inside_other_text(spark):
    """Invented lines that hold a notice among other words, and texts without line breaks."""
    mit = " ".join(TEXTS["MIT"][0].split())
    rows = [(0, "Copyright 2020 Foo Inc. Licensed under the MIT License."), (1, "Copyright (c) 2019 Jane Doe. All rights reserved."),
            (2, "A long story comes first. " * 9 + mit + " And a story follows. All rights reserved. " + "The end is near. " * 9),
            (3, "This tool of ours is licensed under the\nMIT License and comes with a manual"),
            (4, "We were licensed under the terms of a plan, and all rights were reserved for others by the MIT people")]
    out = licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: [(x.licence, x.first_line, x.last_line) for x in r.licences] for r in out} == {
        0: [("MIT", 0, 0)], 1: [("Proprietary", 0, 0)], 2: [("MIT", 0, 0), ("Proprietary", 0, 0)], 3: [("MIT", 0, 1)], 4: []}


def test_whole_licence_texts(spark):
    """Each text between other words, with and without its line breaks."""
    texts = {path.stem: path.read_text(encoding="utf-8") for path in WHOLE_TEXTS.glob("*.txt")}
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "ISC", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"} <= set(texts)
    rows = [(i, name, form(text)) for i, (name, text) in enumerate(sorted(texts.items()))
            for form in (lambda t: "Our program\n\n" + t + "\nMore about it", lambda t: "Our program: " + " ".join(t.split()) + " More")]
    out = licences(spark.createDataFrame(rows, "doc_id long, name string, text string")).collect()
    names = {i: name for i, name, _ in rows}
    assert len(out) == len(rows)
    for r in out:
        longest = max(r.licences, key=lambda x: (x.last_line - x.first_line, x.dice))
        assert (longest.licence, longest.dice > 0.95) == (names[r.doc_id], True)
