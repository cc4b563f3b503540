"""Fill-in-the-middle examples against a version that works on characters one by one."""

import hashlib
import random
import re

import numpy as np
import pytest

from creamline.llm.fill_in_middle import CharacterIndex, examples, original
from pyspark.sql import functions as F


def expected(doc_id, text, unit):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text) if unit == "word" else list(text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit", ["word", "character"])
def test_matches_character_by_character_version_and_restores_texts(spark, unit):
    """Invented texts of ASCII, accents, other scripts and emoji; some hold markers or parts of them."""
    rng = random.Random(5)
    parts = ["word", "Word", " ", "\n", "é", "日本", "😀", "<", "P>", "<S", ">", "1", "ÿ", "\0", " "]
    rows = [(i, "".join(rng.choice(parts) for _ in range(rng.randint(0, 60)))) for i in range(300)]
    rows += [(1000, None), (1001, ""), (None, "no id é"), (1002, "has <M> inside"), (1003, "a"), rows[7], rows[7]]
    rows += [(1004 + i, "ab é日 " * 5000) for i in range(4)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, output string").repartition(3)
    out = examples(docs, unit).withColumn("text", original(F.col("output"), F.col("form"))).collect()
    got = sorted((-1 if r.doc_id is None else r.doc_id, r.text, r.n_units, r.form, r.prefix_chars or 0,
                  r.middle_chars or 0, r.output) for r in out)
    want = []
    for doc_id, text in rows:
        n, form, before, middle, output = expected(doc_id, text, unit)
        want.append((-1 if doc_id is None else doc_id, text or "", n, form, before or 0, middle or 0, output))
    assert got == sorted(want)
    assert {r.form for r in out} == {"plain", "psm", "spm"}
    assert examples(docs.limit(0)).collect() == []


def test_cuts_convert_between_bytes_and_characters():
    text = "aé日b😀c" * 3
    index = CharacterIndex(np.frombuffer(text.encode(), dtype=np.uint8))
    assert len(index) == len(text)
    for n in range(len(text) + 1):
        byte = len(text[:n].encode())
        assert index.byte(n) == byte and index.characters(byte) == n
