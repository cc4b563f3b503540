"""Encoding by merges against the sentencepiece library."""

import os
import random
import warnings

import pytest
import sentencepiece

from creamline.llm import sentence_pieces
from creamline.llm.sentence_pieces import Encoder, encoded, parts

PARTS = ["a", "b", " ", "  ", "\n", "\t", "▁", "é", "日本", "　", "\0", "�", "😀", "the", "ing", " the", "<s>",
         "<unk>", "<0x0A>", "1", "0", "    ", "return", "Ω", "\r\n", "\xa0"]


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.mark.parametrize("longest", [48, 4])
def test_merges_equal_the_library(model, monkeypatch, longest):
    """Invented texts; with a small limit most stretches are merged by themselves."""
    monkeypatch.setattr(sentence_pieces, "LONGEST", longest)
    coder, rng = Encoder(model), random.Random(1)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 30))) for _ in range(5000)]
    with warnings.catch_warnings():
        warnings.simplefilter("error")  # no stretch may need correction
        assert [i.tolist() for i in coder.encode(texts)] == coder.library.encode(texts)


def test_parts_of_a_text_encode_and_decode_as_a_whole(model):
    library, rng = sentencepiece.SentencePieceProcessor(model_file=model), random.Random(2)
    for _ in range(3000):
        text = "".join(rng.choice(PARTS) for _ in range(rng.randint(0, 30)))
        some = [library.encode(p) for p in parts(text, 3)]
        assert sum(some, []) == library.encode(text)
        assert " ".join(map(library.decode, some)) == library.decode(library.encode(text))


def test_documents(spark, model):
    """Null, empty, repeated and very long texts, and a row without an id."""
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    rows = [(1, None), (2, ""), (3, " "), (4, "Two words"), (4, "Two words"), (None, "no id"), (5, "long é text " * 3000),
            (6, "x" * 20000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, ids int").repartition(2)
    got = [(r.doc_id, r.ids, r.decoded) for r in encoded(docs, model, part=5000).collect()]
    want = [(i, library.encode(t or ""), library.decode(library.encode(t or ""))) for i, t in rows]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert encoded(docs.limit(0), model).collect() == []
