"""Roles of made-up transcripts, with markers, without, and in rows that hold several turns."""

import itertools
import math
import random

from pyspark.sql import functions as F

from creamline.llm import transcripts
from creamline.llm.transcripts import canonical_turns

SCHEMA = "conv_id long, turn int, role string, text string"


def made_up_conversations(rng, n):
    """Invented turns: short questions of users, long answers of assistants."""
    word = lambda: rng.choice("la le on ka ro mi".split())
    for conv in range(n):
        for turn in range(rng.randint(2, 8)):
            user = turn % 2 == 0
            text = " ".join(word() for _ in range(rng.randint(3, 8) if user else rng.randint(30, 90))) + ("?" if user else ".")
            yield conv, turn, "user" if user else "assistant", text


def test_hidden_roles_are_recovered(spark):
    rng = random.Random(3)
    rows = list(made_up_conversations(rng, 80))
    hidden = {(c, t): role for c, t, role, _ in rows if rng.random() < 0.3}
    shown = [(c, t, None if (c, t) in hidden else role, text) for c, t, role, text in rows]
    out = canonical_turns(spark.createDataFrame(shown, SCHEMA).withColumn("block", F.lit("x"))).collect()
    assert len(out) == len(rows)
    got = {(r.conv_id, r.turn): r.role for r in out}
    assert sum(got[k] == role for k, role in hidden.items()) >= 0.97 * len(hidden)
    assert all(got[c, t] == role for c, t, role, _ in shown if role)


def test_roles_are_recovered_from_text_alone(spark):
    rng = random.Random(8)
    rows = [(c, t + c % 2, role, text) for c, t, role, text in made_up_conversations(rng, 120)]
    rows += [(c, 0, "system", " ".join(["be", "brief"] * 6) + ".") for c in range(1, 120, 2)]  # invented instructions
    out = canonical_turns(spark.createDataFrame([(c, t, None, text) for c, t, _, text in rows], SCHEMA)).collect()
    got = {(r.conv_id, r.turn): r.role for r in out}
    assert sum(got[c, t] == role for c, t, role, _ in rows) >= 0.95 * len(rows)


def test_most_likely_roles_equal_a_search_over_all_paths():
    rng, roles = random.Random(2), transcripts.ROLES
    kinds = ["marker user", "length 3", "length 6", "asks True", "asks False", "shape list"]
    for _ in range(30):
        model = transcripts.RoleModel({(r, s): rng.random() * 9 for r in roles
                                       for s in [*kinds, *(f"after {x}" for x in ["start", *roles])]})
        lines = [(rng.random() < 0.6, tuple(rng.sample(kinds, 2))) for _ in range(6)]

        def score(path):
            total = model.start[path[0]]
            for i, (new_turn, seen) in enumerate(lines):
                total += sum(model.seen[s][path[i]] for s in seen)
                if i:
                    total += (model.new_turn if new_turn else model.same_turn)[path[i - 1], path[i]]
            return total

        paths = {path: score(path) for path in itertools.product(range(3), repeat=len(lines))}
        assert model.roles(lines) == [roles[i] for i in max(paths, key=paths.get)]
        weight = {path: math.exp(s) for path, s in paths.items()}
        shares, changes = model.shares(lines)
        for i in range(len(lines)):
            exact = [sum(w for p, w in weight.items() if p[i] == r) / sum(weight.values()) for r in range(3)]
            assert max(abs(shares[i] - exact)) < 1e-9
        for i, some in changes.items():
            assert abs(some[0, 1] - sum(w for p, w in weight.items() if p[i - 1:i + 1] == (0, 1)) / sum(weight.values())) < 1e-9


def test_transcript_in_one_row(spark):
    """Invented transcript with speaker markers in its lines."""
    text = "System: be brief\nUser: and now?\n**Assistant:** first\nsecond line\n[user] thanks"
    rows = [(1, 0, None, text), (2, None, None, None), (None, 0, "human", "hello"), (3, 1, "odd role", "")]
    out = canonical_turns(spark.createDataFrame(rows, SCHEMA)).collect()
    one = sorted((r.part, r.rendered) for r in out if r.conv_id == 1)
    assert [x for _, x in one] == ["<|system|>\nbe brief\n<|end|>\n", "<|user|>\nand now?\n<|end|>\n",
                                   "<|assistant|>\nfirst\nsecond line\n<|end|>\n", "<|user|>\nthanks\n<|end|>\n"]
    assert len(out) == 7
    assert [(r.role, r.rendered) for r in out if r.conv_id is None] == [("user", "<|user|>\nhello\n<|end|>\n")]
    assert canonical_turns(spark.createDataFrame([], SCHEMA)).collect() == []


def test_text_that_only_looks_like_a_marker_stays(spark):
    """Invented lines that begin like a speaker marker, and markers in several forms."""
    texts = ["a) first option", "A* search is fast", "| Model | Price |", "User > Settings", "(a) one", "[A] two", "**Answer** in bold",
             "(user guide)", "a > b"]
    rows = [(i, 0, "assistant", text) for i, text in enumerate(texts)]
    out = canonical_turns(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.conv_id: r.rendered for r in out} == {i: f"<|assistant|>\n{text}\n<|end|>\n" for i, text in enumerate(texts)}
    marked = ["A: yes", "<|assistant|>yes", "[Assistant]: yes", "### AI: yes", "**Bot**: yes", "(bot) yes", "**[bot]** yes", "<bot> yes"]
    out = canonical_turns(spark.createDataFrame([(i, 0, None, text) for i, text in enumerate(marked)], SCHEMA)).collect()
    assert {r.rendered for r in out} == {"<|assistant|>\nyes\n<|end|>\n"} and len(out) == len(marked)


def test_marker_tells_the_role_it_names():
    """An invented line whose marker and known role differ."""
    seen, length, named = transcripts.observed("Client: an app that sends requests", "assistant")
    assert (seen[0], length, named) == ("marker user", 8, "user")


def test_blocks_give_the_same_turns(spark, monkeypatch):
    """Invented long conversations, some of them without any evidence over many blocks."""
    rows = [(1, t, role if t % 3 else None, text) for t, (_, _, role, text)
            in enumerate(r for _ in range(9) for r in made_up_conversations(random.Random(5), 5) if r[1] < 2)]
    rows += [(2, t, None, "") for t in range(40)] + [(2, 40, "user", "so?")] + [(3, t, None, "la " * (t % 5)) for t in range(35)]
    docs = spark.createDataFrame(rows, SCHEMA)
    whole = sorted(tuple(r) for r in canonical_turns(docs).collect())
    for block in (10, 1):
        monkeypatch.setattr(transcripts, "BLOCK", block)
        assert sorted(tuple(r) for r in canonical_turns(docs).collect()) == whole


def test_blocks_hold_a_bounded_number_of_rows(spark, monkeypatch):
    """Invented conversations with one turn number, without any, and with many equal rows."""
    monkeypatch.setattr(transcripts, "BLOCK", 10)
    rows = [(1, 5, "user", f"text {i}") for i in range(45)] + [(2, None, None, "same")] * 38 + [(3, 1, "user", "short")] * 4
    rows += [(None, 1, "user", "alone")] * 30
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    blocks = transcripts.in_blocks(docs)[0]
    sizes = blocks.where("conv_id is not null").groupBy("conv_id", "block").count().collect()
    assert max(r["count"] for r in sizes) == 11
    own = blocks.where("own").groupBy("conv_id", "block").count().collect()
    assert sorted((r.conv_id, r.block, r["count"]) for r in own if r.conv_id) == [
        *((1, i, 10) for i in range(4)), (1, 4, 5), *((2, i, 10) for i in range(3)), (2, 3, 8), (3, 0, 4)]
    lone = transcripts._sequences(transcripts.in_order(blocks).where("conv_id is null").toArrow().to_batches())
    assert [len(x) for x in lone] == [1] * 30
    assert canonical_turns(docs).count() == len(rows)
