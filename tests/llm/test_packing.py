"""Best-fit packing: token ids against the tokenizer's own, sequences against a piece-by-piece packing."""

import bisect
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from creamline.llm.packing import best_fit, byte_level_encoding, packed, token_ids


def sequences_one_by_one(lengths, capacity):
    rooms, opened = [], 0
    for n in sorted(lengths, reverse=True):
        i = bisect.bisect_left(rooms, n)
        room = rooms.pop(i) if i < len(rooms) else capacity
        opened += i >= len(rooms) and room == capacity
        bisect.insort(rooms, room - n)
    return len(rooms)


def test_plan_uses_as_many_sequences_as_one_by_one():
    for seed in range(100):
        rng = random.Random(seed)
        capacity = rng.choice([10, 17, 64, 2048])
        counts = Counter(rng.randint(1, rng.choice([capacity, capacity // 5])) for _ in range(rng.randint(1, 300)))
        plan = best_fit(counts, capacity)
        used = set()
        for length, rank, first, each, _ in plan.tolist():
            after = min([r for n, r, *_ in plan.tolist() if n == length and r > rank], default=counts[length])
            used |= {first + i // each for i in range(after - rank)}
        assert len(used) == sequences_one_by_one(counts.elements(), capacity)


def test_round_trip(spark):
    """Invented texts: empty, null, longer than a sequence, repeated, and with a special token's string."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choice(["été", "Of", "the\n", "12", "!?", "zz"]) for _ in range(rng.randint(0, 90))))
            for i in range(150)]
    rows += [(200, None), (201, ""), (202, "a<|endoftext|> b"), (203, "long text " * 200), (None, "no id"), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    out = packed(docs, path, capacity=64, with_ids=True).collect()
    tokenizer = Tokenizer.from_file(path)
    wanted = Counter((d, tuple(tokenizer.encode(t or "", add_special_tokens=False).ids) + (0,)) for d, t in rows)
    places, texts = defaultdict(list), defaultdict(dict)
    for r in out:
        ids = np.frombuffer(r.ids, "<u4")
        assert len(ids) == r.length <= 64 and zlib.crc32(r.ids) == r.ids_crc32
        places[r.sequence_id].append((r.offset, r.length))
        texts[r.doc_id].setdefault(r.piece, (r.start, ids))
    for place in places.values():
        place.sort()
        assert [o for o, _ in place] == [sum(n for _, n in place[:i]) for i in range(len(place))]
        assert sum(n for _, n in place) <= 64
    for doc, pieces in texts.items():
        ids = np.concatenate([pieces[i][1] for i in range(len(pieces))])
        assert (doc, tuple(ids.tolist())) in wanted
        assert [pieces[i][0] for i in range(len(pieces))] == [sum(len(pieces[j][1]) for j in range(i)) for i in range(len(pieces))]
        assert all(len(pieces[i][1]) == 64 for i in range(1, len(pieces)))
    assert len(places) == sequences_one_by_one([r.length for r in out], 64)
    assert sum(r.piece == 0 for r in out) == len(rows)


def test_very_long_white_space():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoding, tokenizer = byte_level_encoding(path), Tokenizer.from_file(path)
    for text in ["a" + " " * 1_200_000 + "b", "\n" * 20_000 + " c" + "\t" * 20_000 + "<|endoftext|>" + " " * 20_000]:
        assert token_ids(encoding, text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_empty_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert packed(spark.createDataFrame([], "doc_id long, text string"), path).collect() == []
