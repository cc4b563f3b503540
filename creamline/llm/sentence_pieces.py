"""Encode texts with a merge-type SentencePiece vocabulary, and decode them again.

A text starts as single characters. All adjacent pairs whose union is in the
vocabulary stand in an agenda ordered by score, the leftmost first among equal
ones. The best pair is merged, and the pairs that the new symbol forms with its
neighbours enter the agenda. Characters that the vocabulary lacks become bytes.

No piece of such a vocabulary holds a space behind another character, so no merge
crosses from a word into the spaces behind it. Spaces and the word behind them are
therefore a stretch that is merged by itself, and known stretches are looked up.
The new ones of a part of the corpus are merged together: each round takes the
best pair of every stretch. Long stretches, such as encoded data, have an agenda
of their own. (A vocabulary whose pieces do cross has whole texts as stretches.)

Each new stretch is also encoded by the sentencepiece library in the same Arrow
batch. Should the two ever differ, the library's ids count and a warning is given.

A null or empty text has no ids and decodes to an empty text. Very long texts are
worked on in parts of bounded size. Repeated rows and null ids are documents like
any other; an empty table gives an empty result. Columns other than ``doc_id`` and
``text`` are ignored.
"""

from __future__ import annotations

import heapq
import re
import warnings
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the vocabulary writes a space.
SPACE = "▁"

#: Characters encoded at a time, and results sent back at a time.
PART = 1_000_000

#: Stretches remembered by a task, and the longest that is remembered or merged together with others.
REMEMBERED, LONGEST = 400_000, 48

#: Place in the agenda of a pair that is not in the vocabulary.
NEVER = 2**31 - 1

CODE_POINTS = 0x110000

ENCODED = "doc_id long, ids array<int>, decoded string"


class Merges:
    """The merges of a vocabulary.

    A symbol is a piece's id, or ``vocabulary size + code point`` for a
    character that is no piece. Pairs of symbols are keys of a sorted table
    with the rank of their union by score and the union itself.
    """

    def __init__(self, library: sentencepiece.SentencePieceProcessor):
        self.size = library.get_piece_size()
        self.bytes = np.array([library.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.pieces = {library.id_to_piece(i): i for i in range(self.size)
                       if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))}
        self.symbol = np.arange(self.size, self.size + CODE_POINTS)
        for piece, i in self.pieces.items():
            if len(piece) == 1:
                self.symbol[ord(piece)] = i
        scores = np.array([-library.get_score(i) for i in range(self.size)])
        self.rank = np.unique(scores, return_inverse=True)[1]
        known = lambda part: len(part) == 1 or part in self.pieces
        number = lambda part: self.symbol[ord(part)] if len(part) == 1 else self.pieces[part]
        pairs = sorted((self.key(number(piece[:i]), number(piece[i:])), union) for piece, union in self.pieces.items()
                       for i in range(1, len(piece)) if known(piece[:i]) and known(piece[i:]))
        self.keys, self.unions = np.array([*pairs, (2**63 - 1, 0)], dtype=np.int64).T.copy()
        self.pairs = {divmod(k, self.size + CODE_POINTS): (self.rank[u], u) for k, u in pairs}
        self.crossing = any(SPACE in piece.lstrip(SPACE) for piece in self.pieces)

    def key(self, left, right):
        return left * (self.size + CODE_POINTS) + right

    def proposals(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and union of each pair of symbols."""
        keys = self.key(left, right)
        at = np.searchsorted(self.keys, keys)
        union = self.unions[at]
        return np.where(self.keys[at] == keys, self.rank[union], NEVER), union

    def symbols(self, text: str) -> np.ndarray:
        return self.symbol[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]

    def merged_together(self, stretches: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of nonempty stretches after all merges, and the stretch of each symbol.

        A round merges the best pair of every stretch.
        """
        symbols = self.symbols("".join(stretches))
        owner = np.repeat(np.arange(len(stretches)), [len(s) for s in stretches])
        last = np.diff(owner, append=-1) != 0
        rank, union = self.proposals(symbols, np.append(symbols[1:], 0))
        rank[last] = NEVER
        done = []
        while len(symbols):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            best = np.minimum.reduceat(rank << 32 | np.arange(len(rank)), first)
            merging = best < NEVER << 32
            stay = np.repeat(merging, np.diff(first, append=len(symbols)))
            done.append((owner[~stay], symbols[~stay]))
            at = best[merging] & 0xFFFFFFFF
            symbols[at] = union[at]
            stay[at + 1] = False
            at = np.cumsum(stay)[at] - 1
            symbols, owner, rank, union = symbols[stay], owner[stay], rank[stay], union[stay]
            last = np.diff(owner, append=-1) != 0
            for left in (at, at[at > 0] - 1):
                left = left[~last[left]]
                rank[left], union[left] = self.proposals(symbols[left], symbols[left + 1])
            rank[last] = NEVER
        owner, symbols = (np.concatenate(x) for x in zip(*done))
        sort = np.argsort(owner, kind="stable")
        return symbols[sort], owner[sort]

    def merged_alone(self, stretch: str) -> np.ndarray:
        """Symbols of one stretch of any length after all merges."""
        symbols = self.symbols(stretch).tolist()
        before, after = list(range(-1, len(symbols) - 1)), list(range(1, len(symbols) + 1))
        rank, union = (x.tolist() for x in self.proposals(np.array(symbols[:-1]), np.array(symbols[1:])))
        agenda = [(r, i, i + 1, symbols[i], symbols[i + 1], u) for i, (r, u) in enumerate(zip(rank, union)) if r < NEVER]
        heapq.heapify(agenda)
        pairs = self.pairs
        while agenda:
            _, left, right, a, b, both = heapq.heappop(agenda)
            if symbols[left] != a or symbols[right] != b:
                continue  # one of the two has been merged with another neighbour since
            symbols[left], symbols[right] = both, None
            after[left] = after[right]
            if after[left] < len(symbols):
                before[after[left]] = left
            for i, j in ((before[left], left), (left, after[left])):
                if i >= 0 and j < len(symbols) and (found := pairs.get((symbols[i], symbols[j]))):
                    heapq.heappush(agenda, (found[0], i, j, symbols[i], symbols[j], found[1]))
        return np.array([s for s in symbols if s is not None])

    def ids(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of symbols, several for a character that is no piece, and the stretch of each id."""
        other = np.flatnonzero(symbols >= self.size)
        if len(other):
            characters = [chr(s - self.size).encode("utf-8", "surrogatepass") for s in symbols[other].tolist()]
            many = np.ones(len(symbols), dtype=np.int64)
            many[other] = [len(c) for c in characters]
            symbols, owner = np.repeat(symbols, many), np.repeat(owner, many)
            symbols[symbols >= self.size] = self.bytes[np.frombuffer(b"".join(characters), dtype=np.uint8)]
        return symbols.astype(np.int32), owner


class Encoder:
    """Encodes parts of texts; the ids of short stretches are remembered."""

    def __init__(self, model_file: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.merges = Merges(self.library)
        self.stretch = re.compile(".+" if self.merges.crossing else f"{SPACE}*[^{SPACE}]+|{SPACE}+", re.DOTALL)
        # the library has no text that gives a single space
        self.space = np.int32(self.merges.symbol[ord(SPACE)]).tobytes()
        self.known = {SPACE: self.space}

    def learn(self, stretches: list[str]) -> Iterator[tuple[str, bytes]]:
        """Ids of new stretches of at most ``LONGEST`` characters or of a single longer one."""
        if len(stretches[0]) > LONGEST:
            symbols = self.merges.merged_alone(stretches[0])
            owner = np.zeros(len(symbols), dtype=np.int64)
        else:
            symbols, owner = self.merges.merged_together(stretches)
        ids, owner = self.merges.ids(symbols, owner)
        exact = self.library.encode([s[1:] for s in stretches], num_threads=1)  # the library puts the first space itself
        ends = np.searchsorted(owner, np.arange(len(stretches) + 1))
        found = ids.tobytes()
        if not (np.array_equal(np.diff(ends), [len(e) for e in exact])
                and np.array_equal(ids, np.fromiter(chain.from_iterable(exact), np.int32))):
            warnings.warn("the sentencepiece library encodes some words in another way, which is taken")
            found = np.fromiter(chain.from_iterable(exact), np.int32).tobytes()
            ends = np.cumsum([0, *map(len, exact)])
        ends = (4 * ends).tolist()
        return zip(stretches, map(found.__getitem__, map(slice, ends, ends[1:])))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        split = [self.stretch.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.known) > REMEMBERED:
            self.known = {SPACE: self.space}
        new = set().union(*split).difference(self.known)
        long = {s for s in new if len(s) > LONGEST}
        if short := list(new - long):
            self.known.update(self.learn(short))
        found = self.known
        if long:
            found = found | {s: ids for stretch in long for s, ids in self.learn([stretch])}
        return [np.frombuffer(b"".join(map(found.__getitem__, stretches)), dtype=np.int32) for stretches in split]


@lru_cache(maxsize=1)
def encoder(model_file: str) -> Encoder:
    return Encoder(model_file)


def parts(text: str, size: int) -> Iterator[str]:
    """Cut a text before a space that follows a word, about every ``size`` characters.

    The space at the cut is left out: encoding puts one before every part, and decoding takes it away.
    """
    cut = re.compile(f"(?<=[^ {SPACE}]) (?=.)", re.DOTALL)
    start = 0
    while len(text) - start > size and (at := cut.search(text, start + size)):
        yield text[start:at.start()]
        start = at.end()
    yield text[start:]


def encoded(docs: DataFrame, model_file: str, part: int = PART) -> DataFrame:
    """One row per document: its ``ids``, and the text ``decoded`` from them."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(model_file)

        def results(doc_ids: pa.Array, texts: list[str]) -> pa.RecordBatch:
            ids, decoded = [], []
            if len(texts) > 1:
                ids = coder.encode(texts)
                decoded = coder.library.decode([i.tolist() for i in ids], num_threads=1)
            else:  # may be very long
                some = [coder.encode([piece])[0] for piece in parts(texts[0], part)]
                ids = [np.concatenate(some)]
                decoded = [" ".join(coder.library.decode(i.tolist()) for i in some)]
            offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            return pa.RecordBatch.from_arrays(
                [doc_ids, pa.ListArray.from_arrays(offsets, np.concatenate(ids)), pa.array(decoded, pa.string())],
                names=[c.split()[0] for c in ENCODED.split(", ")])

        for batch in batches:
            first, characters, texts = 0, 0, []
            for text in batch.column("text"):
                text = text.as_py() or ""
                if texts and characters + len(text) > part:
                    yield results(batch.column("doc_id").slice(first, len(texts)), texts)
                    first, characters, texts = first + len(texts), 0, []
                texts.append(text)
                characters += len(text)
            if texts:
                yield results(batch.column("doc_id").slice(first, len(texts)), texts)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, ENCODED)
