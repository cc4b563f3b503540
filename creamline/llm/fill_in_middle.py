"""Turn documents into fill-in-the-middle examples, and back.

A text is cut at two random places into prefix, middle and suffix. The example
shows the model the outer parts first and the middle last, each behind a marker:
``psm`` as prefix, suffix, middle, and ``spm`` as suffix, prefix, middle. A share
of the texts, and all that are empty or hold a marker themselves, stay ``plain``.

Places are counted in units. With ``unit="word"`` a run of ASCII letters is one
unit and any other character another, so no English word is cut; with
``unit="character"`` every character is one. All draws come from a checksum of the
document's id, so a rerun or a lost task gives the same examples.

Texts are bytes here, and characters are counted without decoding: for each text
only the places of multibyte characters and their excess bytes are recorded, a
short list for most texts. A search in it converts a cut from bytes to characters
or back; stretches of ASCII are plain arithmetic.

A null text counts as empty; a null id is drawn for like an empty one. Repeated rows
are documents like any other and get equal examples if their ids are equal. An empty
table gives an empty result. Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creamline.llm.textbytes import sliced_texts

#: Markers before prefix, suffix and middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: Bytes counted at a time when the place of a unit is searched.
BLOCK = 4096

EXAMPLES = "doc_id long, n_units long, form string, prefix_chars long, middle_chars long, output string"


class CharacterIndex:
    """Places of the multibyte characters of one text, to convert cuts between bytes and characters."""

    def __init__(self, data: np.ndarray):
        lead = np.flatnonzero(data >= 0xC0)
        size = data[lead]
        excess = np.ones(len(lead), dtype=np.uint32)
        excess += size >= 0xE0
        excess += size >= 0xF0
        self.bytes = lead.astype(np.uint32)
        self.excess = np.cumsum(excess, dtype=np.uint32)
        self.n_bytes = len(data)

    def _before(self, i: int) -> int:
        return int(self.excess[i - 1]) if i else 0

    def characters(self, byte: int) -> int:
        """Characters before a byte that starts one (or ends the text)."""
        return byte - self._before(int(np.searchsorted(self.bytes, np.uint32(byte))))

    def byte(self, characters: int) -> int:
        """The byte behind so many characters."""
        starts = self.bytes - np.concatenate([np.zeros(1, np.uint32), self.excess])[:len(self.bytes)]
        return characters + self._before(int(np.searchsorted(starts, np.uint32(characters))))

    def __len__(self) -> int:
        return self.characters(self.n_bytes)


class Units:
    """Units of one text; their places are found by counts per block, not listed."""

    def __init__(self, data: np.ndarray):
        letter = (data | 0x20) - 0x61 < 26
        self.starts = (data & 0xC0) != 0x80
        self.starts[1:] &= ~(letter[1:] & letter[:-1])
        self.before = np.cumsum(np.add.reduceat(self.starts, np.arange(0, len(data), BLOCK), dtype=np.int64))

    def __len__(self) -> int:
        return int(self.before[-1])

    def byte(self, units: int) -> int:
        """The byte behind so many units."""
        if units == len(self):
            return len(self.starts)
        block = int(np.searchsorted(self.before, units, side="right"))
        inside = units - (int(self.before[block - 1]) if block else 0)
        return block * BLOCK + int(np.flatnonzero(self.starts[block * BLOCK:(block + 1) * BLOCK])[inside])


def draws(seed: int) -> list[Column]:
    """Four numbers below 2**32 for each document, from a checksum of the seed and its id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def examples(docs: DataFrame, unit: str = "word", plain_percent: int = 10, spm_percent: int = 20, seed: int = 1) -> DataFrame:
    """One example per document: ``output``, its ``form``, the text's units, and prefix and middle in characters.

    ``spm_percent`` is the share of ``spm`` among the examples that are not plain.
    """
    markers = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def example(data: np.ndarray, first: int, second: int, shape: int, order: int) -> tuple:
        if not len(data):
            return 0, "plain", None, None, b""
        text, index = data.tobytes(), CharacterIndex(data)
        units = Units(data) if unit == "word" else index
        n = len(units)
        if shape % 100 >= 100 - plain_percent or any(m in text for m in markers):
            return n, "plain", None, None, text
        start, end = (units.byte(cut) for cut in sorted((first % (n + 1), second % (n + 1))))
        prefix, middle, suffix = (m + part for m, part in zip((markers[0], markers[2], markers[1]),
                                                              (text[:start], text[start:end], text[end:])))
        before = index.characters(start)
        form, parts = ("spm", (suffix, prefix, middle)) if order % 100 < spm_percent else ("psm", (prefix, suffix, middle))
        return n, form, before, index.characters(end) - before, b"".join(parts)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
        for batch in batches:
            drawn = list(zip(*(batch.column(f"draw{i}").to_pylist() for i in range(4))))
            for texts in sliced_texts(batch.column("text")):
                rows = [example(texts.data[a:b], *drawn[texts.first + i])
                        for i, (a, b) in enumerate(zip(texts.offsets.tolist(), texts.offsets[1:].tolist()))]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(texts.first, len(texts)), *columns[:-1], columns[-1].view(pa.string())],
                    names=[c.split()[0] for c in EXAMPLES.split(", ")])

    return (docs.select(F.col("doc_id").cast("long"), "text", *(d.alias(f"draw{i}") for i, d in enumerate(draws(seed))))
            .mapInArrow(scan, EXAMPLES))


def original(output: Column, form: Column) -> Column:
    """The text that an example was made of.

    Each marker stands once in an example that is not plain, so the parts lie between them.
    """
    def between(start: str, *ends: str) -> Column:
        part = F.substring_index(output, start, -1)
        for end in ends:
            part = F.substring_index(part, end, 1)
        return part

    return F.when(form == "plain", output).otherwise(
        F.concat(between(PREFIX, SUFFIX, MIDDLE), between(MIDDLE), between(SUFFIX, PREFIX, MIDDLE)))
