"""Tell the language of texts by their character n-grams.

A sparse multinomial logistic regression over TF-IDF weighted n-grams of one to
three characters, trained with the follow-the-regularised-leader rule under an
elastic net, and scaled by a temperature so that scores are probabilities.

Characters are lower-cased; whatever is no letter counts as a space, and runs of
it as one. N-grams are hashed into ``2**16`` buckets. Document frequencies come
from all texts that may be learned from, the weights from at most
``sample_rows`` of them for each language, those with the smallest hash. All
texts are scored whole.

A text without letters, or null, is ``und`` with score 0. If there is nothing to
learn from, every text is. Rows without a language are only scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creamline.llm.storage import stored
from creamline.llm.textbytes import Texts, sliced_texts

BUCKETS = 1 << 16
LONGEST = 3
SPACE = 32

#: Odd factor that carries every bit of an n-gram into the high bits of its hash.
SPREAD = np.uint64(0x9E3779B97F4A7C15)

#: Texts of each language that the weights are fitted on at most.
SAMPLE_ROWS = 500


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case form of each letter by code point; a space for all other characters."""
    table = np.full(0x110000, SPACE, dtype=np.uint32)
    for point in range(0x32400):
        if chr(point).isalpha():
            lower = chr(point).lower()
            table[point] = ord(lower) if len(lower) == 1 else point
    return table


def character_grams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of each text, text after text, and where each text's begin.

    A text gets a space on both sides; one without letters has no n-grams.
    """
    points = np.frombuffer(texts.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), dtype=np.uint32)
    character = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
    edges = character[texts.offsets]
    letters = _letters()[points]
    letters = np.insert(letters, edges, SPACE)
    edges = edges + np.arange(len(edges))
    owner_start = np.zeros(len(letters), dtype=bool)
    owner_start[edges] = True
    keep = np.ones(len(letters), dtype=bool)
    keep[1:] = (letters[1:] != SPACE) | (letters[:-1] != SPACE) | owner_start[1:]
    edges = np.concatenate([[0], np.cumsum(keep)])[edges]
    letters = letters[keep].astype(np.uint64)
    grams, valid = [], []
    row = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    end = edges[1:][row] + 1
    at = np.arange(len(row))
    hashes = np.zeros(len(row), dtype=np.uint64)
    for n in range(1, LONGEST + 1):
        hashes = (hashes + letters[np.minimum(at + n - 1, len(letters) - 1)] + np.uint64(n << 32)) * SPREAD
        grams.append((hashes >> np.uint64(48)).astype(np.int32))
        valid.append(at + n <= end)
    if not len(row):
        return np.zeros(0, dtype=np.int32), np.zeros(len(edges), dtype=np.int64)
    has_letter = np.bincount(row[letters[:len(row)] != SPACE], minlength=len(edges) - 1) > 0
    valid = np.stack(valid, axis=1) & has_letter[row][:, None]
    counts = np.bincount(row, weights=valid.sum(axis=1), minlength=len(edges) - 1).astype(np.int64)
    return np.stack(grams, axis=1)[valid], np.concatenate([[0], np.cumsum(counts)])


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """Number of texts with each bucket, and of all texts with letters."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS + 1, dtype=np.int64)
        for batch in batches:
            for texts in sliced_texts(batch.column("text")):
                grams, first = character_grams(texts)
                seen = np.zeros(BUCKETS, dtype=bool)
                for a, b in zip(first[:-1], first[1:]):
                    if b > a:
                        seen[grams[a:b]] = True
                        totals[:-1] += seen
                        totals[-1] += 1
                        seen[grams[a:b]] = False
        some = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(totals[some])], names=["bucket", "n"])

    found = docs.select("text").mapInArrow(scan, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    totals = np.zeros(BUCKETS + 1, dtype=np.int64)
    for r in found.collect():
        totals[r["bucket"]] = r["n"]
    return totals[:-1], int(totals[-1])


def labelled_counts(docs: DataFrame) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """Language, buckets and their shares of each text."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in sliced_texts(batch.column("text")):
                grams, first = character_grams(texts)
                found = [np.unique(grams[a:b], return_counts=True) for a, b in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("lang").slice(texts.first, len(texts)),
                     pa.array([b for b, _ in found], pa.list_(pa.int32())),
                     pa.array([(n / max(n.sum(), 1)).astype(np.float32) for _, n in found], pa.list_(pa.float32()))],
                    names=["lang", "buckets", "shares"])

    rows = docs.select("lang", "text").mapInArrow(scan, "lang string, buckets array<int>, shares array<float>").collect()
    return [(r["lang"], np.array(r["buckets"]), np.array(r["shares"])) for r in rows if r["buckets"]]


def follow_the_leader(rows: list[tuple[int, np.ndarray, np.ndarray]], classes: int, passes: int = 6, alpha: float = 0.5,
                      beta: float = 1.0, l1: float = 1e-3, l2: float = 1e-3) -> np.ndarray:
    """Weights (buckets x classes) by FTRL-proximal with elastic net; rows are (class, buckets, values)."""
    z = np.zeros((BUCKETS, classes))
    squares = np.zeros((BUCKETS, classes))

    def weights(z: np.ndarray, squares: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((beta + np.sqrt(squares)) / alpha + l2)

    order = np.random.default_rng(1)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            label, at, values = rows[i]
            w = weights(z[at], squares[at])
            logits = values @ w
            wrong = np.exp(logits - logits.max())
            wrong /= wrong.sum()
            wrong[label] -= 1
            gradient = values[:, None] * wrong
            more = squares[at] + gradient**2
            z[at] += gradient - (np.sqrt(more) - np.sqrt(squares[at])) / alpha * w
            squares[at] = more
    return weights(z, squares)


def temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the least log loss, among powers of 1.1."""
    def loss(t: float) -> float:
        scaled = logits / t
        top = scaled.max(axis=1)
        return float((top + np.log(np.exp(scaled - top[:, None]).sum(axis=1)) - scaled[np.arange(len(labels)), labels]).mean())

    return min((1.1**k for k in range(-60, 40)), key=loss)


def languages(docs: DataFrame, may_learn: Column, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every document.

    ``may_learn``: condition on the columns of ``docs``; text and ``lang`` of
    other rows are not learned from.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang", may_learn.alias("may_learn"))
    known = docs.where("may_learn and lang is not null and text is not null")
    frequency, total = document_frequencies(known)
    idf = np.log((1 + total) / (1 + frequency)) + 1
    # One row per language, as many as the model has columns.
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(2**40)) / 2**40
    near = known.join(F.broadcast(sizes), "lang").withColumn("place", place).where(F.col("place") * F.col("n") <= 4 * sample_rows + 40)
    by_hash = Window.partitionBy("lang").orderBy("place", "doc_id", "text")
    sample = stored(near.withColumn("nth", F.row_number().over(by_hash)).where(F.col("nth") <= sample_rows)
                    .select("lang", "text"), "language-sample")
    rows = sorted(labelled_counts(sample), key=lambda r: (r[0], r[1].tobytes()))
    names = sorted({lang for lang, _, _ in rows}) or ["und"]
    scale = np.sqrt(BUCKETS) / 8
    data = [(names.index(lang), at, values * idf[at] * scale) for lang, at, values in rows]
    table = np.zeros((BUCKETS, len(names)), dtype=np.float32)
    if data:
        calibration = data[::5]
        weights = follow_the_leader([r for i, r in enumerate(data) if i % 5], len(names))
        logits = np.array([values @ weights[at] for _, at, values in calibration])
        heat = temperature(logits, np.array([label for label, _, _ in calibration]))
        table = (weights * (idf * scale / heat)[:, None]).astype(np.float32)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_names = pa.array([*names, "und"])
        for batch in batches:
            for texts in sliced_texts(batch.column("text")):
                grams, first = character_grams(texts)
                n = np.diff(first)
                full = np.flatnonzero(n)
                choice, score = np.full(len(n), len(names)), np.zeros(len(n))
                if len(full) and data:
                    logits = np.stack([np.add.reduceat(np.take(column, grams), first[:-1][full], dtype=np.float64)
                                       for column in np.ascontiguousarray(table.T)], axis=1) / n[full, None]
                    share = np.exp(logits - logits.max(axis=1, keepdims=True))
                    choice[full] = logits.argmax(axis=1)
                    score[full] = 1 / share.sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(texts.first, len(texts)), known_names.take(pa.array(choice)), pa.array(score)],
                    names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")
