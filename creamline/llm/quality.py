"""Score texts by quality, learned from trusted good texts and the corpus itself.

Only positive labels are trusted. The classifier is a logistic model over
figures of the whole text and over its wording, trained on positives and unlabelled
texts by the non-negative unbiased risk of positive-unlabelled learning: with the class
prior p, the loss of unlabelled texts as negatives, less p times that of the
positives, estimates the loss of the true negatives; where this estimate falls
below zero the step goes the other way, so the model cannot profit from it.

Wording is how many more good texts than texts of the corpus have the words, and the pairs of
words, of a text. It can only speak for a text that is worded like good ones. Texts that the model learns from are dealt into folds and
compared with those of the other folds, so that none is judged by its own words.

The prior is estimated from the unlabelled texts unless it is given: among texts that
look as good as most positives do, nearly all are good, so their share in the corpus over
their share in the positives is near the prior. If more of the judged texts are good, that
share is taken, since a prior that is too low costs good texts.

The model is fitted on at most ``sample_rows`` texts of either kind, those with the
smallest hash of their id; equal texts are one. All texts are scored, in a single pass.

Empty and null texts get figures of zero and a score like any other. Judgements
that contradict each other for one id count as not positive. Without any
positive the score is the given prior, or 0 (0.5 without judgements).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creamline.llm.pieces import ROW_KEY, keyed, same_row
from creamline.llm.storage import stored
from creamline.llm.textbytes import ALPHANUMERIC, NOT_SPACE, Stretches, Texts, byte_values, mixed, sliced_texts, words

#: Texts of either kind that the model is fitted on at most.
SAMPLE_ROWS = 20_000

#: Figures of a text, each a share between 0 and 1 or close to it.
FIGURES = ["upper", "digits", "marks", "symbols", "marked_words", "symbol_words", "spaces", "word_length", "length",
           "stutter", "new_words", "repeated_lines"]

#: Log ratios that follow the figures.
WORDING = ["words", "word_pairs"]


def _class(characters: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters.encode())] = True
    return table


#: Hash buckets of words, and as many of word pairs.
BUCKETS = 2**16

#: Parts of the sample whose words are counted apart.
FOLDS = 5

#: Good texts, and texts of the corpus, that every word is taken to be in beside those counted.
SMOOTHING = 2.0

UPPER = _class("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
DIGITS = _class("0123456789")
MARKS = _class("!?")
SYMBOLS = _class("#$%&*+/<=>@[\\]^_`{|}~")
SPACES = ~NOT_SPACE


def figures(texts: Texts) -> np.ndarray:
    """One row of :data:`FIGURES` per text."""
    def total(positions: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(positions, texts.offsets))

    def repeated(values: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Values of each row that the row has already had."""
        sort = np.lexsort((values, row))
        values, row = values[sort], row[sort]
        again = (values[1:] == values[:-1]) & (row[1:] == row[:-1])
        return np.bincount(row[1:][again], minlength=len(texts))

    found = words(texts, NOT_SPACE)
    size = np.maximum(np.diff(texts.offsets), 1)
    n = np.diff(found.first)
    row = np.repeat(np.arange(len(n)), n)
    stutter = (found.hashes[1:] == found.hashes[:-1]) & (row[1:] == row[:-1])
    line_end = np.union1d(np.flatnonzero(texts.data == 0x0A), texts.offsets[1:])
    line_start = np.minimum(np.append(0, line_end[:-1] + (texts.data[np.minimum(line_end[:-1], max(len(texts.data) - 1, 0))] == 0x0A))
                            if len(texts.data) else line_end * 0, line_end)
    filled = line_end > line_start
    line_row = np.searchsorted(texts.offsets, line_start[filled], side="right") - 1
    lines = Stretches(byte_values(texts)).between(line_start[filled], line_end[filled])
    marks, symbols = np.flatnonzero(MARKS[texts.data]), np.flatnonzero(SYMBOLS[texts.data])
    some = np.maximum(n, 1)
    return np.stack([
        total(np.flatnonzero(UPPER[texts.data])) / size,
        total(np.flatnonzero(DIGITS[texts.data])) / size,
        total(marks) / size,
        total(symbols) / size,
        np.minimum(total(marks) / some, 1),
        np.minimum(total(symbols) / some, 1),
        total(np.flatnonzero(SPACES[texts.data])) / size,
        np.minimum(size / some / 20, 1),
        np.log1p(n) / 15,
        np.bincount(row[1:][stutter], minlength=len(n)) / some,
        1 - repeated(found.hashes, row) / some,
        repeated(lines, line_row) / np.maximum(np.bincount(line_row, minlength=len(n)), 1),
    ], axis=1)


def word_buckets(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, bucket and number of occurrences of all words (below :data:`BUCKETS`) and word pairs (from there on)."""
    found = words(texts, ALPHANUMERIC, lower=True)
    row = np.repeat(np.arange(len(texts)), np.diff(found.first))
    bucket = lambda hashes: (hashes >> np.uint64(48)).astype(np.int64)
    inside = row[1:] == row[:-1]
    pairs = mixed(found.hashes[:-1] * np.uint64(3) + found.hashes[1:])[inside]
    places = np.concatenate([row * 2 * BUCKETS + bucket(found.hashes), row[1:][inside] * 2 * BUCKETS + BUCKETS + bucket(pairs)])
    places, n = np.unique(places, return_counts=True)
    return places // (2 * BUCKETS), places % (2 * BUCKETS), n


class Wording:
    """How many good texts and texts of the corpus have a word of each bucket."""

    def __init__(self, good: np.ndarray, corpus: np.ndarray):
        self.good, self.corpus = good, corpus
        self.share = max(good.sum(), 1) / max(corpus.sum(), 1)

    def figures(self, texts: Texts) -> np.ndarray:
        """Per text the mean log ratio of its words, and of its word pairs."""
        row, bucket, n = word_buckets(texts)
        ratio = n * np.log((self.good[bucket] + SMOOTHING) / (self.corpus[bucket] * self.share + SMOOTHING))
        single = bucket < BUCKETS
        mean = lambda some: np.bincount(row[some], ratio[some], len(texts)) / np.maximum(np.bincount(row[some], n[some], len(texts)), 1)
        return np.stack([mean(single), mean(~single)], axis=1)


def _counted_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Good and unlabelled texts of each fold that have a word of each bucket."""
    totals = np.zeros((2, FOLDS * 2 * BUCKETS))
    for batch in batches:
        good, unlabelled, fold = (batch.column(c).to_numpy() for c in ("good", "unlabelled", "fold"))
        for texts in sliced_texts(batch.column("text")):
            row, bucket, _ = word_buckets(texts)
            row = row + texts.first
            for total, kind in zip(totals, (good, unlabelled)):
                np.add.at(total, fold[row] * 2 * BUCKETS + bucket, kind[row])
    some = np.flatnonzero(totals.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(some), *map(pa.array, totals[:, some])], names=["place", "good", "unlabelled"])


def _inputs(values: np.ndarray) -> np.ndarray:
    """Figures and the roots of :data:`FIGURES`, which tell small shares apart."""
    return np.concatenate([values, np.sqrt(values[:, :len(FIGURES)])], axis=1)


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 3000, rate: float = 0.1,
        decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights over :func:`_inputs`, and the intercept, by the non-negative risk.

    Those of the wording are never negative.
    """
    p, u = _inputs(positive), _inputs(unlabelled)
    centre, spread = u.mean(axis=0), u.std(axis=0) + 1e-3
    p, u = (np.column_stack([(x - centre) / spread, np.ones(len(x))]) for x in (p, u))
    weights, worded = np.zeros(p.shape[1]), slice(len(FIGURES), len(FIGURES) + len(WORDING))
    slope, square = np.zeros_like(weights), np.zeros_like(weights)
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))
    for step in range(1, steps + 1):
        at_p, at_u = p @ weights, u @ weights
        as_negative = np.logaddexp(0, at_u).mean() - prior * np.logaddexp(0, at_p).mean()
        negative = u.T @ sigmoid(at_u) / len(u) - prior * (p.T @ sigmoid(at_p)) / len(p)
        gradient = negative - prior * (p.T @ sigmoid(-at_p)) / len(p) if as_negative >= 0 else -negative
        gradient = gradient + decay * weights
        slope = 0.9 * slope + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        weights = weights - rate * (slope / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        weights[worded] = np.maximum(weights[worded], 0)
    scale = weights[:-1] / spread
    return scale, float(weights[-1] - scale @ centre)


def estimated_prior(values: np.ndarray, good: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good texts among the unlabelled ones; ``good`` and ``unlabelled`` pick the rows of either kind.

    A model of one half of the texts orders the other half. Above the limits that half
    to nine tenths of the positives reach, the unlabelled share over the positive share is
    the prior if no poor text gets there, and more otherwise; the least is taken.
    """
    half = np.arange(len(values)) % 2 == 0
    above = []
    for learned in (half, ~half):
        if not (good[learned].any() and unlabelled[learned].any() and good[~learned].any() and unlabelled[~learned].any()):
            return 0.5
        weights, _ = fit(values[good & learned], values[unlabelled & learned], prior=0.5, steps=500)
        at_good, at_unlabelled = (np.sort(_inputs(values[kind & ~learned]) @ weights) for kind in (good, unlabelled))
        limits = np.quantile(at_good, [0.1, 0.2, 0.3, 0.4, 0.5])
        above.append([1 - np.searchsorted(x, limits) / len(x) for x in (at_unlabelled, at_good)])
    shares = np.mean(above, axis=0)
    return float(np.clip((shares[0] / shares[1]).min(), 0.01, 0.99))


def scored(docs: DataFrame, labels: DataFrame, may_learn: Column, prior: float | None = None,
           sample_rows: int = SAMPLE_ROWS, key: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document.

    ``key``: columns to return with the score; ``text_key`` tells rows with the same id apart.

    ``labels`` has ``doc_id`` and ``quality`` (1: good). ``may_learn`` is a
    condition on ``doc_id``; labels and texts of other rows are not learned from.
    """
    docs = keyed(docs)
    judged = (labels.where("doc_id is not null and quality is not null").where(may_learn)
              .groupBy("doc_id").agg(F.min("quality").alias("quality")))

    def sample(rows: DataFrame, good: int) -> DataFrame:
        return (rows.select(*ROW_KEY).orderBy(F.xxhash64("doc_id"), "text_key").limit(sample_rows)
                .select("*", F.lit(good).alias("good"), F.lit(1 - good).alias("unlabelled")))

    chosen = sample(docs.join(judged.where("quality = 1"), "doc_id"), 1).unionByName(sample(docs.where(may_learn), 0))
    # At most twice sample_rows rows; of equal texts, the one with the least id.
    chosen = stored(chosen.groupBy("text_key").agg(F.min("doc_id").alias("doc_id"), F.max("good").alias("good"),
                                                   F.max("unlabelled").alias("unlabelled")), "sample-keys")
    if chosen.where("good = 1").isEmpty():
        score = (0.5 if judged.isEmpty() else 0.0) if prior is None else float(prior)
        return docs.select(*key, F.lit(score).alias("score"))
    learned = stored(same_row(docs, F.broadcast(chosen)).dropDuplicates(ROW_KEY)
                     .withColumn("fold", F.pmod("text_key", F.lit(FOLDS))), "sample-texts")
    counted = (learned.mapInArrow(_counted_words, "place long, good double, unlabelled double").groupBy("place")
               .agg(F.sum("good").alias("good"), F.sum("unlabelled").alias("unlabelled")).toArrow())
    by_fold = np.zeros((2, FOLDS * 2 * BUCKETS))
    by_fold[:, counted.column("place").to_numpy()] = [counted.column(c).to_numpy() for c in ("good", "unlabelled")]
    by_fold = by_fold.reshape(2, FOLDS, -1)
    wording = Wording(*by_fold.sum(axis=1))
    of_others = [Wording(*(by_fold.sum(axis=1) - by_fold[:, fold])) for fold in range(FOLDS)]

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in sliced_texts(batch.column("text")):
                rows = batch.slice(texts.first, len(texts))
                fold = rows.column("fold").to_numpy()
                worded = np.choose(fold[:, None], [others.figures(texts) for others in of_others])
                values = np.concatenate([figures(texts), worded], axis=1)
                yield pa.RecordBatch.from_arrays([rows.column("good"), rows.column("unlabelled"), pa.array(list(values), pa.list_(pa.float64()))],
                                                 names=["good", "unlabelled", "figures"])

    examples = learned.mapInArrow(described, "good int, unlabelled int, figures array<double>").toArrow()
    values = np.stack(examples.column("figures").to_numpy())
    order = np.lexsort(values.T)  # the same model in whatever order the texts come
    values, good, unlabelled = values[order], *(examples.column(c).to_numpy()[order] == 1 for c in ("good", "unlabelled"))
    if prior is None:
        among_judged = judged.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0]
        prior = max(estimated_prior(values, good, unlabelled), among_judged)
    weights, intercept = fit(values[good], values[unlabelled], prior)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in sliced_texts(batch.column("text")):
                logit = _inputs(np.concatenate([figures(texts), wording.figures(texts)], axis=1)) @ weights + intercept
                yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(texts.first, len(texts)) for c in ROW_KEY),
                                                  pa.array(1 / (1 + np.exp(-np.clip(logit, -700, 700))))], names=[*ROW_KEY, "score"])

    return docs.mapInArrow(judge, "doc_id long, text_key long, score double").select(*key, "score")
