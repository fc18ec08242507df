"""Rank documents by quality, from pairs of which one is better.

A Bradley-Terry model gives every document a strength; the better of two is the
stronger one with the logistic probability of their difference.  The strength is a
weighted sum of measures of the text's style, and the weights are learnt from all
pairs of a good and a bad document by logistic loss on the difference of their
measures.  What all documents have in common cancels out in a pair, so unequal
numbers of good and bad labels don't shift the ranking.

A million labels make billions of pairs, but how much a pair counts depends on two
strengths alone.  Documents of nearly equal strength are therefore summed up first,
and the sums are paired.

A ranking has no cut of its own.  It is put at the quantile of the strengths that
matches the share of bad documents among those learnt from.  A document's score is the
chance that it is better than one at the cut, moved so that the cut scores ``CUT_SCORE``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.staging import staged
from linkrank.llm.words import Alphabet, Texts, find_words, repeated, row_salt, text_blocks, windows
from linkrank.operators.numbering import number_without_gaps

CUT_SCORE = 0.3
PENALTY = 1e-3
#: Documents are summed up in bins of strength, so many to a unit and so many in all; the outer ones are open.
BINS_PER_UNIT = 16
BINS = 1024
#: Measures are summed as whole numbers of this fraction, so that the order of rows changes nothing.
FRACTION = 1 << 14

WORDS = Alphabet()
#: Classes of bytes whose shares of a text are measured.
STYLE_BYTES = {
    "capitals": bytes(range(65, 91)),
    "digits": b"0123456789",
    "commas and full stops": b",.;:",
    "calls": b"!?",
    "brackets and quotes": b"()[]{}\"'",
    "markup": b"<>|#*_=/\\",
    "signs": b"$%&@^~+`",
    "line ends": b"\n",
    "control characters": bytes([*range(9), *range(14, 32), 127]),
}


def style(texts: Texts) -> np.ndarray:
    """One row of measures for each text; an empty text measures 0 throughout."""
    words = find_words(texts, WORDS)
    n, size = words.counts, np.maximum(np.diff(texts.offsets), 1)
    measures = []
    for members in STYLE_BYTES.values():
        inside = np.zeros(256, bool)
        inside[list(members)] = True
        measures.append(np.sqrt(texts.sums(inside[texts.data]) / size))
    salt = row_salt(words.rows)
    same_as_last = np.zeros(len(words.hashes), bool)
    same_as_last[1:] = (words.hashes + salt)[1:] == (words.hashes + salt)[:-1]
    hashes, bounds = windows(words, 3)
    again = repeated(hashes + row_salt(np.repeat(np.arange(len(n)), np.diff(bounds))))
    for flags, edges in ((same_as_last, words.bounds), (again, bounds)):
        total = np.concatenate(([0], np.cumsum(flags)))
        measures.append(np.sqrt((total[edges[1:]] - total[edges[:-1]]) / np.maximum(n, 1)))
    word_bytes = texts.sums(WORDS.inside[texts.data])
    measures += [np.log1p(n) / 10, np.log1p(word_bytes / np.maximum(n, 1)) / 3]
    return np.stack(measures, 1)


N_MEASURES = len(STYLE_BYTES) + 4


@dataclass
class Ranking:
    weights: np.ndarray
    cut: float

    def strength(self) -> Column:
        return sum((F.col("measures")[i] * float(w) for i, w in enumerate(self.weights)), F.lit(0.0))

    def score(self) -> Column:
        above = self.strength() - self.cut
        at_cut = float(np.log(CUT_SCORE / (1 - CUT_SCORE)))
        score = 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), above + at_cut))))
        return F.when(above == 0, CUT_SCORE).otherwise(score)


def _measured(docs: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """``row`` (the columns ``keep``), ``doc_id`` and ``measures`` of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_blocks(batch.column("text")):
                rows = batch.slice(texts.first, len(texts))
                measures = pa.FixedSizeListArray.from_arrays(pa.array(style(texts).ravel()), N_MEASURES).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([rows.column("row"), rows.column("doc_id"), measures], ["row", "doc_id", "measures"])

    rows = docs.select(F.struct(*keep).alias("row"), "doc_id", "text")
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[:2])
    return rows.mapInArrow(run, f"{kept}, measures array<double>")


def _sums(learned: DataFrame, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Good and bad documents summed up by strength.

    Each sum is a matrix of the products of (1, measures) with itself; it has the
    number of documents at its corner and their summed measures beside it.
    """
    size = N_MEASURES + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2 * BINS, size * size), np.int64)
        for batch in batches:
            measures = batch.column("measures").flatten().to_numpy().reshape(-1, N_MEASURES)
            bins = np.clip(np.floor((measures * weights).sum(1) * BINS_PER_UNIT) + BINS // 2, 0, BINS - 1).astype(np.int64)
            bins += BINS * batch.column("good").to_numpy(zero_copy_only=False)
            rows = np.rint(np.column_stack((np.ones(len(bins)), measures)) * FRACTION).astype(np.int64)
            for b in np.unique(bins):
                part = rows[bins == b]
                sums[b] += (part.T @ part).ravel()
        places = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(sums.ravel()[places])], ["place", "value"])

    found = learned.select("good", "measures").mapInArrow(run, "place long, value long")
    found = found.groupBy("place").agg(F.sum("value").alias("value")).toArrow()  # as many rows as ``sums`` has numbers at most
    sums = np.zeros(2 * BINS * size * size)
    sums[found["place"].to_numpy()] = found["value"].to_numpy() / FRACTION**2
    bad, good = sums.reshape(2, BINS, size, size)
    return good[good[:, 0, 0] > 0], bad[bad[:, 0, 0] > 0]


def _newton_step(good: np.ndarray, bad: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The change of ``weights`` that all pairs of a good and a bad document ask for."""
    (n, x, xx), (m, y, yy) = ((s[:, 0, 0], s[:, 0, 1:], s[:, 1:, 1:]) for s in (good, bad))
    ahead = (x @ weights / n)[:, None] - y @ weights / m
    wrong = 1 / (1 + np.exp(np.clip(ahead, -30, 30)))
    unsure = wrong * (1 - wrong)
    pairs = n.sum() * m.sum()
    slope = ((wrong @ m) @ x - (n @ wrong) @ y) / pairs - PENALTY * weights
    across = x.T @ unsure @ y
    bend = np.tensordot(unsure @ m, xx, 1) + np.tensordot(n @ unsure, yy, 1) - across - across.T
    return np.linalg.solve(bend / pairs + PENALTY * np.eye(len(weights)), slope)


def learn(learned: DataFrame) -> Ranking:
    """Weights by Newton's method; without both labels every document scores the same side of the cut.

    ``learned`` has ``doc_id``, ``good`` and ``measures``.
    """
    weights = np.zeros(N_MEASURES)
    for _ in range(25):
        good, bad = _sums(learned, weights)
        if not len(good) or not len(bad):
            return Ranking(weights, -3.0 if len(good) else 3.0)
        step = _newton_step(good, bad, weights)
        weights = weights + step
        if np.abs(step).max() < 0.01:
            break
    # As many documents are below the cut as are bad.
    below = round(bad[:, 0, 0].sum())
    ordered = number_without_gaps(learned.select(Ranking(weights, 0.0).strength().alias("strength"), "doc_id"), "strength", "doc_id", name="place")
    around = ordered.where(F.col("place").isin(below - 1, below)).agg(F.min("strength"), F.max("strength")).first()
    return Ranking(weights, (around[0] + around[1]) / 2)


def learn_ranking(measured: DataFrame, labels: DataFrame, learned: str) -> Ranking:
    """A ranking from all ``labels`` (``doc_id``, ``quality`` 1 or 0) where the condition ``learned`` holds."""
    marks = labels.where("doc_id is not null and quality is not null").where(learned)
    rows = measured.select("doc_id", "measures").join(marks.select("doc_id", (F.col("quality") == 1).alias("good")), "doc_id")
    return learn(staged(rows, "labelled-style"))


def rank_documents(docs: DataFrame, labels: DataFrame, learned: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every document and its ``score``, from 0 to 1; ``CUT_SCORE`` and above is good.

    Scores depend on the whole text and nothing else.  Null and empty texts get the
    score of a text without style; repeated documents get equal scores.
    """
    measured = _measured(docs, keep)  # twice, as texts are measured faster than shuffled
    ranking = learn_ranking(measured, labels, learned)
    return measured.select("row.*", ranking.score().alias("score"))
