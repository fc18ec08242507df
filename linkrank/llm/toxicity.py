"""Tag toxic spans with a linear-chain conditional random field, and score documents.

Labels come by document.  Words that toxic documents have more often than
clean ones are cues; in the training sample, a cue is labelled toxic in a toxic
document and harmless in a clean one, and all other words are harmless.  The field
learns how much a cue's odds count, and how toxic words follow each other.

Forms of a word share evidence through their beginnings.  The toxic share of each
beginning is drawn towards that of the next shorter one, and a word's towards that of
its longest beginning, the more so the rarer it is.  So a rare or new form of a toxic
word is a cue, and a rare word of its own is a weak one.  For training, a document's
words have the odds that all other documents give them, as unseen texts will.

Between cues all words look alike to the field, so a stretch of them is one step:
a power of the same transfer matrix.  A text is read whole, at the cost of its cues.

Forward-backward marginals of the cues tell which spans are toxic, and a logistic
curve over their sum and maximum gives the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.words import Alphabet, Texts, Words, find_words, mix, text_blocks, word_ends

#: Training takes so many labelled documents at most, of texts up to this length.
SAMPLE_DOCUMENTS = 8_000
SAMPLE_LENGTH = 20_000
#: Bytes of the beginnings that forms of a word share.
BEGINNINGS = range(3, 11)
#: A beginning's or word's share of toxic documents counts like so many documents for the longer ones.
PRIOR_DOCUMENTS = 12.0
#: Log odds, against those of all documents, from which a word is a cue.
MIN_CUE_ODDS = 2.5
LETTERS = Alphabet(bytes(x for x in range(128) if not chr(x).isalnum()), fold=True)
STEPS = 50
#: Texts with more cues, mostly one word over and over, don't train the field.
SAMPLE_CUES = 50


@dataclass
class Cues:
    """The cues of many texts, padded to rows of equal length.

    ``gaps`` has the words between a cue and the one before it (or the text's
    begin), ``tails`` the words after the last one, ``odds`` each cue's log odds.
    """

    odds: np.ndarray
    gaps: np.ndarray
    tails: np.ndarray
    used: np.ndarray
    places: np.ndarray


def word_forms(texts: Texts, words: Words) -> np.ndarray:
    """For each different word, in order of hashes, those of its beginnings, 0 where it is shorter, and its own."""
    different, first = np.unique(words.hashes, return_index=True)
    out = np.zeros((len(different), len(BEGINNINGS) + 1), np.uint64)
    out[:, -1] = different
    values = np.concatenate((LETTERS.values[texts.data], np.zeros(max(BEGINNINGS), np.uint64)))
    at, sums = words.starts[first], np.zeros(len(different), np.uint64)
    ends = texts.offsets[np.searchsorted(texts.offsets, at, "right")]  # the next text may follow without a space
    longer = np.ones(len(at), bool)
    for k in range(max(BEGINNINGS)):
        letter = values[at + k]
        longer &= (letter != 0) & (at + k < ends)
        sums = mix(sums * np.uint64(31) + letter)
        if k + 1 in BEGINNINGS:
            out[:, BEGINNINGS.index(k + 1)] = np.where(longer, sums, np.uint64(0))
    return out


def log_odds(share: np.ndarray) -> np.ndarray:
    share = np.clip(share, 1e-6, 1 - 1e-6)
    return np.log(share / (1 - share))


def form_odds(forms: np.ndarray, known: np.ndarray, odds: np.ndarray) -> np.ndarray:
    """The log odds of each word: those of the longest of its forms that is known, or 0."""
    out = np.zeros(len(forms))
    for column in forms.T:
        at = np.searchsorted(known, column).clip(max=len(known) - 1)
        out = np.where(known[at] == column, odds[at], out)
    return out


def cues_of(words: Words, odds: np.ndarray, chosen: np.ndarray) -> Cues:
    """The cues are the ``chosen`` words; ``odds`` has those of every word."""
    places = np.flatnonzero(chosen)
    rows = np.searchsorted(words.bounds, places, "right") - 1
    n = np.bincount(rows, minlength=len(words.counts))
    column = np.arange(len(places)) - np.repeat(np.cumsum(n) - n, n)
    shape = (len(n), max(1, n.max(initial=0)))
    out = [np.zeros(shape), np.zeros(shape, np.int64), np.zeros(shape, bool), np.zeros(shape, np.int64)]
    first = column == 0
    before = np.where(first, words.bounds[:-1][rows] - 1, np.concatenate(([0], places[:-1])))
    for table, values in zip(out, (odds[places], places - before - 1, True, places), strict=True):
        table[rows, column] = values
    tails = words.counts.copy()
    last = np.flatnonzero(np.append(rows[1:] != rows[:-1], True)) if len(rows) else np.zeros(0, int)
    tails[rows[last]] = words.bounds[1:][rows[last]] - places[last] - 1
    return Cues(out[0], out[1], tails, out[2], out[3])


class Field:
    """Two states, harmless (0) and toxic (1); parameters are scores of transitions and of toxic words.

    In order: harmless to toxic, toxic to harmless, toxic to toxic, any toxic
    word, a toxic cue, and the weight of the cue's log odds.
    """

    START = np.array([-2.0, 0.0, 0.0, -3.0, 0.0, 1.0])

    def __init__(self, parameters: np.ndarray):
        self.parameters = parameters
        into, out, stay, word, *_ = parameters
        self.moves = np.exp(np.array([[0.0, into], [out, stay]]))
        self.plain = self.moves * np.exp([0.0, word])  # one step to a word that is no cue
        values, vectors = np.linalg.eig(self.plain)
        large, small = np.argsort(-values.real)
        inverse = np.linalg.inv(vectors.real)
        self.scale, self.ratio = np.log(values.real[large]), values.real[small] / values.real[large]
        self.lasting, self.fading = (np.outer(vectors.real[:, k], inverse[k]) for k in (large, small))

    def stretch(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The transfer matrix over so many plain words, scaled, and the logarithm of the scale."""
        return self.lasting + (self.ratio**words)[:, None, None] * self.fading, words * self.scale

    def cue(self, odds: np.ndarray) -> np.ndarray:
        return np.stack([np.ones(len(odds)), np.exp(np.clip(self.parameters[4] + self.parameters[5] * odds, -30, 30))], 1)

    def marginals(self, cues: Cues) -> tuple[np.ndarray, np.ndarray]:
        """The probability that each cue is toxic, and the logarithm of each text's partition sum."""
        n = cues.used.sum(1)
        order = np.argsort(-n, kind="stable")  # texts with a k-th cue come first
        odds, gaps, tails = cues.odds[order], cues.gaps[order], cues.tails[order]
        having = [int((n > k).sum()) for k in range(n.max(initial=0))]
        state, size = np.tile([1.0, 0.0], (len(n), 1)), np.zeros(len(n))  # before a text all is harmless
        forward, steps = [], []
        for k, m in enumerate(having):
            matrix, scale = self.stretch(gaps[:m, k])
            steps.append((matrix @ self.moves) * self.cue(odds[:m, k])[:, None, :])
            moved = (state[:m, :, None] * steps[k]).sum(1)
            total = moved.sum(1, keepdims=True)
            state[:m] = moved / total
            size[:m] += np.log(total[:, 0]) + scale
            forward.append(state[:m].copy())
        matrix, scale = self.stretch(tails)
        behind = matrix.sum(2)
        size += np.log((state * behind).sum(1)) + scale
        out, total = np.zeros(cues.used.shape), np.zeros(len(n))
        for k, m in reversed(list(enumerate(having))):
            both = forward[k] * behind[:m]
            out[order[:m], k] = both[:, 1] / both.sum(1)
            back = (steps[k] * behind[:m, None, :]).sum(2)
            behind[:m] = back / back.sum(1, keepdims=True)
        total[order] = size
        return out, total

    def likelihood(self, cues: Cues, toxic: np.ndarray) -> float:
        """Mean log-likelihood of the labels: cues are toxic in the rows of ``toxic``."""
        into, out, stay, _, cue, weight = self.parameters
        labels = cues.used & toxic[:, None]
        adjacent = labels & (cues.gaps == 0)
        adjacent[:, 0] = False
        runs = labels.sum(1) - adjacent.sum(1)
        ends = np.where((cues.tails == 0) & labels.any(1), 1, 0)
        path = runs * into + adjacent.sum(1) * stay + (runs - ends) * out
        path = path + np.where(labels, np.clip(cue + weight * cues.odds, -30, 30), 0.0).sum(1)
        return float((path - self.marginals(cues)[1]).mean())


def fit_field(cues: Cues, toxic: np.ndarray) -> Field:
    """By gradient ascent with a step size of its own for each parameter."""
    at, speed, before = Field.START.copy(), np.full(6, 0.1), np.zeros(6)
    value = lambda p: Field(p).likelihood(cues, toxic) - 1e-4 * float(p @ p)
    for _ in range(STEPS):
        slope = np.array([value(at + d) - value(at - d) for d in np.eye(6) * 1e-4])
        speed = np.clip(speed * np.where(np.sign(slope) == np.sign(before), 1.2, 0.5), 1e-4, 0.5)
        at, before = np.clip(at + speed * np.sign(slope), -12, 12), slope
    return Field(at)


def _evidence(marginals: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(marginals)), np.log1p(marginals.sum(1)), marginals.max(1)], 1)


def _fit_curve(x: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.05 * np.eye(len(w)), x.T @ (toxic - p) - 0.05 * w)
    return w


@dataclass
class Model:
    known: np.ndarray
    odds: np.ndarray
    field: Field
    curve: np.ndarray

    def judge(self, texts: Texts, words: Words) -> tuple[np.ndarray, Cues, np.ndarray]:
        """Scores, and the cues with their marginals."""
        forms = word_forms(texts, words)
        odds = form_odds(forms, self.known, self.odds)[np.searchsorted(forms[:, -1], words.hashes)]
        cues = cues_of(words, odds, odds >= MIN_CUE_ODDS)
        marginals, _ = self.field.marginals(cues)
        return 1 / (1 + np.exp(-np.clip(_evidence(marginals) @ self.curve, -30, 30))), cues, marginals


def fit(texts: list[str], toxic: np.ndarray) -> Model:
    """Learn from whole texts and their labels; without both labels every text scores the labels' mean."""
    toxic = np.asarray(toxic, bool)
    mean = (toxic.sum() + 0.5) / (len(toxic) + 1)
    base = float(log_odds(mean))
    parts = [(t, find_words(t, LETTERS)) for t in text_blocks(pa.array(texts, pa.large_string()))]
    counts = np.concatenate([[0], *[w.counts for _, w in parts]])
    words = Words(np.zeros(0), np.concatenate([np.zeros(0, np.uint64), *[w.hashes for _, w in parts]]), np.cumsum(counts))
    forms = np.concatenate([np.zeros((0, len(BEGINNINGS) + 1), np.uint64), *[word_forms(t, w) for t, w in parts]])
    different, first = np.unique(forms[:, -1], return_index=True)
    forms, at = forms[first], np.searchsorted(different, words.hashes)
    rows = words.rows
    bad = toxic[rows]

    # From the shortest beginning to the word: shares by all documents, and by all but the word's own.
    share, others = np.full(len(different), mean), np.full(len(at), mean)
    known, odds, above = [], [], np.zeros(len(different), bool)
    for column in forms.T:
        keys, form = np.unique(column, return_inverse=True)
        form_at = form[at]
        pairs = np.unique(form_at * len(toxic) + rows)
        form_of, toxic_of = pairs // max(1, len(toxic)), toxic[pairs % max(1, len(toxic))]
        n, n_toxic = np.bincount(form_of, minlength=len(keys)), np.bincount(form_of, toxic_of, len(keys))
        used = column != 0
        share = np.where(used, (n_toxic[form] + PRIOR_DOCUMENTS * share) / (n[form] + PRIOR_DOCUMENTS), share)
        left = (n_toxic[form_at] - bad + PRIOR_DOCUMENTS * others) / (n[form_at] - 1 + PRIOR_DOCUMENTS)
        others = np.where(used[at], left, others)
        level = log_odds(share) - base
        # Below a toxic beginning the harmless forms are kept as well, as they are exceptions.
        kept = used & ((level >= MIN_CUE_ODDS) | above)
        above = np.where(used, level >= MIN_CUE_ODDS, above)
        known.append(column[kept])
        odds.append(level[kept])
    known, at_known = np.unique(np.concatenate(known), return_index=True)
    odds = np.concatenate(odds)[at_known]
    if not (odds >= MIN_CUE_ODDS).any():
        return Model(np.zeros(1, np.uint64), np.zeros(1), Field(Field.START), np.array([base, 0.0, 0.0]))
    left = log_odds(others) - base
    cues = cues_of(words, left, left >= MIN_CUE_ODDS)
    plain = cues.used.sum(1) <= SAMPLE_CUES
    table = lambda x: x[plain][:, :SAMPLE_CUES]
    field = fit_field(Cues(table(cues.odds), table(cues.gaps), cues.tails[plain], table(cues.used), table(cues.places)), toxic[plain])
    return Model(known, odds, field, _fit_curve(_evidence(field.marginals(cues)[0]), toxic.astype(float)))


def _spans(texts: Texts, words: Words, cues: Cues, marginals: np.ndarray) -> pa.Array:
    """Code points from ``start`` up to ``end`` of the cues that are rather toxic than not."""
    rows, columns = np.nonzero(marginals >= 0.5)
    places = cues.places[rows, columns]
    characters = np.concatenate(([0], np.cumsum((texts.data & 0xC0) != 0x80)))
    begin = characters[texts.offsets[rows]]
    ends = word_ends(texts, LETTERS)
    spans = pa.StructArray.from_arrays(
        [pa.array((characters[words.starts[places]] - begin).astype(np.int32)), pa.array((characters[ends[places]] - begin).astype(np.int32))],
        ["start", "end"],
    )
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32)), spans)


def score_toxicity(docs: DataFrame, labels: DataFrame, learned: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every document, its ``score`` (0 to 1) and its toxic ``spans``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows where ``learned`` doesn't
    hold, or without a label, are never used.  The model is fitted on a sample of
    ``SAMPLE_DOCUMENTS`` texts, the same one on every run.  A null or empty text
    has no cues and scores as low as a text can.
    """
    order = F.xxhash64("doc_id")
    chosen = labels.where("doc_id is not null and toxic is not null").where(learned).orderBy(order, "doc_id", "toxic").limit(2 * SAMPLE_DOCUMENTS)
    sample = (
        docs.where(F.length("text") <= SAMPLE_LENGTH).select("doc_id", "text")
        .join(F.broadcast(chosen.select("doc_id", "toxic")), "doc_id")
        .orderBy(order, "text", "toxic").limit(SAMPLE_DOCUMENTS).select("text", "toxic").collect()
    )
    model = fit([r.text for r in sample], np.array([r.toxic == 1 for r in sample], bool))
    kept = docs.select(*keep)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_blocks(batch.column(len(keep))):
                words = find_words(texts, LETTERS)
                score, cues, marginals = model.judge(texts, words)
                rows = batch.slice(texts.first, len(texts)).columns[: len(keep)]
                yield pa.RecordBatch.from_arrays([*rows, pa.array(score), _spans(texts, words, cues, marginals)], [*keep, "score", "spans"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    return docs.select(*keep, F.col("text").alias("_judged_text")).mapInArrow(
        judged, f"{columns}, score double, spans array<struct<start:int,end:int>>"
    )
