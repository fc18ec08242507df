"""Quality rules: does a text read like the languages of its corpus?

Two histograms describe a text: its classes of characters (small and capital
letters, digits, punctuation, other symbols, and the letters of other alphabets
by the first byte of their UTF-8 form), and its use of each language's commonest
words.  The same histograms over all documents of a language are that language's
reference.  A text is rejected when it is further from the nearest reference, as
Jensen-Shannon distance, than texts of its length are: lists of menu entries have
no small words, and character soup has the wrong characters.

Short texts have too few words for a fair histogram, so they pass the comparison:
characters are compared from ``MIN_WORDS`` words on, common words from
``MIN_COMMON_WORDS`` on, with an allowance that shrinks with the length.  Plain
counts of repetition and length reject a text before that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.words import (
    SPACES,
    Alphabet,
    Texts,
    Words,
    find_words,
    hashed_runs,
    mix,
    repeated,
    row_salt,
    text_blocks,
    windows,
)

MIN_WORDS = 50
MIN_COMMON_WORDS = 100
CHARACTER_LIMIT = 0.29
COMMON_WORD_LIMIT = 0.22
COMMON_WORD_ALLOWANCE = 1.6
COMMON_WORDS = 64
#: References are kept for so many languages at most, the largest; every text is compared with all of them.
LANGUAGES = 200
#: A worker passes its word counts on when it holds so many different words.
HELD_WORDS = 2_000_000

SYMBOLS = b"#*$%&|<>"
WHITESPACE_WORDS = Alphabet()
LETTER_WORDS = Alphabet(bytes(x for x in range(128) if not chr(x).isalnum()), fold=True)
CLASSES = 16


def _character_classes() -> np.ndarray:
    classes = np.full(256, 5)
    classes[list(SPACES)] = 0
    classes[97:123], classes[65:91], classes[48:58] = 1, 2, 3
    classes[list(b".,;:!?'\"()-")] = 4
    classes[192:] = 6 + np.minimum(8, (np.arange(192, 256) - 192) // 8)
    classes[128:192] = 15  # inner bytes of a character
    return classes


CHARACTER_CLASSES = _character_classes()
IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
LINE_VALUES = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
LINE_VALUES[10] = 0


def duplicate_lines(texts: Texts, words: Words) -> np.ndarray:
    """By row, the lines with a word that equal an earlier line of the same text."""
    breaks = np.flatnonzero(texts.data == 10) + 1
    filled = texts.offsets[:-1][texts.offsets[:-1] < texts.offsets[1:]]
    starts = np.union1d(breaks[breaks < len(texts.data)], filled)
    ends = np.append(starts[1:], len(texts.data))
    with_word = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    rows = np.searchsorted(texts.offsets, starts, "right") - 1
    keys = (hashed_runs(texts, starts, LINE_VALUES) ^ row_salt(rows))[with_word]
    rows = rows[with_word]
    _, first = np.unique(keys, return_index=True)
    return np.bincount(rows, minlength=len(texts)) - np.bincount(rows[first], minlength=len(texts))


def repeated_window_words(words: Words, size: int = 3) -> np.ndarray:
    """By row, the words inside runs of ``size`` words that the text holds twice or more."""
    values, bounds = windows(words, size)
    rows = np.repeat(np.arange(len(words.counts)), np.diff(bounds))
    again = np.flatnonzero(repeated(values ^ row_salt(rows)))
    first = again - bounds[rows[again]] + words.bounds[rows[again]]
    covered = np.zeros(len(words.hashes) + size, bool)
    for j in range(size):
        covered[first + j] = True
    total = np.concatenate(([0], np.cumsum(covered[: len(words.hashes)])))
    return total[words.bounds[1:]] - total[words.bounds[:-1]]


def _class_counts(texts: Texts) -> np.ndarray:
    rows = np.repeat(np.arange(len(texts), dtype=np.int64) * CLASSES, np.diff(texts.offsets))
    counts = np.bincount(rows + CHARACTER_CLASSES[texts.data], minlength=len(texts) * CLASSES)
    return counts.reshape(-1, CLASSES)[:, : CLASSES - 1]


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    classes: dict[str, np.ndarray] = {}
    held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
    size = 0

    def passed_on() -> Iterator[pa.RecordBatch]:
        for lang, parts in held.items():
            yield _count_batch(lang, "word", *_summed(parts))
        held.clear()

    for batch in batches:
        langs = np.array(["" if x is None else x for x in batch.column("lang").to_pylist()], object)
        for texts in text_blocks(batch.column("text")):
            words, by_class = find_words(texts, LETTER_WORDS), _class_counts(texts)
            own, group = np.unique(langs[texts.first : texts.first + len(texts)].astype(str), return_inverse=True)
            of_word = np.repeat(group, words.counts)
            for k, lang in enumerate(own):
                classes[lang] = classes.get(lang, 0) + by_class[group == k].sum(0)
                parts = held.setdefault(lang, [])
                parts.append(np.unique(words.hashes[of_word == k], return_counts=True))
                size += len(parts[-1][0])
            if size > HELD_WORDS:
                for parts in held.values():
                    parts[:] = [_summed(parts)]
                size = sum(len(parts[0][0]) for parts in held.values())
                if size > HELD_WORDS // 2:
                    yield from passed_on()
                    size = 0
    yield from passed_on()
    for lang, counts in classes.items():
        yield _count_batch(lang, "class", np.arange(len(counts)).astype(np.uint64), counts)


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(at, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)


def _count_batch(lang: str, kind: str, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(keys), pa.string()), pa.array([kind] * len(keys), pa.string()),
         pa.array(keys.view(np.int64)), pa.array(counts.astype(np.int64))],
        ["lang", "kind", "bin", "n"],
    )


def language_references(docs: DataFrame) -> DataFrame:
    """``(lang, kind, bin, share)``: each language's histograms over all its documents.

    ``kind`` is ``class`` or ``word``; a language has its ``COMMON_WORDS``
    commonest words.  Documents without a language count as one more language.
    The result is bounded: ``LANGUAGES`` languages of under 100 rows each.
    """
    counted = (
        docs.select("lang", "text")
        .mapInArrow(_partial_counts, "lang string, kind string, bin long, n long")
        .groupBy("lang", "kind", "bin")
        .agg(F.sum("n").alias("n"))
    )
    counted = counted.checkpoint()
    totals = counted.groupBy("lang", "kind").agg(F.sum("n").alias("total"))
    largest = totals.where("kind = 'word'").orderBy(F.desc("total"), "lang").limit(LANGUAGES).select("lang")
    commonest = F.row_number().over(Window.partitionBy("lang", "kind").orderBy(F.desc("n"), "bin"))
    return (
        counted.withColumn("place", commonest)
        .where(F.col("place") <= COMMON_WORDS)
        .join(F.broadcast(totals.join(largest, "lang")), ["lang", "kind"])
        .select("lang", "kind", "bin", (F.col("n") / F.col("total")).alias("share"))
    )


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Distance (0 to 1) between each row of ``p`` and the distribution ``q``."""
    middle = np.maximum((p + q) / 2, 1e-300)
    part = lambda x: np.sum(x * np.log2(np.maximum(x, 1e-300) / middle), axis=-1)
    return np.sqrt(np.maximum(0.0, (part(p) + part(q)) / 2))


class Judge:
    """Measures texts against the references, as ``language_references`` gives them."""

    def __init__(self, references: list[tuple[str, str, int, float]]):
        self.classes: dict[str, np.ndarray] = {}
        common: dict[str, dict[int, float]] = {}
        for lang, kind, key, share in references:
            if kind == "class":
                self.classes.setdefault(lang, np.zeros(CLASSES - 1))[key] = share
            else:
                common.setdefault(lang, {})[key & (1 << 64) - 1] = share
        self.known = np.array(sorted({k for words in common.values() for k in words}), np.uint64)
        self.common = []
        for words in common.values():
            keys = np.array(sorted(words), np.uint64)
            shares = np.array([words[int(k)] for k in keys])
            self.common.append((np.searchsorted(self.known, keys), np.append(shares, max(0.0, 1 - shares.sum()))))

    def distances(self, texts: Texts, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """To the nearest language, by character classes and by common words."""
        near = [np.ones(len(texts)), np.ones(len(texts))]
        found = _class_counts(texts)
        found = found / np.maximum(found.sum(1, keepdims=True), 1)
        for reference in self.classes.values():
            near[0] = np.minimum(near[0], jensen_shannon(found, reference))
        if len(self.known):
            at = np.searchsorted(self.known, words.hashes).clip(max=len(self.known) - 1)
            hit = self.known[at] == words.hashes
            width = len(self.known)
            counts = np.bincount(words.rows[hit] * width + at[hit], minlength=len(texts) * width).reshape(-1, width)
            total = np.maximum(words.counts, 1)[:, None]
            for columns, reference in self.common:
                own = counts[:, columns]
                own = np.concatenate([own, words.counts[:, None] - own.sum(1, keepdims=True)], 1) / total
                near[1] = np.minimum(near[1], jensen_shannon(own, reference))
        return near[0], near[1]


MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, class_distance double, common_word_distance double"
)


def measure(texts: Texts, judge: Judge) -> list[np.ndarray]:
    """The columns of ``MEASURES`` for a block of texts."""
    words, letters = find_words(texts, WHITESPACE_WORDS), find_words(texts, LETTER_WORDS)
    n, again = words.counts, repeated_window_words(words)
    characters = texts.sums(WHITESPACE_WORDS.inside[texts.data] & ((texts.data & 0xC0) != 0x80))
    failed = (n < MIN_WORDS) | (100 * again > 50 * n)
    by_class, by_word = judge.distances(texts, letters)
    allowed = COMMON_WORD_LIMIT + COMMON_WORD_ALLOWANCE / np.sqrt(np.maximum(letters.counts, 1))
    odd = (by_class > CHARACTER_LIMIT) | ((letters.counts >= MIN_COMMON_WORDS) & (by_word > allowed))
    return [
        n, characters, texts.sums(IS_SYMBOL[texts.data]), duplicate_lines(texts, words), again,
        failed, ~failed & ~odd, by_class, by_word,
    ]


def quality_measures(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every document, and what the rules say of its text.

    ``n_words``, ``word_chars`` and ``n_symbols`` count words between white
    space, their characters and markup symbols; ``n_dup_lines`` repeated lines;
    ``n_repeat_words`` words in repeated three-word runs.  ``base_failed`` is
    true for texts of under 50 words or mostly repeated runs, ``kept`` false for
    those and for texts unlike every language of ``docs``.

    ``docs`` needs ``text`` and ``lang``; either may be null.  A null or empty
    text has no words and fails.  Repeated rows are judged one by one.
    """
    references = [tuple(r) for r in language_references(docs).collect()]
    names = [x.split()[0] for x in MEASURES.split(", ")]
    kept = docs.select(*keep)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = Judge(references)
        for batch in batches:
            for texts in text_blocks(batch.column(len(keep))):
                rows = batch.slice(texts.first, len(texts))
                yield pa.RecordBatch.from_arrays(
                    rows.columns[: len(keep)] + [pa.array(x) for x in measure(texts, judge)], [*keep, *names]
                )

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    return docs.select(*keep, F.col("text").alias("_judged_text")).mapInArrow(judged, f"{columns}, {MEASURES}")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with the columns they came with."""
    whole = docs.select(F.struct(*docs.columns).alias("document"), "lang", "text")
    return quality_measures(whole, ("document",)).where("kept").select("document.*")
