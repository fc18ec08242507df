"""How a set of document filters work together: who removes what, and in which order.

A filter that looks useful alone may remove nothing that the others leave, and the
one that comes first takes the credit for shared removals.  The audit applies the
filters in every order and counts for each step what it keeps and removes, what
was already gone, what only this filter would catch, and how many good and toxic
documents go.

Texts are measured by a small transducer over their UTF-8 bytes: a table gives for
the state (between words or inside one) and the class of the next byte what to count.
Words go into a hash table as spans of the text; a span that meets another one in its
slot is compared with it byte by byte, so the count of different words is exact.

Since a filter's verdict doesn't depend on the others, documents are counted by
the set of filters that they fail, and all orders are worked out from these counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.staging import staged
from linkrank.llm.words import Alphabet, Texts, hashed_runs, mix, row_salt, text_blocks

# Classes of bytes: white space, capitals, markup symbols, later bytes of a character, all others.
SPACE, CAPITAL, SYMBOL, LATER, OTHER = range(5)
# What to count at a byte.
WORD, POINT, UPPER, MARK = 1, 2, 4, 8
#: By state (0 between words, 1 inside a word) and class of the byte.  The next state is 0 after white space, else 1.
TRANSDUCER = np.array([
    [POINT, WORD | POINT | UPPER, WORD | POINT | MARK, WORD, WORD | POINT],
    [POINT, POINT | UPPER, POINT | MARK, 0, POINT],
], np.uint8)

SALTS = 32
MEASURES = "n_words long, n_distinct long, n_points long, n_capitals long, n_symbols long"


def _byte_classes() -> np.ndarray:
    classes = np.full(256, OTHER)
    classes[[32, *range(9, 14)]] = SPACE
    classes[65:91] = CAPITAL
    classes[list(b"#$%&*|")] = SYMBOL
    classes[128:192] = LATER
    return classes


BYTE_CLASSES = _byte_classes()
WORD_BYTES = Alphabet()


def transduce(texts: Texts) -> np.ndarray:
    """What to count at each byte of all rows."""
    classes = BYTE_CLASSES[texts.data]
    state = np.zeros(len(classes), np.int64)
    state[1:] = classes[:-1] != SPACE
    state[texts.offsets[:-1][texts.offsets[:-1] < len(classes)]] = 0
    return TRANSDUCER[state, classes]


def equal_spans(data: np.ndarray, a: np.ndarray, b: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whether the bytes from ``a`` and from ``b`` are the same; no length is 0."""
    if not len(a):
        return np.zeros(0, bool)
    begins = np.cumsum(lengths) - lengths
    step = np.arange(begins[-1] + lengths[-1])
    return np.logical_and.reduceat(data[step + np.repeat(a - begins, lengths)] == data[step + np.repeat(b - begins, lengths)], begins)


def distinct_words(texts: Texts, starts: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The number of different words of each row, counted in one hash table for all rows."""
    inside = np.concatenate(([0], np.cumsum(WORD_BYTES.inside[texts.data])))
    lengths = np.diff(np.append(inside[starts], inside[-1]))
    hashes = hashed_runs(texts, starts, WORD_BYTES.values)
    mask = (1 << (2 * len(starts)).bit_length()) - 1
    table = np.full(mask + 1, -1)
    slots = (mix(hashes + row_salt(rows)) & np.uint64(mask)).astype(np.int64)
    counts, left = np.zeros(len(texts), np.int64), np.arange(len(starts))
    while len(left):
        slot = slots[left]
        free = table[slot] < 0
        table[slot[free]] = left[free]  # of several spans at a free slot, one gets it
        owner = table[slot]
        done = owner == left
        counts += np.bincount(rows[left[done]], minlength=len(texts))
        alike = ~done & (rows[owner] == rows[left]) & (hashes[owner] == hashes[left]) & (lengths[owner] == lengths[left])
        at = np.flatnonzero(alike)
        done[at] = equal_spans(texts.data, starts[owner[at]], starts[left[at]], lengths[left[at]])
        left = left[~done]
        slots[left] = (slots[left] + 1) & mask
    return counts


def measure(texts: Texts) -> list[np.ndarray]:
    """The ``MEASURES`` of each row."""
    marks = transduce(texts)
    starts = np.flatnonzero(marks & WORD)
    bounds = np.searchsorted(starts, texts.offsets)
    rows = np.repeat(np.arange(len(texts)), np.diff(bounds))
    counted = [texts.sums((marks & mark) != 0) for mark in (POINT, UPPER, MARK)]
    return [np.diff(bounds), distinct_words(texts, starts, rows), *counted]


def measure_texts(docs: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """The columns ``keep`` of every document, and the ``MEASURES`` of its whole text; null counts as empty."""
    names = [m.split()[0] for m in MEASURES.split(", ")]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_blocks(batch.column(len(keep))):
                rows = batch.slice(texts.first, len(texts)).columns[: len(keep)]
                yield pa.RecordBatch.from_arrays([*rows, *map(pa.array, measure(texts))], [*keep, *names])

    kept = docs.select(*keep)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    return docs.select(*keep, F.col("text").alias("_measured_text")).mapInArrow(measured, f"{columns}, {MEASURES}")


def repeats_earlier_text(docs: DataFrame) -> DataFrame:
    """``docs`` with ``repeats``: whether a smaller ``doc_id`` has the same ``text_key``.

    Many documents may share one text, so its copies are dealt over ``SALTS`` tasks.
    """
    firsts = docs.groupBy("text_key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    salted = docs.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
    joined = salted.join(firsts.select("text_key", "first_id", salts), ["text_key", "salt"], "left")
    return joined.withColumn("repeats", F.coalesce(F.col("first_id") < F.col("doc_id"), F.lit(False))).drop("salt", "first_id")


#: Each filter's letter and the condition that a document fails it on.
FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 2 * n_points",
    "D": "n_symbols > 0",
    "E": "repeats",
}


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each ``part`` (source), order of the ``FILTERS`` and step in it.

    ``kept`` documents are left after the step, ``removed`` ones go here,
    ``redundant`` ones fail the filter but had gone before, ``unique_fails`` fail no
    other one; ``good_lost`` and ``toxic_lost`` are removed documents with
    these ``labels``.  ``shapley`` adds up the filter's ``removed`` over all orders.

    ``docs`` needs ``doc_id``, ``text`` and ``source``, ``labels`` one or no row for a
    document.  A null source counts as an empty string, a null text as an empty one.
    Without documents there are no parts and no rows.
    """
    key = F.md5(F.coalesce("text", F.lit("")).cast("binary"))
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), key.alias("text_key"), "text")
    # Written, since the copies are looked up by keys of all rows: texts are read once.
    measured = staged(measure_texts(rows, ("doc_id", "part", "text_key")), "filter-measures")
    failed = sum((F.expr(c).cast("int") * (1 << i) for i, c in enumerate(FILTERS.values())), F.lit(0))
    judged = repeats_earlier_text(measured).select("doc_id", "part", failed.alias("failed"))
    marked = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    counts = judged.join(marked, "doc_id", "left").groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("bad")
    )
    return _all_orders(counts)


def _all_orders(counts: DataFrame) -> DataFrame:
    """The audit from the number of documents for each part and set of failed filters."""
    letters = list(FILTERS)
    steps = [
        ("".join(order), step + 1, 1 << letters.index(letter), sum(1 << letters.index(x) for x in order[:step]))
        for order in permutations(letters) for step, letter in enumerate(order)
    ]
    steps = F.broadcast(counts.sparkSession.createDataFrame(steps, "filter_order string, step int, own int, earlier int"))

    def total(condition: Column, column: str) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0)).cast("long")

    fails, gone = F.col("failed").bitwiseAND(F.col("own")) != 0, F.col("failed").bitwiseAND(F.col("earlier")) != 0
    # Every set of failed filters meets every step: 32 sets at most for each part.
    audited = counts.join(steps, F.col("step") > 0).groupBy("part", "filter_order", "step", "own").agg(
        total(~fails & ~gone, "n").alias("kept"), total(fails & ~gone, "n").alias("removed"),
        total(fails & gone, "n").alias("redundant"), total(F.col("failed") == F.col("own"), "n").alias("unique_fails"),
        total(fails & ~gone, "good").alias("good_lost"), total(fails & ~gone, "bad").alias("toxic_lost"),
    )
    audited = staged(audited, "filter-audit")
    credit = audited.groupBy("part", "own").agg(F.sum("removed").alias("shapley"))
    return audited.join(credit, ["part", "own"]).drop("own")
