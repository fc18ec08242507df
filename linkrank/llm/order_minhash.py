"""Group near-duplicate documents by Order MinHash.

A text is the sequence of its five-word shingles, each labelled with how often it
occurred before.  A sketch takes the two labelled shingles with the smallest
hashes and keeps them in text order; texts with the same shingles in another
order give other sketches, so equal sketches speak for a small edit distance, not
only for common words.  Of ``SKETCHES`` sketches, two texts that share 80% of their
shingles miss all with a chance of under one in ten thousand.

Texts with an equal sketch are candidates.  First each text is compared with the
hub of its group, the text whose sketches are the most common, and with the texts
before it when the group is sorted by its other sketches.  That joins most copies
without comparing all pairs of a large group.  Then every pair with an equal sketch
that is still in different classes is a candidate too, so none is passed over.

Most candidates don't match, and outlines rule them out before their texts are read: an
outline has a text's number of shingles and the parity of the shingles that fall on each
of its bits, so two outlines differ in no more bits than their texts differ in shingles.

A banded alignment confirms a pair: the longest run of shingles in the same order
in both texts, none moved further than the band, has to hold ``SIMILARITY`` of the
shingles of either.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.components import connected_components
from linkrank.llm.slots import SlotSet
from linkrank.llm.staging import staged
from linkrank.llm.words import Alphabet, Words, find_words, mix, repeated, row_salt, text_blocks, windows

SHINGLE = 5
SIMILARITY = 0.8
SKETCHES = 10
#: Texts before it that a text is compared with, in each group of an equal sketch.
NEIGHBOURS = 3
#: 64-bit words of an outline's parities.  With fewer, more pairs are aligned in full, with equal results.
OUTLINE = 32
#: Larger groups of an equal sketch are split into parts of about this many texts, and each pair of parts is a group.
PART = 2048
WORDS = Alphabet()
_ODD = np.uint64(0x9E3779B97F4A7C15)
_TOP = np.uint64((1 << 64) - 1)


def labelled(shingles: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Shingle hashes that also tell the first, second, ... occurrence in a row apart."""
    out, keys = shingles.copy(), shingles ^ row_salt(rows)
    again = np.flatnonzero(repeated(keys))
    if len(again):
        again = again[np.argsort(keys[again], kind="stable")]
        same = np.concatenate(([False], keys[again][1:] == keys[again][:-1]))
        place = np.arange(len(again))
        out[again] += (place - np.maximum.accumulate(np.where(same, 0, place))).astype(np.uint64) * _ODD
    return out


def sketches(shingles: np.ndarray, bounds: np.ndarray, count: int = SKETCHES) -> np.ndarray:
    """``count`` sketches of each row that has a shingle, in order of rows."""
    sizes = np.diff(bounds)
    filled = sizes > 0
    starts, sizes = bounds[:-1][filled], sizes[filled]
    labels = labelled(shingles, np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)))
    out = np.zeros((len(starts), count), np.uint64)
    for i in range(count if len(starts) else 0):
        values = mix(labels + mix(np.full(1, i + 1, np.uint64)))
        places = []
        for _ in range(2):
            least = np.minimum.reduceat(values, starts)
            at = np.flatnonzero(values == np.repeat(least, sizes))
            _, first = np.unique(np.searchsorted(starts, at, "right"), return_index=True)
            places.append(at[first])
            values[places[-1]] = _TOP
        early, late = np.minimum(*places), np.maximum(*places)
        out[:, i] = mix(labels[early] * _ODD + mix(labels[late] + np.uint64(i)))
    return out


def outlines(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The number of different shingles of each row, then their parities."""
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    first = labelled(shingles, rows) == shingles
    rows, shingles = rows[first], shingles[first]
    out = np.zeros((len(bounds) - 1, 1 + OUTLINE), np.uint64)
    out[:, 0] = np.bincount(rows, minlength=len(out))
    word = (shingles >> np.uint64(6)) % np.uint64(OUTLINE)
    np.bitwise_xor.at(out.ravel(), rows * (1 + OUTLINE) + 1 + word.astype(np.int64), np.uint64(1) << (shingles & np.uint64(63)))
    return out


def may_match(one: np.ndarray, others: np.ndarray, similarity: float) -> np.ndarray:
    """Whether texts can have enough shingles in common, by their outlines; ``one`` is one for all or one for each."""
    one = np.broadcast_to(one, others.shape)
    both = (one[:, 0] + others[:, 0]).astype(np.int64)
    room = both - 2 * np.ceil(both * (similarity / (1 + similarity)) - 1e-9).astype(np.int64)
    out = np.abs(others[:, 0].astype(np.int64) - one[:, 0].astype(np.int64)) <= room
    at = np.flatnonzero(out)
    out[at] = np.bitwise_count(others[at, 1:] ^ one[at, 1:]).sum(1, dtype=np.int64) <= room[at]
    return out


def text_keys(words: Words) -> np.ndarray:
    """A hash of each row's words in order."""
    filled = words.counts > 0
    place = (np.arange(len(words.hashes)) - np.repeat(words.bounds[:-1], words.counts)).astype(np.uint64)
    keys = np.zeros(len(filled), np.uint64)
    if filled.any():
        keys[filled] = mix(np.add.reduceat(mix(words.hashes + place * _ODD), words.bounds[:-1][filled]))
    return keys


def aligned_similarity(a: np.ndarray, b: np.ndarray, similarity: float = SIMILARITY) -> float:
    """Shared shingles of two texts in the same order, as a part of all their different shingles."""
    different = len(np.unique(a)) + len(np.unique(b))
    la, lb = labelled(a, np.zeros(len(a), np.int64)), labelled(b, np.zeros(len(b), np.int64))
    _, at_a, at_b = np.intersect1d(la, lb, assume_unique=True, return_indices=True)
    order = np.argsort(at_a)
    at_a, at_b = at_a[order], at_b[order]
    band = np.abs(at_a - at_b) <= SHINGLE + (1 - similarity) * max(len(a), len(b))
    at_a, at_b = at_a[band], at_b[band]
    if len(at_b) > 1 and (np.diff(at_b) < 0).any():
        tails: list[int] = []
        ends, before = [], np.full(len(at_b), -1)
        for i, x in enumerate(at_b.tolist()):
            k = bisect_left(tails, x)
            tails[k:k + 1], ends[k:k + 1] = [x], [i]
            before[i] = ends[k - 1] if k else -1
        chain, i = [], ends[-1]
        while i >= 0:
            chain.append(i)
            i = before[i]
        at_a = at_a[chain]
    shared = len(np.unique(a[at_a]))
    return shared / max(1, different - shared)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_blocks(batch.column("text")):
            words = find_words(texts, WORDS)
            shingles, bounds = windows(words, SHINGLE)
            filled = words.counts > 0
            ids = batch.column("row").slice(texts.first, len(texts)).filter(pa.array(filled))
            found = pa.array(sketches(shingles, bounds).view(np.int64).ravel())
            ends = pa.array(np.arange(len(ids) + 1, dtype=np.int32) * SKETCHES)
            outline = pa.array([x.tobytes() for x in outlines(shingles, bounds)[filled]], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(text_keys(words)[filled].view(np.int64)), pa.ListArray.from_arrays(ends, found), outline],
                ["row", "text_key", "sketches", "outline"],
            )


def _shingle_rows(column: pa.Array) -> Iterator[np.ndarray]:
    for texts in text_blocks(column):
        values, bounds = windows(find_words(texts, WORDS), SHINGLE)
        yield from (values[i:j] for i, j in zip(bounds[:-1], bounds[1:], strict=True))


def shared_sketches(texts: DataFrame) -> DataFrame:
    """The texts of each ``bucket`` of an equal sketch; ``texts`` has ``text_key`` and ``sketches``, each key once."""
    turned = F.transform("sketches", lambda s, i: F.struct(
        F.xxhash64(i, s).alias("bucket"),
        F.get("sketches", (i + 1) % SKETCHES).alias("next"), F.get("sketches", (i + 2) % SKETCHES).alias("then"),
    ))
    bucket = Window.partitionBy("bucket")
    return staged(
        texts.select("text_key", F.explode(turned).alias("x")).select("text_key", "x.*")
        .withColumn("size", F.count("*").over(bucket)).where("size > 1"),
        "sketch-buckets",
    )


def first_pairs(shared: DataFrame) -> DataFrame:
    """``(a, b)``: each text with the hub of its buckets and the texts before it."""
    bucket = Window.partitionBy("bucket")
    common = shared.groupBy("text_key").agg(F.sum("size").alias("common"))
    ranked = shared.join(common, "text_key")
    hub = F.max(F.struct("common", "text_key")).over(bucket)["text_key"]
    by_sketches = bucket.orderBy("next", "then", "text_key")
    near = [F.lag("text_key", i).over(by_sketches).alias(f"before_{i}") for i in range(1, NEIGHBOURS + 1)]
    partners = ranked.select("text_key", hub.alias("hub"), *near).select(
        "text_key", F.explode(F.array("hub", *[f"before_{i}" for i in range(1, NEIGHBOURS + 1)])).alias("other")
    )
    return (
        partners.where("other is not null and other <> text_key")
        .select(F.least("text_key", "other").alias("a"), F.greatest("text_key", "other").alias("b")).distinct()
    )


def _outlines_of(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, 1 + OUTLINE)


def possible_pairs(pairs: DataFrame, outlined: DataFrame, similarity: float) -> DataFrame:
    """The pairs that can match by their outlines; ``outlined`` has each ``text_key`` once."""
    both = (
        pairs.join(outlined.select(F.col("text_key").alias("a"), F.col("outline").alias("outline_a")), "a")
        .join(outlined.select(F.col("text_key").alias("b"), F.col("outline").alias("outline_b")), "b")
        .select("a", "b", "outline_a", "outline_b")
    )

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            match = may_match(_outlines_of(batch.column("outline_a")), _outlines_of(batch.column("outline_b")), similarity)
            yield batch.select(["a", "b"]).filter(pa.array(match))

    return both.mapInArrow(possible, "a long, b long")


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers and outlines of the rows of each group; rows come in order of groups."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        numbers = np.stack([batch.column(c).to_numpy() for c in ("group", "text_key", "component", "side")], 1)
        found = _outlines_of(batch.column("outline"))
        cuts = np.flatnonzero(numbers[1:, 0] != numbers[:-1, 0]) + 1
        for i, j in pairwise([0, *cuts.tolist(), len(numbers)]):
            if held and i < j and held[0][0][0, 0] != numbers[i, 0]:
                yield tuple(map(np.concatenate, zip(*held, strict=True)))
                held = []
            if i < j:
                held.append((numbers[i:j], found[i:j]))
    if held:
        yield tuple(map(np.concatenate, zip(*held, strict=True)))


def remaining_pairs(shared: DataFrame, classes: DataFrame, outlined: DataFrame, similarity: float) -> DataFrame:
    """``(a, b)``: all pairs of a bucket that are in different classes and can match by their outlines."""
    placed = shared.join(classes, F.col("text_key") == F.col("node"), "left").select(
        "bucket", "text_key", "size", F.coalesce("component", "text_key").alias("component")
    )
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    placed = staged(placed.join(mixed.select("bucket"), "bucket"), "mixed-buckets")
    wanted = outlined.join(placed.select("text_key").distinct(), "text_key")
    parts = F.ceil(F.col("size") / PART).cast("int")
    dealt = (
        placed.withColumn("own", F.pmod(F.xxhash64("text_key"), parts).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .select(
            F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("group"),
            "text_key", "component", F.signum(F.col("own") - F.col("other")).cast("long").alias("side"),
        )
    )

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for numbers, found in _groups(batches):
            _, keys, components, sides = numbers.T
            for i in np.flatnonzero(sides <= 0):
                # Two parts are compared with each other, a single one with itself.
                others = np.flatnonzero((components != components[i]) & ((sides > 0) if sides[i] else (keys > keys[i])))
                others = others[may_match(found[i], found[others], similarity)]
                if len(others):
                    a, b = np.full(len(others), keys[i]), keys[others]
                    yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    return dealt.join(wanted, "text_key").repartition("group").sortWithinPartitions("group").mapInArrow(compared, "a long, b long").distinct()


def aligned_pairs(pairs: DataFrame, signed: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose texts align."""
    row = F.struct("doc_id", "text_hash").alias("row")
    # One document of each text that is in a pair.
    paired = pairs.select(F.col("a").alias("text_key")).union(pairs.select("b")).distinct()
    chosen = staged(paired.join(signed, "text_key").groupBy("text_key").agg(F.min("row").alias("row")), "paired-texts")
    maybe = SlotSet(chosen.select("row.text_hash")).may_have(F.col("text_hash"))
    whole = docs.where(maybe).select(row, "text").join(chosen, "row").select("text_key", "text").dropDuplicates(["text_key"])
    whole = staged(whole, "paired-texts")
    compared = (
        pairs.join(whole.select(F.col("text_key").alias("a"), F.col("text").alias("text_a")), "a")
        .join(whole.select(F.col("text_key").alias("b"), F.col("text").alias("text_b")), "b")
        .select("a", "b", "text_a", "text_b")
    )

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(_shingle_rows(batch.column("text_a")), _shingle_rows(batch.column("text_b")), strict=True)
            same = pa.array([aligned_similarity(a, b, similarity) >= similarity for a, b in both], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column("a").filter(same), batch.column("b").filter(same)], ["a", "b"])

    return compared.mapInArrow(aligned, "a long, b long")

def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``(doc_id, text_hash, class_id, class_size)`` for every document.

    ``class_id`` is the smallest id of the documents that are copies of each other,
    linked by pairs of ``similarity`` or more; ``class_size`` counts their rows.
    Texts with the same words in the same order are always copies.  A text of under
    five words is one shingle.  A null or empty text, or one of white space, is
    alone in its class.  ``text_hash`` tells documents with equal ids apart.
    """
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    row = F.struct("doc_id", "text_hash").alias("row")
    signed = docs.select(row, "text").mapInArrow(
        _signatures, f"row struct<doc_id:{docs.schema['doc_id'].dataType.simpleString()},text_hash:bigint>, text_key long, sketches array<long>, outline binary"
    )
    signed = staged(signed, "signatures")
    shared = shared_sketches(signed.groupBy("text_key").agg(F.any_value("sketches").alias("sketches")))
    # Copies word for word have one outline.
    outlined = signed.select("text_key", "outline").join(shared.select("text_key").distinct(), "text_key", "left_semi")
    outlined = staged(outlined.dropDuplicates(["text_key"]), "outlines")
    likely = staged(possible_pairs(first_pairs(shared), outlined, similarity), "candidates")
    links = staged(aligned_pairs(likely, signed, docs, similarity), "aligned")
    classes = connected_components(links)
    rest = staged(remaining_pairs(shared, classes, outlined, similarity), "candidates")
    if rest.limit(1).count():
        classes = connected_components(links.union(aligned_pairs(rest, signed, docs, similarity)))
    members = signed.select("row", "text_key").join(classes, F.col("text_key") == F.col("node"), "left").select(
        "row", F.coalesce("component", "text_key").alias("component")
    )
    sizes = members.groupBy("component").agg(F.min("row.doc_id").alias("class_id"), F.count("*").alias("class_size"))
    grouped = members.join(sizes, "component").select("row.*", "class_id", "class_size")
    alone = docs.where(~F.coalesce("text", F.lit("")).rlike(r"[^\x20\x09-\x0D]"))
    return grouped.unionByName(alone.select("doc_id", "text_hash", F.col("doc_id").alias("class_id"), F.lit(1).cast("long").alias("class_size")))


def keep_one_of_each(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The document with the smallest id of each class, with the columns ``docs`` came with."""
    classes = near_duplicates(docs, similarity)
    first = F.min(F.struct("doc_id", "text_hash")).over(Window.partitionBy("class_id"))
    copies = classes.where("class_size > 1").withColumn("first", first)
    gone = copies.where("struct(doc_id, text_hash) <> first").select("doc_id", "text_hash").distinct()
    twice = copies.where("struct(doc_id, text_hash) = first").groupBy("doc_id", "text_hash").count().where("count > 1")
    marked = docs.select(F.struct(*docs.columns).alias("document"), "doc_id", F.xxhash64("text").alias("hash"))
    match = lambda other: marked["doc_id"].eqNullSafe(other["doc_id"]) & (marked["hash"] == other["text_hash"])
    left = marked.join(gone.hint("shuffle_hash"), match(gone), "left_anti")
    again = left.join(twice, match(twice), "left_semi") if twice.limit(1).count() else None
    if again is not None:
        left = left.join(twice, match(twice), "left_anti").unionByName(again.dropDuplicates(["doc_id", "hash"]))
    return left.select("document.*")
