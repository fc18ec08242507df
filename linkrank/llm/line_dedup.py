"""Remove lines that repeat earlier ones, word for word or nearly so.

Two lines match when the Jaccard similarity of their word sets is ``SIMILARITY``
or more.  A line is removed when any earlier line of the corpus matches it, so
the first of all matching lines stays; lines are ordered by document id, then
place.  Blank lines always stay.

Equal lines are found by hash.  Other matches come from an exact set-similarity
join of the distinct lines.  A line's words are ordered by rarity; two matching
lines then share one of their few rarest words (the prefix), at places and with
line lengths that leave room for enough common words.  Two 64-bit signatures differ
in no more bits than their lines differ in words, so nearly all pairs that can't
match fall out there.  Only the others are compared in full.

Few lines share a rare word.  A word is common in the prefixes only where a phrase is
copied very often with small changes, which would make pairs of all its copies.  There,
each line is first compared with the word's first line alone.  Lines that match
it are settled; the few others are then compared with all lines before them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.slots import SlotSet, number_table
from linkrank.llm.staging import staged
from linkrank.session import session_setting

SIMILARITY = 0.8
#: Words are counted in so many hashed slots, for their order only: a rare word that shares a slot counts as less rare.
SLOTS = 1 << 20
#: Words that occur about a thousand times or more are common; levels are twice the logarithm of the count.
COMMON_LEVEL = 20
_LEVEL_BITS = 57


RARE_SPACES = "\t\v\f\r"


def _words(text: str, one_line: bool = False) -> Column:
    """The words of a text, with an empty one between neighbouring spaces.

    Splitting at one character is several times as fast as at a pattern, and most
    texts have no white space but spaces and line ends.
    """
    odd = F.contains(F.col(text), F.lit(RARE_SPACES[0]))
    for space in RARE_SPACES[1:]:
        odd = odd | F.contains(F.col(text), F.lit(space))
    spaced = F.col(text) if one_line else F.replace(F.col(text), F.lit("\n"), F.lit(" "))
    return F.when(odd, F.split(text, r"[ \t\n\x0B\f\r]")).otherwise(F.split(spaced, " "))


def _word_hashes(line: str) -> Column:
    """The words of a line, as hashes."""
    return F.transform(F.array_remove(_words(line, one_line=True), ""), lambda w: F.xxhash64(w))


def _slot(h: Column) -> Column:
    return h.bitwiseAND(SLOTS - 1).cast("int")


def word_frequencies(docs: DataFrame) -> np.ndarray:
    """For each slot of word hashes, how common its words are in all texts: twice the logarithm of their count."""
    words = docs.select(F.explode(_words("text")).alias("word")).where("word <> ''")
    # Spark's fast table for counts has 2^16 places unless told otherwise; with more slots most words miss it.
    with session_setting(docs.sparkSession, "spark.sql.codegen.aggregate.fastHashMap.capacityBit", "20"):
        counted = words.groupBy(_slot(F.xxhash64("word")).alias("slot")).count().toArrow()  # SLOTS rows at most
    levels = np.zeros(SLOTS, np.int8)
    levels[counted["slot"].to_numpy()] = np.minimum(63, 2 * np.log2(counted["count"].to_numpy()))
    return levels


def _by_rarity(hashes: Column, table: Column) -> Column:
    """Hashes in order of their words' frequency, which takes their top bits; ``table`` has the frequencies."""

    def leveled(h: Column) -> Column:
        level = F.coalesce(F.get(table, _slot(h)).cast("long"), F.lit(0).cast("long"))  # arrays that can't hold nulls sort faster
        return F.shiftleft(level, _LEVEL_BITS) + F.shiftrightunsigned(h, 64 - _LEVEL_BITS)

    return F.sort_array(F.transform(hashes, leveled))


def _keyed(docs: DataFrame) -> DataFrame:
    """Rows equal in id and text are one document."""
    return docs.withColumn("_key", F.struct("doc_id", F.xxhash64("text").alias("text_hash")))


def _lines(docs: DataFrame) -> DataFrame:
    return docs.select("_key", F.posexplode(F.split("text", "\n")).alias("place", "line"))


def _short(word: Column) -> Column:
    """A word in 32 bits: 0 if it occurs once in the corpus, below 0 if it is common.

    Two words may get one number.  Their lines are then compared for nothing.
    """
    level, h = F.shiftrightunsigned(word, _LEVEL_BITS), word.bitwiseAND(0x7FFFFFFE).bitwiseOR(1).cast("int")
    return F.when(level == 0, 0).when(level >= COMMON_LEVEL, -h).otherwise(h)


def _bit(h: Column) -> Column:
    """The bit of 64 that a word falls on."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), h.bitwiseAND(63).cast("int"))


def _signature(hashes: Column) -> Column:
    """64 bits, each the parity of the words that fall on it."""
    return F.aggregate(hashes, F.lit(0).cast("long"), lambda bits, h: bits.bitwiseXOR(_bit(h)))


def _needed(na: Column, nb: Column, similarity: float) -> Column:
    """The words that matching lines of these lengths have in common at least."""
    return F.ceil((na + nb) * (similarity / (1 + similarity)) - 1e-9)


def _may_match(similarity: float, a: str = "a", b: str = "b") -> Column:
    """Whether lines that share a rare word can have enough words in common, by length, place and signature."""
    (na, pa, sa), (nb, pb, sb) = ([F.col(f"{side}.{c}") for c in ("n", "p", "signature")] for side in (a, b))
    needed = _needed(na, nb, similarity)
    differing = F.bit_count(sa.bitwiseXOR(sb))
    return (
        (differing <= (na + nb) * ((1 - similarity) / (1 + similarity)) + 1e-6)  # quick, and leaves few pairs for the rest
        & (F.least(na, nb) >= F.greatest(na, nb) * similarity - 1e-9)
        & (F.least(na - pa, nb - pb) >= needed) & (differing <= na + nb - 2 * needed)
    )


def _at() -> Column:
    """Where a line is, in the order of the corpus."""
    return F.struct("_key.doc_id", "place", "_key.text_hash")


def _distinct_lines(docs: DataFrame, similarity: float) -> DataFrame:
    """Each line with a word once: hash, first place, number of different words, signature and prefix."""
    filled = _lines(docs).where(F.col("line").rlike(r"[^ \t\x0B\f\r]"))  # a test of the words would find them twice
    filled = filled.select("*", number_table(word_frequencies(docs)).alias("frequencies"))
    words = F.array_distinct(_by_rarity(_word_hashes("line"), F.col("frequencies")))  # Spark compiles only the outermost calls
    lines = filled.select(_at().alias("at"), F.xxhash64("line").alias("line"), words.alias("words"))
    n = F.size("words")
    prefix = F.transform(F.slice("words", F.lit(1), n - F.ceil(n * similarity - 1e-9).cast("int") + 1), _short)
    first = F.struct("at", n.alias("n"), _signature(F.col("words")).alias("signature"), prefix.alias("prefix"))
    measured = lines.select("line", first.alias("first"))
    return staged(measured.groupBy("line").agg(F.min("first").alias("first")).select("line", "first.*"), "distinct-lines")


def _later_lines(docs: DataFrame, distinct: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """The lines that match an earlier one, among the ``pairs`` (``line``, ``other``).

    A line in many pairs is first compared with the earliest of its partners, which
    settles nearly all, and with the others only if that fails.
    """
    pairs = staged(pairs.distinct(), "line-pairs")
    ends = pairs.select("line").union(pairs.select("other")).distinct()
    ends = staged(distinct.select("line", "at").join(ends, "line", "left_semi"), "line-pair-ends")
    place = lambda at: F.xxhash64(F.col(f"{at}.doc_id"), F.col(f"{at}.place"))
    wanted = SlotSet(ends.select(place("at").alias("place")), 1 << 22)  # most lines are in no pair, and stay where they are
    texts = _lines(docs).select(_at().alias("found_at"), "line").where(wanted.may_have(place("found_at")))
    texts = texts.select(F.xxhash64("line").alias("line"), F.array_distinct(_word_hashes("line")).alias("words"))
    sets = staged(texts.join(ends, "line").dropDuplicates(["line"]), "line-words")

    # Signatures of 256 bits leave hardly a pair that doesn't match.
    words = sets.select("line", "at", F.size("words").alias("n"), F.explode("words").alias("h"))
    quarter = lambda k: F.bit_xor(F.when(F.shiftright("h", 6).bitwiseAND(3) == k, _bit(F.col("h"))).otherwise(0)).alias(f"q{k}")
    short = staged(words.groupBy("line", "at", "n").agg(*map(quarter, range(4))), "line-signatures")
    both = pairs.join(short.select(F.struct("*").alias("a")), F.col("line") == F.col("a.line"))
    both = both.join(short.select(F.struct("*").alias("b")), F.col("other") == F.col("b.line"))
    differing = sum(F.bit_count(F.col(f"a.q{k}").bitwiseXOR(F.col(f"b.q{k}"))) for k in range(4))
    placed = both.where(differing <= F.col("a.n") + F.col("b.n") - 2 * _needed(F.col("a.n"), F.col("b.n"), similarity))
    a, b = (F.struct(f"{side}.at", f"{side}.line") for side in "ab")
    placed = staged(placed.select(F.greatest(a, b)["line"].alias("line"), F.least(a, b).alias("earlier")), "placed-pairs")

    def matching(tried: DataFrame) -> DataFrame:
        both = F.size(F.array_intersect("words", "other_words"))
        words = sets.select("line", "words")
        found = tried.join(words, "line").join(words.toDF("other", "other_words"), "other").where(
            both >= similarity * (F.size("words") + F.size("other_words") - both) - 1e-9
        )
        return staged(found.select("line").distinct(), "near-lines")

    near = matching(placed.groupBy("line").agg(F.min("earlier").alias("earlier")).select("line", F.col("earlier.line").alias("other")))
    rest = placed.join(near, "line", "left_anti").select("line", F.col("earlier.line").alias("other"))
    return near.union(matching(rest))


def find_repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``(doc, places)``: the lines to remove of each document that has any.

    ``doc`` is the document's id and the hash of its text.
    """
    docs = _keyed(docs.select("doc_id", "text"))
    distinct = _distinct_lines(docs, similarity)
    entries = distinct.select("at", "line", "n", "signature", F.posexplode("prefix").alias("p", "word"))

    rare = entries.where("word > 0").drop("at")
    pairs = rare.alias("a").join(rare.alias("b"), "word").where(_may_match(similarity) & (F.col("a.line") < F.col("b.line")))
    pairs = pairs.select("a.line", F.col("b.line").alias("other"))

    common = staged(entries.where("word < 0"), "common-words")
    first = common.groupBy("word").agg(F.min(F.struct("at", "line", "n", "p", "signature")).alias("b"))
    to_first = common.alias("a").join(first, "word").where((F.col("a.line") != F.col("b.line")) & _may_match(similarity))
    near = _later_lines(docs, distinct, pairs.union(to_first.select("a.line", F.col("b.line").alias("other"))), similarity)

    open_lines = common.join(near, "line", "left_anti")
    rest = open_lines.alias("a").join(common.alias("b"), "word").where((F.col("b.at") < F.col("a.at")) & _may_match(similarity))
    rest = staged(rest.select("a.line", F.col("b.line").alias("other")), "line-pairs")
    if not rest.isEmpty():
        near = near.union(_later_lines(docs, distinct, rest, similarity)).distinct()

    places = _lines(docs).select(_at().alias("at"), F.xxhash64("line").alias("line"))
    repeated = places.join(distinct.select("line", F.col("at").alias("first")), "line").where("at > first").select("at")
    changed = distinct.join(near, "line", "left_semi").select("at")
    return (
        repeated.union(changed).groupBy(F.struct("at.doc_id", "at.text_hash").alias("doc"))
        .agg(F.collect_set("at.place").alias("places"))
    )


def remove_repeated_lines(docs: DataFrame, similarity: float = SIMILARITY, counts: bool = False) -> DataFrame:
    """The documents without their repeated lines, with the columns they came with.

    ``docs`` needs ``doc_id`` and ``text``.  ``counts`` adds ``n_lines`` and
    ``n_removed``.  Null texts stay null.  A document that loses all its lines
    stays, with an empty text.  No documents give no rows.
    """
    found = find_repeated_lines(docs, similarity)
    keyed = _keyed(docs.select(F.struct(*docs.columns).alias("document"), "doc_id", "text"))
    joined = keyed.join(found.hint("shuffle_hash"), keyed["_key"].eqNullSafe(found["doc"]), "left")
    lines = F.split("text", "\n")
    left = F.array_join(F.filter(lines, lambda line, i: ~F.array_contains("places", i)), "\n")
    text = F.when(F.col("places").isNull(), F.col("text")).otherwise(left)
    columns = [text.alias("text") if c == "text" else F.col("document")[c].alias(c) for c in docs.columns]
    if counts:
        columns += [F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
                    F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_removed")]
    return joined.select(*columns)
