"""Find benchmark passages in training documents.

Texts are compared as runs of ``WINDOW`` words: lower-case letters and digits of
ASCII, and everything beyond ASCII.  A benchmark item is the set of its runs; an
item with fewer words is one run of all of them.

Documents are scanned where they lie.  Each run is looked up in a hash set of the
benchmark's runs, a byte string that every task gets; only the few runs found there
are compared in full, by a join on their words.  The set grows with the benchmark up
to ``MAX_SLOTS`` bytes.  Beyond a few million runs more of the corpus reaches the
join, and the result stays the same.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.slots import SlotSet, slot

WINDOW = 13
#: A document is contaminated when at least one word in so many lies in a benchmark run.
CLEAN_WORDS_PER_HIT = 20
#: Slots of the hash set: about this many for each run, within these bounds.
SLOTS_PER_RUN = 16
MIN_SLOTS, MAX_SLOTS = 1 << 18, 1 << 24

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def normal_words(text: str = "text") -> Column:
    """The words of a text in order; none for null."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), CAPITALS, SMALL), BETWEEN_WORDS), "")


def _key(words: str, start: Column, length: Column) -> Column:
    """A hash of the first, middle and last word of a run, and of its length."""
    picked = [F.get(words, start - 1 + j) for j in (F.lit(0), F.floor(length / 2).cast("int"), length - 1)]
    return F.xxhash64(length, *picked)


def _starts(words: str, length: Column) -> Column:
    last = F.size(words) - length + 1
    return F.when(last >= 1, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))


def _run(words: str, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def benchmark_runs(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(run, length, key, items)``: every distinct run and the items that have it."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), normal_words().alias("words"))
    runs = [
        items.where(F.size("words") >= n if n == window else F.size("words") == n)
        .select("item", "words", F.explode(_starts("words", F.lit(n))).alias("start"))
        .select("item", _run("words", F.col("start"), F.lit(n)).alias("run"), F.lit(n).alias("length"),
                _key("words", F.col("start"), F.lit(n)).alias("key"))
        for n in range(1, window + 1)
    ]
    return reduce(DataFrame.unionByName, runs).groupBy("run", "length", "key").agg(F.collect_set("item").alias("items"))


def _covered(intervals: Column) -> Column:
    """Words inside any of the ``(start, length)`` intervals, which are in order of start."""
    def add(state: Column, x: Column) -> Column:
        end = F.greatest(state["end"], x["start"] + x["length"])
        return F.struct(end.alias("end"), (state["n"] + end - F.greatest(state["end"], x["start"])).alias("n"))

    return F.aggregate(intervals, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), add, lambda s: s["n"])


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, keep: tuple[str, ...] = ("doc_id",), window: int = WINDOW) -> DataFrame:
    """What each document shares with the benchmark.

    Returns the columns ``keep`` with ``n_words``, ``n_hit`` (words inside a
    benchmark run), ``items`` (sorted ids, as strings, of the items with a run in
    the document) and ``contaminated``.  ``docs`` needs ``text``, ``benchmark``
    ``item_id`` and ``text``.  A null or empty text has no words and shares
    nothing; items without words or id match nothing.  Every row of ``docs`` gives
    a row, repeated ones too.
    """
    runs = benchmark_runs(benchmark.where("item_id is not null"), window).checkpoint()
    lengths = {row.length: row["count"] for row in runs.groupBy("length").count().collect()}  # at most ``window`` rows
    slots = 1 << (SLOTS_PER_RUN * sum(lengths.values())).bit_length()
    wanted = SlotSet(runs.select("key"), min(MAX_SLOTS, max(MIN_SLOTS, slots)))

    def found(length: Column) -> Column:
        hit = lambda i: F.substr("known", slot(_key("words", i, length), wanted.slots) + 1, F.lit(1)) == F.lit(bytearray(b"\1"))
        return F.transform(
            F.filter(_starts("words", length), hit),
            lambda i: F.struct(i.alias("start"), length.alias("length"), _run("words", i, length).alias("run")),
        )

    # ``known`` is named once below, so that it stays a constant and is not copied into every row.
    scanned = docs.select(
        F.struct(*keep).alias("row"), F.monotonically_increasing_id().alias("row_id"), normal_words().alias("words"),
    ).select("*", wanted.table.alias("known")).select(
        "row", "row_id", F.size("words").cast("long").alias("n_words"),
        F.flatten(F.transform(F.array(*map(F.lit, sorted(lengths))).cast("array<int>"), found)).alias("found"),
    )
    matched = (
        scanned.select("row", "row_id", "n_words", F.explode_outer("found").alias("found"))
        .select("row", "row_id", "n_words", "found.start", "found.run")
        .join(runs.select("run", "length", "items"), "run", "left")
    )
    interval = F.when(F.col("items").isNotNull(), F.struct("start", "length"))
    return (
        matched.groupBy("row_id", "row", "n_words")
        .agg(F.array_sort(F.collect_list(interval)).alias("intervals"), F.flatten(F.collect_set("items")).alias("items"))
        .withColumn("n_hit", _covered(F.col("intervals")).cast("long"))
        .select("row.*", "n_words", "n_hit", F.array_sort(F.array_distinct("items")).alias("items"),
                ((F.col("n_hit") > 0) & (F.col("n_hit") * CLEAN_WORDS_PER_HIT >= F.col("n_words"))).alias("contaminated"))
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that aren't contaminated, with the columns they came with."""
    marked = docs.select(F.struct(*docs.columns).alias("document"), "doc_id", "text", F.xxhash64("text").alias("key"))
    bad = benchmark_overlap(marked, benchmark, ("doc_id", "key")).where("contaminated").select("doc_id", "key").distinct()
    same = marked["doc_id"].eqNullSafe(bad["doc_id"]) & (marked["key"] == bad["key"])
    return marked.join(bad.hint("shuffle_hash"), same, "left_anti").select("document.*")
