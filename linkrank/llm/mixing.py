"""Mix sources to target weights, by temperature.

A source's weight is its share of all tokens raised to an exponent and
normalised: 1 keeps the shares as they are, 0 makes all sources equal.  The
exponent is found by bisection, as the smallest one whose weights have no more than
a wanted entropy and repeat no source more often than a limit allows for the token
budget.  By default the entropy lies halfway between that of the plain shares and
that of equal weights.

The budget is then filled by block permutations.  Documents are dealt to blocks
of their source by hash; a source's blocks are read in a new random order in each
epoch until its part of the budget is full.  Within the last block, documents are
taken in hash order until the next one would go over.  All sums are over blocks,
so a source that holds most rows is never gathered in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REPETITION_LIMIT = 4.0
#: Where the mix's entropy lies between that of the plain shares (0) and that of equal weights (1).
EVENNESS = 0.5
BLOCK_TOKENS = 4_000_000
MIN_BLOCKS = 64
#: A list of more blocks than this isn't broadcast.
BROADCAST_BLOCKS = 100_000
SEED = 17
ADDED_COLUMNS = ("mix_tokens", "mix_epoch", "mix_block", "mix_order")


def token_count(text: str = "text") -> F.Column:
    """Words between white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def tempered_weights(tokens: list[int], exponent: float) -> list[float]:
    """Shares of all tokens raised to ``exponent`` and normalised; 0 for a source without tokens."""
    total = sum(tokens)
    raised = [(n / total) ** exponent if n else 0.0 for n in tokens]
    return [x / sum(raised) for x in raised]


def entropy(weights: list[float]) -> float:
    """In bits."""
    return -sum(w * math.log2(w) for w in weights if w > 0)


def find_exponent(
    tokens: list[int], budget: int, target_entropy: float | None = None, repetition_limit: float | None = None
) -> float:
    """The smallest exponent (0 to 1) whose weights meet the targets, by bisection.

    Entropy falls and the largest repetition falls as the exponent rises.  A
    target that no exponent meets gives the nearest end: 0 for an entropy above
    that of equal weights or a limit that equal weights keep, 1 for an entropy
    below that of the plain shares or a limit under budget / all tokens.
    """
    def too_even(exponent: float) -> bool:
        weights = tempered_weights(tokens, exponent)
        if target_entropy is not None and entropy(weights) > target_entropy + 1e-9:
            return True
        repeats = max(budget * w / n for w, n in zip(weights, tokens, strict=True) if n)
        return repetition_limit is not None and repeats > repetition_limit

    if not any(tokens) or not too_even(0.0):
        return 0.0
    low, high = 0.0, 1.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if too_even(middle) else (low, middle)
    return high


def mixed_entropy(tokens: list[int], evenness: float) -> float:
    """The entropy at ``evenness`` of the way from the plain shares to equal weights."""
    plain, equal = (entropy(tempered_weights(tokens, exponent)) for exponent in (1.0, 0.0))
    return plain + evenness * (equal - plain)


def mix_sources(
    docs: DataFrame,
    budget: int | None = None,
    evenness: float = EVENNESS,
    repetition_limit: float = REPETITION_LIMIT,
    keep: tuple[str, ...] = ("doc_id", "source"),
    seed: int = SEED,
) -> DataFrame:
    """A mix of ``budget`` tokens (default: as many as ``docs`` has) from all sources.

    Returns the columns ``keep`` of each drawn document once per epoch that draws
    it, with ``mix_tokens``, ``mix_epoch`` (from 0), ``mix_block`` (place of the
    document's block in its source's order for that epoch) and ``mix_order``, by
    which a reader sorts to train in mixed order.  ``docs`` needs ``source`` and
    ``text``.  A null source is a source of its own.  Texts without words are
    never drawn.  Repeated rows are drawn together.  An added column replaces one of
    ``keep`` with its name.

    There must be few enough sources to list them on the driver.
    """
    spark = docs.sparkSession
    named = F.struct(F.col("source").isNull().alias("missing"), F.coalesce("source", F.lit("")).alias("name"))
    # The order of documents inside a block.  Equal rows share a place, and are drawn together.
    place = F.xxhash64(F.lit(seed), *[F.col(c) for c in docs.columns if c in ("doc_id", "source", "text")])
    rows = docs.select(F.struct(*keep).alias("document"), named.alias("mix_source"), token_count().alias("mix_tokens"), place.alias("place"))
    rows = rows.where("mix_tokens > 0")
    lengths = rows.select("mix_source", "mix_tokens", "place").checkpoint()
    sizes = lengths.groupBy("mix_source").agg(F.sum("mix_tokens").alias("n")).orderBy("mix_source").collect()
    tokens = [r.n for r in sizes]
    budget = sum(tokens) if budget is None else budget
    weights = []
    if tokens:
        weights = tempered_weights(tokens, find_exponent(tokens, budget, mixed_entropy(tokens, evenness), repetition_limit))
    parts = [
        (r.mix_source, r.n, float(w * budget), max(MIN_BLOCKS, r.n // BLOCK_TOKENS))
        for r, w in zip(sizes, weights, strict=True)
    ]
    plan = spark.createDataFrame(
        parts, "mix_source struct<missing boolean, name string>, source_tokens long, wanted double, blocks long"
    )

    def dealt(df: DataFrame) -> DataFrame:
        block = F.pmod(F.xxhash64(F.lit("block"), "place"), F.col("blocks"))
        return df.join(F.broadcast(plan), "mix_source").withColumn("block", block)

    # Where each block begins in each epoch, in tokens since the source's first.
    in_order = Window.partitionBy("mix_source", "mix_epoch").orderBy("shuffled", "block")
    epochs = F.sequence(F.lit(0), F.floor(F.col("wanted") / F.col("source_tokens")).cast("int"))
    blocks = (
        dealt(lengths)
        .groupBy("mix_source", "block", "source_tokens", "wanted")
        .agg(F.sum("mix_tokens").alias("block_tokens"))
        .withColumn("mix_epoch", F.explode(epochs))
        .withColumn("shuffled", F.xxhash64(F.lit(seed), "mix_epoch", "block"))
        .withColumn("mix_block", F.row_number().over(in_order))
        .withColumn("before", F.sum("block_tokens").over(in_order) - F.col("block_tokens"))
        .withColumn("left", F.col("wanted") - F.col("mix_epoch") * F.col("source_tokens") - F.col("before"))
        .where("left > 0")
        .select("mix_source", "block", "mix_epoch", "mix_block", "left", (F.col("left") < F.col("block_tokens")).alias("cut"))
        .checkpoint()
    )
    so_far = F.sum("mix_tokens").over(Window.partitionBy("mix_source", "block", "mix_epoch").orderBy("place"))
    ends = (
        dealt(lengths)
        .join(blocks.where("cut"), ["mix_source", "block"])
        .withColumn("so_far", so_far)
        .where("so_far <= left")
        .groupBy("mix_source", "block", "mix_epoch")
        .agg(F.max("place").alias("last_place"))
    )
    blocks = blocks.join(ends, ["mix_source", "block", "mix_epoch"], "left").drop("left")
    if sum(p[3] * (1 + int(p[2] // p[1])) for p in parts) <= BROADCAST_BLOCKS:
        blocks = F.broadcast(blocks)
    kept = [F.col("document")[c].alias(c) for c in keep if c not in ADDED_COLUMNS]
    return dealt(rows).join(blocks, ["mix_source", "block"]).where("not cut or place <= last_place").select(
        *kept, "mix_tokens", "mix_epoch", "mix_block",
        F.xxhash64(F.lit(seed), "mix_epoch", "mix_block", "place").alias("mix_order"),
    )
