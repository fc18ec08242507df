"""Score texts with a deleted-interpolation language model of the corpus.

The probability of a token is a mix of three estimates: the share of its
predecessor's occurrences that it follows, its share of all tokens, and an equal
share for every known token.  How much each counts depends on how often the
predecessor was seen; these weights come from expectation-maximisation over counts
from which the token's own occurrence is deleted, as if it were held out.

Counts grow with the corpus, so no task holds them all.  Texts are packed into
blocks.  A block asks for the totals of its different tokens and pairs, in packed
lists dealt out by hash; the tasks that add up the lists answer each block in the
order it asked.  Blocks and answers are bucketed alike, so texts stay in place.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.staging import staged
from linkrank.llm.words import Alphabet, find_words, mix, text_blocks
from linkrank.session import scratch_path, session_setting, shuffle_partitions

PACKED_BYTES = 4 << 20
#: Words are found in so many bytes of a block at a time: that takes about thirty times their memory.
PART_BYTES = 1 << 18
#: A task gets blocks in batches of about so many bytes, not all of its blocks at once.
BATCH_BYTES = 2 * PACKED_BYTES
#: A list adds up the tokens and pairs of so many blocks' worth of text at most; a task holds a whole list.
BLOCKS_PER_LIST = 4
TOKENS = Alphabet(fold=True)
END = np.uint64(0x5851F42D4C957F2D)
LEVELS = 24
#: Probabilities are binned for the weights, four bins for each factor of two; bin 0 is for 0.
BINS = 160
ROUNDS = 60
_ODD = np.uint64(0x9E3779B97F4A7C15)


def list_count(blocks: int) -> int:
    """Into how many lists the tokens and pairs are dealt, a power of two."""
    return 1 << max(4, (blocks // BLOCKS_PER_LIST).bit_length())


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents, one to a row, each under a number of its own."""
    for batch in batches:
        for texts in text_blocks(batch.column("text"), PACKED_BYTES):
            rows = pa.array([0, len(texts)], pa.int32())
            part = batch.slice(texts.first, len(texts))
            lists = [pa.ListArray.from_arrays(rows, part.column(c)) for c in ("row", "learned", "text")]
            number = int.from_bytes(os.urandom(8), "little") >> 1
            yield pa.RecordBatch.from_arrays([pa.array([number]), *lists], ["block", "row", "learned", "text"])


class Tokens:
    """The tokens of a block: ``keys`` of each token and of each pair with its predecessor."""

    def __init__(self, texts: pa.Array, learned: np.ndarray):
        hashes, counts = [], []
        for part in text_blocks(texts, PART_BYTES):
            words = find_words(part, TOKENS)
            hashes.append(words.hashes)
            counts.append(words.counts)
        self.counts = np.concatenate(counts) + 1
        ends = np.cumsum(self.counts) - 1
        token = np.full(self.counts.sum(), END)
        token[np.delete(np.arange(len(token)), ends)] = np.concatenate(hashes)
        before = np.concatenate(([END], token[:-1]))  # a text begins as after an end
        self.rows = np.repeat(np.arange(len(self.counts)), self.counts)
        self.learned = learned[self.rows]
        # Tokens have odd keys, pairs even ones.
        self.before = before | np.uint64(1)
        both = np.concatenate((token | np.uint64(1), mix(before * _ODD + mix(token)) & ~np.uint64(1)))
        del hashes, token, before
        self.keys, self.at = np.unique(both, return_inverse=True)

    def asked(self) -> np.ndarray:
        """How often the block's own learned texts have each key."""
        return np.bincount(self.at, np.tile(self.learned, 2), len(self.keys)).astype(np.uint32)

    def answered(self, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Totals of each token, its pair and its predecessor."""
        n = len(self.rows)
        before = totals[np.searchsorted(self.keys, self.before)]
        return totals[self.at[:n]], totals[self.at[n:]], before


def _blocks_of(batch: pa.RecordBatch) -> Iterator[tuple[int, Tokens]]:
    for i in range(batch.num_rows):
        learned = batch.column("learned")[i].values.to_numpy(zero_copy_only=False).astype(bool)
        yield i, Tokens(batch.column("text")[i].values, learned)


def _binned(p: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.where(p > 0, np.clip(BINS - 1 + np.round(4 * np.log2(p)), 1, BINS - 1), 0).astype(np.int64)


def _level(count: np.ndarray) -> np.ndarray:
    """The bucket of a predecessor's frequency: 0 for unseen, then one for each factor of two."""
    return np.minimum(LEVELS - 1, np.ceil(np.log2(np.maximum(count, 0) + 1.0))).astype(np.int64)


def _estimates(own: np.ndarray, pair: np.ndarray, before: np.ndarray, total: float) -> tuple[np.ndarray, np.ndarray]:
    return pair / np.maximum(before, 1), own / max(total, 1)


def learn_weights(bins: np.ndarray, known: int) -> np.ndarray:
    """Weights of pair, token and equal share for each level, by expectation-maximisation.

    ``bins`` has rows of level, bin of the pair's and of the token's probability,
    and number of tokens.
    """
    p = np.stack([np.where(bins[:, k] > 0, 2.0 ** ((bins[:, k] - BINS + 1) / 4), 0.0) for k in (1, 2)])
    p = np.vstack([p, np.full(len(bins), 1 / (known + 1))])
    weights = np.full((LEVELS, 3), 1 / 3)
    for _ in range(ROUNDS):
        part = weights[bins[:, 0]].T * p
        part *= bins[:, 3] / part.sum(0)
        found = np.stack([np.bincount(bins[:, 0], x, LEVELS) for x in part], 1) + 0.1
        weights = found / found.sum(1, keepdims=True)
    return weights


def score_documents(docs: DataFrame, learned: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The log10 probability of every text, learned from the rows where ``learned`` holds.

    Returns the columns ``keep`` and ``n_tokens`` (words, lower-cased in A-Z, and
    one end), ``n_known`` (tokens that learned texts have), ``train_tokens``,
    ``base_score`` (tokens alone, with 0.1 added to each count) and ``score``.  A
    null or empty text has only its end.  Every row gives a row, repeated ones too.
    """
    spark = docs.sparkSession
    row = docs.select(F.struct(*keep).alias("row")).schema["row"].dataType.simpleString()
    rows = docs.select(F.struct(*keep).alias("row"), F.expr(learned).alias("learned"), F.coalesce("text", F.lit("")).alias("text"))
    name, parts = f"lm_{uuid.uuid4().hex[:12]}", shuffle_partitions(spark)

    def bucketed(df: DataFrame, what: str) -> DataFrame:
        writer = df.write.format("parquet").option("compression", "zstd").bucketBy(parts, "block")
        writer.option("path", scratch_path(spark, f"lm-{what}")).saveAsTable(f"{name}_{what}")
        return spark.table(f"{name}_{what}")

    packed = rows.mapInArrow(_packed, f"block long, row array<{row}>, learned array<boolean>, text array<string>")
    texts = bucketed(packed, "texts")
    lists = list_count(texts.select("block").count())
    shift = np.uint64(64 - lists.bit_length() + 1)

    def by_list(keys: np.ndarray) -> list[tuple[int, int, int]]:
        """The lists that a block's keys belong to, each with its first and last key."""
        cuts = np.searchsorted(keys >> shift, np.arange(lists + 1).astype(np.uint64))
        return [(k, a, b) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if a < b]

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, tokens in _blocks_of(batch):
                counts, both = tokens.asked(), by_list(tokens.keys)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k for k, _, _ in both], pa.int32()), pa.array([batch.column("block")[i].as_py()] * len(both), pa.int64()),
                     pa.array([tokens.keys[a:b].tobytes() for _, a, b in both], pa.binary()),
                     pa.array([counts[a:b].tobytes() for _, a, b in both], pa.binary())],
                    ["list", "block", "keys", "counts"],
                )

    def answer(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(x, np.uint64) for x in table["keys"].to_pylist()]
        counts = np.concatenate([np.frombuffer(x, np.uint32) for x in table["counts"].to_pylist()])
        known, at = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(at, counts, len(known))
        alone = totals[(known & np.uint64(1)) == 1]
        width = np.uint32 if totals.max() < 1 << 32 else np.uint64
        out = np.split(totals.astype(width)[at], np.cumsum([len(k) for k in keys])[:-1])
        first = np.arange(len(keys)) == 0
        return pa.table({
            "block": table["block"], "list": table["list"], "totals": pa.array([x.tobytes() for x in out], pa.binary()),
            "tokens": pa.array(np.where(first, int(alone.sum()), 0)), "different": pa.array(np.where(first, int((alone > 0).sum()), 0)),
        })

    asked = texts.select("block", "learned", "text").mapInArrow(ask, "list int, block long, keys binary, counts binary")
    answered = asked.groupBy("list").applyInArrow(answer, "block long, list int, totals binary, tokens long, different long")
    small_batches = lambda: session_setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    with small_batches():
        answers = bucketed(answered, "answers")
    total, known = (int(x or 0) for x in answers.agg(F.sum("tokens"), F.sum("different")).first())
    own = answers.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("list", "totals"))).alias("answers"))
    joined = texts.hint("merge").join(own, "block").withColumn("totals", F.transform("answers", lambda x: x["totals"])).drop("answers")

    def counted(batch: pa.RecordBatch) -> Iterator[tuple[int, Tokens, tuple[np.ndarray, np.ndarray, np.ndarray]]]:
        for i, tokens in _blocks_of(batch):
            packed = zip(batch.column("totals")[i].as_py(), by_list(tokens.keys), strict=True)
            totals = [np.frombuffer(x, f"u{len(x) // (b - a)}").astype(np.float64) for x, (_, a, b) in packed]
            yield i, tokens, tokens.answered(np.concatenate(totals))

    def bin_deleted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, tokens, counts in counted(batch):
                own, pair, before = (x[tokens.learned] - 1 for x in counts)
                by_pair, alone = _estimates(own, pair, before, total - 1)
                found, n = np.unique((_level(before) * BINS + _binned(by_pair)) * BINS + _binned(alone), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["bin", "n"])

    binned = joined.select("learned", "text", "totals").mapInArrow(bin_deleted, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n"))
    with small_batches():
        found = binned.collect()
    bins = np.array([(r.bin // BINS**2, r.bin // BINS % BINS, r.bin % BINS, r.n) for r in found], np.int64).reshape(-1, 4)
    weights = learn_weights(bins, known)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, tokens, (own, pair, before) in counted(batch):
                by_pair, alone = _estimates(own, pair, before, total)
                w = weights[_level(before)]
                p = w[:, 0] * by_pair + w[:, 1] * alone + w[:, 2] / (known + 1)
                base = np.log10((own + 0.1) / (total + 0.1 * (known + 1)))
                add = lambda x: np.bincount(tokens.rows, x, len(tokens.counts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row")[i].values, pa.array(tokens.counts), pa.array(add(own > 0).astype(np.int64)),
                     pa.array(np.full(len(tokens.counts), total)), pa.array(add(base)), pa.array(add(np.log10(p)))],
                    ["row", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    columns = f"row {row}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    with small_batches():
        scored = staged(joined.select("row", "learned", "text", "totals").mapInArrow(score, columns), "lm-scores")
    for what in ("texts", "answers"):  # forgets the names; the files stay, like those of a checkpoint
        spark.sql(f"DROP TABLE {name}_{what}")
    return scored.select("row.*", "n_tokens", "n_known", "train_tokens", "base_score", "score")
