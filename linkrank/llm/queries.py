"""The corpus operators over a folder of tables, with production parameters.

Every function takes ``(spark, tables)``, where ``tables`` is a folder holding
``documents``, ``pages``, ``benchmark`` and ``labels`` as Parquet, and returns a
DataFrame over the whole of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import (
    benchmark_overlap,
    filter_audit,
    html_blocks,
    interpolated_lm,
    line_dedup,
    mixing,
    order_minhash,
    personal_data,
    quality,
    quality_ranking,
    secret_ledger,
    toxicity,
)
from linkrank.sources.tables import read_table


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Word counts, repetition and the quality verdict of each document."""
    return quality.quality_measures(read_table(spark, tables, "documents"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """As many tokens as the documents have, from more even sources, none of them repeated over four times."""
    return mixing.mix_sources(read_table(spark, tables, "documents"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of each web page."""
    found = html_blocks.extract_text(read_table(spark, tables, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def duplicate_classes(spark: SparkSession, tables: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    classes = order_minhash.near_duplicates(read_table(spark, tables, "documents"))
    return classes.select("doc_id", "class_id", "class_size")


def _in_part(part: int, parts: int) -> str:
    """Whether a document's id puts it in one of ``parts`` parts."""
    return f"crc32(coalesce(cast(doc_id as string), '')) % {parts} = {part}"


def document_language_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each text is to a language model of nine tenths of the documents."""
    held_out = _in_part(0, 10)
    scored = interpolated_lm.score_documents(read_table(spark, tables, "documents"), f"not ({held_out})")
    return scored.withColumn("held_out", F.expr(held_out))


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """The documents without lines that repeat earlier ones, and how many each lost."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs, counts=True)


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """What each document shares with the benchmark items, and whether that is too much."""
    found = benchmark_overlap.benchmark_overlap(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def _listed(spans: str | Column, kind: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x[kind], x["start"], x["end"])), ",")


def _digests(df: DataFrame, spans: str, kind: str, base: tuple[str, ...]) -> DataFrame:
    """Counts of the plain kinds, a hash of their spans, and all spans as text."""
    def count(name: str) -> Column:
        return F.size(F.filter(spans, lambda x: x[kind] == name)).cast("long").alias(f"n_{name}")

    plain = F.filter(spans, lambda x: x[kind].isin(*base))
    return df.select(
        "doc_id", *map(count, base), F.sha2(_listed(plain, kind), 256).alias("base_sha256"), _listed(spans, kind).alias("spans"),
    )


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document holds mail and network addresses, card, phone, account and insurance numbers."""
    found = personal_data.find_personal_data(read_table(spark, tables, "documents"))
    return _digests(found, "spans", "kind", ("email", "ip", "card", "phone"))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document holds passwords, keys and tokens; each distinct text is scanned once."""
    found = secret_ledger.scan_versions(read_table(spark, tables, "documents"), keep=("doc_id",))
    return _digests(found, "findings", "rule", ("assign", "access", "hex"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """How toxic each document is, by a model of two thirds of the labelled ones."""
    held_out = _in_part(1, 3)
    scored = toxicity.score_toxicity(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"), f"not ({held_out})")
    return scored.select(
        "doc_id", F.expr(held_out).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "spans"
    )


def document_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """How good each document is, by pairs of four fifths of the labelled ones."""
    held_out = _in_part(0, 5)
    scored = quality_ranking.rank_documents(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"), f"not ({held_out})")
    predicted = (F.col("score") >= quality_ranking.CUT_SCORE).cast("int")
    return scored.select("doc_id", F.expr(held_out).alias("held_out"), "score", predicted.alias("predicted"))


def filter_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """What five document filters remove in every order, by source."""
    return filter_audit.audit_filters(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
