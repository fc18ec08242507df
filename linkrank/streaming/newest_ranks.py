"""A table of every page's newest rank, kept up to date from arriving rank files.

Files can arrive hours or days after they were written, so the newest rank is the
one *written* last, whatever the order of arrival.

Each micro-batch appends one version folder, ``version=N``, with the newest record
of each page among its own lines: an update costs as much as the lines it brings,
not as much as the table.  Every ``MERGE_EVERY``-th version also takes in all
versions since the last such one, so that readers need only those after it.
Reading keeps the newest record of each page.  That makes a late file harmless,
and also a batch that is written again after a failure.  Versions before the last
merged one can be removed at any time.

A table belongs to the checkpoint that it was started with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkrank.functions.records import RANK_TUPLE_PATTERN, decimal_rank
from linkrank.streaming.rank_stream import with_trigger

LINE_SCHEMA = "file_path STRING, line_no INT, written_at TIMESTAMP, value STRING"
TABLE_SCHEMA = "page STRING, rank DOUBLE, written_at TIMESTAMP, file_path STRING, line_no INT"
MERGE_EVERY = 20


def located_line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rank-file lines with their file, line number and time of writing, from Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def rank_records(lines: DataFrame) -> DataFrame:
    """The ``(page,rank)`` lines whose rank is a decimal number; all others are dropped."""
    records = lines.where(F.col("value").rlike(RANK_TUPLE_PATTERN)).select(
        F.regexp_extract("value", RANK_TUPLE_PATTERN, 1).alias("page"),
        decimal_rank(F.regexp_extract("value", RANK_TUPLE_PATTERN, 2)).alias("rank"),
        "written_at", "file_path", "line_no",
    )
    return records.where(F.col("rank").isNotNull())


def newest_records(records: DataFrame) -> DataFrame:
    """One record for each page: written last, then from the largest file path, then the largest line number."""
    newest = F.max(F.struct("written_at", "file_path", "line_no", "rank")).alias("r")
    return records.groupBy("page").agg(newest).select("page", "r.rank", "r.written_at", "r.file_path", "r.line_no")


def keep_newest_ranks(lines: DataFrame, table: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Update the rank table at ``table`` from a stream of located rank-file lines."""

    def update(batch: DataFrame, version: int) -> None:
        records = rank_records(batch)
        if version and version % MERGE_EVERY == 0:
            records = records.unionByName(_versions(batch.sparkSession, table, version - MERGE_EVERY, version - 1))
        newest_records(records).write.mode("append").parquet(f"{table}/version={version}")

    writer = lines.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def _versions(spark: SparkSession, table: str, first: int, last: int) -> DataFrame:
    rows = spark.read.schema(f"{TABLE_SCHEMA}, version INT").parquet(table)
    return rows.where(F.col("version").between(first, last)).drop("version")


def newest_ranks(spark: SparkSession, table: str) -> DataFrame:
    """``(page, rank, written_at)``: the table as of its last update."""
    rows = spark.read.schema(f"{TABLE_SCHEMA}, version INT").parquet(table)
    last = rows.agg(F.max("version")).first()[0] or 0
    merged = last - last % MERGE_EVERY
    return newest_records(_versions(spark, table, merged, last)).select("page", "rank", "written_at")
