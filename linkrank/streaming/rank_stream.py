"""Structured Streaming over folders of arriving rank files.

A watched folder receives rank files from a ranking job or from elsewhere.
The stream reads each new file once (files already present count as new on
the first run), skips hidden and in-flight files (names starting with ``.``
or ``_``), parses and filters the lines, and appends them to delimited files.
The checkpoint records which files were committed, so a restarted query on
the same checkpoint and output folder neither repeats nor skips lines.

Every operator is stateless (projection and filter), so a micro-batch's cost
is proportional to the files it picks up and the query keeps no state.  Each
query needs a checkpoint of its own.

Triggers: ``"available_now"`` drains what is there and stops (batch-style
runs, tests); ``"1 second"`` (any interval) runs micro-batches on that clock
until stopped; ``None`` runs micro-batches back to back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from linkrank.functions.records import keep_ranks_above, parse_rank_tsv, parse_rank_tuples
from linkrank.plans.jobs import dump_to_edges, edges_to_ranks

INPUT_FORMATS = ("tuple", "tsv")


def line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the files in ``folder``, existing and arriving: ``value STRING``."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """Set a trigger: ``"available_now"``, an interval, or none."""
    if trigger == "available_now":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger) if trigger else writer


def _start(
    stream: DataFrame, out: str, checkpoint: str, sep: str, trigger: str | None, name: str | None, trim: bool = True
) -> StreamingQuery:
    w = (
        stream.writeStream.outputMode("append")
        .format("csv")
        .option("sep", sep)
        .option("header", "false")
        .option("ignoreLeadingWhiteSpace", str(trim).lower())
        .option("ignoreTrailingWhiteSpace", str(trim).lower())
        .option("checkpointLocation", checkpoint)
    )
    if name:
        w = w.queryName(name)
    w = with_trigger(w, trigger)
    return w.start(out)


def relay_to_csv(
    lines: DataFrame, out: str, checkpoint: str, trigger: str | None = None, name: str | None = None
) -> StreamingQuery:
    """Append each line, unparsed, as a one-field comma-separated record.

    A line holding a comma or ``"`` is written quoted.
    """
    return _start(lines.select("value"), out, checkpoint, ",", trigger, name)


def append_delimited(
    records: DataFrame,
    out: str,
    checkpoint: str,
    sep: str = "\t",
    trigger: str | None = None,
    name: str | None = None,
    trim: bool = True,
) -> StreamingQuery:
    """Append ``(page, rank_text)`` records to delimited files (tab by default).

    Fields holding the separator or ``"`` are quoted.  With ``trim`` (the
    default) surrounding white space is removed, as the delimited writer
    does; ``trim=False`` keeps names exactly.
    """
    return _start(records.select("page", "rank_text"), out, checkpoint, sep, trigger, name, trim)


def filtered_rank_stream(
    spark: SparkSession,
    folder: str,
    input_format: str = "tuple",
    threshold: float = 0.5,
    compare: str = "numeric",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming ``(page, rank_text)`` records of ``folder`` above the threshold.

    Malformed lines are dropped; a stream must not die on one bad line.
    ``max_files_per_trigger`` bounds each micro-batch after a backlog.
    """
    if input_format not in INPUT_FORMATS:
        raise ValueError(f"input_format must be one of {INPUT_FORMATS}, got {input_format!r}")
    lines = line_stream(spark, folder, max_files_per_trigger)
    records = parse_rank_tuples(lines, "drop") if input_format == "tuple" else parse_rank_tsv(lines, "drop")
    return keep_ranks_above(records, threshold, compare)


def stream_rank_filter(
    spark: SparkSession,
    folder: str,
    out: str,
    checkpoint: str,
    input_format: str = "tuple",
    sep: str = "\t",
    threshold: float = 0.5,
    compare: str = "numeric",
    trigger: str | None = None,
    trim: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Watch ``folder``, keep ranks above ``threshold``, append to ``out``."""
    records = filtered_rank_stream(spark, folder, input_format, threshold, compare, max_files_per_trigger)
    return append_delimited(records, out, checkpoint, sep, trigger, trim=trim)


def stream_relay(
    spark: SparkSession,
    folder: str,
    out: str,
    checkpoint: str,
    trigger: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Relay the lines arriving in ``folder`` unchanged into CSV files."""
    return relay_to_csv(line_stream(spark, folder, max_files_per_trigger), out, checkpoint, trigger)


def ranks_to_relay(
    spark: SparkSession,
    edges_path: str,
    rank_folder: str,
    out: str,
    checkpoint: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Rank the edge files into ``rank_folder`` as tuple text, then relay that folder.

    The rank files are written by Spark's committer, which publishes them
    atomically under new names, so the stream sees each file once and whole.
    """
    edges_to_ranks(spark, edges_path, rank_folder, "tuple")
    return stream_relay(spark, rank_folder, out, checkpoint, trigger)


def ranks_to_filtered_stream(
    spark: SparkSession,
    edges_path: str,
    rank_folder: str,
    out: str,
    checkpoint: str,
    threshold: float = 0.5,
    trigger: str | None = None,
    hand_over: str = "tuple",
    sep: str = "\t",
) -> StreamingQuery:
    """Rank the edge files into ``rank_folder``, then stream it through the filter.

    ``hand_over`` is the format of the rank files between the two, ``"tuple"`` or
    ``"tsv"``, and ``sep`` separates the fields of the output.  Page names are
    written exactly (untrimmed), so they match the ranks.
    """
    edges_to_ranks(spark, edges_path, rank_folder, hand_over)
    return stream_rank_filter(
        spark, rank_folder, out, checkpoint, hand_over, sep, threshold, trigger=trigger, trim=False
    )


def dump_to_filtered_stream(
    spark: SparkSession,
    dump_path: str,
    edges_path: str,
    rank_folder: str,
    out: str,
    checkpoint: str,
    threshold: float = 0.5,
    trigger: str | None = None,
    hand_over: str = "tsv",
    sep: str = ",",
    lowercase_titles: bool = True,
) -> StreamingQuery:
    """From an XML dump over edge files and rank files to a stream of the best-ranked pages.

    Titles are lower-cased like link targets by default, so that linked pages keep
    their ranks over the rounds.
    """
    dump_to_edges(spark, dump_path, edges_path, lowercase_titles)
    return ranks_to_filtered_stream(spark, edges_path, rank_folder, out, checkpoint, threshold, trigger, hand_over, sep)
