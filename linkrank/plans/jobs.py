"""End-to-end batch jobs between files.

``dump_to_edges``   XML dump  -> headerless edge TSV files
``edges_to_ranks``  edge files -> ``(page,rank)`` or ``page<TAB>rank`` files
``dump_to_ranks``   both, staging the edge files at any storage location

Each job takes input and output locations as Hadoop URIs and returns nothing;
all reading and writing is done by executors.  Going through the TSV files
changes data the way the writer does: fields are trimmed, fields holding a
tab or ``"`` are quoted (and stay quoted when read back as lines), and blank
targets leave lines that edge parsing drops.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from linkrank.functions.records import parse_edges
from linkrank.operators import pagerank as G
from linkrank.operators.pages import page_edges
from linkrank.sources import sinks
from linkrank.sources.dumps import read_dump
from linkrank.sources.files import read_lines

RANK_FORMATS = ("tuple", "tsv")


def dump_to_edges(spark: SparkSession, dump_path: str, edges_path: str, lowercase_titles: bool = False) -> None:
    """Extract every link occurrence of the dump as ``title<TAB>target`` lines.

    Pages that are not well-formed or have no text are skipped.  The output
    folder is replaced.  There is no shuffle: each task parses, extracts and
    writes its own split of the dump.
    """
    sinks.write_edge_tsv(page_edges(read_dump(spark, dump_path), lowercase_titles), edges_path)


def edges_to_ranks(
    spark: SparkSession,
    edges_path: str,
    ranks_path: str,
    fmt: str = "tuple",
    iterations: int = G.ITERATIONS,
    reset: float = G.RESET,
    damping: float = G.DAMPING,
) -> None:
    """Rank the edge files and write the ranks.

    Lines with fewer than two fields are dropped.  ``fmt="tuple"`` writes
    ``(page,rank)`` lines into a new folder (failing if it exists);
    ``fmt="tsv"`` writes ``page<TAB>rank`` lines and replaces the folder.
    """
    if fmt not in RANK_FORMATS:
        raise ValueError(f"fmt must be one of {RANK_FORMATS}, got {fmt!r}")
    ranks = G.pagerank(parse_edges(read_lines(spark, edges_path), "drop"), iterations, reset, damping)
    if fmt == "tuple":
        sinks.write_rank_tuples(ranks, ranks_path)
    else:
        sinks.write_rank_tsv(ranks, ranks_path)


def dump_to_ranks(
    spark: SparkSession,
    dump_path: str,
    staging_path: str,
    ranks_path: str,
    fmt: str = "tuple",
    lowercase_titles: bool = False,
) -> None:
    """``dump_to_edges`` into ``staging_path``, then ``edges_to_ranks`` from it.

    The edges really pass through the staged files, so vertex names are the
    written fields.
    """
    dump_to_edges(spark, dump_path, staging_path, lowercase_titles)
    edges_to_ranks(spark, staging_path, ranks_path, fmt)
