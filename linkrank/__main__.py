"""Command-line entry point for the file and stream jobs.

    python -m linkrank dump-to-edges        DUMP EDGES [--lowercase-titles]
    python -m linkrank edges-to-ranks       EDGES RANKS [--format tuple|tsv]
    python -m linkrank dump-to-ranks        DUMP STAGING RANKS
    python -m linkrank stream-rank-filter   WATCHED OUT CHECKPOINT [--input tuple|tsv]
                                            [--sep SEP] [--threshold X] [--compare numeric|string]
                                            [--trigger "1 second"|available_now]
    python -m linkrank stream-relay         WATCHED OUT CHECKPOINT [--trigger ...]
    python -m linkrank ranks-to-relay       EDGES WATCHED OUT CHECKPOINT [--trigger ...]
    python -m linkrank ranks-to-filtered-stream  EDGES WATCHED OUT CHECKPOINT [--hand-over tuple|tsv]
                                            [--sep SEP] [--threshold X] [--trigger ...]
    python -m linkrank dump-to-filtered-stream   DUMP EDGES WATCHED OUT CHECKPOINT [as above]
    python -m linkrank newest-ranks         ARRIVING TABLE CHECKPOINT [--trigger ...]

Locations are Hadoop URIs.  Stream commands run until stopped, or until the
backlog is drained with ``--trigger available_now``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from linkrank.plans import jobs
from linkrank.streaming import newest_ranks, rank_stream


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="linkrank", description="Wiki link-graph jobs on Spark")
    sub = p.add_subparsers(dest="command", required=True)

    d = sub.add_parser("dump-to-edges", help="XML dump -> headerless edge TSV")
    d.add_argument("dump")
    d.add_argument("edges")
    d.add_argument("--lowercase-titles", action="store_true")

    e = sub.add_parser("edges-to-ranks", help="edge files -> ten PageRank rounds -> rank files")
    e.add_argument("edges")
    e.add_argument("ranks")
    e.add_argument("--format", choices=jobs.RANK_FORMATS, default="tuple")
    e.add_argument("--iterations", type=int, default=10)

    r = sub.add_parser("dump-to-ranks", help="dump -> staged edge files -> rank files")
    r.add_argument("dump")
    r.add_argument("staging")
    r.add_argument("ranks")
    r.add_argument("--format", choices=jobs.RANK_FORMATS, default="tuple")
    r.add_argument("--lowercase-titles", action="store_true")

    f = sub.add_parser("stream-rank-filter", help="watch rank files, keep ranks above a threshold")
    f.add_argument("watched")
    f.add_argument("out")
    f.add_argument("checkpoint")
    f.add_argument("--input", choices=rank_stream.INPUT_FORMATS, default="tuple")
    f.add_argument("--sep", default="\t")
    f.add_argument("--threshold", type=float, default=0.5)
    f.add_argument("--compare", choices=("numeric", "string"), default="numeric")
    f.add_argument("--trigger", default=None)
    f.add_argument("--max-files-per-trigger", type=int, default=None)

    s = sub.add_parser("stream-relay", help="relay arriving lines unchanged into CSV files")
    s.add_argument("watched")
    s.add_argument("out")
    s.add_argument("checkpoint")
    s.add_argument("--trigger", default=None)
    s.add_argument("--max-files-per-trigger", type=int, default=None)

    y = sub.add_parser("ranks-to-relay", help="edge files -> rank files -> relayed lines")
    g = sub.add_parser("ranks-to-filtered-stream", help="edge files -> rank files -> stream of the best-ranked pages")
    h = sub.add_parser("dump-to-filtered-stream", help="dump -> edge files -> rank files -> stream of the best-ranked pages")
    h.add_argument("dump")
    for job in (y, g, h):
        job.add_argument("edges")
        job.add_argument("watched")
        job.add_argument("out")
        job.add_argument("checkpoint")
        job.add_argument("--trigger", default=None)
    for job, hand_over, sep in ((g, "tuple", "\t"), (h, "tsv", ",")):
        job.add_argument("--hand-over", choices=rank_stream.INPUT_FORMATS, default=hand_over)
        job.add_argument("--sep", default=sep)
        job.add_argument("--threshold", type=float, default=0.5)

    n = sub.add_parser("newest-ranks", help="keep a table of every page's newest rank from arriving Parquet files of lines")
    n.add_argument("arriving")
    n.add_argument("table")
    n.add_argument("checkpoint")
    n.add_argument("--trigger", default=None)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"linkrank {args.command}").getOrCreate()
    if args.command == "dump-to-edges":
        jobs.dump_to_edges(spark, args.dump, args.edges, args.lowercase_titles)
    elif args.command == "edges-to-ranks":
        jobs.edges_to_ranks(spark, args.edges, args.ranks, args.format, args.iterations)
    elif args.command == "dump-to-ranks":
        jobs.dump_to_ranks(spark, args.dump, args.staging, args.ranks, args.format, args.lowercase_titles)
    elif args.command == "stream-rank-filter":
        q = rank_stream.stream_rank_filter(
            spark, args.watched, args.out, args.checkpoint, args.input, args.sep, args.threshold,
            args.compare, args.trigger, max_files_per_trigger=args.max_files_per_trigger,
        )
        q.awaitTermination()
    elif args.command == "stream-relay":
        q = rank_stream.stream_relay(
            spark, args.watched, args.out, args.checkpoint, args.trigger, args.max_files_per_trigger
        )
        q.awaitTermination()
    elif args.command == "ranks-to-relay":
        rank_stream.ranks_to_relay(
            spark, args.edges, args.watched, args.out, args.checkpoint, args.trigger
        ).awaitTermination()
    elif args.command == "ranks-to-filtered-stream":
        rank_stream.ranks_to_filtered_stream(
            spark, args.edges, args.watched, args.out, args.checkpoint, args.threshold, args.trigger,
            args.hand_over, args.sep,
        ).awaitTermination()
    elif args.command == "dump-to-filtered-stream":
        rank_stream.dump_to_filtered_stream(
            spark, args.dump, args.edges, args.watched, args.out, args.checkpoint, args.threshold, args.trigger,
            args.hand_over, args.sep,
        ).awaitTermination()
    elif args.command == "newest-ranks":
        lines = newest_ranks.located_line_stream(spark, args.arriving)
        newest_ranks.keep_newest_ranks(lines, args.table, args.checkpoint, args.trigger).awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
