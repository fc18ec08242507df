"""Aggregations over an edge table ``(src, dst)``.

Vertices are exact, case-sensitive strings; a target need not be a source.
All aggregations are hash aggregates with a partial (map-side) phase, so a
target that receives a large share of all links is reduced inside each task
before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.records import is_edge_line, parse_edges


def distinct_edges(edges: DataFrame) -> DataFrame:
    """Each ``(src, dst)`` pair once; self-loops are kept."""
    return edges.select("src", "dst").distinct()


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """``(src, neighbors)``: each source's distinct targets in code-point order.

    One array per source is the shape asked for, so a source's whole
    neighbourhood ends up in one row; ``collect_set`` merges partial sets,
    so repeated links are removed map-side.
    """
    return edges.groupBy("src").agg(F.sort_array(F.collect_set("dst")).alias("neighbors"))


def out_degrees(edges: DataFrame) -> DataFrame:
    """``(src, out_degree)``: distinct targets per source, self-loop included.

    Two shuffles on purpose: the distinct pairs spread by ``(src, dst)`` and
    the count per source combines map-side, so a source with a huge
    neighbourhood is split across tasks.  ``count(DISTINCT dst)`` would shuffle
    once, by ``src`` alone, and send that whole neighbourhood to one task.
    """
    return distinct_edges(edges).groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))


def in_degrees(edges: DataFrame) -> DataFrame:
    """``(page, links, sources)``: lines pointing at each target and distinct sources among them."""
    per_pair = edges.groupBy("dst", "src").agg(F.count(F.lit(1)).alias("n"))
    return per_pair.groupBy("dst").agg(
        F.sum("n").cast("bigint").alias("links"), F.count(F.lit(1)).alias("sources")
    ).withColumnRenamed("dst", "page")


def dangling_targets(edges: DataFrame) -> DataFrame:
    """``(page, sources)``: targets that are never a source, with their distinct sources.

    Their rank mass leaves the graph every round.
    """
    per_target = edges.select("dst", "src").distinct().groupBy("dst").agg(F.count(F.lit(1)).alias("sources"))
    sources = edges.select(F.col("src").alias("dst")).distinct()
    return per_target.join(sources, "dst", "left_anti").withColumnRenamed("dst", "page")


def graph_stats(lines: DataFrame, value: str = "value") -> DataFrame:
    """One row summarising an edge file set.

    ``lines`` read, ``kept_lines`` usable as edges, ``distinct_edges``,
    ``sources``, ``targets``, ``vertices`` (strings that are a source or a
    target) and ``self_loops`` (distinct pairs with src = dst).

    Three independent aggregations, each with one partially aggregated
    shuffle: line counts; distinct pairs; and one row per vertex string
    recording whether it is a source and whether it is a target, which gives
    sources, targets and vertices together.
    """
    counts = lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_edge_line(F.col(value))).cast("bigint").alias("kept_lines"),
    )
    edges = parse_edges(lines, "drop", value)
    pairs = distinct_edges(edges).agg(
        F.count(F.lit(1)).alias("distinct_edges"),
        F.count_if(F.col("src") == F.col("dst")).cast("bigint").alias("self_loops"),
    )
    roles = edges.select(
        F.explode(F.array(F.struct(F.col("src").alias("v"), F.lit(1).alias("s"), F.lit(0).alias("t")),
                          F.struct(F.col("dst").alias("v"), F.lit(0).alias("s"), F.lit(1).alias("t")))).alias("r")
    ).select("r.*")
    per_vertex = roles.groupBy("v").agg(F.max("s").alias("s"), F.max("t").alias("t"))
    vertices = per_vertex.agg(
        F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("sources"),
        F.coalesce(F.sum("t"), F.lit(0)).cast("bigint").alias("targets"),
        F.count(F.lit(1)).alias("vertices"),
    )
    # Each branch is one row; stack them as (name, value) rows and fold the
    # handful of rows into one.
    names = ("lines", "kept_lines", "distinct_edges", "sources", "targets", "vertices", "self_loops")

    def long(df: DataFrame) -> DataFrame:
        return df.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in df.columns])).alias("m")
        ).select("m.*")

    stacked = long(counts).unionByName(long(pairs)).unionByName(long(vertices))
    return stacked.agg(*[F.max(F.when(F.col("name") == n, F.col("value"))).cast("bigint").alias(n) for n in names])


def approx_distinct_targets(edges: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row, ``targets``: HyperLogLog++ estimate of the distinct targets."""
    return edges.agg(F.approx_count_distinct("dst", rsd).cast("bigint").alias("targets"))


def heavy_targets(edges: DataFrame, share: float = 0.01, error: float = 0.001) -> DataFrame:
    """``(page, links)`` for targets receiving at least ``share`` of all edges.

    A frequent-items sketch of fixed size counts the targets in one pass.  Its
    estimates are never too low, and too high by at most 3.5 edges in as many
    as it tracks, which is below ``error`` of all edges.  So every target with
    ``share`` of the edges or more is reported, and none with less than
    ``share - error``.
    """
    tracked = math.ceil(4 / error)
    most = math.ceil(1 / (share - error))  # no more targets than this can have such a share
    counted = edges.agg(
        F.call_function("approx_top_k", F.col("dst"), F.lit(most), F.lit(tracked)).alias("top"), F.count("*").alias("n")
    )
    return counted.select("n", F.inline("top")).where(F.col("count") >= F.col("n") * share).select(
        F.col("item").alias("page"), F.col("count").cast("bigint").alias("links")
    )
