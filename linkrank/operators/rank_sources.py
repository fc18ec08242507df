"""Which links a page owes its rank to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.operators.pagerank import (
    DAMPING,
    ITERATIONS,
    RESET,
    edge_rank_join,
    link_graph_table,
    rank_init,
    rank_rounds,
)
from linkrank.session import stage


def rank_sources(
    edges: DataFrame, top: int = 10, iterations: int = ITERATIONS, reset: float = RESET, damping: float = DAMPING
) -> DataFrame:
    """``(page, position, source, given, share)``: the ``top`` pages that gave each page the most rank.

    ``given`` is what the source passed on in the last of ``iterations`` rounds (one at
    least), and ``share`` its part of the page's rank.  Amounts that are equal to nine
    decimals count as ties and go by the source's code points.  Every task keeps only its
    own best sources of a page before rows move, so a page that everyone links to is
    never gathered whole.
    """
    edges = stage(edges.select("src", "dst").distinct(), "rank-links")
    before, ranks = None, rank_init(edges)
    for _, after in rank_rounds(edges, iterations, reset, damping):
        before, ranks = ranks, after
    given = F.lit(float(damping)) * F.col("rank") / F.col("out_degree")
    passed_on = edge_rank_join(link_graph_table(edges), before).select(F.col("dst").alias("page"), F.col("src").alias("source"), given.alias("given"))
    order = Window.partitionBy("page").orderBy(F.desc(F.round("given", 9)), "source")
    best = passed_on.withColumn("position", F.row_number().over(order)).where(F.col("position") <= top)
    return best.join(ranks, "page").select("page", "position", "source", "given", (F.col("given") / F.col("rank")).alias("share"))
