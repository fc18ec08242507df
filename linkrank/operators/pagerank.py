"""The project's PageRank variant over an edge table, as DataFrame rounds.

Over the distinct edges ``D`` with ``outdeg(u)`` the pairs leaving ``u``::

    r0(u)   = 1.0                                  for every source u of D
    rk+1(v) = reset + damping * sum rk(u)/outdeg(u) over (u, v) in D with rk(u)

A vertex that receives nothing has no rank in the next round, so ranks are
not normalised, dangling mass is lost and a vertex survives round ``k`` only
if some walk of exactly ``k`` edges ends at it.  Targets that are not pages
still get ranks.  ``reset`` and ``damping`` are independent doubles (the
default ``0.15`` is not ``1 - 0.85`` in binary).

Physical plan of a round:

* The loop-invariant graph ``(src, dst, out_degree)`` is built once and
  written as a table bucketed by ``src``.  Every round's ranks are written
  as a table bucketed by ``page`` into the same number of buckets, so the
  join of graph and ranks moves neither side; the bucket hash equals the
  shuffle hash, so each task of the summing stage writes a single bucket.
* Sources whose out-degree alone exceeds an average bucket are *hot*: their
  edges are kept apart in evenly sized files and joined with a broadcast of
  just their rank rows.  There are at most as many hot sources as buckets,
  so that broadcast has a fixed bound.
* Contributions are summed per target with a partial aggregate before the
  shuffle, so a target linked from everywhere is reduced in every task.
* Writing each round cuts the lineage: the plan stays one round deep, and a
  lost executor costs at most the current round.  Tables live under the
  shared checkpoint folder and leave the catalog when the run ends; in a
  scratch folder of the run's own, the graph and the rounds nobody reads any
  more are deleted too.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.session import scratch_path, shuffle_partitions

# The variant's constants: reset term, damping factor and number of rounds.
RESET = 0.15
DAMPING = 0.85
ITERATIONS = 10

RANK_SCHEMA = "page STRING, rank DOUBLE"

# Never split sources with fewer edges than this, whatever the average.
MIN_HOT_EDGES = 100_000


def link_graph_table(edges: DataFrame, by_source: bool = False) -> DataFrame:
    """``(src, dst, out_degree)``: each distinct edge with its source's out-degree.

    With ``by_source`` the degree join is a shuffled merge join, so the rows
    come out hash-partitioned by ``src``: writing them bucketed by ``src``
    then gives one file per bucket rather than one per task and bucket.  A
    source with very many edges is split by adaptive skew-join handling.
    """
    d = edges.select("src", "dst").distinct()
    deg = d.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))
    if by_source:
        deg = deg.hint("shuffle_merge")
    return d.join(deg, "src").select("src", "dst", "out_degree")


class _Tables:
    """Bucketed tables written under one scratch folder and dropped together."""

    def __init__(self, spark: SparkSession, base: str, buckets: int, owned: bool = False) -> None:
        self.spark, self.base, self.buckets = spark, base.rstrip("/"), buckets
        self.owned = owned
        self.tag = uuid.uuid4().hex[:12]
        self.names: list[str] = []
        self.paths: list[str] = []

    def write(self, df: DataFrame, part: str, key: str | None) -> tuple[DataFrame, str]:
        """Write ``df`` (bucketed by ``key`` when given) and read it back."""
        name = f"linkrank_{part}_{self.tag}"
        path = f"{self.base}/{part}"
        w = df.write.mode("errorifexists").option("path", path)
        if key is not None:
            w = w.bucketBy(self.buckets, key)
        w.format("parquet").saveAsTable(name)
        self.names.append(name)
        self.paths.append(path)
        return self.spark.table(name), path

    def remove_files(self, keep: set[str]) -> None:
        """Delete the folders this run wrote, except ``keep``.

        Only done when the base folder is a fresh scratch folder of this run;
        under a caller's location the files are left alone.
        """
        if not self.owned:
            return
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for path in self.paths:
            if path not in keep:
                p = jvm.org.apache.hadoop.fs.Path(path)
                p.getFileSystem(conf).delete(p, True)

    def drop(self) -> None:
        # External tables: dropping removes the catalog entry, the files stay
        # in the scratch folder like checkpoint files.
        for name in self.names:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.names.clear()


@dataclass
class RankGraph:
    """The written loop-invariant graph, split into ordinary and hot sources.

    ``cold`` holds the edges of ordinary sources in a table bucketed by
    ``src``; every round's ranks are written bucketed by ``page`` into the
    same number of buckets, so their join needs no exchange of either side.
    ``hot`` holds the edges of hot sources as evenly sized files.
    """

    table: DataFrame
    cold: DataFrame
    hot: DataFrame | None
    hot_sources: DataFrame | None
    tables: _Tables
    few_hot: bool = True

    @classmethod
    def build(
        cls,
        edges: DataFrame,
        partitions: int | None = None,
        hot_source_edges: int | None = None,
        location: str | None = None,
    ) -> RankGraph:
        """Build and write the graph of ``edges`` (``src``, ``dst``).

        ``partitions`` is the bucket count (default: the session's shuffle
        partitions).  ``hot_source_edges`` overrides the out-degree from which
        a source is handled as hot (default: the larger of an average
        bucket's edge count and ``MIN_HOT_EDGES``).  ``location`` is where the
        graph and the rounds are written (default: a fresh folder under the
        shared checkpoint folder).
        """
        spark = edges.sparkSession
        p = partitions or shuffle_partitions(spark)
        tables = _Tables(spark, location or scratch_path(spark, "pagerank"), p, owned=location is None)
        table, _ = tables.write(link_graph_table(edges, by_source=True), "graph", "src")
        n_edges = table.count()
        threshold = hot_source_edges or max(MIN_HOT_EDGES, math.ceil(n_edges / p))
        is_hot = F.col("out_degree") >= threshold
        # A hot source has at least `threshold` edges, so there are at most
        # n_edges / threshold <= p of them: a bounded broadcast.
        n_hot = table.where(is_hot).select("src").distinct().count() if n_edges >= threshold else 0
        if not n_hot:
            return cls(table, table, None, None, tables)
        hot, _ = tables.write(table.where(is_hot).repartition(p, "src", "dst"), "hot_edges", None)
        hot_sources, _ = tables.write(hot.select("src").distinct().coalesce(1), "hot_sources", None)
        # The ordinary edges get buckets of their own, so no round rereads the
        # hot sources' bucket only to filter it away.
        cold, _ = tables.write(table.where(~is_hot).repartition(p, "src"), "cold_edges", "src")
        return cls(table, cold, hot, hot_sources, tables, few_hot=n_hot <= p)

    def release(self) -> None:
        self.tables.drop()

    def initial_ranks(self) -> DataFrame:
        """r0: rank 1.0 for every source."""
        return self.table.select(F.col("src").alias("page")).distinct().withColumn("rank", F.lit(1.0))

    def first_round(self, reset: float = RESET, damping: float = DAMPING) -> DataFrame:
        """r1 straight from the graph: every source starts at 1.0, so each
        edge contributes ``1.0 / out_degree`` and no join is needed."""
        contributions = self.table.select(
            F.col("dst").alias("page"), (F.lit(1.0) / F.col("out_degree")).alias("contribution")
        )
        return rank_damping(contribution_sum(contributions), reset, damping)

    def joined(self, ranks: DataFrame) -> DataFrame:
        """Each edge with its source's current rank; sources without a rank drop out."""
        r = ranks.select(F.col("page").alias("src"), "rank")
        # Both sides are bucketed alike, so a merge join reads them in place;
        # a broadcast would collect the ranks, which grow with the graph.
        out = self.cold.hint("merge").join(r, "src", "inner")
        if self.hot is not None:
            # Few hot sources are sent to every task; a low threshold can make many, and Spark chooses then.
            sent = F.broadcast if self.few_hot else lambda df: df
            hot_ranks = r.join(sent(self.hot_sources), "src", "left_semi")
            out = out.unionByName(self.hot.join(sent(hot_ranks), "src", "inner"))
        return out.select("src", "dst", "out_degree", "rank")


def rank_init(edges: DataFrame) -> DataFrame:
    """``(page, rank)``: 1.0 for every distinct source of ``edges``."""
    return edges.select(F.col("src").alias("page")).distinct().withColumn("rank", F.lit(1.0))


def edge_rank_join(graph: DataFrame, ranks: DataFrame) -> DataFrame:
    """Inner join of each graph edge to its source's rank: ``(src, dst, out_degree, rank)``."""
    r = ranks.select(F.col("page").alias("src"), "rank")
    return graph.join(r, "src", "inner").select("src", "dst", "out_degree", "rank")


def rank_contributions(joined: DataFrame) -> DataFrame:
    """``(page, contribution)``: each source's rank shared equally among its targets."""
    return joined.select(
        F.col("dst").alias("page"), (F.col("rank") / F.col("out_degree")).alias("contribution")
    )


def contribution_sum(contributions: DataFrame) -> DataFrame:
    """``(page, total)``: contributions summed per receiving page (partial then final)."""
    return contributions.groupBy("page").agg(F.sum("contribution").alias("total"))


def rank_damping(totals: DataFrame, reset: float = RESET, damping: float = DAMPING) -> DataFrame:
    """``(page, rank)`` with ``rank = reset + damping * total``."""
    return totals.select("page", (F.lit(float(reset)) + F.lit(float(damping)) * F.col("total")).alias("rank"))


def rank_round(graph: RankGraph, ranks: DataFrame, reset: float = RESET, damping: float = DAMPING) -> DataFrame:
    """One round: join, share, sum, damp."""
    return rank_damping(contribution_sum(rank_contributions(graph.joined(ranks))), reset, damping)


def _written_rounds(
    edges: DataFrame,
    iterations: int,
    reset: float,
    damping: float,
    partitions: int | None,
    hot_source_edges: int | None,
    location: str | None,
    keep_rounds: str,
) -> Iterator[tuple[int, DataFrame, DataFrame, str]]:
    # Yields (k, bucketed r_k, bucketed r_{k-1}, path of r_k); the bucketed
    # frames are valid until the generator ends.
    graph = RankGraph.build(edges, partitions, hot_source_edges, location)
    kept: set[str] = set()
    try:
        # r0 stays lazy: every source holds exactly 1.0, so round 1 needs no
        # join and r0 is only read where a caller compares against it.
        ranks = graph.initial_ranks()
        for k in range(1, iterations + 1):
            previous = ranks
            step = graph.first_round(reset, damping) if k == 1 else rank_round(graph, ranks, reset, damping)
            ranks, path = graph.tables.write(step, f"ranks_{k}", "page")
            # Decided before yielding: a caller may stop at any round.
            kept = {path} if keep_rounds == "last" else kept | {path}
            yield k, ranks, previous, path
    finally:
        graph.release()
        graph.tables.remove_files(kept)


def rank_rounds(
    edges: DataFrame,
    iterations: int = ITERATIONS,
    reset: float = RESET,
    damping: float = DAMPING,
    partitions: int | None = None,
    hot_source_edges: int | None = None,
    location: str | None = None,
    keep_rounds: str = "all",
) -> Iterator[tuple[int, DataFrame]]:
    """Yield ``(k, r_k)`` for ``k = 1 .. iterations``.

    Every round is one job that writes its ranks as a table bucketed by
    page; the yielded frame reads those files, so it stays valid after the
    generator finishes and never recomputes earlier rounds.  When the run
    writes to its own scratch folder, the graph and the rounds are deleted
    at the end except the yielded rounds (``keep_rounds="all"``) or only the
    last yielded one (``"last"``).
    """
    spark = edges.sparkSession
    rounds = _written_rounds(edges, iterations, reset, damping, partitions, hot_source_edges, location, keep_rounds)
    try:
        for k, _, _, path in rounds:
            yield k, spark.read.schema(RANK_SCHEMA).parquet(path)
    finally:
        rounds.close()


def pagerank(
    edges: DataFrame,
    iterations: int = ITERATIONS,
    reset: float = RESET,
    damping: float = DAMPING,
    partitions: int | None = None,
    hot_source_edges: int | None = None,
    location: str | None = None,
) -> DataFrame:
    """``(page, rank)`` after ``iterations`` rounds over the distinct edges of ``edges``."""
    ranks = None
    for _, ranks in rank_rounds(edges, iterations, reset, damping, partitions, hot_source_edges, location, "last"):
        pass
    if ranks is None:
        return rank_init(edges).where(F.lit(False)) if iterations > 0 else rank_init(edges)
    return ranks


def _round_stats(k: int, ranks: DataFrame) -> DataFrame:
    return ranks.agg(
        F.lit(k).alias("iteration"),
        F.count(F.lit(1)).alias("pages"),
        F.coalesce(F.sum("rank"), F.lit(0.0)).alias("rank_sum"),
        F.max("rank").alias("rank_max"),
    )


def pagerank_trace(edges: DataFrame, iterations: int = ITERATIONS, reset: float = RESET, damping: float = DAMPING) -> DataFrame:
    """``(iteration, pages, rank_sum, rank_max)`` for each round.

    Each row aggregates that round's written ranks, so the trace costs one
    small aggregation per round and no recomputation.
    """
    out = None
    for k, ranks in rank_rounds(edges, iterations, reset, damping):
        row = _round_stats(k, ranks)
        out = row if out is None else out.unionByName(row)
    return out.coalesce(1)


def pagerank_until_converged(
    edges: DataFrame,
    tolerance: float = 1e-10,
    max_iterations: int = 200,
    reset: float = RESET,
    damping: float = DAMPING,
) -> DataFrame:
    """Run rounds until ranks stop changing: ``(page, rank, iterations)``.

    Stops at the first round ``k`` whose ranks cover the same pages as round
    ``k-1`` with no rank moving by more than ``tolerance``, or at
    ``max_iterations``.  The test is one small aggregation per round over a
    full outer merge join of the two consecutive rank tables, which are
    bucketed alike, so nothing is shuffled for it; only its one-row result
    reaches the driver.
    """
    spark = edges.sparkSession
    final_k, final_path = 0, None
    rounds = _written_rounds(edges, max_iterations, reset, damping, None, None, None, "last")
    try:
        for k, ranks, previous, path in rounds:
            a = previous.select("page", F.col("rank").alias("a"))
            b = ranks.select("page", F.col("rank").alias("b"))
            diff = a.hint("merge").join(b, "page", "full_outer").agg(
                F.count_if(F.col("a").isNull() | F.col("b").isNull()).alias("moved"),
                F.max(F.abs(F.col("a") - F.col("b"))).alias("delta"),
            ).first()
            final_k, final_path = k, path
            if diff["moved"] == 0 and (diff["delta"] is None or diff["delta"] <= tolerance):
                break
    finally:
        rounds.close()
    final = spark.read.schema(RANK_SCHEMA).parquet(final_path)
    return final.withColumn("iterations", F.lit(final_k).cast("int"))


def rank_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """``(page, rank_before, rank_after, change)`` over the pages of either run.

    A full outer join on page: pages that gained or lost their rank have a
    null on one side and a null ``change``.
    """
    b = before.select("page", F.col("rank").alias("rank_before"))
    a = after.select("page", F.col("rank").alias("rank_after"))
    joined = b.join(a, "page", "full_outer")
    return joined.select(
        "page", "rank_before", "rank_after", (F.col("rank_after") - F.col("rank_before")).alias("change")
    )


def top_ranked(ranks: DataFrame, n: int = 100) -> DataFrame:
    """``(position, page, rank)``: the ``n`` best ranks, ties by page.

    ``orderBy().limit()`` plans as a per-partition top-n merged on one task,
    so only ``n`` rows per partition move; the position is numbered over
    those ``n`` rows alone.
    """
    top = ranks.orderBy(F.desc("rank"), F.asc("page")).limit(n)
    w = Window.orderBy(F.desc("rank"), F.asc("page"))
    return top.select(F.row_number().over(w).cast("int").alias("position"), "page", "rank")


def rank_quantiles(ranks: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """``(q, rank)`` per quantile, from a mergeable quantile sketch.

    ``percentile_approx`` returns a value of the data whose rank is within
    ``n / accuracy`` of the exact position; no global sort.  No rows when
    ``ranks`` is empty.
    """
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    est = ranks.agg(F.percentile_approx("rank", qs, accuracy).alias("v"))
    return (
        est.select(F.posexplode("v").alias("i", "rank"))
        .where(F.col("rank").isNotNull())
        .select(F.element_at(qs, F.col("i") + 1).alias("q"), "rank")
    )
