"""Ready-made queries over a folder of the project's tables.

Every function takes ``(spark, tables)``, where ``tables`` is a folder
holding ``edge_lines``, ``dump_pages``, ``page_xml``, ``rank_lines`` and
``rank_runs`` as Parquet, and returns a DataFrame.  Queries that write side outputs (set-aside
rows, staged files, current tables) write them under a fresh folder of the
session's shared checkpoint folder unless a location is given, and return
what they read back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions import links as L
from linkrank.functions.records import (
    is_edge_line,
    is_rank_tuple,
    keep_ranks_above,
    parse_edges,
    parse_rank_tsv,
    parse_rank_tuples,
)
from linkrank.operators import edges as E
from linkrank.operators import link_history as H
from linkrank.operators import pagerank as G
from linkrank.operators import pages as P
from linkrank.operators.clicks import click_distances
from linkrank.operators.co_linked import co_linked_pages
from linkrank.operators.link_groups import strongly_linked_groups
from linkrank.operators.rank_sources import rank_sources
from linkrank.operators.redirects import redirect_destinations
from linkrank.session import scratch_path, stage
from linkrank.sources import tables as T
from linkrank.sources.files import landing_lines, read_lines

# ---------------------------------------------------------------------------
# Edge files


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return T.edge_file_lines(spark, tables).select("value")


def _edges(spark: SparkSession, tables: str) -> DataFrame:
    return parse_edges(_lines(spark, tables), "drop")


def kept_edge_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Edge-file lines with at least two fields, unchanged."""
    return _lines(spark, tables).where(is_edge_line("value"))


def parsed_edges(spark: SparkSession, tables: str) -> DataFrame:
    """``(src, dst)`` per usable edge line; malformed lines are dropped."""
    return _edges(spark, tables)


def parsed_edges_strict(spark: SparkSession, tables: str) -> DataFrame:
    """``(src, dst)`` per line; the job fails on the first malformed line."""
    return parse_edges(_lines(spark, tables), "fail")


def parsed_edges_self_loop(spark: SparkSession, tables: str) -> DataFrame:
    """``(src, dst)`` per line; a single-field line becomes a self-loop."""
    return parse_edges(_lines(spark, tables), "self_loop")


def parsed_edges_tab_self_loop(spark: SparkSession, tables: str) -> DataFrame:
    """As ``parsed_edges_self_loop`` over lines that contain a tab."""
    return parse_edges(_lines(spark, tables), "tab_self_loop")


def unique_edges(spark: SparkSession, tables: str) -> DataFrame:
    return E.distinct_edges(_edges(spark, tables))


def source_adjacency(spark: SparkSession, tables: str) -> DataFrame:
    return E.adjacency_lists(_edges(spark, tables))


def source_out_degrees(spark: SparkSession, tables: str) -> DataFrame:
    return E.out_degrees(_edges(spark, tables))


def target_in_degrees(spark: SparkSession, tables: str) -> DataFrame:
    return E.in_degrees(_edges(spark, tables))


def dangling_targets(spark: SparkSession, tables: str) -> DataFrame:
    return E.dangling_targets(_edges(spark, tables))


def edge_file_stats(spark: SparkSession, tables: str) -> DataFrame:
    return E.graph_stats(_lines(spark, tables))


def approx_target_count(spark: SparkSession, tables: str) -> DataFrame:
    return E.approx_distinct_targets(_edges(spark, tables))


def approx_heavy_targets(spark: SparkSession, tables: str) -> DataFrame:
    return E.heavy_targets(_edges(spark, tables))


def see_also_pages(spark: SparkSession, tables: str) -> DataFrame:
    """For every link target, the ten others that most often appear on the same pages."""
    return co_linked_pages(_edges(spark, tables))


def page_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Each page's group of pages that can all reach each other through links."""
    return strongly_linked_groups(_edges(spark, tables))


# ---------------------------------------------------------------------------
# PageRank over the edge files


def initial_ranks(spark: SparkSession, tables: str) -> DataFrame:
    return G.rank_init(_edges(spark, tables))


def _first_round_join(spark: SparkSession, tables: str) -> DataFrame:
    edges = _edges(spark, tables)
    return G.edge_rank_join(G.link_graph_table(edges), G.rank_init(edges))


def first_round_contributions(spark: SparkSession, tables: str) -> DataFrame:
    return G.rank_contributions(_first_round_join(spark, tables))


def first_round_contribution_sums(spark: SparkSession, tables: str) -> DataFrame:
    return G.contribution_sum(first_round_contributions(spark, tables))


def first_round_ranks(spark: SparkSession, tables: str) -> DataFrame:
    return G.rank_damping(first_round_contribution_sums(spark, tables))


def edges_with_first_round_ranks(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct edge with out-degree and its source's rank after round 1.

    The graph is written once; the first round and the join both read it.
    """
    graph = graph_with_out_degrees(spark, tables)
    shares = G.rank_contributions(graph.withColumn("rank", F.lit(1.0)))
    return G.edge_rank_join(graph, G.rank_damping(G.contribution_sum(shares)))


def graph_with_out_degrees(spark: SparkSession, tables: str, location: str | None = None) -> DataFrame:
    """The loop-invariant graph, written once for reuse across rounds."""
    path = location or scratch_path(spark, "link-graph")
    G.link_graph_table(_edges(spark, tables)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def edge_file_ranks(spark: SparkSession, tables: str) -> DataFrame:
    """``(page, rank)`` after ten rounds over the edge files."""
    return G.pagerank(_edges(spark, tables))


def rank_trace(spark: SparkSession, tables: str) -> DataFrame:
    return G.pagerank_trace(_edges(spark, tables))


def converged_ranks(spark: SparkSession, tables: str) -> DataFrame:
    return G.pagerank_until_converged(_edges(spark, tables))


def best_ranked_pages(spark: SparkSession, tables: str) -> DataFrame:
    return G.top_ranked(G.pagerank(_edges(spark, tables)), 100)


def best_rank_sources(spark: SparkSession, tables: str) -> DataFrame:
    """The ten links that each page of the edge files owes the most rank to."""
    return rank_sources(_edges(spark, tables))


def approx_rank_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    return G.rank_quantiles(G.pagerank(_edges(spark, tables)))


def rank_run_changes(
    spark: SparkSession, tables: str, old_run: str = "run-20240701", new_run: str = "run-20250101"
) -> DataFrame:
    """``(page, old_rank, new_rank, rank_change)`` between two stored ranking runs."""
    runs = T.rank_runs(spark, tables).where(F.col("run").isin(old_run, new_run)).dropDuplicates(["run", "page"])
    changes = G.rank_changes(runs.where(F.col("run") == old_run), runs.where(F.col("run") == new_run))
    return changes.toDF("page", "old_rank", "new_rank", "rank_change")


def _split_last(value: str, sep: str) -> tuple:
    # page = text before the last separator, rank = number after it.
    pattern = r"(?s)^(.*)" + sep + r"([^" + sep + r"]*)$"
    return (
        F.regexp_extract(value, pattern, 1).alias("page"),
        F.regexp_extract(value, pattern, 2).cast("double").alias("rank"),
    )


# ---------------------------------------------------------------------------
# Dump pages


def _dump_pages_with_text(spark: SparkSession, tables: str) -> DataFrame:
    return P.with_text(P.page_text(T.dump_pages(spark, tables)))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """``(title, text)`` of every dump row."""
    return P.page_text(T.dump_pages(spark, tables))


def pages_with_text(spark: SparkSession, tables: str) -> DataFrame:
    return _dump_pages_with_text(spark, tables)


def _links_until(step: str):
    def query(spark: SparkSession, tables: str) -> DataFrame:
        return P.page_links(_dump_pages_with_text(spark, tables), step)

    query.__name__ = f"links_until_{step}"
    query.__doc__ = f"``(title, links)`` of each page with text, extraction stopped after {step}."
    return query


found_links = _links_until("link_find")
lowercased_links = _links_until("link_lowercase")
unlabelled_links = _links_until("link_strip_label")
nonempty_links = _links_until("link_drop_empty")
links_without_sections = _links_until("link_drop_anchor")
page_link_lists = _links_until("link_drop_namespace")


def page_link_edges(spark: SparkSession, tables: str) -> DataFrame:
    """``(src, dst)`` per kept link occurrence; titles keep their case."""
    return P.page_edges(P.page_text(T.dump_pages(spark, tables)))


def page_link_edges_lowercase_titles(spark: SparkSession, tables: str) -> DataFrame:
    return P.page_edges(P.page_text(T.dump_pages(spark, tables)), lowercase_titles=True)


def sql_page_link_edges(spark: SparkSession, tables: str) -> DataFrame:
    """The page edges through the SQL function ``extract_links``."""
    name = L.register_extract_links(spark)
    T.dump_pages(spark, tables).createOrReplaceTempView("linkrank_dump_pages")
    return spark.sql(
        f"""
        SELECT title AS src, dst
        FROM (SELECT title, {name}(revision.text._VALUE) AS links
              FROM linkrank_dump_pages
              WHERE revision.text._VALUE IS NOT NULL)
        LATERAL VIEW explode(links) l AS dst
        """
    )


def current_pages(spark: SparkSession, tables: str, location: str | None = None) -> DataFrame:
    """The current page table: snapshot and increments merged by revision id, written."""
    path = location or scratch_path(spark, "current-pages")
    P.latest_revisions(T.dump_pages(spark, tables)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def current_page_edges(spark: SparkSession, tables: str, location: str | None = None) -> DataFrame:
    """Edges of the current pages, kept current by merging the increments.

    The snapshot files give the first page and edge tables; the increments
    (ordered by their date) are then merged in: a page whose revision id
    grows has all of its edges replaced.  The result is written.
    """
    raw = T.dump_pages(spark, tables)
    order = P.dump_file_order("dump_file")
    snapshot = stage(P.latest_revisions(raw.where(order == 0)), "snapshot-pages")
    edges0 = P.page_edges(snapshot, keep=("page_id",))
    after = P.upsert_pages(snapshot, raw.where(order > 0))
    # Both halves of the merge read the changed pages; few pages change, so only those are written.
    changed = stage(P.changed_pages(snapshot, after), "changed-pages")
    merged = P.merge_page_edges(edges0, changed)
    path = location or scratch_path(spark, "current-edges")
    merged.select("page_id", "src", "dst").write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def current_page_ranks(spark: SparkSession, tables: str) -> DataFrame:
    """Ten rounds over the edges of the current pages; titles keep their case."""
    return G.pagerank(P.page_edges(P.latest_revisions(T.dump_pages(spark, tables))))


def current_page_ranks_lowercase_titles(spark: SparkSession, tables: str) -> DataFrame:
    """As ``current_page_ranks`` with titles lower-cased like link targets."""
    edges = P.page_edges(P.latest_revisions(T.dump_pages(spark, tables)), lowercase_titles=True)
    return G.pagerank(edges)


def increment_rank_changes(spark: SparkSession, tables: str) -> DataFrame:
    """How the daily increments move ranks: the full snapshot's ranks against
    the ranks of the current pages, per page of either."""
    raw = T.dump_pages(spark, tables)
    snapshot = P.latest_revisions(raw.where(P.dump_file_order("dump_file") == 0))
    before = G.pagerank(P.page_edges(snapshot))
    after = G.pagerank(P.page_edges(P.latest_revisions(raw)))
    return G.rank_changes(before, after)


def current_category_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """``(category, pages)``: current pages carrying each category link."""
    return P.category_sizes(P.page_edges(P.latest_revisions(T.dump_pages(spark, tables)), keep=("page_id",)))


def best_category_pages(spark: SparkSession, tables: str) -> DataFrame:
    """The ten best-ranked current pages of every category."""
    pages = P.latest_revisions(T.dump_pages(spark, tables))
    edges = stage(P.page_edges(pages, lowercase_titles=True), "current-edges")
    return P.category_top_pages(edges, G.pagerank(edges))


def page_link_history(spark: SparkSession, tables: str) -> DataFrame:
    """When each page gained and lost each link, over the full dump and its increments."""
    return H.link_history(T.dump_pages(spark, tables))


def wording_targets(spark: SparkSession, tables: str) -> DataFrame:
    """Which pages each link label of the current pages leads to, to resolve names in new text."""
    return P.link_labels(P.newest_revision_rows(T.dump_pages(spark, tables)))


def followed_redirects(spark: SparkSession, tables: str) -> DataFrame:
    """Where every current redirect ends, to mend double, dangling and circular ones."""
    return redirect_destinations(P.newest_revision_rows(T.dump_pages(spark, tables)))


def clicks_from_page(spark: SparkSession, tables: str, start: str = "1903 wesdosha irdelelvo") -> DataFrame:
    """The fewest clicks from one page to every other of the current wiki; null if readers can't get there."""
    pages = stage(P.newest_revision_rows(T.dump_pages(spark, tables)), "current-rows")
    return click_distances(pages.select(F.lower("title").alias("page")), P.page_edges(pages, lowercase_titles=True), start)


def redirect_resolved_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Current-page edges whose targets are resolved through redirect pages.

    A link to a redirect page passes on to the redirect's target, so ranking
    these edges credits the page readers actually land on.
    """
    current = P.latest_revisions(T.dump_pages(spark, tables))
    return P.resolve_redirects(P.page_edges(current), P.redirect_map(current))


def redirect_resolved_ranks(spark: SparkSession, tables: str) -> DataFrame:
    """Ten rounds over the current-page edges with redirects resolved."""
    return G.pagerank(redirect_resolved_edges(spark, tables))


# ---------------------------------------------------------------------------
# Page XML elements


# ---------------------------------------------------------------------------
# Rank files that arrived in the landing folders


def _incoming(spark: SparkSession, tables: str, folder: str = "incoming") -> DataFrame:
    return landing_lines(T.rank_file_lines(spark, tables), folder)


def incoming_rank_records(spark: SparkSession, tables: str) -> DataFrame:
    """``(page, rank_text)`` of every well-formed ``(page,rank)`` line."""
    return parse_rank_tuples(_incoming(spark, tables), "drop")


def incoming_rank_records_strict(spark: SparkSession, tables: str) -> DataFrame:
    """As ``incoming_rank_records``, failing on the first malformed line."""
    return parse_rank_tuples(_incoming(spark, tables), "fail")


def incoming_tsv_rank_records(spark: SparkSession, tables: str) -> DataFrame:
    return parse_rank_tsv(_incoming(spark, tables, "incoming-tsv"), "drop")


def incoming_ranks_above(spark: SparkSession, tables: str, threshold: float = 0.5) -> DataFrame:
    """Records whose rank, read as a number, is above the threshold."""
    return keep_ranks_above(incoming_rank_records(spark, tables), threshold, "numeric")


def incoming_ranks_above_as_text(spark: SparkSession, tables: str, threshold: float = 0.5) -> DataFrame:
    """Records whose rank text sorts after the threshold's text."""
    return keep_ranks_above(incoming_rank_records(spark, tables), threshold, "string")
