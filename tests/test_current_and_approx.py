"""Current-page merge, approximate aggregates and the plan of a PageRank round."""

import math

from pyspark.sql import functions as F

from linkrank.functions.records import parse_edges
from linkrank.operators import edges as E
from linkrank.operators import pagerank as G
from linkrank.operators import pages as P
from linkrank.plans import queries as Q
from tests.rowcompare import assert_same_rows


def dump_rows(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/dump_pages.parquet")


def test_upserting_increments_in_date_order_equals_one_merge(spark, data_root):
    raw = dump_rows(spark, data_root)
    order = P.dump_file_order("dump_file")
    days = sorted(r[0] for r in raw.where(order > 0).select(order).distinct().collect())
    current = P.latest_revisions(raw.where(order == 0))
    # Fold the increments a few days at a time, in date order.
    step = max(1, math.ceil(len(days) / 4))
    for i in range(0, len(days), step):
        batch = raw.where(order.isin(days[i:i + step]))
        current = P.upsert_pages(current, batch)
    assert_same_rows(current.collect(), P.latest_revisions(raw).collect())


def test_late_and_repeated_rows_change_nothing(spark, data_root):
    raw = dump_rows(spark, data_root)
    once = P.latest_revisions(raw)
    twice = P.latest_revisions(raw.unionByName(raw))
    assert_same_rows(once.collect(), twice.collect())
    assert once.select("page_id").distinct().count() == once.count()


def test_edge_merge_replaces_whole_pages(spark):
    schema = "page_id BIGINT, title STRING, ns INT, redirect STRING, revision_id BIGINT, revision_time TIMESTAMP, text STRING"
    before = spark.createDataFrame(
        [(1, "A", 0, None, 10, None, "[[x]] [[y]]"), (2, "B", 0, None, 20, None, "[[z]]")], schema
    )
    after = spark.createDataFrame(
        [(1, "A", 0, None, 11, None, "[[w]]"), (2, "B", 0, None, 20, None, "[[z]]"), (3, "C", 0, None, 5, None, "none")],
        schema,
    )
    edges0 = P.page_edges(before, keep=("page_id",))
    merged = P.merge_page_edges(edges0, P.changed_pages(before, after))
    assert sorted(tuple(r) for r in merged.collect()) == [(1, "A", "w"), (2, "B", "z")]


def kept_edges(spark, data_root):
    return parse_edges(spark.read.parquet(f"{data_root}/sf0.01/edge_lines.parquet").select("value"))


def test_approx_distinct_targets(spark, data_root):
    edges = kept_edges(spark, data_root)
    exact = edges.select("dst").distinct().count()
    est = E.approx_distinct_targets(edges).first().targets
    assert abs(est - exact) <= 0.05 * exact


def test_heavy_targets_bounds(spark, data_root):
    edges = kept_edges(spark, data_root).repartition(6)
    n = edges.count()
    exact = {r.dst: r.c for r in edges.groupBy("dst").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.page: r.links for r in E.heavy_targets(edges).collect()}
    for t, c in exact.items():
        if c >= 0.01 * n:
            assert t in got
        if c < 0.009 * n:
            assert t not in got
    for t, est in got.items():
        assert abs(est - exact[t]) <= 0.001 * n


def test_heavy_targets_with_few_counters(spark):
    # Many distinct targets per partition, so the summaries really drop counters.
    rows = [("s", "hot")] * 400 + [("s", f"t{i}") for i in range(3000)]
    edges = spark.createDataFrame(rows, "src STRING, dst STRING").repartition(4)
    got = {r.page: r.links for r in E.heavy_targets(edges, share=0.05, error=0.02).collect()}
    n = len(rows)
    assert set(got) == {"hot"} and abs(got["hot"] - 400) <= 0.02 * n


def test_round_plan_moves_no_graph_rows(spark, data_root):
    graph = G.RankGraph.build(kept_edges(spark, data_root))
    try:
        plan = G.rank_round(graph, graph.initial_ranks())._jdf.queryExecution().executedPlan().toString()
    finally:
        graph.release()
    # The only exchange is the one that sums contributions per target.
    assert plan.count("Exchange hashpartitioning") == 1
    assert "BroadcastExchange" not in plan
    assert "partial_sum" in plan


def test_hot_round_plan(spark):
    rows = [("hub", f"p{i}") for i in range(200)] + [(f"p{i}", f"p{(i * 7) % 200}") for i in range(200)]
    edges = spark.createDataFrame(rows, "src STRING, dst STRING")
    graph = G.RankGraph.build(edges, hot_source_edges=100)
    try:
        assert graph.hot is not None and graph.hot_sources.count() == 1
        plan = G.rank_round(graph, graph.initial_ranks())._jdf.queryExecution().executedPlan().toString()
    finally:
        graph.release()
    # Cold edges: merge join in place; hot edges: broadcast of their ranks only.
    assert plan.count("Exchange hashpartitioning") == 1
    assert "BroadcastExchange" in plan


def test_daily_edge_merges_equal_the_edges_of_the_current_pages(spark, data_root):
    raw = dump_rows(spark, data_root)
    order = P.dump_file_order("dump_file")
    days = sorted(r[0] for r in raw.where(order > 0).select(order).distinct().collect())
    pages = P.latest_revisions(raw.where(order == 0))
    edges = P.page_edges(pages, keep=("page_id",))
    step = max(1, math.ceil(len(days) / 3))
    for i in range(0, len(days), step):
        after = P.upsert_pages(pages, raw.where(order.isin(days[i:i + step])))
        edges = P.merge_page_edges(edges, P.changed_pages(pages, after)).cache()
        pages = after.cache()
    expected = P.page_edges(P.latest_revisions(raw), keep=("page_id",))
    assert_same_rows(edges.select("page_id", "src", "dst").collect(), expected.select("page_id", "src", "dst").collect())


def test_current_page_edges_write_only_the_pages_that_changed(spark, scratch, monkeypatch):
    full, daily = "wiki.xml", "wiki-20240102.xml"
    rows = [
        (full, 1, "A", (10, "[[x]] [[x]]")), (full, 2, "B", (20, "[[z]] [[z]]")), (full, 2, "B", (20, "[[z]] [[z]]")),
        (full, 3, "C", (30, None)), (full, 4, "D", (40, "[[gone]]")),
        (daily, 1, "A2", (11, "[[w]]")), (daily, 2, "B", (19, "[[late]]")), (daily, 4, "D", (41, None)), (daily, 5, "E", (50, "[[new|label]]")),
    ]
    pages = spark.createDataFrame(
        [(f, i, t, 0, None, (r, None, (text,))) for f, i, t, (r, text) in rows],
        "dump_file string, page_id long, title string, ns int, redirect string, "
        "revision struct<id: long, timestamp: timestamp, text: struct<_VALUE: string>>",
    )
    pages.write.parquet(f"{scratch}/dump_pages.parquet")
    written = {}

    def recorded(df, purpose, stage=Q.stage):
        written[purpose] = stage(df, purpose)
        return written[purpose]

    monkeypatch.setattr(Q, "stage", recorded)
    edges = Q.current_page_edges(spark, scratch)
    assert sorted(tuple(r) for r in edges.collect()) == [(1, "A2", "w"), (2, "B", "z"), (2, "B", "z"), (5, "E", "new")]
    ids = [sorted(r.page_id for r in table.select("page_id").collect()) for table in written.values()]
    assert ids == [[1, 2, 3, 4], [1, 4, 5]]
