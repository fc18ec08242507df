"""The PageRank variant: small graphs with exact values, properties, variants."""

import os
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linkrank.operators import pagerank as G
from linkrank.session import checkpoint_dir


def ranks_of(spark, edges, iterations=10, **kw):
    df = spark.createDataFrame(edges, "src STRING, dst STRING")
    return {r.page: r.rank for r in G.pagerank(df, iterations, **kw).collect()}


def brute_force(edges, iterations=10, reset=0.15, damping=0.85):
    pairs = sorted(set(edges))
    out = {}
    for u, v in pairs:
        out.setdefault(u, []).append(v)
    ranks = {u: 1.0 for u in out}
    for _ in range(iterations):
        nxt = {}
        for u, r in ranks.items():
            for v in out.get(u, []):
                nxt[v] = nxt.get(v, 0.0) + r / len(out[u])
        ranks = {v: reset + damping * s for v, s in nxt.items()}
    return ranks


SMALL_GRAPHS = {
    "cycle": ([("a", "b"), ("b", "c"), ("c", "a")], {1: dict(a=1, b=1, c=1), 2: dict(a=1, b=1, c=1), 10: dict(a=1, b=1, c=1)}),
    "self_loop": ([("a", "a")], {1: dict(a=1), 2: dict(a=1), 10: dict(a=1)}),
    "chain": ([("a", "b"), ("b", "c")], {1: dict(b=1, c=1), 2: dict(c=1), 10: {}}),
    "case": ([("A", "b"), ("B", "a")], {1: dict(a=1, b=1), 2: {}, 10: {}}),
    "dangling": (
        [("a", "a"), ("a", "b"), ("a", "c"), ("a", "d")],
        {1: dict(a=0.3625, b=0.3625, c=0.3625, d=0.3625), 2: dict(a=0.22703125, b=0.22703125, c=0.22703125, d=0.22703125),
         10: dict(a=0.190476342, b=0.190476342, c=0.190476342, d=0.190476342)},
    ),
    "mixed": (
        [("a", "b"), ("a", "b"), ("a", "c"), ("b", "c"), ("c", "a"), ("c", "d"), ("e", "a")],
        {1: dict(a=1.425, c=1.425, b=0.575, d=0.575), 2: dict(a=0.755625, b=0.755625, d=0.755625, c=1.244375),
         10: dict(a=0.416070961, d=0.416070961, b=0.330439843, c=0.614457163)},
    ),
}


@pytest.mark.parametrize("name", sorted(SMALL_GRAPHS))
@pytest.mark.parametrize("iterations", [1, 2, 10])
def test_small_graphs(spark, name, iterations):
    edges, expected = SMALL_GRAPHS[name]
    got = ranks_of(spark, edges, iterations)
    assert set(got) == set(expected[iterations])
    for page, rank in expected[iterations].items():
        assert got[page] == pytest.approx(rank, abs=1e-9)


def test_hot_sources_give_the_same_ranks(spark):
    rnd = random.Random(7)
    edges = [("hub", f"p{rnd.randrange(60)}") for _ in range(300)]
    edges += [(f"p{rnd.randrange(60)}", f"p{rnd.randrange(60)}") for _ in range(200)]
    edges += [(f"p{i}", "hub") for i in range(0, 60, 3)]
    plain = ranks_of(spark, edges)
    split = ranks_of(spark, edges, hot_source_edges=20)
    assert plain.keys() == split.keys()
    for k in plain:
        assert split[k] == pytest.approx(plain[k], rel=1e-12)
    expected = brute_force(edges)
    assert plain.keys() == expected.keys()
    for k in plain:
        assert plain[k] == pytest.approx(expected[k], rel=1e-12)


edge_lists = st.lists(
    st.tuples(st.sampled_from("abcdefg"), st.sampled_from("abcdefgh")), min_size=0, max_size=25
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(edges=edge_lists, seed=st.integers(0, 1000))
def test_properties(spark, edges, seed):
    """Duplicates, row order and partitioning do not matter; every rank is at least 0.15."""
    expected = brute_force(edges, 3)
    shuffled = edges + edges[: len(edges) // 2]
    random.Random(seed).shuffle(shuffled)
    df = spark.createDataFrame(shuffled, "src STRING, dst STRING").repartition(3)
    got = {r.page: r.rank for r in G.pagerank(df, 3, partitions=5).collect()}
    assert got.keys() == expected.keys()
    for k in got:
        assert got[k] >= 0.15 - 1e-12
        assert got[k] == pytest.approx(expected[k], rel=1e-12)


def test_reset_and_damping_are_parameters(spark):
    edges = [("a", "b"), ("b", "a"), ("a", "c")]
    got = ranks_of(spark, edges, 4, reset=0.2, damping=0.7)
    expected = brute_force(edges, 4, 0.2, 0.7)
    assert got == pytest.approx(expected)


def test_trace(spark):
    edges, _ = SMALL_GRAPHS["mixed"]
    df = spark.createDataFrame(edges, "src STRING, dst STRING")
    rows = sorted(G.pagerank_trace(df).collect())
    assert [r.iteration for r in rows] == list(range(1, 11))
    for r in rows:
        expected = brute_force(edges, r.iteration)
        assert r.pages == len(expected)
        assert r.rank_sum == pytest.approx(sum(expected.values()))
        assert r.rank_max == pytest.approx(max(expected.values()))


def test_trace_of_a_draining_graph(spark):
    df = spark.createDataFrame([("a", "b"), ("b", "c")], "src STRING, dst STRING")
    rows = sorted(G.pagerank_trace(df, 3).collect())
    assert [(r.pages, r.rank_sum, r.rank_max) for r in rows] == [(2, 2.0, 1.0), (1, 1.0, 1.0), (0, 0.0, None)]


def test_converged(spark):
    edges, _ = SMALL_GRAPHS["mixed"]
    df = spark.createDataFrame(edges, "src STRING, dst STRING")
    rows = G.pagerank_until_converged(df).collect()
    k = rows[0].iterations
    assert all(r.iterations == k for r in rows) and 1 <= k <= 200
    at_k, before = brute_force(edges, k), brute_force(edges, k - 1)
    assert {r.page: r.rank for r in rows} == pytest.approx(at_k, abs=1e-12)
    assert at_k.keys() == before.keys() and all(abs(at_k[p] - before[p]) <= 1e-10 for p in at_k)
    earlier, prior = brute_force(edges, k - 1), brute_force(edges, k - 2)
    assert earlier.keys() != prior.keys() or any(abs(earlier[p] - prior[p]) > 1e-10 for p in earlier)


def test_converged_stops_on_empty(spark):
    df = spark.createDataFrame([("a", "b")], "src STRING, dst STRING")
    rows = G.pagerank_until_converged(df).collect()
    assert rows == []


def test_top_ranked_orders_ties_by_page(spark):
    ranks = spark.createDataFrame([("b", 1.0), ("a", 1.0), ("c", 2.0), ("d", 0.5)], "page STRING, rank DOUBLE")
    got = [tuple(r) for r in G.top_ranked(ranks, 3).orderBy("position").collect()]
    assert got == [(1, "c", 2.0), (2, "a", 1.0), (3, "b", 1.0)]


def test_quantiles(spark):
    values = [0.15 + i / 1000 for i in range(1000)]
    ranks = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "page STRING, rank DOUBLE")
    got = {r.q: r.rank for r in G.rank_quantiles(ranks).collect()}
    ordered = sorted(values)
    for q in (0.5, 0.9, 0.99):
        pos = ordered.index(got[q]) + 1
        assert abs(pos - -(-q * 1000 // 1)) <= 10
    empty = ranks.where(F.lit(False))
    assert G.rank_quantiles(empty).collect() == []


def test_graph_tables_leave_the_catalog(spark):
    df = spark.createDataFrame([("a", "b"), ("b", "a")], "src STRING, dst STRING")
    G.pagerank(df, 2).collect()
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("linkrank_")]


def test_scratch_rounds_are_removed_but_the_result_stays(spark):
    df = spark.createDataFrame([("a", "b"), ("b", "a"), ("a", "a")], "src STRING, dst STRING")
    base = checkpoint_dir(spark).removeprefix("file:") + "/linkrank"
    before = set(os.listdir(base)) if os.path.isdir(base) else set()
    ranks = G.pagerank(df, 3)
    assert sorted(r.page for r in ranks.collect()) == ["a", "b"]
    new = [d for d in os.listdir(base) if d not in before and d.startswith("pagerank-")]
    assert len(new) == 1
    assert os.listdir(os.path.join(base, new[0])) == ["ranks_3"]


def test_an_early_stop_keeps_the_round_it_stopped_at(spark):
    df = spark.createDataFrame([("a", "b"), ("b", "a")], "src STRING, dst STRING")
    rounds = G.rank_rounds(df, 5, keep_rounds="last")
    for k, ranks in rounds:
        if k == 2:
            break
    rounds.close()
    assert sorted(r.page for r in ranks.collect()) == ["a", "b"]
