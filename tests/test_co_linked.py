"""See-also pages against a comparison of all pairs of targets."""

import random
import re
from collections import defaultdict

import pytest

from linkrank.operators import co_linked
from linkrank.operators.co_linked import co_linked_pages


def all_pairs(edges, top):
    sources = defaultdict(set)
    for s, d in edges:
        sources[d].add(s)
    rows = []
    for a in sources:
        scored = []
        for b in sources:
            shared = len(sources[a] & sources[b])
            if a != b and shared:
                scored.append((-shared / len(sources[a] | sources[b]), b, shared))
        rows += [(a, i + 1, b, shared, -score) for i, (score, b, shared) in enumerate(sorted(scored)[:top])]
    return sorted(rows)


def graph(seed):
    rng = random.Random(seed)
    edges = [(f"s{rng.randrange(60)}", f"t{rng.randrange(50)}") for _ in range(260)]
    edges += [("hub", f"t{i}") for i in range(0, 50)] + [("hub", f"only{i}") for i in range(30)]
    edges += [("hub2", f"t{i}") for i in range(0, 50, 2)] + [("hub2", f"only{i}") for i in range(9)]
    edges += [(f"s{i}", "everywhere") for i in range(60)] + [("alone", "island"), ("s1", ""), ("s2", "é"), ("s2", "Z")]
    return edges + edges[:20]


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("long_page", [1000, 12, 3])
def test_equals_all_pairs(spark, seed, long_page):
    edges = graph(seed)
    table = spark.createDataFrame(edges, "src string, dst string")
    for top in (3, 10) if seed == 1 else (10,):
        got = sorted(tuple(r) for r in co_linked_pages(table, top, long_page).collect())
        assert got == all_pairs(edges, top)


def test_no_edges(spark):
    assert co_linked_pages(spark.createDataFrame([], "src string, dst string")).count() == 0


def test_popular_targets_are_dealt_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(co_linked, "POPULAR", 5)
    edges = graph(4)
    for long_page in (1000, 12):
        got = sorted(tuple(r) for r in co_linked_pages(spark.createDataFrame(edges, "src string, dst string"), 10, long_page).collect())
        assert got == all_pairs(edges, 10)


def test_pairs_are_made_where_they_are_counted(spark, capsys):
    links = spark.createDataFrame([("s", 1, 1), ("s", 2, 1), ("s", 3, 1)], "src string, id long, sources long")
    pairs = co_linked._pairs(links)
    pairs.explain()
    assert not re.search(r"hashpartitioning\(a#\w+, b#", capsys.readouterr().out)
    assert sorted(tuple(r) for r in pairs.select("a", "b", "shared", "both").collect()) == [(1, 2, 1, 2), (1, 3, 1, 2), (2, 3, 1, 2)]
