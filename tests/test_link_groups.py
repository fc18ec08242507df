"""Groups of pages that reach each other, against Tarjan's algorithm."""

import random

import pytest

from linkrank.operators.link_groups import strongly_linked_groups


def tarjan(edges):
    """Group of every node, by an iterative depth-first search."""
    out = {}
    for a, b in edges:
        out.setdefault(a, []).append(b)
        out.setdefault(b, [])
    index, low, on_stack, stack, group = {}, {}, set(), [], {}
    for root in out:
        if root in index:
            continue
        work = [(root, iter(out[root]))]
        index[root] = low[root] = len(index)
        stack.append(root)
        on_stack.add(root)
        while work:
            node, targets = work[-1]
            for t in targets:
                if t not in index:
                    index[t] = low[t] = len(index)
                    stack.append(t)
                    on_stack.add(t)
                    work.append((t, iter(out[t])))
                    break
                if t in on_stack:
                    low[node] = min(low[node], index[t])
            else:
                work.pop()
                if work:
                    low[work[-1][0]] = min(low[work[-1][0]], low[node])
                if low[node] == index[node]:
                    members = []
                    while not members or members[-1] != node:
                        members.append(stack.pop())
                        on_stack.discard(members[-1])
                    for m in members:
                        group[m] = (min(members), len(members))
    return group


def chains_and_circles(rng):
    edges = []
    for k, n in enumerate((120, 40, 2)):  # circles
        edges += [(f"c{k}-{i}", f"c{k}-{(i + 1) % n}") for i in range(n)]
    edges += [(f"p{i}", f"p{i + 1}") for i in range(90)]  # a chain
    edges += [("c0-7", "p0"), ("p90", "c1-3"), ("c1-9", "c2-0"), ("p50", "p20"), ("p21", "x"), ("x", "p40")]
    return edges


def random_graph(rng):
    nodes = [f"n{i}" for i in range(120)]
    return [(rng.choice(nodes), rng.choice(nodes)) for _ in range(190)]


def dense_groups(rng):
    edges = []
    for g in range(6):
        nodes = [f"g{g}-{i}" for i in range(12)]
        edges += [(rng.choice(nodes), rng.choice(nodes)) for _ in range(45)]
        edges += [(f"g{g}-{rng.randrange(12)}", f"g{max(0, g - 1)}-{rng.randrange(12)}") for _ in range(8)]
    return edges


@pytest.mark.parametrize("build", [chains_and_circles, random_graph, dense_groups])
def test_groups_match_tarjan(spark, build):
    edges = build(random.Random(5))
    edges += edges[:5] + [("", "loop"), ("loop", "loop"), ("É", "e"), ("e", "É")]
    rng = random.Random(6)
    rng.shuffle(edges)
    got = {r.page: (r.group_page, r.group_size) for r in
           strongly_linked_groups(spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert got == tarjan(edges)


def test_no_edges_give_no_groups(spark):
    assert strongly_linked_groups(spark.createDataFrame([], "src string, dst string")).count() == 0
