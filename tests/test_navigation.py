"""Redirect chains, click distances, link labels and rank sources against plain Python."""

import math
import random
from collections import defaultdict

from linkrank.operators.clicks import click_distances
from linkrank.operators.pagerank import pagerank
from linkrank.operators.pages import link_labels, newest_revision_rows
from linkrank.operators.rank_sources import rank_sources
from linkrank.operators.redirects import redirect_destinations


def test_redirects_are_followed_to_their_end(spark):
    r = random.Random(1)
    rows = [(f"c{i}", f"c{i + 1}") for i in range(70)] + [("c70", None)]  # a long chain to a page
    rows += [(f"o{i}", f"o{(i + 1) % 5}") for i in range(5)] + [("into", "o2"), ("self", "self")]
    rows += [(f"r{i}", f"r{r.randrange(60)}") for i in range(50)]  # r50 to r59 don't exist
    rows += [("two", "z"), ("two", "c69"), ("mixed", "c1"), ("mixed", None), ("case", "C70"), (None, "c1"), ("to mixed", "mixed")]
    found = {x.title: (x.status, x.target, x.hops) for x in redirect_destinations(spark.createDataFrame(rows + rows[:9], "title string, redirect string")).collect()}
    values = defaultdict(list)
    for title, redirect in rows:
        if title is not None:
            values[title].append(redirect)
    onward = {t: min(v) for t, v in values.items() if None not in v}

    def follow(title):
        hops, at = 0, title
        while at in onward and hops <= len(onward):
            hops, at = hops + 1, onward[at]
        return ("loop", None, None) if at in onward else ("page" if at in values else "missing", at, hops)

    assert found == {t: follow(t) for t in onward}


def test_no_redirects(spark):
    assert redirect_destinations(spark.createDataFrame([("a", None)], "title string, redirect string")).count() == 0


def test_click_distances(spark):
    r = random.Random(2)
    edges = [(f"p{r.randrange(80)}", f"p{r.randrange(80)}") for _ in range(110)] + [("p0", "l0")] + [(f"l{i}", f"l{i + 1}") for i in range(20)]
    pages = [("p0",), ("alone",), ("alone",), (None,)]
    links = defaultdict(set)
    for a, b in edges:
        links[a].add(b)
    clicks, level = {"p0": 0}, ["p0"]
    while level:
        level = [b for b in {b for a in level for b in links[a]} if b not in clicks]
        clicks |= dict.fromkeys(level, max(clicks.values()) + 1)
    pages_df, edges_df = spark.createDataFrame(pages, "page string"), spark.createDataFrame(edges * 2, "src string, dst string")
    found = {x.page: x.clicks for x in click_distances(pages_df, edges_df, "p0").collect()}
    assert found == {p: clicks.get(p) for p in {"alone", "p0"} | {x for e in edges for x in e}}
    assert {x.clicks for x in click_distances(pages_df, edges_df, "nowhere").collect()} == {None}


def test_link_labels(spark):
    texts = [
        (1, "[[Rome|The City]] [[rome| the city\t]] [[Paris|the city]] [[Category:X]] [[a#b|c]] [[|d]] [[e|]]"),
        (2, "[[ROME|the city]] [[Rome]] [[rome|x|y]] [[open\n]]"), (3, None), (2, "[[Rome]]"),
    ]
    found = {(x.label, x.target): (x.pages, x.share) for x in link_labels(spark.createDataFrame(texts, "page_id long, text string")).collect()}
    assert found == {("the city", "rome"): (2, 2 / 3), ("the city", "paris"): (1, 1 / 3), ("rome", "rome"): (1, 1.0), ("x|y", "rome"): (1, 1.0)}


def test_newest_revision_rows_keep_ties(spark):
    rows = [(1, "old", None, (1, ("a",))), (1, "b", None, (2, ("b",))), (1, "c", "x", (2, None)), (2, "d", None, (None, ("d",))), (None, "e", None, (9, ("e",)))]
    pages = spark.createDataFrame(rows, "page_id long, title string, redirect string, revision struct<id long, text struct<_VALUE string>>")
    assert sorted((x.page_id, x.title, x.redirect, x.text) for x in newest_revision_rows(pages).collect()) == [(1, "b", None, "b"), (1, "c", "x", None)]


def test_rank_sources(spark):
    r = random.Random(3)
    edges = {(f"p{r.randrange(25)}", f"p{r.randrange(12)}") for _ in range(130)}
    df = spark.createDataFrame(sorted(edges) * 2, "src string, dst string")
    before, after = ({x.page: x.rank for x in pagerank(df, k).collect()} for k in (2, 3))
    degree = defaultdict(int)
    for a, _ in edges:
        degree[a] += 1
    found = defaultdict(list)
    for x in rank_sources(df, top=4, iterations=3).orderBy("page", "position").collect():
        assert math.isclose(x.share, x.given / after[x.page]) and x.position == len(found[x.page]) + 1
        found[x.page].append((x.source, round(x.given, 9)))
    for page in after:
        given = [(a, round(0.85 * before[a] / degree[a], 9)) for a, b in edges if b == page and a in before]
        assert found[page] == sorted(given, key=lambda x: (-x[1], x[0]))[:4]
