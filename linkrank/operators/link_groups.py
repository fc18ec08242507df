"""Groups of pages that can all reach each other through links.

These are the strongly connected components of the link graph.  Three steps
repeat until no edge is left, each a few joins and aggregations over edges of
two numbers:

* **Ends.**  A page without links to it, or without links from it, is a group of
  its own; its edges go.
* **Shortcuts.**  A page with one link only, ``v -> w``, is taken out: whoever
  links to ``v`` links to ``w`` instead.  ``v`` belongs to the group of ``w`` if
  one of the pages that linked to it does, which is settled at the end.  A coin
  for each page keeps neighbours from leaving together.  The same is done against
  the direction of the links.  Long chains and circles shrink by a fixed share in
  each round, so their length costs only a logarithm of rounds.
* **Reachability.**  In what remains, each page learns the smallest page that
  reaches it and the smallest page that it reaches.  If both are the same page,
  it belongs to that page's group.  The others can only share a group with pages
  that learnt the same two, so all other edges go.

Every round is written, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators.numbering import number_in_order
from linkrank.session import shuffle_partitions, stage

# Shortcuts go on while two rounds remove at least this share of the edges.
WORTHWHILE = 0.2

# Groups smaller than this are never treated as large.
LARGE_GROUP = 100_000


def strongly_linked_groups(edges: DataFrame) -> DataFrame:
    """``(page, group_page, group_size)`` for every source or target of ``edges`` (``src``, ``dst``).

    ``group_page`` is the smallest page of the group by code points.  A page that
    shares its group with no other forms one of its own.  Repeated edges and
    self-loops change nothing; no edges give no rows.
    """
    edges = stage(edges.select("src", "dst").distinct(), "group-edges")
    names = edges.select(F.explode(F.array("src", "dst")).alias("page")).distinct()
    pages = number_in_order(names, "page")
    source = pages.select(F.col("page").alias("src"), F.col("id").alias("a"))
    target = pages.select(F.col("page").alias("dst"), F.col("id").alias("b"))
    links = edges.join(source, "src").join(target, "dst").where("a <> b").select("a", "b")
    found = _groups(stage(links, "group-links"))
    return _with_group_sizes(pages.join(found, "id", "left").withColumn("group", F.coalesce("group", "id")))


def _groups(links: DataFrame) -> DataFrame:
    """``(id, group)`` of the nodes of ``links`` that may share a group; the others are on their own."""
    nothing = links.select(F.col("a").alias("id"), F.col("a").alias("group")).where("false")
    found, taken_out, round_number = nothing, [], 0
    left = links.count()
    while left:
        before = None
        while left and (before is None or left <= (1 - WORTHWHILE) * before):
            before = left
            for _ in range(2):
                links, out = _take_out_single_links(links, round_number)
                taken_out.append(out)
                links = links.select(F.col("b").alias("a"), F.col("a").alias("b"))  # the other direction next
                round_number += 1
            left = links.count()
        if left:
            labels = _reachability(links)
            found = found.union(labels.where("first = last").select("id", F.col("first").alias("group")))
            links = stage(_undecided(links, labels), "group-links")
            left = links.count()
    for out in reversed(taken_out):
        found = found.union(stage(_groups_of_taken_out(out, found), "group-members"))
    return found


def _take_out_single_links(links: DataFrame, round_number: int) -> tuple[DataFrame, DataFrame]:
    """The links left, and ``(before, id, next)`` for each link ``before -> id`` to a node taken out."""

    def coin(node: str) -> Column:
        return F.pmod(F.xxhash64(node, F.lit(round_number)), F.lit(2)) == 1

    single = (F.col("n") == 1) & coin("a") & ~coin("only")
    onward = links.groupBy("a").agg(F.count("*").alias("n"), F.min("b").alias("only"))
    onward = onward.select("a", F.when(single, F.col("only")).alias("next"))
    entered = links.select(F.col("b").alias("a")).distinct()
    # Nodes without links to them or from them have no partner in these joins.
    steps = (
        links.join(entered, "a", "left_semi")
        .join(onward.select("a", F.col("next").alias("next_a")), "a")
        .join(onward.select(F.col("a").alias("b"), F.col("next").alias("next_b")), "b")
    )
    steps = stage(steps, "group-steps")
    out = steps.where("next_b is not null").select(
        F.col("a").alias("before"), F.col("b").alias("id"), F.col("next_b").alias("next")
    )
    rest = steps.where("next_a is null").select("a", F.coalesce("next_b", "b").alias("b")).where("a <> b")
    return stage(rest.distinct(), "group-links"), out


def _reachability(links: DataFrame) -> DataFrame:
    """``(id, first, last)``: the smallest node that reaches each node, and the smallest that it reaches."""
    nodes = links.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    labels = stage(nodes.select("id", F.col("id").alias("first"), F.col("id").alias("last")), "group-labels")
    while True:
        own = labels.select("id", "first", "last", F.col("first").alias("old_first"), F.col("last").alias("old_last"))
        none = F.lit(None).cast("bigint")
        forward = links.join(labels.select(F.col("id").alias("a"), "first"), "a")
        backward = links.join(labels.select(F.col("id").alias("b"), "last"), "b")
        heard = own.union(forward.select("b", "first", none, none, none)).union(
            backward.select("a", none, "last", none, none)
        )
        after = heard.groupBy("id").agg(
            F.min("first").alias("first"), F.min("last").alias("last"),
            (F.min("first") < F.max("old_first")).alias("moved_first"),
            (F.min("last") < F.max("old_last")).alias("moved_last"),
        )
        after = stage(after, "group-labels")
        labels = after.select("id", "first", "last")
        if after.where("moved_first or moved_last").isEmpty():
            return labels


def _undecided(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Links between nodes with equal labels that have no group yet."""
    open_labels = labels.where("first <> last")
    a = open_labels.select(F.col("id").alias("a"), "first", "last")
    b = open_labels.select(F.col("id").alias("b"), F.col("first").alias("first_b"), F.col("last").alias("last_b"))
    return links.join(a, "a").join(b, "b").where("first = first_b and last = last_b").select("a", "b")


def _groups_of_taken_out(out: DataFrame, found: DataFrame) -> DataFrame:
    """Nodes that lie on a way from the group of their next node back to it."""
    before = found.select(F.col("id").alias("before"), F.col("group").alias("group_before"))
    after = found.select(F.col("id").alias("next"), F.col("group").alias("group_next"))
    joined = out.join(before, "before", "left").join(after, "next", "left")
    group = F.coalesce("group_next", "next")
    return joined.where(F.coalesce("group_before", "before") == group).select("id", group.alias("group")).distinct()


def _with_group_sizes(members: DataFrame) -> DataFrame:
    """Name and size of each member's group; ``members`` has ``page`` and ``group``.

    Most pages may belong to one group, so the few large groups go to every task
    instead of sending their members to one.  There are no more of them than
    shuffle partitions.
    """
    members = stage(members.select("page", "group"), "group-members")
    groups = members.groupBy("group").agg(F.min("page").alias("group_page"), F.count("*").alias("group_size"))
    groups = stage(groups, "groups")
    large_size = max(LARGE_GROUP, members.count() // shuffle_partitions(members.sparkSession) + 1)
    large = F.broadcast(groups.where(F.col("group_size") >= large_size))
    in_large = members.join(large, "group")
    in_small = members.join(large, "group", "left_anti").join(groups.where(F.col("group_size") < large_size), "group")
    return in_large.unionByName(in_small).select("page", "group_page", "group_size")
