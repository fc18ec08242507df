"""How many clicks readers need from one page to every other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.numbering import number_in_order
from linkrank.session import stage

# Each level of pages is a table of its own; so many are merged into one to keep plans short.
MERGED_LEVELS = 8


def click_distances(pages: DataFrame, edges: DataFrame, start: str) -> DataFrame:
    """``(page, clicks)``: the fewest links to follow from ``start``, null where no path leads.

    There is a row for each distinct ``page`` of ``pages`` and each ``src`` and ``dst`` of
    ``edges``.  ``start`` has 0, if it is one of them.  The search goes one level of
    pages at a time, so it takes as many rounds as the farthest page has clicks, and
    every link is followed once.
    """
    edges = stage(edges.select("src", "dst").distinct(), "click-links")
    names = pages.select("page").union(edges.select("src")).union(edges.select("dst")).where("page is not null").distinct()
    numbered = number_in_order(names, "page")
    source, target = (numbered.select(F.col("page").alias(end), F.col("id").alias(name)) for end, name in (("src", "a"), ("dst", "b")))
    links = stage(edges.join(source, "src").join(target, "dst").where("a <> b").select("a", "b"), "click-links")

    level = stage(numbered.where(F.col("page") == start).select("id", F.lit(0).alias("clicks")), "click-level")
    reached, clicks = level, 0
    while not level.isEmpty():
        clicks += 1
        near = links.join(level.select(F.col("id").alias("a")), "a").select(F.col("b").alias("id")).distinct()
        level = stage(near.join(reached, "id", "left_anti").select("id", F.lit(clicks).alias("clicks")), "click-level")
        reached = reached.unionByName(level)
        if clicks % MERGED_LEVELS == 0:
            reached = stage(reached, "click-levels")
    return numbered.join(reached, "id", "left").select("page", "clicks")
