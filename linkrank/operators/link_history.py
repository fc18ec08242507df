"""When pages gained and lost their links.

Over the revisions of a page, a link is held in unbroken stretches.  Revisions
are numbered over the whole table, so "the next revision of the page" is the next
number and needs no look at all revisions of a page in one place.  Every revision
that holds a link counts +1 at its own number and -1 at the next one; where the
sum isn't zero, the link was gained or lost.  These sums combine in each task, so
a page edited all day with links that never change leaves next to nothing to sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions.links import extract_links
from linkrank.operators.numbering import number_without_gaps
from linkrank.session import stage


def link_history(raw_pages: DataFrame) -> DataFrame:
    """``(page_id, link, added_in, removed_in)``: one row for each unbroken stretch.

    ``raw_pages`` are dump rows of the snapshot and the increments in any order.
    ``added_in`` is the first revision with the link and ``removed_in`` the next one
    without it, null while the link is still there.  A revision holds the links of
    all its rows; a null text holds none, and rows without a revision id are ignored.
    """
    rows = raw_pages.select("page_id", F.col("revision.id").alias("revision_id"), F.col("revision.text._VALUE").alias("text"))
    rows = rows.where("page_id is not null and revision_id is not null")
    revisions = number_without_gaps(rows.select("page_id", "revision_id").distinct(), "page_id", "revision_id", name="n")
    revisions = stage(revisions, "revisions")
    following = revisions.select("page_id", (F.col("n") - 1).alias("n"), F.col("revision_id").alias("next_id"))
    revisions = revisions.join(following, ["page_id", "n"], "left")

    links = rows.select("page_id", "revision_id", F.explode_outer(extract_links("text")).alias("link"))
    held = links.where("link is not null").distinct().join(revisions, ["page_id", "revision_id"])
    marks = F.array(
        F.struct(F.col("n"), F.lit(1).alias("mark"), F.col("revision_id").alias("at")),
        F.struct((F.col("n") + 1).alias("n"), F.lit(-1).alias("mark"), F.col("next_id").alias("at")),
    )
    changes = (
        held.select("page_id", "link", F.inline(marks))
        .groupBy("page_id", "link", "n")
        .agg(F.sum("mark").alias("mark"), F.max("at").alias("at"))
        .where("mark <> 0")
    )
    # Gains and losses alternate, so a gain's next change is its loss.
    in_order = Window.partitionBy("page_id", "link").orderBy("n")
    return (
        changes.withColumn("removed_in", F.lead("at").over(in_order))
        .where("mark = 1")
        .select("page_id", "link", F.col("at").alias("added_in"), "removed_in")
    )
