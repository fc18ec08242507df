"""Where redirects end: at a page, at a title that nothing has, or nowhere.

Each round looks up where a redirect's current goal has got to and jumps there, which
doubles the distance covered.  A chain of a million redirects takes twenty rounds.  As
long as chains are open, some of them end in each round; once none does, all that is
left runs in circles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.session import stage


def redirect_destinations(pages: DataFrame) -> DataFrame:
    """``(title, status, target, hops)`` for every redirect of ``pages`` (``title``, ``redirect``).

    A title is a redirect if all its rows have one; the smallest counts.  ``status`` is
    ``page`` if a row has the title that the chain ends at, ``missing`` if none has, and
    ``loop`` if the chain never ends, where ``target`` and ``hops`` are null.  Titles are
    exact strings.  Repeated rows change nothing; null titles have no row.
    """
    titles = pages.where("title is not null").groupBy("title").agg(
        F.min("redirect").alias("next"), (F.count("redirect") == F.count("*")).alias("redirects")
    )
    titles = stage(titles, "redirect-titles")
    chains = titles.where("redirects").select("title", F.col("next").alias("at"), F.lit(1).cast("bigint").alias("hops"))
    ended, still_open = _split(chains, titles.where("redirects").select("title"))
    while not still_open.isEmpty():
        # Goals that have ended lead to their end, open ones to where they have got to.
        onward = ended.withColumn("done", F.lit(True)).unionByName(still_open.withColumn("done", F.lit(False)))
        onward = onward.select(F.col("title").alias("at"), F.col("at").alias("after"), F.col("hops").alias("more"), "done")
        jumped = still_open.join(onward, "at").select("title", F.col("after").alias("at"), (F.col("hops") + F.col("more")).alias("hops"), "done")
        jumped = stage(jumped, "redirect-chains")
        newly_ended, still_open = jumped.where("done").drop("done"), jumped.where("not done").drop("done")
        if newly_ended.isEmpty():
            break
        ended = stage(ended.unionByName(newly_ended), "redirect-ends")
    existing = titles.select(F.col("title").alias("at"), F.lit("page").alias("found"))
    placed = ended.join(existing, "at", "left").select(
        "title", F.coalesce("found", F.lit("missing")).alias("status"), F.col("at").alias("target"), F.col("hops").cast("int").alias("hops")
    )
    loops = still_open.select("title", F.lit("loop").alias("status"), F.lit(None).cast("string").alias("target"), F.lit(None).cast("int").alias("hops"))
    return placed.unionByName(loops)


def _split(chains: DataFrame, redirects: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Chains whose goal is no redirect, and those that go on."""
    goes_on = redirects.select(F.col("title").alias("at"), F.lit(True).alias("goes_on"))
    marked = stage(chains.join(goes_on, "at", "left").select("title", "at", "hops", "goes_on"), "redirect-chains")
    return marked.where("goes_on is null").drop("goes_on"), marked.where("goes_on").drop("goes_on")
