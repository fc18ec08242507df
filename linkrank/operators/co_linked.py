"""See-also pages: targets that are linked from the same pages.

Two targets are as similar as the share of pages that link to both among those
that link to either.  Counting that takes every pair of targets on a page, which
is fine for an ordinary page, but a page with a million links would give half a
trillion pairs.  Pages with many links are therefore counted through *profiles*:

* Targets on exactly the same long pages form one profile.  There are few of
  them next to the targets, since most targets are on one long page or none.
* How many long pages two targets share depends on their profiles alone, so it is
  counted for pairs of profiles and added to what ordinary pages show.
* Of the targets that share only long pages with a given one, those linked from the
  fewest pages are the most similar.  The first few of each profile are enough.

The result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.operators.numbering import number_without_gaps
from linkrank.session import stage

LONG_PAGE = 1_000
SALTS = 64
#: Targets on more pages than this are counted in several tasks.
POPULAR = 10_000


def co_linked_pages(edges: DataFrame, top: int = 10, long_page: int = LONG_PAGE) -> DataFrame:
    """``(page, position, related, shared, score)``: the ``top`` most similar targets of each target.

    ``shared`` counts the pages of ``edges`` (``src``, ``dst``) that link to both, and
    ``score`` is their share among the pages that link to either.  Equal scores go
    by the code points of ``related``.  Repeated edges change nothing; a target that
    shares no page with another has no row.  Pages with more than ``long_page``
    distinct links are counted through profiles, with the same result.
    """
    edges = stage(edges.select("src", "dst").distinct(), "co-links")
    targets = number_without_gaps(edges.groupBy("dst").agg(F.count("*").alias("sources")), "dst")
    lengths = edges.groupBy("src").agg((F.count("*") > long_page).alias("long"))
    links = stage(edges.join(targets, "dst").join(lengths, "src").select("src", "id", "sources", "long"), "co-links")
    if links.where("long").isEmpty():
        best = _best(_both_ways(_pairs(links)), top)
    else:
        best = _best_with_long_pages(links, top)
    names = targets.select("id", "dst")
    return (
        best.join(names.select(F.col("id").alias("a"), F.col("dst").alias("page")), "a")
        .join(names.select(F.col("id").alias("b"), F.col("dst").alias("related")), "b")
        .select("page", "position", "related", "shared", "score")
    )


def _pairs(links: DataFrame, *carried: str) -> DataFrame:
    """``(a, b, shared, both)`` with ``a < b``, for targets on the same pages; ``both`` adds up their ``sources``.

    There are far more pairs than links.  A page sends each of its targets the list of
    those after it, which takes less room than pairs, and pairs are made where they are
    counted.  The lists of a target on very many pages are dealt over several tasks.
    """
    columns = ("id", "sources", *carried)
    pages = links.groupBy("src").agg(F.array_sort(F.collect_list(F.struct(*columns))).alias("all"))
    after = pages.select("all", F.posexplode("all").alias("i", "a")).where("i + 1 < size(all)")
    after = after.select("a", F.expr("slice(all, i + 2, size(all))").alias("rest"))
    parts = F.when(F.col("a.sources") > POPULAR, SALTS).otherwise(1)
    after = after.select("*", parts.alias("parts")).select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    own = F.filter("rest", lambda x: F.pmod(x["id"], F.col("parts")) == F.col("part"))
    after = after.select("a", "part", F.when(F.col("parts") == 1, F.col("rest")).otherwise(own).alias("rest")).where("size(rest) > 0")
    sent = after.select(
        F.col("a.id").alias("a"), "part", *[F.col(f"a.{c}").alias(f"{c}_a") for c in columns[1:]],
        *[F.col(f"rest.{c}").alias(f"{c}_b") for c in columns],
    ).repartition("a", "part")
    lists = F.arrays_zip(*[f"{c}_b" for c in columns])
    made = sent.select("a", "part", *[f"{c}_a" for c in columns[1:]], F.inline(lists)).withColumnRenamed("id_b", "b")
    constant = [F.max(f"{c}_{side}").alias(f"{c}_{side}") for c in carried for side in "ab"]
    both = F.max(F.col("sources_a") + F.col("sources_b")).alias("both")
    return made.groupBy("a", "part", "b").agg(F.count("*").alias("shared"), both, *constant).drop("part")


def _both_ways(pairs: DataFrame) -> DataFrame:
    sides = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    return pairs.select("shared", "both", F.inline(sides))


def _score() -> Column:
    return F.col("shared") / (F.col("both") - F.col("shared"))


def _best(pairs: DataFrame, n: int) -> DataFrame:
    """The ``n`` best ``b`` of each ``a``; every task cuts its own share before rows move."""
    order = Window.partitionBy("a").orderBy(F.desc("score"), "b", F.desc("shared"))
    ranked = pairs.withColumn("score", _score()).withColumn("position", F.row_number().over(order))
    return ranked.where(F.col("position") <= n)


def _best_with_long_pages(links: DataFrame, top: int) -> DataFrame:
    long_links = links.where("long")
    # Equal sets of pages have equal counts and equal combined hashes.
    profile_key = [F.count("*").alias("pages"), *[F.bit_xor(F.xxhash64("src", F.lit(i))).alias(f"h{i}") for i in (0, 1)]]
    members = long_links.groupBy("id", "sources").agg(*profile_key)
    profiles = members.groupBy("pages", "h0", "h1").agg(F.min("id").alias("profile"))
    members = stage(members.join(profiles, ["pages", "h0", "h1"]).select("id", "sources", "profile"), "co-profiles")
    samples = members.where("id = profile").select("id", "profile")
    on_page = long_links.join(samples, "id").select("src", "profile")
    common = on_page.select("src", F.col("profile").alias("profile_a")).join(
        on_page.select("src", F.col("profile").alias("profile_b")), "src"
    )
    common = stage(common.groupBy("profile_a", "profile_b").agg(F.count("*").alias("common")), "co-profile-pairs")

    # Targets that share an ordinary page: add the long pages that they share.
    ordinary = links.where("not long").join(members.select("id", "profile"), "id", "left")
    pairs = stage(_pairs(ordinary, "profile"), "co-pairs")
    on_long = "profile_a is not null and profile_b is not null"
    more = pairs.where(on_long).join(common, ["profile_a", "profile_b"], "left")
    more = more.withColumn("shared", F.col("shared") + F.coalesce("common", F.lit(0))).select("a", "b", "shared", "both")
    fewer = pairs.where(f"not ({on_long})").select("a", "b", "shared", "both")

    # The best among all that share a long page, as if they shared no ordinary one.
    # A target meets itself there, hence one more.
    def first(rows: DataFrame, *group: str) -> DataFrame:
        order = Window.partitionBy(*group).orderBy("sources", "id")
        return rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= top + 1).drop("place")

    heads = first(members, "profile").withColumnRenamed("profile", "profile_b")
    offered = first(common.join(heads, "profile_b"), "profile_a", "common").select(
        F.col("profile_a").alias("profile"), F.col("common").alias("shared"), F.col("id").alias("b"),
        F.col("sources").alias("sources_b"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"),
    )
    # One profile can hold most targets, so its members are dealt over many tasks.
    asking = members.select("profile", F.col("id").alias("a"), F.col("sources").alias("sources_a"),
                            F.pmod("id", F.lit(SALTS)).cast("int").alias("salt"))
    by_profile = asking.join(offered, ["profile", "salt"]).where("a <> b")
    by_profile = by_profile.select("shared", "a", "b", (F.col("sources_a") + F.col("sources_b")).alias("both"))

    # A pair can come from both sides; its true count is the larger one.
    twice = _best(_both_ways(more.union(fewer)).unionByName(by_profile), 2 * top)
    once = twice.groupBy("a", "b", "both").agg(F.max("shared").alias("shared"))
    return _best(once, top)
