"""Page tables: projection, link lists, edges, and the current-page merge.

A *page table* is ``(title, text)``.  Dump rows carry more (``page_id``,
``revision``, ``dump_file`` ...); ``page_text`` projects them down.

Edges keep the title's case and lower-case the link: a target compares with
titles case-sensitively, so a capitalised title only gains rank through a
link that spells it exactly.  ``lowercase_titles=True`` lower-cases titles the
same way, so titles and targets share one case.

The current-page merge treats the full dump and its daily increments as an
upsert on ``page_id`` where a row replaces the stored one only if its
revision id is larger.  That merge is a max over ``(revision id, earliest
file)``, which is associative and commutative, so applying every increment
in one aggregation gives exactly the table that applying them one by one in
date order would give.  ``upsert_pages`` is the same merge for one new batch
of increments against a stored table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions.links import extract_links, find_links, links_up_to, lowercase_links

CURRENT_PAGE_COLUMNS = ("page_id", "title", "ns", "redirect", "revision_id", "revision_time", "text")


def page_text(raw_pages: DataFrame) -> DataFrame:
    """``(title, text)`` from dump page rows; text is the revision's text value."""
    return raw_pages.select("title", F.col("revision.text._VALUE").alias("text"))


def with_text(pages: DataFrame) -> DataFrame:
    """Drop pages whose text is null; empty or blank texts stay."""
    return pages.where(F.col("text").isNotNull())


def page_links(pages: DataFrame, last_step: str = "link_drop_namespace") -> DataFrame:
    """``(title, links)``: the link list replaces the text.

    ``last_step`` stops the extraction early (see ``linkrank.functions.links``),
    which is useful to inspect what each step removes.
    """
    links = extract_links("text") if last_step == "link_drop_namespace" else links_up_to("text", last_step)
    return pages.select("title", links.alias("links"))


def link_edges(links: DataFrame, lowercase_titles: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """One ``(src, dst)`` edge per link occurrence; pages without links vanish.

    ``keep`` names extra columns (such as ``page_id``) carried onto each edge.
    """
    src = F.lower("title") if lowercase_titles else F.col("title")
    # explode_outer plus a null filter gives exactly explode's rows (a link is
    # never null), but stops the optimizer from inferring a size(links) > 0
    # filter that would run the whole extraction a second time per page.
    exploded = links.select(*keep, src.alias("src"), F.explode_outer("links").alias("dst"))
    return exploded.where(F.col("dst").isNotNull())


def page_edges(pages: DataFrame, lowercase_titles: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Edges of a page table: drop pages without text, extract, explode."""
    titled = with_text(pages).select(*keep, "title", extract_links("text").alias("links"))
    return link_edges(titled, lowercase_titles, keep)


# ---------------------------------------------------------------------------
# Current pages from a full dump plus daily increments


def dump_file_order(dump_file: Column | str = "dump_file") -> Column:
    """Order of dump files: full snapshot files first (0), then increments by
    the ``YYYYMMDD`` date in their name."""
    c = F.col(dump_file) if isinstance(dump_file, str) else dump_file
    day = F.regexp_extract(c, r"(\d{8})\.xml$", 1)
    return F.when(day == "", F.lit(0)).otherwise(day.cast("bigint"))


def _current_rows(raw_pages: DataFrame) -> DataFrame:
    return raw_pages.select(
        "page_id",
        "title",
        "ns",
        "redirect",
        F.col("revision.id").alias("revision_id"),
        F.col("revision.timestamp").alias("revision_time"),
        F.col("revision.text._VALUE").alias("text"),
        dump_file_order("dump_file").alias("file_order"),
    )


def _keep_latest(rows: DataFrame) -> DataFrame:
    # Largest revision id wins; on a tie the row from the earlier file stays.
    # max_by is a declarative aggregate, so a page edited all day is reduced
    # map-side before the shuffle and never lands whole in one task.
    order = F.struct(F.col("revision_id"), -F.col("file_order"))
    row = F.struct(*[F.col(c) for c in CURRENT_PAGE_COLUMNS[1:]], F.col("file_order"))
    latest = rows.groupBy("page_id").agg(F.max_by(row, order).alias("r"))
    return latest.select("page_id", *[F.col(f"r.{c}").alias(c) for c in CURRENT_PAGE_COLUMNS[1:]], "r.file_order")


def latest_revisions(raw_pages: DataFrame) -> DataFrame:
    """One row per ``page_id`` holding its latest revision.

    ``raw_pages`` are dump rows (snapshot and increments together).  Late
    re-deliveries of older revisions and repeated rows change nothing.
    Returns ``page_id, title, ns, redirect, revision_id, revision_time, text``.
    """
    return _keep_latest(_current_rows(raw_pages)).drop("file_order")


def newest_revision_rows(raw_pages: DataFrame) -> DataFrame:
    """All rows ``(page_id, title, redirect, text)`` that carry their page's largest revision id.

    Rows that tie all stay, unlike in ``latest_revisions``.  Rows without a page id or
    revision id never count.
    """
    rows = raw_pages.select(
        "page_id", F.col("revision.id").alias("revision_id"), "title", "redirect", F.col("revision.text._VALUE").alias("text")
    ).where("page_id is not null and revision_id is not null")
    newest = rows.groupBy("page_id").agg(F.max("revision_id").alias("revision_id"))
    return rows.join(newest, ["page_id", "revision_id"], "left_semi").drop("revision_id")


def upsert_pages(current: DataFrame, increments: DataFrame, increment_order: int | None = None) -> DataFrame:
    """Merge increment dump rows into a stored current-page table.

    ``current`` has the columns of ``latest_revisions``; ``increments`` are
    raw dump rows.  A page's stored row is replaced only by a row with a
    larger revision id; ties keep the stored row.
    """
    stored = current.select(*CURRENT_PAGE_COLUMNS, F.lit(-1).cast("bigint").alias("file_order"))
    new = _current_rows(increments)
    if increment_order is not None:
        new = new.withColumn("file_order", F.lit(increment_order).cast("bigint"))
    return _keep_latest(stored.unionByName(new)).drop("file_order")


def changed_pages(before: DataFrame, after: DataFrame) -> DataFrame:
    """Pages of ``after`` that are new or carry a different revision than in ``before``."""
    old = before.select("page_id", F.col("revision_id").alias("_old_revision"))
    joined = after.join(old, "page_id", "left")
    return joined.where(
        F.col("_old_revision").isNull() | (F.col("_old_revision") != F.col("revision_id"))
    ).drop("_old_revision")


def merge_page_edges(current_edges: DataFrame, changed: DataFrame) -> DataFrame:
    """Replace all edges of every changed page by the edges of its new text.

    ``current_edges`` is ``(page_id, src, dst)``; ``changed`` holds the new
    current rows of the pages that changed.  Both sides are keyed by
    ``page_id``, so the replacement is an anti-join plus a union, with one
    shuffle on ``page_id``.
    """
    kept = current_edges.join(changed.select("page_id"), "page_id", "left_anti")
    fresh = page_edges(changed, keep=("page_id",))
    return kept.unionByName(fresh)


# ---------------------------------------------------------------------------
# Categories and redirects of the current pages


def category_sizes(edges: DataFrame) -> DataFrame:
    """``(category, pages)``: pages per ``category:`` target; ``edges`` carries ``page_id``.

    Pages are told apart by id, since two pages may have one title.
    """
    cats = edges.where(F.col("dst").startswith("category:")).select("dst", "page_id").distinct()
    return cats.groupBy(F.col("dst").alias("category")).agg(F.count(F.lit(1)).alias("pages"))


def category_top_pages(edges: DataFrame, ranks: DataFrame, top: int = 10) -> DataFrame:
    """``(category, position, page, rank)``: the ``top`` best-ranked pages of every category.

    A page belongs to the ``category:`` targets that it links to.  Ranks that are
    equal to nine decimals count as ties and go by the page's code points.  Every task
    keeps only its own best pages of a category before rows move.
    """
    members = edges.where(F.col("dst").startswith("category:")).select("src", "dst").distinct()
    ranked = members.join(ranks, F.col("src") == F.col("page")).select(F.col("dst").alias("category"), "page", "rank")
    order = Window.partitionBy("category").orderBy(F.desc(F.round("rank", 9)), "page")
    best = ranked.withColumn("position", F.row_number().over(order)).where(F.col("position") <= top)
    return best.select("category", "position", "page", "rank")


def link_labels(pages: DataFrame) -> DataFrame:
    """``(label, target, pages, share)``: what each wording of a link leads to, and how often.

    ``pages`` has ``page_id`` and ``text``.  A link shows the text after its first ``|``,
    or its target without one, less the spaces and tabs around it.  ``pages`` counts the pages with
    such a link, and ``share`` is their part among all targets of the label.  Links to
    sections and namespaces, categories included, and empty labels don't count.
    """
    found = F.transform(lowercase_links(find_links("text")), lambda link: F.struct(
        F.substring_index(link, "|", 1).alias("target"),
        F.when(F.contains(link, F.lit("|")), F.substring(link, F.instr(link, F.lit("|")) + 1, F.length(link))).otherwise(link).alias("label"),
    ))
    links = pages.select("page_id", F.explode_outer(F.array_distinct(found)).alias("link")).select(
        "page_id", F.btrim("link.label", F.lit(" \t")).alias("label"), "link.target"
    )
    links = links.where("label <> '' and target <> '' and not contains(target, '#') and not contains(target, ':')")
    counted = links.distinct().groupBy("label", "target").agg(F.count("*").alias("pages"))
    totals = counted.groupBy("label").agg(F.sum("pages").alias("total"))
    return counted.join(totals, "label").select("label", "target", "pages", (F.col("pages") / F.col("total")).alias("share"))


def redirect_map(current: DataFrame) -> DataFrame:
    """``(alias, target)``: lower-cased redirect titles and where they point.

    Titles that differ only in case collapse to one alias, which keeps the
    smallest target, so resolving never multiplies an edge.
    """
    redirects = current.where(F.col("redirect").isNotNull()).select(
        F.lower("title").alias("alias"), F.lower("redirect").alias("target")
    )
    return redirects.groupBy("alias").agg(F.min("target").alias("target"))


def resolve_redirects(edges: DataFrame, redirects: DataFrame) -> DataFrame:
    """Replace each target that is a redirect title by the redirect's target (one hop)."""
    joined = edges.join(redirects, edges["dst"] == redirects["alias"], "left")
    return joined.select(*[c for c in edges.columns if c != "dst"], F.coalesce("target", "dst").alias("dst"))
