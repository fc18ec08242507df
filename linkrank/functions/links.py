"""Wiki link extraction as Spark column expressions.

A page's links are found, normalised and filtered in a fixed order:

1. ``find_links``       every shortest, non-overlapping ``[[...]]`` that does not
                        cross a line break, brackets removed
2. ``lowercase_links``  lower-case each link (full Unicode mapping)
3. ``strip_labels``     keep what precedes the first ``|``
4. ``drop_empty``       drop links that are now empty
5. ``drop_sections``    drop whole links whose target holds ``#``
6. ``drop_namespaced``  drop targets holding ``:`` unless they start with
                        ``category:``

The order matters: labels are cut before the ``#`` and ``:`` tests, so those
characters are harmless inside a label, and section links are dropped rather
than shortened.  Every step is a JVM-side higher-order function over an
``ARRAY<STRING>``, so extraction runs inside the scan's stage with no Python
evaluation and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Java regex: '.' matches no line terminator (\n, \r, U+0085, U+2028, U+2029),
# so a link cannot span lines; the lazy '.*?' gives the shortest match and
# matching resumes after each ']]', so matches never overlap.
LINK_PATTERN = r"\[\[(.*?)\]\]"

# Namespace prefix that survives the ':' filter.
CATEGORY_PREFIX = "category:"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def find_links(text: Column | str) -> Column:
    """Inside of every shortest, non-overlapping ``[[...]]``, in page order.

    Null text gives null; text without links gives an empty array.
    """
    return F.regexp_extract_all(_col(text), F.lit(LINK_PATTERN), 1)


def lowercase_links(links: Column | str) -> Column:
    """Lower-case every link so targets compare without regard to case."""
    return F.transform(_col(links), lambda t: F.lower(t))


def strip_labels(links: Column | str) -> Column:
    """Cut each link before its first vertical bar (the display label)."""
    return F.transform(_col(links), lambda t: F.substring_index(t, "|", 1))


def drop_empty(links: Column | str) -> Column:
    """Drop empty link targets."""
    return F.filter(_col(links), lambda t: t != F.lit(""))


def drop_sections(links: Column | str) -> Column:
    """Drop whole links that point at a section (target holds ``#``)."""
    return F.filter(_col(links), lambda t: ~t.contains("#"))


def drop_namespaced(links: Column | str) -> Column:
    """Drop targets in a namespace (holding ``:``), except categories."""
    return F.filter(
        _col(links), lambda t: ~t.contains(":") | t.startswith(CATEGORY_PREFIX)
    )


# The steps in the order they must be applied; each maps Column -> Column.
LINK_STEPS = (
    ("link_find", find_links),
    ("link_lowercase", lowercase_links),
    ("link_strip_label", strip_labels),
    ("link_drop_empty", drop_empty),
    ("link_drop_anchor", drop_sections),
    ("link_drop_namespace", drop_namespaced),
)


def links_up_to(text: Column | str, last_step: str) -> Column:
    """Apply the extraction steps in order, stopping after ``last_step``."""
    names = [name for name, _ in LINK_STEPS]
    if last_step not in names:
        raise ValueError(f"unknown link step {last_step!r}; expected one of {names}")
    out = _col(text)
    for name, step in LINK_STEPS:
        out = step(out)
        if name == last_step:
            break
    return out


def extract_links(text: Column | str) -> Column:
    """Final link list of a page text: all six steps."""
    return links_up_to(text, "link_drop_namespace")


# The same expression in SQL, for the session function ``extract_links``.
EXTRACT_LINKS_SQL_BODY = (
    "filter("
    " filter("
    "  filter("
    "   transform("
    "    transform(regexp_extract_all(text, r'\\[\\[(.*?)\\]\\]', 1), t -> lower(t)),"
    "    t -> substring_index(t, '|', 1)),"
    "   t -> t != ''),"
    "  t -> NOT contains(t, '#')),"
    " t -> NOT contains(t, ':') OR startswith(t, 'category:'))"
)


def register_extract_links(spark: SparkSession, name: str = "extract_links") -> str:
    """Register ``name(text STRING) RETURNS ARRAY<STRING>`` as a SQL function.

    The function is a SQL-bodied temporary function, so Catalyst inlines it
    and it runs as native expressions.  It returns null for null text.
    Spark does not accept the call directly inside a generator such as
    ``explode``; project it in a subquery first.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(text STRING) "
        f"RETURNS ARRAY<STRING> RETURN {EXTRACT_LINKS_SQL_BODY}"
    )
    return name
