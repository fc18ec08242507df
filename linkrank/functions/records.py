"""Parsers for the line formats the jobs exchange, as column expressions.

Edge files hold ``src<TAB>dst`` lines; rank files hold ``(page,rank)`` tuple
lines or ``page<TAB>rank`` lines.  Every parser here is a projection or filter
over a one-column table of lines (``value STRING``), so the same code serves
batch reads and streaming reads.

Field splitting follows the rule of the original line-splitting code: the
line is split at tabs and *trailing* empty fields are dropped.  A line is
therefore usable as an edge exactly when it holds a tab followed by a
character other than a tab: ``a\\tb``, ``\\tb`` and ``a\\t\\tc`` are edges,
``a``, ``a\\t`` and ``\\t`` are not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A line with two or more fields once trailing empty fields are removed.
EDGE_LINE_PATTERN = r"\t[^\t]"

# '(' page ',' rank ')': the page runs to the last comma, so it may hold commas.
RANK_TUPLE_PATTERN = r"(?s)^\((.*),([^,]*)\)\z"

ON_MALFORMED = ("drop", "fail", "self_loop", "tab_self_loop")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------------------
# Edge lines


def is_edge_line(value: Column | str = "value") -> Column:
    """True for a line with at least two fields after trailing empties go."""
    return _col(value).rlike(EDGE_LINE_PATTERN)


def field(value: Column | str, index: int) -> Column:
    """The ``index``-th tab-separated field (0-based), null if absent."""
    return F.get(F.split(_col(value), "\t", -1), index)


def parse_edges(lines: DataFrame, on_malformed: str = "drop", value: str = "value") -> DataFrame:
    """Parse edge lines into ``(src, dst)``; repeats are kept.

    ``on_malformed`` decides what happens to a line without two fields:

    * ``"drop"``           the line is skipped
    * ``"fail"``           the job fails on the first such line
    * ``"self_loop"``      a single field ``a`` becomes ``(a, a)``; an empty
                           line becomes ``('', '')``; a line of only tabs is
                           dropped
    * ``"tab_self_loop"``  lines without any tab are dropped first, then as
                           ``"self_loop"``

    Extra fields are ignored; nothing is trimmed, unquoted or re-cased.
    """
    if on_malformed not in ON_MALFORMED:
        raise ValueError(f"on_malformed must be one of {ON_MALFORMED}, got {on_malformed!r}")
    v = F.col(value)
    if on_malformed == "drop":
        return lines.where(is_edge_line(v)).select(
            field(v, 0).alias("src"), field(v, 1).alias("dst")
        )
    if on_malformed == "fail":
        good = is_edge_line(v)
        err = F.raise_error(
            F.concat(F.lit("malformed edge line (needs src<TAB>dst): "), F.to_json(F.array(v)))
        )
        return lines.select(
            F.when(good, field(v, 0)).otherwise(err).alias("src"),
            F.when(good, field(v, 1)).otherwise(err.cast("string")).alias("dst"),
        )
    if on_malformed == "tab_self_loop":
        lines = lines.where(v.contains("\t"))
    # Drop trailing empty fields, then take one or two fields.
    kept = F.regexp_replace(v, r"\t+\z", "")
    only_tabs = (kept == F.lit("")) & (v != F.lit(""))
    parts = F.split(kept, "\t", -1)
    first = F.get(parts, 0)
    second = F.when(F.size(parts) > 1, F.get(parts, 1)).otherwise(first)
    return lines.where(~only_tabs).select(first.alias("src"), second.alias("dst"))


def split_edge_lines(lines: DataFrame, value: str = "value") -> tuple[DataFrame, DataFrame]:
    """Split lines into (good, malformed) by the edge-line rule.

    Both outputs keep every input column, so a malformed line keeps its
    location (file and line number) for inspection.
    """
    good = is_edge_line(F.col(value))
    return lines.where(good), lines.where(~good)


# ---------------------------------------------------------------------------
# Rank records


def is_rank_tuple(value: Column | str = "value") -> Column:
    """True for a ``(page,rank)`` line: '(' ... ',' ... ')'."""
    return _col(value).rlike(RANK_TUPLE_PATTERN)


def parse_rank_tuples(lines: DataFrame, on_malformed: str = "drop", value: str = "value") -> DataFrame:
    """Parse ``(page,rank)`` lines into ``(page, rank_text)`` strings.

    The page is everything between '(' and the last comma, so names may hold
    commas and parentheses; the rank stays text.  Lines that do not start
    with '(' and end with ')' around a comma are malformed: dropped, or with
    ``on_malformed="fail"`` the job fails on the first one.
    """
    v = F.col(value)
    page = F.regexp_extract(v, RANK_TUPLE_PATTERN, 1)
    rank_text = F.regexp_extract(v, RANK_TUPLE_PATTERN, 2)
    if on_malformed == "drop":
        return lines.where(is_rank_tuple(v)).select(page.alias("page"), rank_text.alias("rank_text"))
    if on_malformed == "fail":
        good = is_rank_tuple(v)
        err = F.raise_error(F.concat(F.lit("malformed rank line (needs (page,rank)): "), F.to_json(F.array(v))))
        return lines.select(
            F.when(good, page).otherwise(err).alias("page"),
            F.when(good, rank_text).otherwise(err.cast("string")).alias("rank_text"),
        )
    raise ValueError(f"on_malformed must be 'drop' or 'fail', got {on_malformed!r}")


def parse_rank_tsv(lines: DataFrame, on_malformed: str = "drop", value: str = "value") -> DataFrame:
    """Parse ``page<TAB>rank`` lines into ``(page, rank_text)`` strings.

    A line is well-formed by the edge-line rule (a tab followed by a
    non-tab); extra fields are ignored.
    """
    v = F.col(value)
    if on_malformed == "drop":
        return lines.where(is_edge_line(v)).select(
            field(v, 0).alias("page"), field(v, 1).alias("rank_text")
        )
    if on_malformed == "fail":
        good = is_edge_line(v)
        err = F.raise_error(F.concat(F.lit("malformed rank line (needs page<TAB>rank): "), F.to_json(F.array(v))))
        return lines.select(
            F.when(good, field(v, 0)).otherwise(err).alias("page"),
            F.when(good, field(v, 1)).otherwise(err.cast("string")).alias("rank_text"),
        )
    raise ValueError(f"on_malformed must be 'drop' or 'fail', got {on_malformed!r}")


#: Decimal numbers and infinity; casts alone also take ``1.5f`` and ``0x1p3``.
_NUMBER = r"(?i)\A\s*[+-]?(inf(inity)?|([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?)\s*\z"


def rank_value(rank_text: Column | str = "rank_text") -> Column:
    """The rank text read as a double: trimmed, null when not a decimal number."""
    text = _col(rank_text)
    return F.when(text.rlike(_NUMBER), F.trim(text).try_cast("double"))


def decimal_rank(rank_text: Column | str = "rank_text") -> Column:
    """As ``rank_value``, with null for a text that spells infinity."""
    text = _col(rank_text)
    return F.when(~text.rlike("(?i)inf"), rank_value(text))


def rank_above(rank_text: Column | str = "rank_text", threshold: float = 0.5, compare: str = "numeric") -> Column:
    """Predicate: the record's rank is strictly above ``threshold``.

    ``compare="numeric"`` reads the text as a number; NaN and non-numbers
    fail.  ``compare="string"`` keeps the original comparison of the raw
    text against the threshold's text in code-point order, which agrees
    with the numeric test on ordinary ranks (all at least 0.15) but lets
    ``0.50`` or ``abc`` through and stops ``.9``.
    """
    if compare == "numeric":
        r = rank_value(rank_text)
        return r.isNotNull() & ~F.isnan(r) & (r > F.lit(float(threshold)))
    if compare == "string":
        return _col(rank_text) > F.lit(str(threshold))
    raise ValueError(f"compare must be 'numeric' or 'string', got {compare!r}")


def keep_ranks_above(records: DataFrame, threshold: float = 0.5, compare: str = "numeric") -> DataFrame:
    """Keep records whose ``rank_text`` is above the threshold; text kept as is."""
    return records.where(rank_above("rank_text", threshold, compare))
