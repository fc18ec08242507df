"""Reference SQL (DuckDB dialect) stating what the table queries return.

Each constant is a complete query over views named after the tables
(``edge_lines``, ``dump_pages``, ``rank_lines``).  The tests run them in
DuckDB and compare with the Spark queries of ``linkrank.plans.queries``;
they share no code with the Spark side, only the rules.

DuckDB differs from the JVM in a few places, handled here:

* Java's ``.`` never matches a line terminator; RE2 needs them spelled out.
* Java lower-cases a word-final capital sigma to final sigma and the dotted
  capital I to ``i`` plus a combining dot; DuckDB does neither.
* Bare numeric literals are decimals in DuckDB; constants are cast to DOUBLE.
"""

from __future__ import annotations

TAB = "chr(9)"
GOOD_LINE = r"regexp_matches(value, '\t[^\t]')"
LINK_RUNS = r"regexp_extract_all({x}, '\[\[([^\n\r\x{{85}}\x{{2028}}\x{{2029}}]*?)\]\]', 1)"
RESET, DAMPING = "CAST(0.15 AS DOUBLE)", "CAST(0.85 AS DOUBLE)"


def java_lower(x: str) -> str:
    """SQL lower-casing ``x`` as the JVM does (final sigma, dotted I)."""
    return (
        f"lower(regexp_replace(replace({x}, 'İ', 'i' || chr(775)), "
        r"'(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"
    )


def link_steps(x: str, last: str) -> str:
    """The link list of text ``x``, with extraction stopped after step ``last``."""
    steps = [
        ("link_find", lambda e: LINK_RUNS.format(x=e)),
        ("link_lowercase", lambda e: f"list_transform({e}, lambda t: {java_lower('t')})"),
        ("link_strip_label", lambda e: f"list_transform({e}, lambda t: split_part(t, '|', 1))"),
        ("link_drop_empty", lambda e: f"list_filter({e}, lambda t: t <> '')"),
        ("link_drop_anchor", lambda e: f"list_filter({e}, lambda t: NOT contains(t, '#'))"),
        (
            "link_drop_namespace",
            lambda e: f"list_filter({e}, lambda t: NOT contains(t, ':') OR starts_with(t, 'category:'))",
        ),
    ]
    out = x
    for name, step in steps:
        out = step(out)
        if name == last:
            return out
    raise ValueError(last)


LINKS = link_steps("text", "link_drop_namespace")

# --- edge files ---------------------------------------------------------------

EDGES = f"""SELECT string_split(value, {TAB})[1] AS src, string_split(value, {TAB})[2] AS dst
FROM edge_lines WHERE {GOOD_LINE}"""

KEPT_EDGE_LINES_SQL = f"SELECT value FROM edge_lines WHERE {GOOD_LINE}"

PARSED_EDGES_SQL = EDGES

_SELF_LOOP = f"""SELECT parts[1] AS src, CASE WHEN len(parts) > 1 THEN parts[2] ELSE parts[1] END AS dst
FROM (SELECT string_split(kept, {TAB}) AS parts FROM (
  SELECT value, regexp_replace(value, '\\t+$', '') AS kept FROM edge_lines {{where}}) s
  WHERE NOT (kept = '' AND value <> '')) p"""

SELF_LOOP_EDGES_SQL = _SELF_LOOP.format(where="")
TAB_SELF_LOOP_EDGES_SQL = _SELF_LOOP.format(where="WHERE contains(value, chr(9))")

MALFORMED_EDGE_LINES_SQL = f"SELECT file_name, line_no, value FROM edge_lines WHERE NOT {GOOD_LINE}"

DISTINCT_EDGES_SQL = f"SELECT DISTINCT src, dst FROM ({EDGES}) e"

ADJACENCY_SQL = f"SELECT src, list_sort(list_distinct(list(dst))) AS neighbors FROM ({EDGES}) e GROUP BY src"

OUT_DEGREE_SQL = f"SELECT src, count(DISTINCT dst) AS out_degree FROM ({EDGES}) e GROUP BY src"

IN_DEGREE_SQL = f"""SELECT dst AS page, count(*) AS links, count(DISTINCT src) AS sources
FROM ({EDGES}) e GROUP BY dst"""

DANGLING_TARGETS_SQL = f"""WITH e AS ({EDGES})
SELECT dst AS page, count(DISTINCT src) AS sources FROM e
WHERE dst NOT IN (SELECT src FROM e) GROUP BY dst"""

EDGE_FILE_STATS_SQL = f"""WITH e AS ({EDGES}), d AS (SELECT DISTINCT src, dst FROM e)
SELECT (SELECT count(*) FROM edge_lines) AS lines,
       (SELECT count(*) FROM e) AS kept_lines,
       (SELECT count(*) FROM d) AS distinct_edges,
       (SELECT count(DISTINCT src) FROM d) AS sources,
       (SELECT count(DISTINCT dst) FROM d) AS targets,
       (SELECT count(*) FROM (SELECT src FROM d UNION SELECT dst FROM d) v) AS vertices,
       (SELECT count(*) FROM d WHERE src = dst) AS self_loops"""


# --- PageRank -----------------------------------------------------------------


def ranks_sql(edges: str, rounds: int, select: str = "SELECT page, rank FROM r{k}") -> str:
    """The PageRank variant over ``edges`` unrolled into ``rounds`` CTEs."""
    ctes = [
        f"e AS (SELECT DISTINCT src, dst FROM ({edges}) x)",
        "g AS (SELECT e.src, e.dst, d.out_degree FROM e JOIN "
        "(SELECT src, count(*) AS out_degree FROM e GROUP BY src) d ON e.src = d.src)",
        "r0 AS (SELECT DISTINCT src AS page, CAST(1.0 AS DOUBLE) AS rank FROM e)",
    ]
    for k in range(1, rounds + 1):
        ctes.append(
            f"r{k} AS (SELECT g.dst AS page, {RESET} + {DAMPING} * sum(r.rank / g.out_degree) AS rank "
            f"FROM g JOIN r{k - 1} r ON g.src = r.page GROUP BY g.dst)"
        )
    return "WITH " + ",\n".join(ctes) + "\n" + select.format(k=rounds)


RANK_INIT_SQL = ranks_sql(EDGES, 0)

FIRST_ROUND_CONTRIBUTIONS_SQL = ranks_sql(
    EDGES, 0, "SELECT g.dst AS page, CAST(1.0 AS DOUBLE) / g.out_degree AS contribution FROM g"
)

FIRST_ROUND_SUMS_SQL = ranks_sql(
    EDGES, 0, "SELECT g.dst AS page, sum(CAST(1.0 AS DOUBLE) / g.out_degree) AS total FROM g GROUP BY g.dst"
)

FIRST_ROUND_RANKS_SQL = ranks_sql(EDGES, 1)

EDGES_WITH_FIRST_ROUND_RANKS_SQL = ranks_sql(
    EDGES, 1, "SELECT g.src, g.dst, g.out_degree, r.rank FROM g JOIN r1 r ON g.src = r.page"
)

LINK_GRAPH_SQL = ranks_sql(EDGES, 0, "SELECT src, dst, out_degree FROM g")

EDGE_FILE_RANKS_SQL = ranks_sql(EDGES, 10)

RANK_TRACE_SQL = ranks_sql(
    EDGES,
    10,
    "SELECT * FROM ("
    + " UNION ALL ".join(
        f"SELECT CAST({k} AS INTEGER) AS iteration, count(*) AS pages, coalesce(sum(rank), 0.0) AS rank_sum, "
        f"max(rank) AS rank_max FROM r{k}"
        for k in range(1, 11)
    )
    + ") t",
)

TOP_RANKED_SQL = ranks_sql(
    EDGES,
    10,
    "SELECT CAST(row_number() OVER (ORDER BY rank DESC, page) AS INTEGER) AS position, page, rank "
    "FROM r{k} ORDER BY rank DESC, page LIMIT 100",
)

SEE_ALSO_PAGES_SQL = f"""WITH d AS (SELECT DISTINCT src, dst FROM ({EDGES}) e),
  n AS (SELECT dst, count(*) AS sources FROM d GROUP BY dst),
  pairs AS (SELECT a.dst AS page, b.dst AS related, count(*) AS shared FROM d a JOIN d b ON a.src = b.src AND a.dst <> b.dst GROUP BY 1, 2),
  scored AS (SELECT pairs.*, shared / (x.sources + y.sources - shared) AS score
             FROM pairs JOIN n x ON page = x.dst JOIN n y ON related = y.dst)
SELECT page, CAST(row_number() OVER w AS INTEGER) AS position, related, shared, score FROM scored
WINDOW w AS (PARTITION BY page ORDER BY score DESC, related) QUALIFY row_number() OVER w <= 10"""

# --- dump pages and links -----------------------------------------------------

PAGE_TEXT_SQL = "SELECT title, revision['text']['_VALUE'] AS text FROM dump_pages"

PAGES_WITH_TEXT_SQL = f"SELECT title, text FROM ({PAGE_TEXT_SQL}) p WHERE text IS NOT NULL"


def links_sql(last_step: str) -> str:
    return f"SELECT title, {link_steps('text', last_step)} AS links FROM ({PAGES_WITH_TEXT_SQL}) p"


FOUND_LINKS_SQL = links_sql("link_find")
LOWERCASED_LINKS_SQL = links_sql("link_lowercase")
UNLABELLED_LINKS_SQL = links_sql("link_strip_label")
NONEMPTY_LINKS_SQL = links_sql("link_drop_empty")
LINKS_WITHOUT_SECTIONS_SQL = links_sql("link_drop_anchor")
PAGE_LINK_LISTS_SQL = links_sql("link_drop_namespace")

PAGE_LINK_EDGES_SQL = f"SELECT src, dst FROM (SELECT title AS src, unnest({LINKS}) AS dst FROM ({PAGES_WITH_TEXT_SQL}) p) x"

PAGE_LINK_EDGES_LOWERCASE_TITLES_SQL = (
    f"SELECT src, dst FROM (SELECT {java_lower('title')} AS src, unnest({LINKS}) AS dst "
    f"FROM ({PAGES_WITH_TEXT_SQL}) p) x"
)


def tsv_field(x: str) -> str:
    """A field as the delimited-text writer lays it out (trim, then quote)."""
    t = f"regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    return (
        f"CASE WHEN {x} IS NULL THEN '' "
        f"WHEN regexp_matches({t}, '[\"\\t]') THEN '\"' || replace({t}, '\"', '\\\"') || '\"' "
        f"ELSE {t} END"
    )


PAGE_EDGE_TSV_LINES_SQL = f"SELECT {tsv_field('src')} || chr(9) || {tsv_field('dst')} AS line FROM ({PAGE_LINK_EDGES_SQL}) e"

PAGE_EDGES_AFTER_TSV_SQL = f"""SELECT string_split(line, {TAB})[1] AS src, string_split(line, {TAB})[2] AS dst
FROM ({PAGE_EDGE_TSV_LINES_SQL}) l WHERE regexp_matches(line, '\\t[^\\t]')"""

_FILE_ORDER = (
    "CASE WHEN regexp_extract(dump_file, '(\\d{8})\\.xml$', 1) = '' THEN 0 "
    "ELSE CAST(regexp_extract(dump_file, '(\\d{8})\\.xml$', 1) AS BIGINT) END"
)

CURRENT_PAGES_SQL = f"""SELECT page_id, title, ns, redirect, revision_id, revision_time, text FROM (
  SELECT page_id, title, ns, redirect, revision['id'] AS revision_id,
         revision['timestamp'] AS revision_time, revision['text']['_VALUE'] AS text,
         row_number() OVER (PARTITION BY page_id ORDER BY revision['id'] DESC, {_FILE_ORDER}) AS rn
  FROM dump_pages) x WHERE rn = 1"""

SNAPSHOT_PAGES_SQL = CURRENT_PAGES_SQL.replace(
    "FROM dump_pages) x", f"FROM dump_pages WHERE {_FILE_ORDER} = 0) x"
)

CURRENT_PAGE_EDGES_SQL = f"""SELECT page_id, src, dst FROM (
  SELECT page_id, title AS src, unnest({LINKS}) AS dst FROM ({CURRENT_PAGES_SQL}) c WHERE text IS NOT NULL) x"""

CURRENT_PAGE_RANKS_SQL = ranks_sql(
    f"SELECT src, dst FROM ({CURRENT_PAGE_EDGES_SQL}) c", 10
)

CURRENT_PAGE_RANKS_LOWERCASE_TITLES_SQL = ranks_sql(
    f"SELECT {java_lower('src')} AS src, dst FROM ({CURRENT_PAGE_EDGES_SQL}) c", 10
)

CATEGORY_SIZES_SQL = f"""SELECT dst AS category, count(DISTINCT page_id) AS pages
FROM ({CURRENT_PAGE_EDGES_SQL}) e WHERE starts_with(dst, 'category:') GROUP BY dst"""

REDIRECT_RESOLVED_EDGES_SQL = f"""WITH r AS (
  SELECT {java_lower('title')} AS alias, min({java_lower('redirect')}) AS target
  FROM ({CURRENT_PAGES_SQL}) c WHERE redirect IS NOT NULL GROUP BY 1)
SELECT e.src, coalesce(r.target, e.dst) AS dst FROM ({CURRENT_PAGE_EDGES_SQL}) e LEFT JOIN r ON e.dst = r.alias"""

REDIRECT_RESOLVED_RANKS_SQL = ranks_sql(REDIRECT_RESOLVED_EDGES_SQL, 10)

_SNAPSHOT_EDGES = f"""SELECT title AS src, unnest({LINKS}) AS dst FROM ({SNAPSHOT_PAGES_SQL}) c WHERE text IS NOT NULL"""

INCREMENT_RANK_CHANGES_SQL = f"""SELECT coalesce(b.page, a.page) AS page, b.rank AS rank_before, a.rank AS rank_after,
       a.rank - b.rank AS change
FROM ({ranks_sql(_SNAPSHOT_EDGES, 10)}) b
FULL OUTER JOIN ({ranks_sql(f"SELECT src, dst FROM ({CURRENT_PAGE_EDGES_SQL}) c", 10)}) a ON a.page = b.page"""

CATEGORY_TOP_PAGES_SQL = f"""WITH e AS (SELECT DISTINCT {java_lower('src')} AS src, dst FROM ({CURRENT_PAGE_EDGES_SQL}) c),
  r AS ({CURRENT_PAGE_RANKS_LOWERCASE_TITLES_SQL})
SELECT dst AS category, CAST(row_number() OVER w AS INTEGER) AS position, page, rank
FROM e JOIN r ON e.src = r.page WHERE starts_with(dst, 'category:')
WINDOW w AS (PARTITION BY dst ORDER BY round(rank, 9) DESC, page) QUALIFY row_number() OVER w <= 10"""

_LINK_STRETCHES = f"""WITH texts AS (
  SELECT page_id, revision['id'] AS id, revision['text']['_VALUE'] AS text FROM dump_pages WHERE revision['id'] IS NOT NULL),
revisions AS (
  SELECT page_id, id, row_number() OVER w AS n, lead(id) OVER w AS next_id FROM (SELECT DISTINCT page_id, id FROM texts) x
  WINDOW w AS (PARTITION BY page_id ORDER BY id)),
held AS (
  SELECT *, n - row_number() OVER (PARTITION BY page_id, link ORDER BY n) AS stretch
  FROM (SELECT DISTINCT page_id, id, unnest({LINKS}) AS link FROM texts WHERE text IS NOT NULL) l
  JOIN revisions USING (page_id, id))
SELECT page_id, link, min(id) AS added_in, arg_max(coalesce(next_id, -1), n) AS last_next FROM held GROUP BY page_id, link, stretch"""

PAGE_LINK_HISTORY_SQL = f"""SELECT page_id, link, added_in, nullif(last_next, -1) AS removed_in FROM ({_LINK_STRETCHES}) h"""

RANK_RUN_CHANGES_SQL = """WITH r AS (SELECT DISTINCT run, page, rank FROM rank_runs)
SELECT coalesce(o.page, n.page) AS page, o.rank AS old_rank, n.rank AS new_rank, n.rank - o.rank AS rank_change
FROM (SELECT * FROM r WHERE run = 'run-20240701') o FULL JOIN (SELECT * FROM r WHERE run = 'run-20250101') n ON o.page = n.page"""

# --- rank files in landing folders --------------------------------------------


def landing_sql(folder: str) -> str:
    """One copy of every line of the visible files directly in ``folder``."""
    return f"""SELECT file_path, line_no, value FROM (
  SELECT *, row_number() OVER (PARTITION BY file_path, line_no) AS rn FROM rank_lines
  WHERE starts_with(file_path, '{folder}/') AND NOT contains(substr(file_path, {len(folder) + 2}), '/')
    AND NOT regexp_matches(file_path, '/[._][^/]*$')) x WHERE rn = 1"""


INCOMING = landing_sql("incoming")
_TUPLE = r"'^\((.*),([^,]*)\)$'"

INCOMING_RANK_RECORDS_SQL = f"""SELECT regexp_extract(value, {_TUPLE}, 1) AS page,
       regexp_extract(value, {_TUPLE}, 2) AS rank_text
FROM ({INCOMING}) l WHERE regexp_matches(value, {_TUPLE})"""

INCOMING_TSV_RANK_RECORDS_SQL = f"""SELECT string_split(value, {TAB})[1] AS page, string_split(value, {TAB})[2] AS rank_text
FROM ({landing_sql('incoming-tsv')}) l WHERE {GOOD_LINE}"""

_NUMERIC_ABOVE = "TRY_CAST(trim(rank_text) AS DOUBLE) > CAST(0.5 AS DOUBLE) AND NOT isnan(TRY_CAST(trim(rank_text) AS DOUBLE))"

INCOMING_RANKS_ABOVE_SQL = f"SELECT page, rank_text FROM ({INCOMING_RANK_RECORDS_SQL}) r WHERE {_NUMERIC_ABOVE}"

INCOMING_RANKS_ABOVE_AS_TEXT_SQL = f"SELECT page, rank_text FROM ({INCOMING_RANK_RECORDS_SQL}) r WHERE rank_text > '0.5'"

MALFORMED_INCOMING_RANK_LINES_SQL = f"SELECT file_path, line_no, value FROM ({INCOMING}) l WHERE NOT regexp_matches(value, {_TUPLE})"
