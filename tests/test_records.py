"""Edge-line and rank-line parsers and the rank threshold."""

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from linkrank.functions.records import keep_ranks_above, parse_edges, parse_rank_tsv, parse_rank_tuples, rank_above

# line -> (drop, self_loop, tab_self_loop); None means the line is dropped.
EDGE_CASES = [
    ("a\tb", ("a", "b"), ("a", "b"), ("a", "b")),
    ("a\tb\tc", ("a", "b"), ("a", "b"), ("a", "b")),
    ("\tb", ("", "b"), ("", "b"), ("", "b")),
    ("a\t\tc", ("a", ""), ("a", ""), ("a", "")),
    ("a\t ", ("a", " "), ("a", " "), ("a", " ")),
    ('a\t""', ("a", '""'), ("a", '""'), ("a", '""')),
    ("a", None, ("a", "a"), None),
    ("a\t", None, ("a", "a"), ("a", "a")),
    ("a\t\t", None, ("a", "a"), ("a", "a")),
    ("", None, ("", ""), None),
    ("\t", None, None, None),
    ("\t\t", None, None, None),
]


@pytest.fixture(scope="module")
def edge_lines(spark):
    return spark.createDataFrame([(c[0],) for c in EDGE_CASES], "value STRING")


@pytest.mark.parametrize("mode,col", [("drop", 1), ("self_loop", 2), ("tab_self_loop", 3)])
def test_edge_modes(edge_lines, mode, col):
    got = sorted(tuple(r) for r in parse_edges(edge_lines, mode).collect())
    expected = sorted(c[col] for c in EDGE_CASES if c[col] is not None)
    assert got == expected


def test_strict_fails_on_malformed(edge_lines):
    with pytest.raises((PySparkException, Py4JJavaError)) as err:
        parse_edges(edge_lines, "fail").collect()
    assert "malformed edge line" in str(err.value)


def test_strict_passes_good_lines(spark):
    lines = spark.createDataFrame([("a\tb",), ("\tb",), ("x\ty\tz",)], "value STRING")
    assert sorted(tuple(r) for r in parse_edges(lines, "fail").collect()) == [("", "b"), ("a", "b"), ("x", "y")]


def test_unknown_mode(edge_lines):
    with pytest.raises(ValueError):
        parse_edges(edge_lines, "guess")


# (line, page, rank_text, kept numeric, kept string)
TUPLE_CASES = [
    ("(oak,1.5)", "oak", "1.5", True, True),
    ("(paris, texas,0.7)", "paris, texas", "0.7", True, True),
    ("(mercury (planet),0.4)", "mercury (planet)", "0.4", False, False),
    ("(edge,0.5)", "edge", "0.5", False, False),
    ("(huge,1.0E7)", "huge", "1.0E7", True, True),
    ("(padded,0.50)", "padded", "0.50", False, True),
    ("(tiny,1.0E-4)", "tiny", "1.0E-4", False, True),
    ("(bare,.9)", "bare", ".9", True, False),
    ("(word,abc)", "word", "abc", False, True),
    ("(nan,NaN)", "nan", "NaN", False, True),
    ("(inf,Infinity)", "inf", "Infinity", True, True),
    ("(space, 0.7)", "space", " 0.7", True, False),
    ("(empty,)", "empty", "", False, False),
]
TUPLE_MALFORMED = ["junk", "oak,1.5", "(oak,1.5", "oak,1.5)", "(oak)", ""]


@pytest.fixture(scope="module")
def tuple_lines(spark):
    return spark.createDataFrame([(c[0],) for c in TUPLE_CASES] + [(m,) for m in TUPLE_MALFORMED], "value STRING")


def test_tuple_parse(tuple_lines):
    got = sorted(tuple(r) for r in parse_rank_tuples(tuple_lines).collect())
    assert got == sorted((c[1], c[2]) for c in TUPLE_CASES)


@pytest.mark.parametrize("compare,col", [("numeric", 3), ("string", 4)])
def test_threshold(tuple_lines, compare, col):
    got = sorted(r.page for r in keep_ranks_above(parse_rank_tuples(tuple_lines), 0.5, compare).collect())
    assert got == sorted(c[1] for c in TUPLE_CASES if c[col])


def test_other_threshold(tuple_lines):
    got = sorted(r.page for r in keep_ranks_above(parse_rank_tuples(tuple_lines), 1.0).collect())
    assert got == ["huge", "inf", "oak"]


def test_tuple_parse_strict(spark, tuple_lines):
    with pytest.raises((PySparkException, Py4JJavaError)):
        parse_rank_tuples(tuple_lines, "fail").collect()
    good = spark.createDataFrame([("(a,1)",), ("(b, c,2)",)], "value STRING")
    assert sorted(tuple(r) for r in parse_rank_tuples(good, "fail").collect()) == [("a", "1"), ("b, c", "2")]


def test_tsv_parse(spark):
    lines = spark.createDataFrame(
        [("paris, texas\t0.7",), ("oak\t1.5\textra",), ("oak",), ("oak\t",), ("",), ("\t0.9",)], "value STRING"
    )
    got = sorted(tuple(r) for r in parse_rank_tsv(lines).collect())
    assert got == [("", "0.9"), ("oak", "1.5"), ("paris, texas", "0.7")]


def test_only_decimal_numbers_are_ranks(spark):
    texts = ["1.5f", "0.7d", "0x1p3", "NaN", "", None, ".9", " 2. ", "1.0E7", "Infinity", "+3"]
    df = spark.createDataFrame([(t,) for t in texts], "rank_text string")
    assert [r.rank_text for r in df.where(rank_above()).collect()] == texts[6:]
