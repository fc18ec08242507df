"""Unusual ends of lines and page elements, and pages that share a title."""

from pyspark.sql import Row

from linkrank.functions.records import parse_edges, parse_rank_tuples
from linkrank.operators.pages import category_sizes


def test_only_the_last_character_ends_a_rank_tuple(spark):
    lines = spark.createDataFrame([("(a,1.0)",), ("(b,2.0)\u0085",), ("(c,3.0) ",)], "value string")
    assert [r[0] for r in parse_rank_tuples(lines).collect()] == ["a"]


def test_a_line_separator_is_a_second_field(spark):
    lines = spark.createDataFrame([("a\t ",), ("b\t\t",)], "value string")
    assert sorted(map(tuple, parse_edges(lines, "self_loop").collect())) == [("a", " "), ("b", "b")]


def test_pages_with_one_title_count_twice_in_a_category(spark):
    edges = spark.createDataFrame([Row(page_id=i, src="Same", dst="category:x") for i in (1, 2, 2)])
    assert [tuple(r) for r in category_sizes(edges).collect()] == [("category:x", 2)]
