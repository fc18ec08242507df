"""Link extraction: every rule, in order, as column expressions and as SQL."""

import pytest
from pyspark.sql import functions as F

from linkrank.functions import links as L

# (text, expected final links); null text gives null.
CASES = [
    ("[[Oak]] [[Oak]]", ["oak", "oak"]),
    ("[[Oak Tree|the oak]]", ["oak tree"]),
    ("[[a|b|c]] [[d|]]", ["a", "d"]),
    ("[[]] [[|x]] [[|]]", []),
    ("[[Oak#Bark]] [[#top]]", []),
    ("[[Oak|no #1: yes]]", ["oak"]),
    ("[[Category:Trees|Oak]]", ["category:trees"]),
    ("[[:Category:Trees]] [[fr:Chêne]] [[Alien: Covenant]]", []),
    ("[[category:a:b]] [[Category:A#b]]", ["category:a:b"]),
    ("[[File:x.png|see [[Elm]] too]] [[Ash]]", ["ash"]),
    ("[[a [[b]] c]]", ["a [[b"]),
    ("[[[a]]]", ["[a"]),
    ("[[ Oak ]] [[ ]]", [" oak ", " "]),
    ("[[Oak_Tree]]", ["oak_tree"]),
    ("[[a\nb]] [[c]]", ["c"]),
    ("[[a\rb]]", []),
    ("[[a b]] [[x\u0085y]] [[z]]", ["z"]),
    ("[[a\tb]]", ["a\tb"]),
    ("[[ΟΔΟΣ]]", ["οδος"]),
    ("[[İx]]", ["i̇x"]),
    ("[[open", []),
    ("", []),
    (None, None),
]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "i INT, text STRING")


def test_final_links(texts):
    got = {r.i: r.links for r in texts.select("i", L.extract_links("text").alias("links")).collect()}
    for i, (_, expected) in enumerate(CASES):
        assert got[i] == expected, CASES[i]


def test_sql_function_matches_columns(spark, texts):
    name = L.register_extract_links(spark)
    texts.createOrReplaceTempView("link_cases")
    via_sql = {r.i: r.links for r in spark.sql(f"SELECT i, {name}(text) AS links FROM link_cases").collect()}
    for i, (_, expected) in enumerate(CASES):
        assert via_sql[i] == expected, CASES[i]


STEP_CASES = [
    ("link_find", "[[Oak|Big]] [[]] [[A#b]] [[Fr:x]]", ["Oak|Big", "", "A#b", "Fr:x"]),
    ("link_lowercase", "[[Oak|Big]] [[]] [[A#b]] [[Fr:x]]", ["oak|big", "", "a#b", "fr:x"]),
    ("link_strip_label", "[[Oak|Big]] [[|x]] [[a|b|c]]", ["oak", "", "a"]),
    ("link_drop_empty", "[[Oak|Big]] [[|x]] [[]]", ["oak"]),
    ("link_drop_anchor", "[[oak|no #1]] [[a#b]]", ["oak"]),
    ("link_drop_namespace", "[[Category:Trees|Oak]] [[fr:Chêne]] [[:Category:x]]", ["category:trees"]),
]


@pytest.mark.parametrize("step,text,expected", STEP_CASES)
def test_steps_in_order(spark, step, text, expected):
    df = spark.createDataFrame([(text,)], "text STRING")
    assert df.select(L.links_up_to("text", step).alias("l")).first().l == expected


def test_unknown_step_is_rejected():
    with pytest.raises(ValueError):
        L.links_up_to("text", "nope")


def test_extraction_stays_in_the_jvm(spark, texts):
    plan = texts.select(L.extract_links("text"))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
