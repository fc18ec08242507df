"""The corpus pipeline from end to end on made-up documents, with column names that its stages use themselves."""

import random

import pytest

import corpus_pipeline
from linkrank.llm.mixing import find_exponent, mixed_entropy

CLASHING = ["places", "doc", "_key", "place", "cut", "wanted", "mix_source", "mix_tokens", "block", "_hash", "_text_key", "key", "document", "words"]
COMMON = "the of and to in is that for it as".split()


def prose(seed, n=150):
    r = random.Random(seed)
    return " ".join(r.choice(COMMON) if r.random() < 0.4 else f"w{r.randrange(3000)}" for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    passage = prose(900, 40)
    texts = {i: prose(i) + "." for i in range(40)}
    texts[50] = texts[3]
    words = texts[4].split()
    texts[51] = "\n".join([" ".join([*words[:70], "changed", *words[71:]]), prose(51)])
    texts[52] = prose(52, 70) + " " + passage
    texts[53], texts[54], texts[55] = "a b c " * 90, "too short", None
    texts[56] = prose(56, 200_000)
    extra = ", ".join(f"`{c}` string" for c in CLASHING)
    rows = [(i, t, "en", "abc"[i % 3], len(t or ""), *CLASHING) for i, t in texts.items()]
    spark.createDataFrame(rows + rows[:1], f"doc_id long, text string, lang string, source string, n_chars long, {extra}").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_every_stage_takes_effect_and_keeps_the_columns(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, tables)
        if name != "source_mix":
            assert after.columns == docs.columns
        path = f"{tables}/{name}"
        after.write.parquet(path)
        docs = spark.read.parquet(path)
        left[name] = {r.doc_id: r for r in docs.collect()}
    assert set(range(40)) | {50, 51, 52, 56} == set(left["quality_rules"])
    assert left["line_dedup"][50].text == "" and left["line_dedup"][51].text == prose(51)
    assert 52 in left["near_dedup"] and 52 not in left["decontamination"]
    assert all(left["decontamination"][3][c] == c for c in CLASHING)
    assert all(r.places == "places" and r.mix_tokens == len(r.text.split()) for r in left["source_mix"].values())
    assert left["source_mix"]


def test_empty_tables(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0


def test_the_mix_lies_between_plain_shares_and_equal_weights():
    tokens = [100_000, 20_000, 3_000]
    exponent = find_exponent(tokens, sum(tokens), mixed_entropy(tokens, 0.5), 40)
    assert 0 < exponent < 1
    assert find_exponent([5, 5], 10, mixed_entropy([5, 5], 0.5), 4) == 0
