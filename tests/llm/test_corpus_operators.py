"""The corpus operators on small made-up documents, odd rows included."""

import math
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from linkrank.llm import benchmark_overlap as B
from linkrank.llm import html_blocks as H
from linkrank.llm import interpolated_lm, line_dedup, mixing, order_minhash, personal_data, quality, secret_ledger, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_words long, row string"


def prose(seed: int, n: int) -> list[str]:
    r = random.Random(seed)
    common = "the of and to in is that for it as".split()
    return [r.choice(common) if r.random() < 0.4 else f"w{r.randrange(3000)}" for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Prose with an exact copy, a near copy, repeated lines, and rows that are null, empty or repeated.

    ``n_words`` and ``row`` are columns that clash with names the operators use.
    """
    base = {i: " ".join(prose(i, 120)) for i in range(1, 12)}
    base[20] = base[1]
    base[21] = base[2].replace(base[2].split()[60], "changed", 1)
    base[22] = "\n".join([" ".join(prose(90, 30)), base[3], " ".join(prose(91, 30))])
    rows = [(i, t, "en", "a" if i < 9 else None, 7, "x") for i, t in base.items()]
    rows += [(30, None, None, None, None, None), (31, "", "en", "b", 1, "x"), (32, " \n ", "en", "b", 1, "x"), (None, "short text", None, "b", 1, "x")]
    return spark.createDataFrame(rows + [rows[4]], SCHEMA).cache()


def test_quality_counts_and_verdict(docs):
    found = {r.doc_id: r for r in quality.quality_measures(docs).collect()}
    assert found[1].n_words == 120 and found[1].kept and not found[1].base_failed
    for i in (30, 31, 32, None):
        assert found[i].base_failed and not found[i].kept
    assert quality.keep_good_documents(docs).columns == docs.columns


def test_quality_finds_foreign_characters_and_repetition(spark):
    good = [(i, " ".join(prose(i, 200)), "en") for i in range(60)]
    odd = [(100, " ".join(w + "###" for w in prose(5, 200)), "en"), (101, "a b c " * 50, "en"), (102, "x y\nx y\n" + good[0][1], "en")]
    found = {r.doc_id: r for r in quality.quality_measures(spark.createDataFrame(good + odd, "doc_id long, text string, lang string")).collect()}
    assert all(found[i].kept for i in range(60))
    assert not found[100].kept and not found[100].base_failed and found[100].n_symbols == 600
    assert found[101].base_failed and found[101].n_repeat_words == 150
    assert found[102].n_dup_lines == 1


def test_line_dedup_matches_brute_force(docs):
    found = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert found[20] == "" and found[21] == ""  # a copy, and a line with one word changed
    assert len(found[22].split("\n")) == 2 and found[30] is None and found[32] == " \n "
    assert found[1].split() == prose(1, 120)


def test_near_duplicates(docs):
    found = {r.doc_id: r.class_id for r in order_minhash.near_duplicates(docs).collect()}
    assert (found[20], found[21], found[3], found[30], found[31]) == (1, 2, 3, 30, 31)
    left = [r.doc_id for r in order_minhash.keep_one_of_each(docs).collect()]
    assert len(left) == len(set(left)) and not {20, 21} & set(left) and {1, 2, 30, 31, 32} <= set(left)


def test_outlines_rule_out_pairs_before_their_texts_are_read(spark):
    # Texts made up for the test: 0 and 1 differ in one word, 2 shares only the first half of 0.
    base = [f"w{i}" for i in range(100)]
    texts = [base, [*base[:50], "other", *base[51:]], [*base[:50], *(f"x{i}" for i in range(50))]]
    column = pa.record_batch({"row": pa.array(range(3)), "text": pa.array([" ".join(t) for t in texts])})
    signed = pa.Table.from_batches(order_minhash._signatures([column]))
    keys = signed["text_key"].to_pylist()
    pairs = spark.createDataFrame([(keys[0], keys[1]), (keys[0], keys[2]), (keys[1], keys[2])], "a long, b long")
    outlined = spark.createDataFrame(signed.select(["text_key", "outline"]))
    left = order_minhash.possible_pairs(pairs, outlined, 0.8).collect()
    assert [tuple(r) for r in left] == [(keys[0], keys[1])]


def test_near_duplicates_inside_a_family_of_similar_texts(spark, monkeypatch):
    # Made-up forms: 220 words are the same in all, at places of their own 30 differ.
    monkeypatch.setattr(order_minhash, "PART", 200)
    form, texts = prose(7, 250), []
    for i in range(600):
        own = form.copy()
        own[100:130] = [f"own{i}x{j}" for j in range(30)]
        texts.append(own)
    for i in range(300):
        texts.append([*texts[i][:115], "changed", *texts[i][116:]])
    found = order_minhash.near_duplicates(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in found.collect()} == {i: i if i < 600 else i - 600 for i in range(900)}


def test_aligned_similarity_needs_the_same_order():
    a = np.arange(1, 101, dtype=np.uint64)
    assert order_minhash.aligned_similarity(a, a) == 1
    assert order_minhash.aligned_similarity(a, np.concatenate((a[50:], a[:50]))) < 0.5


def test_benchmark_overlap_matches_brute_force(spark, docs):
    long = " ".join(prose(4, 120)[30:60]).upper()
    items = spark.createDataFrame([(1, long), (2, "short text"), (3, None), (4, ""), (None, "w1")], "item_id long, text string")
    found = {r.doc_id: r for r in B.benchmark_overlap(docs, items).collect()}
    assert (found[4].n_hit, found[4]["items"], found[4].contaminated) == (30, ["1"], True)
    assert (found[None].n_hit, found[None]["items"]) == (2, ["2"])
    assert (found[5].n_hit, found[30].n_words, found[30].contaminated) == (0, 0, False)
    assert 4 not in [r.doc_id for r in B.remove_contaminated(docs, items).collect()]


def test_mix_meets_budget_and_limit(docs):
    mixed = mixing.mix_sources(docs, budget=1500, repetition_limit=4)
    tokens = mixed.agg(F.sum("mix_tokens")).first()[0]
    assert 1000 <= tokens <= 1500 and mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 5
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_exponent_reaches_an_entropy():
    tokens = [1000, 100, 10]
    exponent = mixing.find_exponent(tokens, 100, target_entropy=1.2)
    assert math.isclose(mixing.entropy(mixing.tempered_weights(tokens, exponent)), 1.2, abs_tol=1e-6)


def test_language_model_prefers_known_order(spark, docs):
    held = spark.createDataFrame([(100, " ".join(prose(1, 120)[:40])), (101, " ".join(reversed(prose(1, 120)[:40])))], "doc_id long, text string")
    scored = interpolated_lm.score_documents(docs.select("doc_id", "text").union(held), "coalesce(doc_id, 0) < 100")
    found = {r.doc_id: r for r in scored.collect()}
    assert found[100].score > found[101].score and math.isclose(found[100].base_score, found[101].base_score)
    assert found[30].n_tokens == 1 and found[100].n_known == 41


def test_language_model_lists_stay_small():
    for blocks in (1, 100, 118, 236, 7_000, 60_000):
        assert blocks * interpolated_lm.PACKED_BYTES / interpolated_lm.list_count(blocks) <= 16 << 20


def test_personal_data_with_checks_and_context(spark):
    # The numbers and names are made up for the test; the account number is a published example.
    text = "é a.b@c.example, 10.0.0.300 10.0.0.30 card 4111 1111 1111 1111 or 4111 1111 1111 1112 call +1 (555) 010-9999; IBAN GB82 WEST 1234 5698 7654 32 123-45-6789"
    found = personal_data.find_personal_data(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string"))
    spans = {r.doc_id: [(x.kind, text[x.start:x.end]) for x in r.spans] for r in found.collect()}
    assert spans == {2: [], 1: [("email", "a.b@c.example"), ("ip", "10.0.0.30"), ("card", "4111 1111 1111 1111"),
                                ("phone", "+1 (555) 010-9999"), ("iban", "GB82 WEST 1234 5698 7654 32")]}


def test_ledger_scans_each_content_once(spark, scratch):
    # Made-up credentials.
    rows = [("a", "token = abcdefgh12"), ("b", "token = abcdefgh12"), ("c", None)]
    versions = spark.createDataFrame(rows, "path string, text string")
    for _ in range(2):
        found = {r.path: [(x.rule, x.start, x.end) for x in r.findings] for r in secret_ledger.scan_versions(versions, scratch).collect()}
        assert found == {"a": [("assign", 0, 18)], "b": [("assign", 0, 18)], "c": []}
    assert spark.read.parquet(scratch).count() == 2


def test_toxic_words_are_learned_and_placed(spark):
    rows = [(i, " ".join(["é", *prose(i, 60)] + ["badword!"] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = {r.doc_id: r for r in toxicity.score_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"), "doc_id % 3 <> 1").collect()}
    assert all((found[i].score >= 0.7) == bool(t) for i, _, t in rows)
    span = found[4].spans[0]
    assert rows[4][1][span.start : span.end] == "badword"


def test_new_forms_of_toxic_words_are_found(spark):
    # Made-up words: each toxic document has a form of "badword" that no other one has.
    rows = [(i, " ".join([*prose(i, 60), *[f"badword{chr(97 + i % 26)}{chr(97 + i // 26)}"] * (i % 4 == 0)]), int(i % 4 == 0)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, docs.select("doc_id", "toxic"), "doc_id % 3 <> 1").collect()}
    assert all((found[i] >= 0.7) == bool(t) for i, _, t in rows)


def test_main_text_of_an_unseen_layout():
    page = "<nav><a href=x>Home</a></nav><article><h1>Title {0}</h1><p>Some text &amp; more of {0}.<p>Second part.</article><footer>f</footer>"
    model = H.fit([page.format(i) for i in range(60)])
    blocks = H.blocks_of("<div id='content'><h1>New</h1><p>Text  of<br>it</p></div><div class='comments'><p>Nice!</p></div><script>x</p></script>")
    p = model.probabilities([H.vectors(blocks)])[0]
    assert [b.text for b, x in zip(blocks, p, strict=True) if x >= 0.5] == ["New", "Text of it"]
    assert H.blocks_of(None) == [] and [b.text for b in H.blocks_of("a < b <p")] == ["a < b <p"]


def test_a_block_of_texts_takes_little_memory():
    """Two tasks and Spark itself share an executor, so a block may take 25 times its bytes at most."""
    numbers = np.random.default_rng(5).zipf(1.2, 700_000) % 200_000
    words = np.char.add("w", numbers.astype(str))
    texts = pa.array([" ".join(words[k : k + 500]) for k in range(0, len(words), 500)])
    size = sum(map(len, texts.to_pylist()))
    assert 0.7 * interpolated_lm.PACKED_BYTES < size < interpolated_lm.PACKED_BYTES
    tracemalloc.start()
    try:
        tokens = interpolated_lm.Tokens(texts, np.ones(len(texts), bool))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert tokens.counts.sum() == len(words) + len(texts)
    assert peak < 25 * interpolated_lm.PACKED_BYTES, peak
