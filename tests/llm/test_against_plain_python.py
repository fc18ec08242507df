"""The corpus operators against plain Python that states the same thing, on made-up odd texts."""

import math
import random
import re
from collections import Counter

import pytest

from linkrank.llm import benchmark_overlap, html_blocks, interpolated_lm, personal_data, quality

WORD = re.compile(r"[^ \t-\r]+")


@pytest.fixture(scope="module")
def texts():
    """Short words that repeat often, with odd white space, letters beyond ASCII, nulls and equal texts."""
    r = random.Random(3)
    words = ["a", "B", "b", "cd", "é", "日本", "x#", "7", "$", "e-f"]
    made = ["".join(r.choice(words) + r.choice([" ", "  ", "\n", "\t", " "]) for _ in range(r.randrange(160))) for _ in range(150)]
    return [*made, *made[:5], None, "", " \n "]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")


def test_quality_counts(docs, texts):
    found = {r.doc_id: r for r in quality.quality_measures(docs).collect()}
    for i, text in enumerate(texts):
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        runs = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
        inside = {k + j for k in range(len(words) - 2) if runs[tuple(words[k : k + 3])] > 1 for j in range(3)}
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside))
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(words) < 50 or 100 * len(inside) > 50 * len(words))


def _normal(text):
    return [w for w in re.split(r"[\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]


def test_benchmark_overlap(spark, docs, texts):
    r = random.Random(4)
    items = {0: "a b", 1: "", 2: None, 3: "日本"}
    for i in range(4, 40):
        words = _normal(r.choice(texts))
        at = r.randrange(max(1, len(words) - 5))
        items[i] = " ".join(words[at : at + r.randrange(3, 40)]).upper()
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = {x.doc_id: x for x in benchmark_overlap.benchmark_overlap(docs, benchmark).collect()}
    for i, text in enumerate(texts):
        words, hit, with_run = _normal(text), set(), set()
        for item, passage in items.items():
            runs = _normal(passage)
            n = min(13, len(runs))
            wanted = {tuple(runs[k : k + n]) for k in range(len(runs) - n + 1)} if n else set()
            for k in range(len(words) - n + 1):
                if tuple(words[k : k + n]) in wanted:
                    hit |= set(range(k, k + n))
                    with_run.add(str(item))
        assert (found[i].n_words, found[i].n_hit, found[i]["items"]) == (len(words), len(hit), sorted(with_run))
        assert found[i].contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_language_model_counts(docs, texts):
    folded = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    tokens = [[*WORD.findall(t), None] for t in folded]
    counts = Counter(w for i, words in enumerate(tokens) if i % 3 for w in words)
    total, different = sum(counts.values()), len(counts)
    for r in interpolated_lm.score_documents(docs, "doc_id % 3 <> 0").collect():
        own = [counts[w] for w in tokens[r.doc_id]]
        base = sum(math.log10((c + 0.1) / (total + 0.1 * (different + 1))) for c in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(c > 0 for c in own), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score <= 0


def _luhn(digits):
    doubled = [int(c) * (1 + k % 2) for k, c in enumerate(reversed(digits))]
    return sum(x - 9 * (x > 9) for x in doubled) % 10 == 0


def test_personal_data_spans(spark):
    r = random.Random(5)
    # Made-up fragments; the card numbers are published examples.
    parts = ["4111 1111 1111 1111", "5500-0000-0000-0004", "+1 (555) 010-99", "10.0.0.1", "1.2.3.256", "a.b@c.de", "@", ".", "-", "+", " ", "é", "7", "x"]
    rows = ["".join(r.choice(parts) for _ in range(r.randrange(30))) for _ in range(400)]
    plain = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) < 256 for x in m.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: 16 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and _luhn(d)),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"))
    for row in found.collect():
        expected = [(k, m.start(), m.end()) for k, (p, good) in plain.items() for m in re.finditer(p, rows[row.doc_id]) if good(m[0])]
        assert [(x.kind, x.start, x.end) for x in row.spans if x.kind in plain] == expected


def test_personal_data_in_a_text_of_many_matches(spark):
    n = 50_000
    docs = spark.createDataFrame([(1, "x a@b.cd " * n)], "doc_id long, text string")
    spans = personal_data.find_personal_data(docs).first().spans
    assert [(x.start, x.end) for x in spans] == [(9 * i + 2, 9 * i + 8) for i in range(n)]


def test_sampled_pages_are_different_ones(spark):
    pages = spark.createDataFrame([(f"<p>{i % 7}</p>",) for i in range(50)] + [(None,)], "html string")
    assert sorted(html_blocks._sample(pages)) == [f"<p>{i}</p>" for i in range(7)]
