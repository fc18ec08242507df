"""The filter audit against plain Python that applies the filters one after the other."""

import random
import re
from collections import defaultdict
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from linkrank.llm import filter_audit as A
from linkrank.llm.words import text_blocks


def brute_force(docs, labels):
    first = {}
    for i, text, _ in docs:
        first[text or ""] = min(i, first.get(text or "", i))
    parts = defaultdict(list)
    for i, text, source in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": first[text] < i,
        }
        parts[source or ""].append((i, {letter for letter, bad in fails.items() if bad}))
    rows, credit = {}, defaultdict(int)
    for part, members in parts.items():
        for order in permutations("ABCDE"):
            left = members
            for step, letter in enumerate(order, 1):
                gone = [(i, f) for i, f in left if letter in f]
                left = [(i, f) for i, f in left if letter not in f]
                failing = [f for _, f in members if letter in f]
                credit[part, letter] += len(gone)
                rows[part, "".join(order), step] = [
                    len(left), len(gone), len(failing) - len(gone), sum(f == {letter} for f in failing),
                    sum(labels.get(i, (0, 0))[0] == 1 for i, _ in gone), sum(labels.get(i, (0, 0))[1] == 1 for i, _ in gone),
                ]
    return {key: (*row, credit[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


def made_up_documents():
    rng = random.Random(4)
    docs = []
    for i in range(150):
        words = [rng.choice(["é", "Word", "w"]) + str(rng.randrange(rng.choice([20, 400]))) for _ in range(rng.choice([30, 250]))]
        text = rng.choice([" ", "\n", " \t"]).join(words).lower() if rng.random() < 0.5 else " ".join(words)
        docs.append((i, text + rng.choice(["", "", " #"]), rng.choice(["a", "b", None])))
    docs += [(200 + i, docs[i][1], "b") for i in range(30)] + [(300, None, "c"), (301, "", "c"), (302, " \n", None), (7, docs[7][1], "a")]
    return docs, {i: (i % 2, int(i % 3 == 0)) for i in range(0, 250, 2)}


def test_audit_equals_filters_applied_in_turn(spark):
    docs, labels = made_up_documents()
    found = A.audit_filters(
        spark.createDataFrame(docs, "doc_id long, text string, source string"),
        spark.createDataFrame([(i, *marks) for i, marks in labels.items()], "doc_id long, quality int, toxic int"),
    )
    columns = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert {(r.part, r.filter_order, r.step): tuple(r[c] for c in columns) for r in found.collect()} == brute_force(docs, labels)


@pytest.mark.parametrize("same_hash", [False, True])
def test_different_words_are_told_apart_by_their_bytes(monkeypatch, same_hash):
    if same_hash:  # every word meets every other one in the table
        monkeypatch.setattr(A, "hashed_runs", lambda texts, starts, values: np.zeros(len(starts), np.uint64))
    texts = ["a b ab a ba b", "", "ab", None, "été Été été\tete", "x" * 3_000_000 + " y x"]
    found = [A.measure(block) for block in text_blocks(pa.array(texts))]
    words, distinct, points, capitals, _ = (np.concatenate([f[k] for f in found]).tolist() for k in range(5))
    assert (words, distinct) == ([6, 0, 1, 0, 4, 3], [4, 0, 1, 0, 3, 3])
    assert points == [len(t or "") for t in texts] and capitals == [0] * 6


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert A.audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
