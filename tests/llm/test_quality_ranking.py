"""The preference ranking on made-up prose and junk."""

import random

import numpy as np
import pyarrow as pa

from linkrank.llm.quality_ranking import CUT_SCORE, PENALTY, rank_documents, style
from linkrank.llm.words import text_blocks


def text(rng, good):
    words = [f"word{rng.randrange(500)}" for _ in range(rng.randrange(5, 200))]
    return " ".join(words) + "." if good else " | ".join(words).upper()


def test_unseen_documents_are_ranked(spark):
    rng = random.Random(1)
    docs = [(i, text(rng, i % 4 > 0), "x") for i in range(400)] + [(500, None, None), (501, "", "x"), (None, "null id.", "x"), (1, "again.", "x")]
    labels = [(i, int(i % 4 > 0)) for i in range(200)] + [(500, 1), (None, 0), (7, None)]
    table = spark.createDataFrame(docs, "doc_id long, text string, score string").repartition(3)
    marks = spark.createDataFrame(labels, "doc_id long, quality int")
    found = rank_documents(table, marks, "doc_id % 5 <> 0")
    scores = {r.doc_id: r.score for r in found.collect()}
    assert found.count() == len(docs) and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= CUT_SCORE) == (i % 4 > 0) for i in range(200, 400))
    assert scores[500] == scores[501]
    assert {r.doc_id: r.score for r in rank_documents(table.repartition(5), marks, "doc_id % 5 <> 0").collect()} == scores


def test_one_kind_of_label_or_none(spark):
    docs = spark.createDataFrame([(1, "a b."), (2, None)], "doc_id long, text string")
    marks = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert all(r.score >= CUT_SCORE for r in rank_documents(docs, marks, "true").collect())
    assert rank_documents(docs, marks, "false").count() == 2
    assert rank_documents(docs.where("false"), marks, "true").count() == 0


def test_weights_come_from_all_pairs(spark):
    rng = random.Random(2)
    good = np.array([rng.random() < 0.7 for _ in range(300)])
    texts = [text(rng, g if rng.random() < 0.8 else not g) for g in good]  # made-up labels, a fifth of them wrong
    measures = np.concatenate([style(block) for block in text_blocks(pa.array(texts))])
    pairs = (measures[good][:, None] - measures[~good]).reshape(-1, measures.shape[1])
    weights = np.zeros(measures.shape[1])
    for _ in range(25):
        wrong = 1 / (1 + np.exp(pairs @ weights))
        bend = (pairs.T * (wrong * (1 - wrong))) @ pairs / len(pairs) + PENALTY * np.eye(len(weights))
        weights += np.linalg.solve(bend, pairs.T @ wrong / len(pairs) - PENALTY * weights)
    strengths = measures @ weights
    above = strengths - np.sort(strengths)[(~good).sum() - 1 :][:2].mean()
    expected = 1 / (1 + np.exp(-above) * (1 - CUT_SCORE) / CUT_SCORE)

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    marks = spark.createDataFrame([(i, int(g)) for i, g in enumerate(good)], "doc_id long, quality int")
    scores = np.array([r.score for r in rank_documents(docs, marks, "true").orderBy("doc_id").collect()])
    assert np.abs(scores - expected).max() < 2e-3
