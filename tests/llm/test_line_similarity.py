"""Near-repeated lines against a comparison of all pairs."""

import random

import pytest
from pyspark.sql import functions as F

from linkrank.llm import line_dedup
from linkrank.llm.slots import number_table


@pytest.mark.parametrize("common_level", [0, 6, 20])
def test_removes_what_comparing_all_pairs_removes(spark, monkeypatch, common_level):
    monkeypatch.setattr(line_dedup, "COMMON_LEVEL", common_level)
    rng = random.Random(5)
    bases = [[f"w{rng.randrange(60)}" for _ in range(rng.randrange(4, 24))] for _ in range(12)]
    docs = []
    for i in range(60):
        lines = []
        for _ in range(4):
            line = list(rng.choice(bases))
            for _ in range(rng.randrange(5)):
                line[rng.randrange(len(line))] = f"w{rng.randrange(90)}"
            lines.append(" ".join(line))
        docs.append((i, "\n".join(lines)))
    docs += [(60, None), (61, ""), (62, "\n \n"), (63, "Yes.\n\nno no no\nYes."), (64, "no no no\nno no\n\n一行没有空格的文字"), (65, "一行没有空格的文字\nYes"),
             (66, "a b c d\na b c d e\nb a\na b\nx y z"), (67, "z y x x\nz y")]

    seen, expected = [], {}
    for i, text in docs:
        left = []
        for line in (text or "").split("\n"):
            words = set(line.split())
            if not any(5 * len(words & s) >= 4 * len(words | s) for s in seen):
                left.append(line)
            if words:
                seen.append(words)
        expected[i] = None if text is None else "\n".join(left)
    got = line_dedup.remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"))
    assert (expected[63], expected[64], expected[65]) == ("Yes.\n\nno no no", "\n一行没有空格的文字", "Yes")
    assert (expected[66], expected[67]) == ("a b c d\nb a\nx y z", "z y")
    assert {r.doc_id: r.text for r in got.collect()} == expected


def test_words_are_ordered_by_rarity_in_arrays_without_nulls(spark):
    """Spark sorts numbers several times as fast where an array can't hold nulls."""
    docs = spark.createDataFrame([(1, "often often often often once")], "doc_id long, text string")
    counted = docs.select("text", number_table(line_dedup.word_frequencies(docs)).alias("frequencies"))
    ordered = counted.select(line_dedup._by_rarity(F.transform(F.split("text", " "), lambda w: F.xxhash64(w)), F.col("frequencies")).alias("words"))
    assert not ordered.schema["words"].dataType.containsNull
    assert [w >> 57 for w in ordered.first().words] == [0, 4, 4, 4, 4]


def test_a_rare_word_is_told_from_a_frequent_one_in_a_large_vocabulary(spark):
    """Their hashes differ above the lowest 18 bits only; taken for one word, both would look frequent."""
    numbered = spark.range(3000).select(F.concat(F.lit("w"), "id").alias("word"), F.xxhash64(F.concat(F.lit("w"), "id")).alias("h"))
    by_slot = {}
    for word, h in numbered.collect():
        by_slot.setdefault(h % (1 << 18), []).append((word, h))
    (often, _), (once, h) = next(two for two in by_slot.values() if len(two) == 2 and (two[0][1] - two[1][1]) % (1 << 20))
    levels = line_dedup.word_frequencies(spark.createDataFrame([(1, f"{often} " * 50 + once)], "doc_id long, text string"))
    assert levels[h % line_dedup.SLOTS] == 0
