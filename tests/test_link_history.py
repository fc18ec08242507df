"""Link histories of small made-up pages."""

from linkrank.operators.link_history import link_history

SCHEMA = "page_id bigint, revision struct<id: bigint, text: struct<_VALUE: string>>"


def history(spark, revisions):
    rows = [(page, (revision, (text,))) for page, revision, text in revisions]
    return sorted(tuple(r) for r in link_history(spark.createDataFrame(rows, SCHEMA)).collect())


def test_a_restored_link_has_two_stretches(spark):
    revisions = [(1, 10, "[[a]] [[B]]"), (1, 12, "[[a]]"), (1, 15, "[[a|x]] [[b]]"), (1, 20, None), (2, 21, "[[b]]")]
    expected = [(1, "a", 10, 20), (1, "b", 10, 12), (1, "b", 15, 20), (2, "b", 21, None)]
    assert history(spark, revisions) == expected
    assert history(spark, revisions[::-1] + revisions[:3]) == expected


def test_pages_next_to_each_other_stay_apart(spark):
    # The last revision of one page and the first of the next hold the same link.
    assert history(spark, [(1, 5, "[[a]]"), (2, 6, "[[a]]"), (2, 7, ""), (3, None, "[[a]]")]) == [
        (1, "a", 5, None), (2, "a", 6, 7)
    ]


def test_rows_of_one_revision_count_together(spark):
    assert history(spark, [(1, 5, "[[a]]"), (1, 5, None), (1, 6, "[[b]] [[a]]"), (1, 5, "[[b]]")]) == [
        (1, "a", 5, None), (1, "b", 5, None)
    ]


def test_no_pages(spark):
    assert history(spark, []) == []
