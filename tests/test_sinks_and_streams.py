"""Sinks, file sources and the checkpointed streams."""

import os
import tempfile

import pytest
from hypothesis import given
from hypothesis import strategies as st

from linkrank.functions.records import keep_ranks_above, parse_edges, parse_rank_tuples
from linkrank.sources.files import landing_lines, read_delimited, read_lines
from linkrank.streaming import rank_stream as S

# (src, dst, line written)
EDGE_SINK_CASES = [
    ("A", " b ", "A\tb"),
    ("c,d", "e", "c,d\te"),
    ("W", " ", "W\t"),
    (None, "z", "\tz"),
    ("T", "a\tb", 'T\t"a\tb"'),
    ('say "hi"', "x", '"say \\"hi\\""\tx'),
]


def test_csv_inference(spark, scratch):
    os.makedirs(f"{scratch}/c")
    with open(f"{scratch}/c/part-0.csv", "w") as f:
        f.write("1,oak,0.5\n2,elm,1.5\n")
    df = read_delimited(spark, f"{scratch}/c")
    assert [(c.name, c.dataType.simpleString()) for c in df.schema.fields] == [
        ("_c0", "int"), ("_c1", "string"), ("_c2", "double")
    ]


def test_text_lines_keep_empty_lines_and_skip_hidden_files(spark, scratch):
    os.makedirs(f"{scratch}/l")
    with open(f"{scratch}/l/part-0", "w") as f:
        f.write("a\tb\n\n\t\n")
    with open(f"{scratch}/l/.part-1.tmp", "w") as f:
        f.write("hidden\n")
    assert sorted(r.value for r in read_lines(spark, f"{scratch}/l").collect()) == ["", "\t", "a\tb"]
    assert parse_edges(read_lines(spark, f"{scratch}/l")).count() == 1


def test_landing_lines(spark):
    rows = [
        ("incoming/part-1", 1, "(a,1)"), ("incoming/part-1", 1, "(a,1)"), ("incoming/.part-2.tmp", 1, "(b,1)"),
        ("incoming/_SUCCESS", 1, ""), ("incoming-tsv/x.tsv", 1, "c\t1"), ("incoming/sub/part-3", 1, "(d,1)"),
    ]
    df = spark.createDataFrame(rows, "file_path STRING, line_no INT, value STRING")
    assert [r.value for r in landing_lines(df, "incoming").collect()] == ["(a,1)"]
    assert [r.value for r in landing_lines(df, "incoming-tsv").collect()] == ["c\t1"]


def _drop(folder, name, text):
    tmp = os.path.join(folder, "." + name + ".tmp")
    with open(tmp, "w") as f:
        f.write(text)
    os.replace(tmp, os.path.join(folder, name))


def _csv_values(spark, out):
    return sorted(r.value for r in spark.read.schema("value STRING").option("nullValue", "\u0000").csv(out).collect())


def test_relay_restart_on_one_checkpoint(spark, scratch):
    watched = f"{scratch}/in"
    os.makedirs(watched)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"

    def run():
        q = S.stream_relay(spark, watched, out, ckpt, "available_now")
        assert q.awaitTermination(300)

    _drop(watched, "part-1", "(oak,1.5)\n")
    open(os.path.join(watched, "_SUCCESS"), "w").close()
    run()
    assert _csv_values(spark, out) == ["(oak,1.5)"]
    raw = "".join(open(os.path.join(out, f)).read() for f in os.listdir(out) if f.startswith("part-"))
    assert raw.strip() == '"(oak,1.5)"'
    _drop(watched, "part-2", "(elm,0.2)\n")
    run()
    assert _csv_values(spark, out) == ["(elm,0.2)", "(oak,1.5)"]
    run()
    assert _csv_values(spark, out) == ["(elm,0.2)", "(oak,1.5)"]


def test_stream_filter_equals_batch(spark, scratch):
    watched = f"{scratch}/in"
    os.makedirs(watched)
    lines = ["(oak,1.5)", "(paris, texas,0.7)", "(edge,0.5)", "(padded,0.50)", "(bare,.9)", "junk", "(nan,NaN)", "", "(x, 0.8)"]
    _drop(watched, "part-1", "\n".join(lines[:5]) + "\n")
    _drop(watched, "part-2", "\n".join(lines[5:]) + "\n")
    q = S.stream_rank_filter(spark, watched, f"{scratch}/out", f"{scratch}/ckpt", trigger="available_now")
    assert q.awaitTermination(300)
    got = sorted(tuple(r) for r in spark.read.schema("page STRING, rank_text STRING").options(sep="\t").csv(f"{scratch}/out").collect())
    batch = spark.createDataFrame([(v,) for v in lines], "value STRING")
    expected = sorted((r.page, r.rank_text.strip()) for r in keep_ranks_above(parse_rank_tuples(batch)).collect())
    assert got == expected
    assert [p for p, _ in got] == sorted(["bare", "oak", "paris, texas", "x"])


def test_timed_trigger_drains_then_stops(spark, scratch):
    watched = f"{scratch}/in"
    os.makedirs(watched)
    _drop(watched, "part-1", "(a,1)\n(b,2)\n")
    q = S.stream_relay(spark, watched, f"{scratch}/out", f"{scratch}/ckpt", "1 second")
    try:
        q.processAllAvailable()
        _drop(watched, "part-2", "(c,3)\n")
        q.processAllAvailable()
    finally:
        q.stop()
    assert not q.isActive
    assert _csv_values(spark, f"{scratch}/out") == ["(a,1)", "(b,2)", "(c,3)"]


page_names = st.text(alphabet=st.sampled_from(list("ab ,()\"'xyzÉς1")), min_size=0, max_size=12)
finite = st.floats(allow_nan=False, allow_infinity=False, width=64)


def test_backlog_is_drained_a_bounded_number_of_files_at_a_time(spark, scratch):
    watched = f"{scratch}/in"
    os.makedirs(watched)
    for i in range(3):
        _drop(watched, f"part-{i}", f"(p{i},0.9)\n(q{i},0.1)\n")
    q = S.stream_rank_filter(spark, watched, f"{scratch}/out", f"{scratch}/ckpt",
                             trigger="available_now", max_files_per_trigger=1)
    assert q.awaitTermination(300)
    batches = [p for p in q.recentProgress if p["numInputRows"] > 0]
    assert len(batches) == 3 and all(p["numInputRows"] == 2 for p in batches)
    got = sorted(r.page for r in spark.read.schema("page STRING, rank_text STRING").options(sep="\t").csv(f"{scratch}/out").collect())
    assert got == ["p0", "p1", "p2"]


def test_dump_to_filtered_stream(spark, scratch):
    page = "<page><title>{}</title><revision><text>{}</text></revision></page>\n"
    pages = page.format("A, (b)", "[[Hub]]") + page.format("Hub", "[[a, (b)]]") + page.format("c", "[[hub]] [[rare]]")
    with open(f"{scratch}/dump.xml", "w") as f:
        f.write(f"<mediawiki>\n{pages}<page><title>cut off\n</mediawiki>")
    S.dump_to_filtered_stream(
        spark, f"{scratch}/dump.xml", f"{scratch}/edges", f"{scratch}/ranks", f"{scratch}/out", f"{scratch}/checkpoint",
        trigger="available_now",
    ).awaitTermination()
    rows = spark.read.schema("page string, rank double").csv(f"{scratch}/out").collect()
    assert {r.page for r in rows} == {"hub", "a, (b)"} and all(r.rank > 0.5 for r in rows)
