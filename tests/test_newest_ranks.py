"""The table of newest ranks under late files, restarts and repeated batches; all lines are made up."""

from datetime import datetime

import pytest

from linkrank.streaming import newest_ranks as N


def deliver(spark, folder, path, hour, *lines):
    rows = [(path, i + 1, datetime(2024, 7, 1, hour), line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, N.LINE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def drain(spark, scratch):
    q = N.keep_newest_ranks(
        N.located_line_stream(spark, f"{scratch}/in"), f"{scratch}/table", f"{scratch}/checkpoint", "available_now"
    )
    q.awaitTermination()
    return {r.page: (r.rank, r.written_at.hour) for r in N.newest_ranks(spark, f"{scratch}/table").collect()}


@pytest.mark.parametrize("merge_every", [2, 20])
def test_late_files_never_overwrite_newer_ranks(spark, scratch, monkeypatch, merge_every):
    monkeypatch.setattr(N, "MERGE_EVERY", merge_every)
    folder = f"{scratch}/in"
    deliver(spark, folder, "incoming/b", 5, "(x,1.0)", "(x, .9)", "(y,2.0E-1)", "(z,NaN)", "(z,Infinity)", "z,1", "(a,b,3)")
    assert drain(spark, scratch) == {"x": (0.9, 5), "y": (0.2, 5), "a,b": (3.0, 5)}
    deliver(spark, folder, "incoming/a", 3, "(x,7.0)", "(late,4.0)")
    assert drain(spark, scratch) == {"x": (0.9, 5), "y": (0.2, 5), "a,b": (3.0, 5), "late": (4.0, 3)}
    deliver(spark, folder, "incoming/a2", 5, "(x,8.0)")  # equal times go by the file's path
    deliver(spark, folder, "incoming/c", 6, "(y,0.5)")
    expected = {"x": (0.9, 5), "y": (0.5, 6), "a,b": (3.0, 5), "late": (4.0, 3)}
    assert drain(spark, scratch) == expected
    assert drain(spark, scratch) == expected  # nothing new
    for hour in (1, 2, 7):
        deliver(spark, folder, f"incoming/d{hour}", hour, f"(y,{hour}.5)")
        drain(spark, scratch)
    assert drain(spark, scratch) == expected | {"y": (7.5, 7)}


def test_a_batch_written_twice_changes_nothing(spark, scratch):
    deliver(spark, f"{scratch}/in", "incoming/a", 1, "(x,1.0)")
    before = drain(spark, scratch)
    spark.read.parquet(f"{scratch}/table/version=0").write.mode("append").parquet(f"{scratch}/table/version=0")
    assert {r.page: (r.rank, r.written_at.hour) for r in N.newest_ranks(spark, f"{scratch}/table").collect()} == before
