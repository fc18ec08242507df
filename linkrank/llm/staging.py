"""Intermediate tables, written where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from linkrank.session import scratch_path


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read back.

    Like ``checkpoint()`` this cuts the lineage and survives lost executors; the
    files are compressed, and later readers take only the columns they use.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
