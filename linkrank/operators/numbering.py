"""Numbers for rows, in an order over the whole table.

Names of pages are long and repeat in every edge; work that compares or counts
pairs of pages does so on numbers and looks the names up at the end.  Numbers
follow the order of the rows, so the smallest number of a group belongs to its
smallest name and ties can be settled by number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.session import stage

_PARTITION_BITS = 33  # monotonically_increasing_id keeps the row's place within its task in these


def number_in_order(rows: DataFrame, *order: str, name: str = "id") -> DataFrame:
    """``rows`` with an ascending BIGINT ``name`` along ``order``; there are gaps.  Written once."""
    return stage(rows.orderBy(*order).withColumn(name, F.monotonically_increasing_id()), "numbered")


def number_without_gaps(rows: DataFrame, *order: str, name: str = "id") -> DataFrame:
    """As ``number_in_order``, counting 0, 1, 2 ... over the whole table.

    Every task counts its own share of the sorted rows; only the number of rows
    in each share, one row for each task, is summed up in one place.
    """
    numbered = number_in_order(rows, *order, name=name)
    share = F.shiftright(name, _PARTITION_BITS)
    shares = numbered.groupBy(share.alias("_share")).agg(F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_share").rowsBetween(Window.unboundedPreceding, -1))
    offsets = shares.select("_share", F.coalesce(before, F.lit(0)).alias("_before"))
    place = F.col(name).bitwiseAND(F.lit((1 << _PARTITION_BITS) - 1))
    return (
        numbered.withColumn("_share", share)
        .join(F.broadcast(offsets), "_share")
        .withColumn(name, F.col("_before") + place)
        .drop("_share", "_before")
    )
