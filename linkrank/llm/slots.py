"""Pass over most rows of a large table before a join, by a hash set of fixed size.

A ``SlotSet`` marks the hashes of wanted keys in a byte string that goes to every
task with the plan.  Keys that aren't marked aren't wanted; a marked key may be
another one with the same slot, so a join still follows.  With more keys than
slots, more rows reach the join, and the result stays the same.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 1 << 18


def byte_table(table: bytes) -> Column:
    """A constant of some megabytes for every task.

    As a subquery it is sent once for each job; a literal would also be
    written out in every description of the plan.
    """
    return SparkSession.active().createDataFrame([(bytearray(table),)], "bytes binary").scalar()


def number_table(numbers: np.ndarray) -> Column:
    """Like ``byte_table``, as an array: quicker where single numbers are looked up for every word."""
    table = pa.table({"numbers": pa.array([numbers], pa.list_(pa.int8()))})
    return SparkSession.active().createDataFrame(table).scalar()


def slot(key: Column, slots: int = SLOTS) -> Column:
    return F.pmod(key, F.lit(slots)).cast("int")


class SlotSet:
    def __init__(self, keys: DataFrame, slots: int = SLOTS):
        """``keys`` has one column, of 64-bit hashes."""
        used = keys.select(slot(F.col(keys.columns[0]), slots).alias("slot")).distinct().toArrow()  # ``slots`` rows at most
        table = np.zeros(slots, np.uint8)
        table[used["slot"].to_numpy()] = 1
        self.slots, self.table = slots, byte_table(table.tobytes())

    def may_have(self, key: Column) -> Column:
        return F.substr(self.table, slot(key, self.slots) + 1, F.lit(1)) == F.lit(bytearray(b"\1"))
