"""A set of 64-bit keys as a bit table of fixed size, to be shared with every task.

Keys of the set are always found.  A bit may stand for several keys, so others are found at
times: the table spares work on most keys outside the set, and an exact step must follow.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26


def empty() -> np.ndarray:
    return np.zeros(BITS >> 6, np.uint64)


def add(table: np.ndarray, keys: DataFrame) -> np.ndarray:
    """``table`` with the values of the column ``key``; at most its own size reaches the driver."""
    slot = F.col("key").bitwiseAND(BITS - 1)
    bits = (keys.groupBy(F.shiftright(slot, 6).alias("at"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(key & 63 as int)))").alias("bits")).toArrow())
    table = table.copy()
    table[np.asarray(bits["at"])] |= np.asarray(bits["bits"]).view(np.uint64)
    return table


def holds(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys & np.uint64(BITS - 1)
    return (table[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) != 0
