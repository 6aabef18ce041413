"""Filter of fixed size for 64-bit keys: says surely no, or perhaps yes.

It keeps rows without a partner out of a shuffle; the join after it is exact. Its
size does not depend on how many keys it holds, so it may be sent to every task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The filter has 2^23 bits, which is 1 MB.
BITS = 23


def key_filter(keys: DataFrame, column: str) -> np.ndarray:
    """Filter that holds all values of a bigint column; its top bits choose the place."""
    place = keys.where(F.col(column).isNotNull()).select(F.shiftrightunsigned(column, 64 - BITS).alias("place"))
    byte = F.expr("shiftright(place, 3) as byte")
    found = place.groupBy(byte).agg(F.expr("bit_or(shiftleft(1, cast(place % 8 as int))) as bits")).toArrow()
    bits = np.zeros(1 << (BITS - 3), np.uint8)
    bits[found["byte"].to_numpy()] = found["bits"].to_numpy()
    return bits


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the filter may hold each of the keys (64-bit numbers)."""
    place = (keys.astype(np.uint64) >> np.uint64(64 - BITS)).astype(np.int64)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 > 0
