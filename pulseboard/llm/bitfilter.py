"""A bit filter of fixed size that says which 64-bit hashes may be in a set.

It takes 4 MB whatever the size of the set, so it can always be broadcast.  It never
misses a member; a larger set only lets more strangers pass, which an exact join
behind it removes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 25


def bit_filter(rows: DataFrame, column: str) -> np.ndarray:
    """Filter of the hashes (longs) in ``column``, at two places each."""
    mask = F.lit((1 << BITS) - 1)
    place = F.explode(F.array(F.col(column).bitwiseAND(mask), F.shiftrightunsigned(column, 32).bitwiseAND(mask))).alias("place")
    cells = (rows.select(place).groupBy(F.shiftright("place", 5).alias("cell"))
             .agg(F.bit_or(F.expr("shiftleft(1L, CAST(place & 31 AS INT))")).alias("bits")).toArrow())
    out = np.zeros(1 << (BITS - 5), np.uint32)
    out[cells.column("cell").to_numpy()] = cells.column("bits").to_numpy().astype(np.uint32)
    return out


def passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash (unsigned) may be in the set."""
    hit = np.ones(len(hashes), bool)
    for shift in (0, 32):
        place = (hashes >> np.uint64(shift)) & np.uint64((1 << BITS) - 1)
        hit &= (bits[place >> np.uint64(5)] >> (place & np.uint64(31)).astype(np.uint32)) & np.uint32(1) > 0
    return hit
