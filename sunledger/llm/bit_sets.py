"""Sets of hashes as bits of a fixed size, small enough to send to every executor.

A bit set says for certain which hashes it does not hold, and lets some others pass. It only saves
work: what passes is counted or compared exactly afterwards. Its size does not grow with the data.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26
#: ``bitmap_construct_agg`` makes bitmaps of so many bits.
_PART_BITS = 1 << 15


def bit_set(hashes: DataFrame) -> bytes:
    """A set of the values in the only column of ``hashes``, a long; nulls are left out."""
    bit = F.pmod(F.col(hashes.columns[0]), F.lit(BITS))
    parts = (hashes.select(bit.alias("bit")).where("bit is not null")
             .groupBy(F.expr(f"bit div {_PART_BITS}").alias("part"))
             .agg(F.bitmap_construct_agg(F.col("bit") % _PART_BITS).alias("bits")).collect())
    out = bytearray(BITS // 8)
    for row in parts:
        at = row["part"] * _PART_BITS // 8
        out[at:at + _PART_BITS // 8] = row["bits"]
    return bytes(out)


def may_hold(bits: bytes, hashes: np.ndarray) -> np.ndarray:
    """For unsigned 64-bit ``hashes``, whether each may be in the set."""
    bit = hashes & np.uint64(BITS - 1)
    octets = np.frombuffer(bits, np.uint8)[(bit >> np.uint64(3)).astype(np.int64)]
    return (octets >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
