"""A bitmap of hashes that lets most rows be dropped before they are shuffled.

Its size is fixed, however many hashes it holds. Rows that pass it must still
be joined: with many hashes more rows pass that have no partner.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 23


def bitmap_of(rows: DataFrame, value: Column) -> bytes:
    """The bitmap of all values of a bigint column with evenly spread bits."""
    bit = value.bitwiseAND(F.lit(BITS - 1)) + 1  # Spark's bitmap functions count from 1
    buckets = (rows.groupBy(F.bitmap_bucket_number(bit).alias("bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect())
    bits = bytearray(BITS // 8)
    for row in buckets:
        start = (row["bucket"] - 1) * len(row["bits"])
        bits[start:start + len(row["bits"])] = row["bits"]
    return bytes(bits)


class HashFilter:
    """Tests values against a bitmap."""

    def __init__(self, bits: bytes):
        self.bits = np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little").view(bool)

    def passes(self, values: np.ndarray) -> np.ndarray:
        return self.bits[values & (BITS - 1)]
