"""Bitmaps of hashes or ids: small enough to send to every task, whatever they were made from."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 64 bits for each value, between these powers of two (16 MB at most).
LEAST_BITS, MOST_BITS = 20, 27
BUCKET = 32768  # bits in one value of Spark's bitmap functions


def bitmap_of(values: DataFrame, column: str) -> np.ndarray:
    """A bitmap with a bit set for the low digits of each value of a long column."""
    bits = min(MOST_BITS, max(LEAST_BITS, (64 * values.count()).bit_length()))
    return set_places(values.select(F.col(column).bitwiseAND((1 << bits) - 1).alias("place")), "place", bits)


def set_places(places: DataFrame, column: str, bits: int) -> np.ndarray:
    """A bitmap of 2 ** `bits` bits with those set that a long column names, from 0 on."""
    place = F.col(column) + 1
    parts = places.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    out = np.zeros((1 << bits) // 8, np.uint8)
    for part in parts.collect():  # as bounded as the bitmap
        at = (part["bucket"] - 1) * BUCKET // 8
        out[at : at + BUCKET // 8] = np.frombuffer(part["bits"], np.uint8)
    return out


def passes(bitmap: np.ndarray, values: np.ndarray) -> np.ndarray:
    """True for each unsigned 64-bit value that may be among those of the bitmap."""
    bit = values & np.uint64(8 * len(bitmap) - 1)
    return (bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
