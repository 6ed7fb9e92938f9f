"""A bitmap of 64-bit keys, to leave out rows before a join.

A key of the set always passes and few others do, so an inner join on the same
key after it gives the same result and shuffles less. The number of places is
chosen for the amount of text the keys come from, up to a bound that makes the
bitmap safe to send to every executor. Beyond that more rows pass in vain.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a key that number its place: 2**20 places are 128 KB, 2**30 are 128 MB.
FEWEST, MOST = 20, 30
#: A bitmap is put together from parts of 2**15 places.
PART = 15


def place_bits(text_bytes: int) -> int:
    """Bits that number a place if there is one for every 16 bytes of text, within the bounds."""
    return min(max((text_bytes // 16).bit_length(), FEWEST), MOST)


def key_bitmap(keys: DataFrame, column: str, bits: int = 25) -> np.ndarray:
    """The bitmap of a column of 64-bit integers with two to the power of ``bits`` places.

    Its parts are made by the executors; the driver only puts them in a row.
    """
    place = F.shiftrightunsigned(F.col(column), 64 - bits)
    placed = keys.select(F.shiftright(place, PART).alias("part"), place.bitwiseAND(F.lit((1 << PART) - 1)).alias("at"))
    parts = placed.repartition("part").groupBy("part").agg(F.bitmap_construct_agg("at").alias("bits")).toArrow()
    bitmap = np.zeros((1 << (bits - PART), 1 << (PART - 3)), np.uint8)
    for part, places in zip(parts["part"].to_pylist(), parts["bits"]):
        bitmap[part] = np.frombuffer(places.as_buffer(), np.uint8)
    return bitmap.reshape(-1)


def may_hold(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each uint64 key whether it may be in the set; false only if it is not."""
    place = keys >> np.uint64(64 - (8 * len(bitmap) - 1).bit_length())
    return (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
