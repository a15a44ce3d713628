"""A small filter that keeps rows out of a shuffle when the join behind it can't use them.

Texts are large and the keys that a join looks for often few, but not always
few enough to broadcast.  Their hashes set bits in a table of fixed size; a row
whose bit is not set matches no key.  The others still need the join.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 25  # 4 MB, whatever the number of keys


def could_match(keys: DataFrame, key: Column) -> Callable[[Column], Column]:
    """A test for 64-bit hashes: false only for those that ``key`` has in no row of ``keys``."""
    place = keys.select(F.pmod(key, F.lit(BITS)).alias("place"))
    maps = place.groupBy(F.bitmap_bucket_number("place").alias("number")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    table = np.zeros(BITS // 8 + 4096, np.uint8)  # place 0 has a map of its own
    for number, bits in maps.toLocalIterator():
        table[number * 4096 : (number + 1) * 4096] = np.frombuffer(bits, np.uint8)
    shared = keys.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("boolean")
    def test(number: pd.Series, position: pd.Series) -> pd.Series:
        at = number.to_numpy() * 4096 + (position.to_numpy() >> 3)
        return pd.Series((shared.value[at] >> (position.to_numpy() & 7) & 1).astype(bool))

    def passes(value: Column) -> Column:
        here = F.pmod(value, F.lit(BITS))
        return test(F.bitmap_bucket_number(here), F.bitmap_bit_position(here))

    return passes
