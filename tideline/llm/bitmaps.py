"""A bitmap of fixed size that tells tasks which rows can't be wanted.

It lets a map step leave out most rows before they are shuffled.  Some unwanted
rows pass, so an exact join follows; when more values are wanted than the
bitmap can tell apart, more rows pass and the result is still the same.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.words import mix

BITS = 1 << 25


def _slots(values: np.ndarray) -> np.ndarray:
    return (mix(values.astype(np.int64).view(np.uint64)) & np.uint64(BITS - 1)).astype(np.int64)


def bitmap(df: DataFrame, column: str) -> np.ndarray:
    """The bitmap of a column of longs; nulls count as 0.  ``BITS`` bits at most come to the driver."""
    import pyarrow as pa

    def words(batches):
        for batch in batches:
            slots = _slots(batch.column(0).fill_null(0).to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays(
                [pa.array(slots >> 6), pa.array(np.left_shift(np.int64(1), slots & 63))], ["word", "bits"])

    found = (df.select(F.col(column).cast("long")).mapInArrow(words, "word long, bits long")
             .groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow())
    out = np.zeros(BITS // 64, np.int64)
    out[found.column(0).to_numpy()] = found.column(1).to_numpy()
    return out


def may_hold(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    slots = _slots(values)
    return (bits[slots >> 6] >> (slots & 63) & 1).astype(bool)
