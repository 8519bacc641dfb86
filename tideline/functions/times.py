"""Time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_bucket(ts: Column | str, buckets: int = 64) -> Column:
    """The UTC day of ``ts`` dealt over ``buckets`` partition values.

    Neighbouring days get different buckets, so a batch of recent rows touches
    few of them, while the number of partitions stays the same however far
    apart the times lie (readings in the wrong unit give days of any year).
    """
    return F.pmod(F.unix_date(F.to_date(ts)), F.lit(buckets))
