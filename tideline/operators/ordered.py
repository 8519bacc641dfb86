"""Running ranks in arrival order without funnelling a hot key into one task.

A plain ``row_number()`` over ``Window.partitionBy(key).orderBy(seq)`` sends
every row of a key to one task; a key holding a third of the data would then
run on one core.  ``running_rank`` instead cuts each key's rows into buckets of
consecutive order values, counts each bucket with a partial aggregate, turns
the small per-bucket table into prefix offsets, and ranks rows inside their
own bucket only.  Task size is bounded by the bucket, not by the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def continue_ranks(ranked: DataFrame, before: DataFrame, keys: list[str], first: tuple[str, ...] = (),
                   name: str = "n") -> tuple[DataFrame, DataFrame]:
    """Ranks of a stream's micro-batch, continued from the batches before it.

    ``ranked`` is the batch with its own ranks (see ``running_rank``), ``before``
    has the last rank of each key so far and its ``first`` values.  Returns the
    batch with ranks since the stream began, and the new last ranks.
    """
    known = before.select(*keys, F.col(name).alias("__last"), *[F.col(c).alias(f"__{c}") for c in first])
    rows = ranked.join(known, keys, "left").withColumns(
        {name: F.col(name) + F.coalesce("__last", F.lit(0))}
        | {c: F.when(F.col("__last").isNull(), F.col(c)).otherwise(F.col(f"__{c}")) for c in first})
    rows = rows.drop("__last", *[f"__{c}" for c in first])
    last = (rows.select(*before.columns).unionByName(before).groupBy(*keys)
            .agg(F.max(name).alias(name), *[F.first(c).alias(c) for c in first]).select(*before.columns))
    return rows, last


def next_value(df: DataFrame, keys: list[str], order: list[str], bucket: Column, value: Column, name: str) -> DataFrame:
    """Add ``name`` = ``value`` of the key's next row by ``order``, null for its last.

    ``bucket`` is as in ``running_rank``.  Each bucket is closed by a row that
    holds the first value of the key's next bucket, so a hot key is spread over as
    many tasks as it has buckets.  Null keys are keys.
    """
    rows = df.withColumns({"__bucket": bucket, "__value": value, "__end": F.lit(False)})
    first = rows.groupBy(*keys, "__bucket").agg(F.min_by("__value", F.struct(*order)).alias("__value"))
    later = Window.partitionBy(*keys).orderBy("__bucket")
    ends = first.withColumns({"__value": F.lead("__value").over(later), "__end": F.lit(True)})
    within = Window.partitionBy(*keys, "__bucket").orderBy("__end", *order)
    return (rows.unionByName(ends, allowMissingColumns=True).withColumn(name, F.lead("__value").over(within))
            .filter(~F.col("__end")).drop("__bucket", "__value", "__end"))


def running_rank(df: DataFrame, keys: list[str], order: list[str], bucket: Column,
                 first: dict[str, str] | None = None, name: str = "n") -> DataFrame:
    """Add ``name`` = 1-based position of each row within its key by ``order``.

    ``bucket`` must be non-decreasing in ``order`` within a key (for example
    ``floor(seq / span)``).  ``first`` maps output names to columns whose
    value at the key's first row is attached to every row.
    """
    first = first or {}
    b = "__bucket"
    rows = df.withColumn(b, bucket)
    order_key = F.struct(*[F.col(c) for c in order])
    stats_aggs = [F.count(F.lit(1)).alias("__count")]
    for out, col in first.items():
        stats_aggs.append(F.min_by(F.col(col), order_key).alias(f"__first_{out}"))
    stats = rows.groupBy(*keys, b).agg(*stats_aggs)
    # The per-bucket table has one row per key and bucket: small, and a hot
    # key contributes only as many rows as it has buckets.
    wk = Window.partitionBy(*keys).orderBy(b)
    prefix = stats.select(
        *keys, b,
        F.coalesce(F.sum("__count").over(wk.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("__before"),
        *[F.first(f"__first_{out}").over(wk.rowsBetween(Window.unboundedPreceding,
                                                        Window.unboundedFollowing)).alias(out)
          for out in first])
    within = Window.partitionBy(*keys, b).orderBy(*order)
    ranked = (rows.join(prefix, [*keys, b])
              .withColumn(name, F.col("__before") + F.row_number().over(within)))
    return ranked.drop(b, "__before")
