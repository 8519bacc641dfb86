"""Start streaming queries with a checkpoint and run them to the end."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start(stream: DataFrame, checkpoint: str, *,
          foreach_batch: Callable[[DataFrame, int], None] | None = None,
          output_mode: str = "append", fmt: str | None = None,
          path: str | None = None, partition_by: list[str] | None = None,
          trigger: dict | None = None, name: str | None = None,
          options: dict[str, str] | None = None) -> StreamingQuery:
    """Start ``stream`` writing to a sink, resuming from ``checkpoint``.

    ``trigger`` defaults to ``availableNow``: consume what is there, in as many
    micro-batches as the source's rate limit asks for, then stop.  A restart
    with the same checkpoint continues from the saved offsets and state.
    """
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .outputMode(output_mode))
    if name:
        writer = writer.queryName(name)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    else:
        writer = writer.format(fmt or "parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
    return writer.start(path) if path else writer.start()


def run_to_end(stream: DataFrame, checkpoint: str, **kwargs) -> StreamingQuery:
    """Start ``stream`` with an ``availableNow`` trigger and wait for it."""
    query = start(stream, checkpoint, **kwargs)
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query
