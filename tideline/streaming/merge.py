"""``foreachBatch`` writers that merge micro-batches into keyed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tideline.operators.tables import TableSpec, upsert


def upsert_batches(spec: TableSpec):
    """``foreachBatch`` function upserting each micro-batch into ``spec``.

    The batch is cached first: an upsert runs several actions, and without
    the cache each one would re-run the micro-batch (stateful operators
    included).  The staging token is the batch id, so a replayed batch reuses
    its staging copy and leaves the table as it was.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        cached = batch.persist()
        try:
            upsert(batch.sparkSession, cached, spec, token=f"batch-{batch_id}")
        finally:
            cached.unpersist()
    return write
