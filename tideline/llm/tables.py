"""Tables that a job writes for itself in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tideline import session


def keep(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps read the files, so nothing is computed twice and a lost
    executor costs no more than its running tasks.
    """
    path = f"{session.run_dir(df.sparkSession, label)}/{label}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
