"""Publish rows to a topic, or to topic-shaped files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tideline.streaming.runner import start


def topic_frame(df: DataFrame, topic: str, value: str = "value",
                key: str | None = None) -> DataFrame:
    """The ``topic, key, value`` columns a topic sink expects."""
    return df.select(F.lit(topic).alias("topic"),
                     (F.col(key).cast("string") if key else F.lit(None).cast("string")).alias("key"),
                     F.col(value).cast("string").alias("value"),
                     *[c for c in df.columns if c not in (value, key)])


def write_topic(stream: DataFrame, topic: str, checkpoint: str, *, fmt: str = "kafka",
                target: str | None = None, trigger: dict | None = None,
                options: dict[str, str] | None = None) -> StreamingQuery:
    """Publish a stream's ``value`` column to ``topic``.

    ``fmt="kafka"``: ``target`` is the bootstrap server list.  Any other
    ``fmt`` writes the topic columns as files under ``target``, which is
    exactly-once through the file sink's commit log.
    """
    frame = topic_frame(stream, topic)
    opts = dict(options or {})
    if fmt == "kafka":
        opts["kafka.bootstrap.servers"] = target or ""
        return start(frame, checkpoint, fmt="kafka", trigger=trigger, options=opts)
    return start(frame, checkpoint, fmt=fmt, path=target, trigger=trigger, options=opts)
