"""Topic records as archive envelopes and relayed payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions.text import utf8_text

ENVELOPE_COLUMNS = ["kafka_topic", "kafka_partition_offset", "kafka_offset",
                    "kafka_timestamp", "kafka_key", "kafka_value", "partition_date"]


def archive_rows(records: DataFrame, clock: str = "timestamp") -> DataFrame:
    """Seven string columns describing each record.

    ``kafka_partition_offset`` is ``partition-offset``; ``kafka_timestamp`` is
    the record time as ``yyyy-MM-dd HH:mm:ss[.fraction]`` in UTC (the session
    time zone is UTC) and ``partition_date`` the UTC date of ``clock``.  Key
    and value are decoded as UTF-8; null stays null.
    """
    return records.select(
        F.col("topic").alias("kafka_topic"),
        F.concat_ws("-", F.col("partition").cast("string"),
                    F.col("offset").cast("string")).alias("kafka_partition_offset"),
        F.col("offset").cast("string").alias("kafka_offset"),
        F.col("timestamp").cast("string").alias("kafka_timestamp"),
        utf8_text("key").alias("kafka_key"),
        utf8_text("value").alias("kafka_value"),
        F.date_format(F.col(clock), "yyyy-MM-dd").alias("partition_date"))


def append_suffix(records: DataFrame, suffix: str) -> DataFrame:
    """Payload text with ``suffix`` appended, no separator; null stays null."""
    return records.withColumn("value", F.concat(utf8_text("value"), F.lit(suffix)))
