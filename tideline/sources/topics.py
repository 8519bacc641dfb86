"""Topic records, in batch or as a stream.

A live topic is read with Spark's Kafka source.  A topic dump (Parquet files
with the same ``key, value, topic, partition, offset, timestamp`` columns) is
read as a file stream, so tests and replays run the same plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.schemas import TOPIC_RECORD
from tideline.sources.files import MAX_BYTES

#: Records of a live topic that one micro-batch takes at most.
MAX_OFFSETS = 100_000_000


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """A topic dump as a batch frame."""
    return spark.read.schema(TOPIC_RECORD).parquet(path)


def stream_records(spark: SparkSession, source: str, *, fmt: str = "parquet",
                   glob: str | None = None, topics: list[str] | None = None,
                   max_per_trigger: int | None = None, starting: str = "earliest",
                   options: dict[str, str] | None = None) -> DataFrame:
    """Topic records as a stream.

    ``fmt="kafka"``: ``source`` is the bootstrap server list and ``topics``
    the subscription; ``max_per_trigger`` caps offsets per micro-batch
    (``maxOffsetsPerTrigger``) and lost offsets do not fail the query.
    ``fmt="parquet"``: ``source`` is a folder of dump files, optionally
    narrowed by ``glob``; ``max_per_trigger`` caps files per micro-batch.
    Without it a backlog is still taken in batches of bounded size.
    """
    reader = spark.readStream
    if fmt == "kafka":
        reader = (reader.format("kafka")
                  .option("kafka.bootstrap.servers", source)
                  .option("subscribe", ",".join(topics or []))
                  .option("startingOffsets", starting)
                  .option("failOnDataLoss", "false"))
        reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger or MAX_OFFSETS))
        for key, value in (options or {}).items():
            reader = reader.option(key, value)
        frame = reader.load()
        return frame.select(*[f.name for f in TOPIC_RECORD.fields])
    reader = reader.schema(TOPIC_RECORD).format(fmt)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", MAX_BYTES)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    frame = reader.load(source)
    if topics:
        frame = frame.filter(F.col("topic").isin(topics))
    return frame


def message_values(records: DataFrame) -> DataFrame:
    """Payloads of the records as strings (column ``value``)."""
    return records.select(F.col("value").cast("string").alias("value"))
