"""Schemas of the raw inputs the jobs read."""

from pyspark.sql import types as T

# Records as a topic source delivers them.
TOPIC_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

# Text lines as they arrive from a socket or file feed.
WORD_LINE = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("arrived", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("line", T.StringType()),
])

# Rows written to the keyed member table.
MEMBER_WRITE = T.StructType([
    T.StructField("write_no", T.IntegerType()),
    T.StructField("seq", T.LongType()),
    T.StructField("member_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("ts", T.DateType()),
])

MEMBER_DELETE = T.StructType([
    T.StructField("write_no", T.IntegerType()),
    T.StructField("seq", T.LongType()),
    T.StructField("member_id", T.LongType()),
    T.StructField("ts", T.DateType()),
])

# A parsed sensor reading.
READING = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("temperature", T.DoubleType()),
])
