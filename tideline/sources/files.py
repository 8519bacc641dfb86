"""Text lines, raw data files and literal rows."""

from __future__ import annotations

import codecs

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Input that one micro-batch of a file stream takes at most, unless told otherwise.
MAX_BYTES = str(64 << 30)

LINE_SCHEMA = T.StructType([T.StructField("value", T.StringType())])


def read_lines(spark: SparkSession, path: str, charset: str = "UTF-8") -> DataFrame:
    """One row per line of the text files at ``path`` (column ``value``).

    Files may be in any ``charset`` that writes a line end as UTF-8 does, such as
    GBK, Big5 or Latin-1; bytes that it doesn't know become U+FFFD.
    """
    rows = spark.read.schema(LINE_SCHEMA).text(path)
    if codecs.lookup(charset).name == "utf-8":
        return rows
    if "\r\n".encode(charset) != b"\r\n":
        raise ValueError(f"lines in {charset} can't be told apart by their bytes")

    @F.pandas_udf("string")
    def decoded(values: pd.Series) -> pd.Series:
        return values.map(lambda b: bytes(b).decode(charset, "replace"))

    return rows.select(decoded(F.col("value").cast("binary")).alias("value"))


def stream_lines(spark: SparkSession, source: str, fmt: str = "text",
                 schema: T.StructType | None = None, glob: str | None = None,
                 max_files_per_trigger: int | None = None, **options) -> DataFrame:
    """Text lines as a stream from a watched folder.

    ``fmt="text"`` gives one ``value`` per line; ``fmt="parquet"`` reads line
    records with the declared ``schema``; ``fmt="socket"`` passes ``options``
    (host, port) through to Spark's socket source.
    """
    reader = spark.readStream.format(fmt)
    if fmt == "socket":
        for key, value in options.items():
            reader = reader.option(key, str(value))
        return reader.load()
    reader = reader.schema(schema or LINE_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", MAX_BYTES)
    for key, value in options.items():
        reader = reader.option(key, str(value))
    return reader.load(source)


def read_files(spark: SparkSession, root: str, pattern: str, suffix: str = ".parquet",
               fmt: str = "parquet", schema: T.StructType | str | None = None) -> DataFrame:
    """Data files under ``root`` chosen by a directory ``pattern`` and suffix.

    ``pattern`` is a glob over the partition directory (for example
    ``partition_date=2026-03-1*``); ``basePath`` keeps the partition column
    parsed from the directory name, and ``pathGlobFilter`` picks the files.
    A ``schema`` that lists the partition column fixes its type (otherwise
    Spark infers one from the directory names).
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return (reader.format(fmt).option("basePath", root)
            .option("pathGlobFilter", f"*{suffix}")
            .load(f"{root.rstrip('/')}/{pattern}"))


def from_rows(spark: SparkSession, rows: list, schema: T.StructType | str) -> DataFrame:
    """A typed frame from literal rows, such as a short list of keys to delete."""
    return spark.createDataFrame(rows, schema)
