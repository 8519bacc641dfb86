"""Sources and sinks: files, globs, text streams, client-backed stores, progress."""

import datetime
import glob
import json
import os
import sys

import pyspark.cloudpickle
import pytest
from pyspark.sql import functions as F

from tideline.plans import sensors
from tideline.schemas import TOPIC_RECORD
from tideline.sources import files as file_sources
from tideline.sources.topics import message_values
from tideline.streaming import progress
from tideline.streaming.runner import run_to_end

# The fake clients below run in Python workers, which cannot import this
# module by name.
pyspark.cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FolderHash:
    """A made-up hash client: each hset call becomes one JSON file."""

    def __init__(self, folder):
        self.folder = folder

    def hset(self, name, mapping):
        import uuid
        with open(f"{self.folder}/{name}-{uuid.uuid4().hex}.json", "w") as f:
            json.dump(mapping, f)


class CountingIndex:
    """A made-up index client that notes each call in a folder and refuses nothing."""

    def __init__(self, folder):
        self.folder = folder

    def bulk(self, index, docs):
        import uuid
        with open(f"{self.folder}/{index}-{uuid.uuid4().hex}.json", "w") as f:
            json.dump(docs, f)


class PickyIndex:
    """A made-up index client that rejects documents mentioning 'bad'."""

    def bulk(self, index, docs):
        return [(d, "rejected") for d in docs if "bad" in d]


def test_readings_are_exported_to_more_files_as_they_grow(spark, work):
    row = (b"k", b"a,1,2.5", "sensor-readings", 0)
    when = datetime.datetime(2026, 3, 1)
    spark.createDataFrame([(*row, i, when) for i in range(50)], TOPIC_RECORD).write.parquet(f"{work}/sensor_feed.parquet")
    for limit, files in ((10, 5), (1000, 2)):
        out = f"{work}/csv-{limit}"
        sensors.export_readings(spark, work, out, rows_per_file=limit)
        sizes = [r["count"] for r in spark.read.text(out).groupBy(F.input_file_name()).count().collect()]
        assert len(sizes) == files and sum(sizes) == 50 and max(sizes) <= max(limit, 25)


def test_read_files_by_partition_pattern_and_suffix(spark, work):
    df = spark.createDataFrame([(1, "2026-03-09"), (2, "2026-03-10"), (3, "2026-03-19"),
                                (4, "2026-03-20")], "v int, partition_date string")
    df.write.partitionBy("partition_date").parquet(f"{work}/arch")
    got = file_sources.read_files(spark, f"{work}/arch", "partition_date=2026-03-1*", ".parquet",
                                  schema="v int, partition_date string")
    assert sorted(tuple(r) for r in got.collect()) == [(2, "2026-03-10"), (3, "2026-03-19")]


def test_from_rows_and_message_values(spark):
    df = file_sources.from_rows(spark, [(b"hi",), (None,)], "value binary")
    assert [r["value"] for r in message_values(df).collect()] == ["hi", None]


def test_text_stream_with_progress_log(spark, work, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    for n in range(3):
        (folder / f"part{n}.txt").write_text(f"line {n}\nmore {n}\n")
    stream = file_sources.stream_lines(spark, str(folder), max_files_per_trigger=1)
    log = progress.watch(spark)
    try:
        run_to_end(stream, f"{work}/ck", fmt="parquet", path=f"{work}/out")
    finally:
        progress.unwatch(spark, log)
    assert spark.read.parquet(f"{work}/out").count() == 6
    events = [e[0] for e in log.events]
    assert events[0] == "start" and events[-1] == "end" and events.count("progress") >= 3
    assert log.table(spark).filter(F.col("event") == "progress").agg(
        F.sum("input_rows")).first()[0] == 6


def test_text_files_in_another_charset(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes("你好 世界\n\nabc\r\n".encode("gbk"))
    got = [r["value"] for r in file_sources.read_lines(spark, str(tmp_path), "GBK").collect()]
    assert got == ["你好 世界", "", "abc"]
    with pytest.raises(ValueError, match="UTF-16"):
        file_sources.read_lines(spark, str(tmp_path), "UTF-16")


def test_stream_reports_its_offsets_per_batch(spark, work):
    for k in range(3):
        spark.range(10 * k, 10 * k + 10, 1, 1).withColumnRenamed("id", "offset").write.mode("append").parquet(f"{work}/in")
    stream = spark.readStream.schema("offset long").option("maxFilesPerTrigger", 1).parquet(f"{work}/in")
    log = progress.watch(spark)
    try:
        run_to_end(progress.observe_offsets(stream), f"{work}/ck", fmt="parquet", path=f"{work}/out")
    finally:
        progress.unwatch(spark, log)
    batches = [r["metrics"] for r in log.table(spark).filter("event = 'progress' and input_rows > 0").collect()]
    assert sorted((int(m["offsets.first"]), int(m["offsets.last"]), int(m["offsets.records"])) for m in batches) == [
        (0, 9, 10), (10, 19, 10), (20, 29, 10)]
