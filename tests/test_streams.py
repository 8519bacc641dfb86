"""Streams equal their batch form across micro-batches, restarts and replays."""

import datetime
import os
import shutil

import pytest
from pyspark.sql import functions as F

from tideline import session
from tideline.operators import readings as R
from tideline.operators import words as W
from tideline.plans import archive, sensors, words
from tideline.schemas import TOPIC_RECORD, WORD_LINE


def split_into_files(df, order_col, parts, folder, prefix):
    """Write ``df`` as ``parts`` files in order."""
    staged = folder + "_staged"
    ranked = df.withColumn("__part", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order_col)))
    ranked.write.partitionBy("__part").parquet(staged)
    os.makedirs(folder, exist_ok=True)
    files = []
    for n in range(1, parts + 1):
        part_dir = f"{staged}/__part={n}"
        for f in sorted(os.listdir(part_dir)):
            if f.endswith(".parquet"):
                files.append((n, f"{part_dir}/{f}"))
    return files


def publish(files, folder, prefix, upto):
    for i, (n, path) in enumerate(files):
        if n <= upto:
            target = f"{folder}/{prefix}.parquet/part-{n:03d}-{i:03d}.parquet"
            os.makedirs(os.path.dirname(target), exist_ok=True)
            if not os.path.exists(target):
                shutil.copy(path, target)
                os.utime(target, (n, n))  # streams take files by age


def word_feed(spark, data_root, tmp_path, parts=3):
    lines = spark.read.schema(WORD_LINE).parquet(f"{data_root}/sf0.001/word_lines.parquet")
    # Replay some lines so copies cross micro-batches.
    lines = lines.unionByName(lines.filter(F.col("line_id") % 7 == 0))
    folder = str(tmp_path / "feed")
    files = split_into_files(lines, "arrived", parts, folder, "word_lines")
    return lines, folder, files


def test_running_word_count_survives_restart(spark, data_root, tmp_path, work):
    lines, folder, files = word_feed(spark, data_root, tmp_path)
    publish(files, folder, "word_lines", 1)
    words.running_count_stream(spark, folder, work, max_files=1)
    publish(files, folder, "word_lines", 3)
    got = words.running_count_stream(spark, folder, work, max_files=1)
    want = W.word_count(W.distinct_lines(lines))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_interval_counts_survive_restart(spark, data_root, tmp_path, work):
    lines, folder, files = word_feed(spark, data_root, tmp_path)
    publish(files, folder, "word_lines", 2)
    words.windowed_count_stream(spark, folder, work, "space", "2 seconds", None, max_files=1)
    publish(files, folder, "word_lines", 3)
    got = words.windowed_count_stream(spark, folder, work, "space", "2 seconds", None,
                                      max_files=1)
    toks = W.tokens(W.distinct_lines(lines), keep=("arrived",))
    want = W.windowed_count(toks, "arrived", "2 seconds")
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    assert want.exceptAll(got.select(*want.columns)).count() == 0


def sensor_feed(spark, data_root, tmp_path, parts=3):
    recs = spark.read.schema(TOPIC_RECORD).parquet(f"{data_root}/sf0.001/sensor_feed.parquet")
    recs = recs.unionByName(recs.filter(F.col("offset") % 11 == 0))
    folder = str(tmp_path / "topic")
    files = split_into_files(recs, "timestamp", parts, folder, "sensor_feed")
    return recs, folder, files


def test_first_last_and_routing_survive_restart(spark, data_root, tmp_path, work):
    recs, folder, files = sensor_feed(spark, data_root, tmp_path)
    publish(files, folder, "sensor_feed", 1)
    sensors.first_last_stream(spark, folder, f"{work}/fl", max_files=1)
    sensors.routing_stream(spark, folder, f"{work}/route", max_files=1)
    publish(files, folder, "sensor_feed", 3)
    got = sensors.first_last_stream(spark, folder, f"{work}/fl", max_files=1)
    want = R.first_time_last_value(R.parse_readings(recs))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(*got.columns).collect()))
    routed = sensors.routing_stream(spark, folder, f"{work}/route", max_files=1)
    readings = R.parse_readings(recs)
    assert routed.count() == readings.count()
    assert routed.select("partition", "offset").distinct().count() == readings.count()


def test_archive_replay_changes_nothing(spark, data_root, tmp_path, work):
    recs, folder, files = sensor_feed(spark, data_root, tmp_path)
    publish(files, folder, "sensor_feed", 3)
    targets = archive.archive_topic(spark, folder, "sensor_feed", work, ["a", "b"], max_files=1)
    first = {tuple(r) for r in spark.table(targets[0].name).collect()}
    # A second job over the same records (a full replay) adds no row.
    again = archive.archive_topic(spark, folder, "sensor_feed", work + "-again", ["a"], max_files=3)
    from tideline.operators.tables import upsert
    from tideline.operators.messages import archive_rows
    upsert(spark, archive_rows(recs), targets[1], token="replay")
    second = {tuple(r) for r in spark.table(targets[1].name).collect()}
    assert first == second
    assert len(first) == recs.select("topic", "partition", "offset").distinct().count()
    assert {tuple(r) for r in spark.table(again[0].name).collect()} == first
    audit = spark.read.parquet(f"{work}/audit")
    assert audit.agg(F.sum("rows")).first()[0] == recs.count()


def test_archive_tables_take_copies_and_nulls_over_batches(spark, work):
    def batch(*rows):
        return spark.createDataFrame([
            (None if k is None else bytearray(k, "utf-8"), None if v is None else bytearray(v, "utf-8"), "t", p, o,
             datetime.datetime(2024, 5, day, 12, tzinfo=datetime.timezone.utc)) for k, v, p, o, day in rows], TOPIC_RECORD)

    targets = [archive.archive_spec(f"{work}/{n}", session.table_name(work, n)) for n in ("one", "two")]
    write = archive.fan_out(targets, f"{work}/audit")
    first = batch(("k", "v", 0, 1, 1), ("k", "v", 0, 1, 1), (None, None, 0, 2, 1), ("", "", 1, 1, 2))
    later = batch((None, None, 0, 2, 1), ("k", "new", 0, 3, 1), ("k", "new", 0, 3, 1), ("k", None, 1, 2, 3))
    for batch_id, rows in ((0, first), (1, later), (1, later), (2, later.limit(0))):
        write(rows, batch_id)
    want = {("0-1", "k", "v", "2024-05-01"), ("0-2", None, None, "2024-05-01"), ("1-1", "", "", "2024-05-02"),
            ("0-3", "k", "new", "2024-05-01"), ("1-2", "k", None, "2024-05-03")}
    for spec in targets:
        got = [tuple(r) for r in spark.table(spec.name).select("kafka_partition_offset", "kafka_key", "kafka_value", "partition_date").collect()]
        assert len(got) == len(want) and set(got) == want
    audit = spark.read.parquet(f"{work}/audit").select("batch_id", "partition", "first_offset", "last_offset", "rows")
    assert {tuple(r) for r in audit.collect()} == {(0, 0, 1, 2, 3), (0, 1, 1, 1, 1), (1, 0, 2, 3, 3), (1, 1, 2, 2, 1)}


def test_progress_audit_sums_over_batches(spark, data_root, tmp_path, work):
    recs, folder, files = sensor_feed(spark, data_root, tmp_path)
    publish(files, folder, "sensor_feed", 2)
    archive.audit_stream(spark, folder, work, max_files=1, block=64)
    publish(files, folder, "sensor_feed", 3)
    audit = archive.audit_stream(spark, folder, work, max_files=1, block=64)
    got = {r["partition"]: r for r in audit.groupBy("partition").agg(
        F.sum("records").alias("records"), F.sum("copies").alias("copies"),
        F.sum("malformed").alias("malformed"), F.sum("rows").alias("rows")).collect()}
    ids = ["topic", "partition", "offset"]
    distinct = {r["partition"]: r["n"] for r in
                recs.select(*ids).distinct().groupBy("partition").agg(F.count("*").alias("n")).collect()}
    rows = {r["partition"]: r["n"] for r in recs.groupBy("partition").agg(F.count("*").alias("n")).collect()}
    bad = R.quarantine(recs).groupBy("partition").count().collect()
    assert {p: g["records"] for p, g in got.items()} == distinct
    assert {p: g["copies"] for p, g in got.items()} == {p: rows[p] - distinct[p] for p in rows}
    assert sum(g["malformed"] for g in got.values()) == sum(r["count"] for r in bad)
    assert audit.select("batch_id").distinct().count() == 3


def test_hash_stream_keeps_highest_offset_across_batches(spark, data_root, tmp_path, work):
    recs, folder, files = sensor_feed(spark, data_root, tmp_path)
    publish(files, folder, "sensor_feed", 1)
    sensors.hash_stream(spark, folder, work, max_files=1)
    publish(files, folder, "sensor_feed", 3)
    spec = sensors.hash_stream(spark, folder, work, max_files=1)
    got = {r["field"]: r["value"] for r in spark.table(spec.name).collect()}
    readings = R.parse_readings(recs).withColumn("text", R.reading_text())
    want = {r["id"]: r["t"] for r in
            readings.groupBy("id").agg(F.max_by("text", "offset").alias("t")).collect()}
    assert got == want


def test_ingest_and_relay_survive_restart(spark, data_root, tmp_path, work):
    recs, folder, files = sensor_feed(spark, data_root, tmp_path)
    publish(files, folder, "sensor_feed", 1)
    sensors.ingest_stream(spark, folder, f"{work}/ingest", max_files=1)
    archive.relay(spark, folder, f"{work}/relay", max_files=1)
    publish(files, folder, "sensor_feed", 3)
    stored = sensors.ingest_stream(spark, folder, f"{work}/ingest", max_files=1)
    readings = R.parse_readings(recs)
    assert stored.count() == readings.count()
    assert stored.select("partition", "offset").distinct().count() == readings.count()
    sent = archive.relay(spark, folder, f"{work}/relay", max_files=1)
    # Every record is forwarded exactly once per delivery, nothing lost.
    assert sent.count() == recs.count()
    assert sent.select("partition", "offset").distinct().count() == \
        recs.select("partition", "offset").distinct().count()


def test_streams_out_of_time_order_lose_nothing(spark, data_root, tmp_path, work):
    # One file per micro-batch, ordered by collector or by topic partition, so
    # later batches hold rows that are far older than those before.
    lines = spark.read.schema(WORD_LINE).parquet(f"{data_root}/sf0.001/word_lines.parquet")
    lines = lines.unionByName(lines.filter(F.col("line_id") % 7 == 0).withColumn("source", F.lit("zz")))
    folder = str(tmp_path / "lines")
    publish(split_into_files(lines, "source", 5, folder, "word_lines"), folder, "word_lines", 5)
    got = words.running_count_stream(spark, folder, f"{work}/w", max_files=1)
    want = W.word_count(lines.dropDuplicates(["line_id"]))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_readings_beyond_all_dates(spark, tmp_path, work):
    # made-up readings with times in seconds, milliseconds, and beyond any timestamp
    times = [1_772_000_000, 1_772_000_000_000, 2**62, -(2**62), 1_772_000_001]
    rows = [(None, f"s, {t}, 1.5".encode(), "t", 0, o, None) for o, t in enumerate(times)]
    for _ in range(2):  # the second folder file brings every record again
        spark.createDataFrame(rows, TOPIC_RECORD).coalesce(1).write.mode("append").parquet(f"{tmp_path}/sensor_feed.parquet")
    stored = sensors.ingest_stream(spark, str(tmp_path), work, max_files=1)
    assert {r["offset"]: str(r["reading_date"]) for r in stored.collect()} == {
        0: "2026-02-25", 1: "None", 2: "None", 3: "None", 4: "2026-02-25"}
    assert stored.count() == len(times)
    profile = {str(r["day"]): r["readings"] for r in sensors.sensor_daily_profile(spark, str(tmp_path)).collect()}
    assert profile == {"2026-02-25": 2, "None": 3}
    windows = sensors.sensor_sliding_min(spark, str(tmp_path)).filter("window_start < '2100-01-01'")
    assert windows.count() == 11


def test_missing_tables_are_errors(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        sensors.record_stream(spark, str(tmp_path))


def test_per_record_streams_survive_restart(spark, data_root, tmp_path, work):
    recs, folder, files = sensor_feed(spark, data_root, tmp_path)
    runs = {"rolling": sensors.rolling_stream, "outages": sensors.outage_stream}
    publish(files, folder, "sensor_feed", 1)
    for name, run in runs.items():
        run(spark, folder, f"{work}/{name}", max_files=1)
    publish(files, folder, "sensor_feed", 3)
    got = {name: run(spark, folder, f"{work}/{name}", max_files=1) for name, run in runs.items()}
    readings = R.parse_readings(recs)
    want = {"rolling": R.rolling_per_record(readings), "outages": R.outages(R.live_spans(readings, "1 hour"))}
    for name, df in got.items():
        assert sorted(map(str, df.select(*want[name].columns).collect())) == sorted(map(str, want[name].collect()))  # NaN as text
    # each outage was reported by the batch that ended it
    reported = spark.read.parquet(f"{work}/outages/reported")
    assert sorted(map(tuple, reported.drop("batch").collect())) == sorted(map(tuple, got["outages"].select(*reported.columns[:-1]).collect()))


def test_a_late_reading_parts_or_joins_spans(spark):
    rows = [(o, m) for o, m in ((1, 0), (2, 30), (5, 200), (9, 210))]  # offset and minute
    def spans(points):
        df = spark.createDataFrame([("s", 0, o, datetime.datetime(2026, 3, 1) + datetime.timedelta(minutes=m)) for o, m in points],
                                   "id string, partition int, offset long, record_ts timestamp")
        return R.live_spans(df, "1 hour", bucket_span=2)
    first = spans(rows)
    assert [r["offset"] for r in R.outages(first).collect()] == [5]
    for late, ends in (([(3, 90), (4, 145)], []), ([(3, 100)], [3, 5])):
        joined = R.join_spans(first.unionByName(spans(late)), "1 hour")
        assert sorted(r["offset"] for r in R.outages(joined).collect()) == ends
        assert sorted(map(tuple, R.outages(joined).collect())) == sorted(map(tuple, R.outages(spans(rows + late)).collect()))


def test_windows_are_published_once(spark, data_root, tmp_path, work):
    recs, folder, files = sensor_feed(spark, data_root, tmp_path)
    publish(files, folder, "sensor_feed", 1)
    sensors.published_windows(spark, folder, work, max_files=1)
    publish(files, folder, "sensor_feed", 3)
    got = sensors.published_windows(spark, folder, work, max_files=1)
    whole = sensors.published_windows(spark, folder, f"{work}-whole")
    assert sorted(map(str, got.collect())) == sorted(map(str, whole.collect()))
    assert got.agg(F.sum(F.col("readings") + F.col("late"))).first()[0] == 10 * R.parse_readings(recs).filter(R.in_calendar(margin=10)).count()
    published = spark.read.parquet(f"{work}/published")
    assert published.count() == published.select(*sensors.WINDOW).distinct().count() > 0
    still_open = spark.read.parquet(f"{work}/open/*").filter("NOT __mark")
    assert still_open.groupBy("__batch").count().agg(F.max("count")).first()[0] < published.count() / 10


def test_published_windows_take_few_rows_per_reading(spark, data_root, tmp_path, work):
    recs, folder, files = sensor_feed(spark, data_root, tmp_path)
    publish(files, folder, "sensor_feed", 3)
    sensors.published_windows(spark, folder, work)
    readings = R.parse_readings(recs).count()  # each lies in ten windows
    stored = sum(spark.read.parquet(f"{work}/{table}").count() for table in ("published", "late"))
    assert readings / 2 < stored < 3 * readings


@pytest.mark.parametrize("order, slide", [("arrived", None), ("line", "1 second")])
def test_word_windows_count_or_set_aside_every_token(spark, data_root, tmp_path, work, order, slide):
    lines = spark.read.schema(WORD_LINE).parquet(f"{data_root}/sf0.001/word_lines.parquet")
    folder = str(tmp_path / "feed")
    files = split_into_files(lines.unionByName(lines.filter("line_id % 7 = 0")), order, 3, folder, "word_lines")
    options = {"delay": "1 minute", "slide": slide, "max_files": 1}
    publish(files, folder, "word_lines", 1)
    words.closed_window_counts(spark, folder, work, **options)
    publish(files, folder, "word_lines", 3)
    got = words.closed_window_counts(spark, folder, work, **options)
    want = W.windowed_count(W.tokens(W.distinct_lines(lines), keep=("arrived",)), "arrived", "2 seconds", slide)
    assert sorted(map(tuple, got.withColumn("n", F.col("n") + F.col("late")).drop("late").collect())) == sorted(map(tuple, want.collect()))
    # lines in order of arrival are never late, others are; a window is published once
    assert (got.agg(F.sum("late")).first()[0] > 0) == (order != "arrived")
    published = spark.read.parquet(f"{work}/published")
    window = ["window_start", "word"]
    assert published.count() == published.select(window).distinct().count() > 0
    assert spark.read.parquet(f"{work}/open/*").filter("NOT __mark").groupBy("__batch").count().agg(F.max("count")).first()[0] < published.count()


def test_running_tokens_as_a_stream_equal_the_batch(spark, data_root, tmp_path, work):
    lines = spark.read.schema(WORD_LINE).parquet(f"{data_root}/sf0.001/word_lines.parquet")
    folder = str(tmp_path / "feed")
    files = split_into_files(lines.unionByName(lines.filter("line_id % 7 = 0")), "line_id", 3, folder, "word_lines")
    publish(files, folder, "word_lines", 1)
    words.running_token_stream(spark, folder, work, max_files=1)
    publish(files, folder, "word_lines", 3)
    got = words.running_token_stream(spark, folder, work, max_files=1)
    want = W.running_per_record(W.tokens(W.distinct_lines(lines), keep=("line_id",), with_pos=True)).select("line_id", "pos", "word", "n")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
