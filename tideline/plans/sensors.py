"""Jobs over the sensor topic: parse, quarantine, windows, sinks, audit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline import session
from tideline.functions.times import day_bucket
from tideline.operators import readings as R
from tideline.operators.ordered import continue_ranks
from tideline.operators.tables import TableSpec, read_table, upsert
from tideline.sinks import files as file_sinks
from tideline.sinks import stores
from tideline.sources.sql import read_jdbc
from tideline.sources.topics import read_records, stream_records
from tideline.streaming.merge import upsert_batches
from tideline.streaming.offsets import SeenOffsets
from tideline.streaming.runner import run_to_end
from tideline.streaming.state import BatchState

TABLE = "sensor_feed"


def records(spark: SparkSession, root: str) -> DataFrame:
    session.configure(spark)
    return read_records(spark, session.table_path(root, TABLE))


def record_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """The sensor topic dump in ``root`` read as a stream of records."""
    session.configure(spark)
    return stream_records(spark, session.stream_path(spark, root, TABLE), max_per_trigger=max_files)


def readings(spark: SparkSession, root: str) -> DataFrame:
    return R.parse_readings(records(spark, root))


def parse_sensor_readings(spark: SparkSession, root: str) -> DataFrame:
    """Typed readings of every distinct well-formed record.

    The frame carries an observation named ``parse_counts`` (rows and
    malformed rows of the run), reported to query listeners after an action;
    the malformed records themselves are listed by the quarantine job.
    """
    return R.parse_readings(records(spark, root), observation="parse_counts").select(
        *R.READING_COLUMNS)


def sensor_reading_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Malformed records with the first reason each fails to parse."""
    return R.quarantine(records(spark, root))


def sensor_threshold_tags(spark: SparkSession, root: str) -> DataFrame:
    """Every reading tagged high/low, both branches selected together."""
    tagged = R.tag_by_threshold(readings(spark, root))
    return R.select_tags(tagged, "high", "low").select(
        "partition", "offset", "id", "ts", "temperature", "tag")


def sensor_daily_profile(spark: SparkSession, root: str) -> DataFrame:
    return R.daily_profile(readings(spark, root))


def sensor_hourly_max(spark: SparkSession, root: str) -> DataFrame:
    """Highest temperature per sensor and UTC hour of reading time.

    NaN when any reading of the hour is NaN (Spark orders NaN above every
    number, so ``max`` already propagates it), with the hour's reading count.
    """
    hour = F.date_trunc("hour", R.reading_time("ts"))
    return (readings(spark, root).groupBy("id", hour.alias("hour"))
            .agg(F.max("temperature").alias("max_temperature"),
                 F.count(F.lit(1)).alias("readings")))


def sensor_late_readings(spark: SparkSession, root: str) -> DataFrame:
    return R.late_readings(readings(spark, root))


def sensor_sliding_min_hourly(spark: SparkSession, root: str) -> DataFrame:
    """10-hour windows sliding by 1 hour on reading time."""
    # a copy of a reading doesn't change a minimum
    return R.sliding_min(R.parse_readings(records(spark, root), distinct=False), "id", "temperature",
                         R.reading_time("ts"), "10 hours", "1 hour")


def sensor_sliding_min_append_time(spark: SparkSession, root: str) -> DataFrame:
    """10-second windows sliding by 1 second on the record's append time."""
    return R.sliding_min(R.parse_readings(records(spark, root), distinct=False), "id", "temperature",
                         "record_ts", "10 seconds", "1 second")


def sensor_rolling_per_record(spark: SparkSession, root: str) -> DataFrame:
    return R.rolling_per_record(readings(spark, root))


# --- streaming jobs -------------------------------------------------------

def stream_readings(stream: DataFrame, dedupe: bool = True) -> DataFrame:
    """Well-formed readings of a record stream.

    With ``dedupe`` redelivered copies are dropped.  Record ids are remembered
    in the state store for good, since partitions advance at their own pace and
    a watermark would drop first deliveries of a slow one.
    """
    rows = R.classify_records(stream).filter(F.col("reason").isNull())
    if dedupe:
        rows = rows.dropDuplicates(R.RECORD_ID)
    return rows.select("partition", "offset", "id", "ts", "temperature",
                       F.col("timestamp").alias("record_ts"))



def sliding_min_stream(spark: SparkSession, root: str, work: str, time: str,
                       size: str, slide: str, max_files: int | None = None) -> DataFrame:
    """Run a sliding-minimum stream and read the windows back.

    The stream keeps one running minimum per sensor and pane (a tumbling
    window of length ``slide``) in the state store, with no watermark, so no
    reading is dropped for lateness.  Each trigger's updated panes replace
    their rows in a pane table partitioned by bucket of days; the windows are folded
    from the panes when read.  State holds one entry per pane instead of one
    per window a reading falls in (``size / slide`` times fewer).
    """
    stream = stream_readings(record_stream(spark, root, max_files), dedupe=False)
    t = R.reading_time("ts") if time == "ts" else F.col(time)
    panes = (R.pane_min(stream, "id", "temperature", t, slide)
             .withColumn("pane_bucket", day_bucket("pane_start")))
    spec = TableSpec(path=f"{work}/panes", name=_table_name(work, "sliding_min_panes"),
                     keys=("id", "pane_start"), partition_by=("pane_bucket",))
    run_to_end(panes, f"{work}/checkpoint", foreach_batch=upsert_batches(spec),
               output_mode="update")
    return R.windows_from_panes(read_table(spark, spec), "id", size, slide)


def _table_name(work: str, label: str) -> str:
    return session.table_name(work, label)


def sensor_sliding_min(spark: SparkSession, root: str) -> DataFrame:
    """10-second windows sliding by 1 second on reading time, as a stream."""
    work = session.run_dir(spark, "sensor_sliding_min")
    return sliding_min_stream(spark, root, work, "ts", "10 seconds", "1 second")


def first_last_stream(spark: SparkSession, root: str, work: str,
                      max_files: int | None = None) -> DataFrame:
    stream = stream_readings(record_stream(spark, root, max_files))
    agg = R.first_time_last_value(stream)
    spec = TableSpec(path=f"{work}/result", name=_table_name(work, "first_last"),
                     keys=("id",))
    run_to_end(agg, f"{work}/checkpoint", foreach_batch=upsert_batches(spec),
               output_mode="update")
    return read_table(spark, spec)


def sensor_first_time_last_value(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor: first reading time and latest temperature by arrival."""
    work = session.run_dir(spark, "sensor_first_time_last_value")
    return first_last_stream(spark, root, work)


def ingest_stream(spark: SparkSession, root: str, work: str,
                  max_files: int | None = None) -> DataFrame:
    """Upsert well-formed readings by (partition, offset) into a date-partitioned table.

    Malformed records go to a quarantine table in the same micro-batch.  Both
    writes are keyed upserts, so a replayed batch or a restart adds nothing.
    """
    stream = record_stream(spark, root, max_files)
    spec = TableSpec(path=f"{work}/readings", name=_table_name(work, "sensor_readings"),
                     keys=("partition", "offset"), partition_by=("reading_date",))
    bad = TableSpec(path=f"{work}/quarantine", name=_table_name(work, "sensor_quarantine"),
                    keys=("partition", "offset"))

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = R.classify_records(batch).persist()
        try:
            good = (rows.filter(F.col("reason").isNull())
                    .select("partition", "offset", "id", "ts", "temperature",
                            R.reading_day("ts").alias("reading_date")))
            upsert(batch.sparkSession, good, spec, token=f"batch-{batch_id}")
            upsert(batch.sparkSession,
                   rows.filter(F.col("reason").isNotNull())
                   .select("partition", "offset", F.col("text").alias("value"), "reason"),
                   bad, token=f"quarantine-{batch_id}")
        finally:
            rows.unpersist()

    run_to_end(stream, f"{work}/checkpoint", foreach_batch=write)
    return read_table(spark, spec)


def sensor_readings_ingest(spark: SparkSession, root: str) -> DataFrame:
    work = session.run_dir(spark, "sensor_readings_ingest")
    return ingest_stream(spark, root, work).select(
        "partition", "offset", "id", "ts", "temperature", "reading_date")


def routing_stream(spark: SparkSession, root: str, work: str,
                   max_files: int | None = None) -> DataFrame:
    """Route readings into separate high and low outputs, exactly once.

    Redelivered copies are told by the runs of offsets seen so far.
    Each micro-batch writes its high rows, low rows and malformed records
    (with their reason) into folders named by the batch id with
    ``overwrite``, so a replayed batch replaces its own output instead of
    adding to it.
    """
    records, seen = record_stream(spark, root, max_files), SeenOffsets(f"{work}/seen")

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = R.classify_records(seen.first_deliveries(batch, batch_id)).persist()
        try:
            good = rows.filter(F.col("reason").isNull())
            tagged = R.tag_by_threshold(good, name="route")
            for route in ("high", "low"):
                (R.select_tags(tagged, route, col="route")
                 .select("partition", "offset", "id", "ts", "temperature")
                 .write.mode("overwrite").parquet(f"{work}/{route}/batch={batch_id}"))
            (rows.filter(F.col("reason").isNotNull())
             .select("partition", "offset", F.col("text").alias("value"), "reason")
             .write.mode("overwrite").parquet(f"{work}/quarantine/batch={batch_id}"))
        finally:
            rows.unpersist()

    run_to_end(records, f"{work}/checkpoint", foreach_batch=write)
    schema = T.StructType([T.StructField(n, t) for n, t in [
        ("partition", T.IntegerType()), ("offset", T.LongType()), ("id", T.StringType()),
        ("ts", T.LongType()), ("temperature", T.DoubleType()), ("batch", T.LongType())]])
    outs = [spark.read.schema(schema).option("basePath", f"{work}/{route}")
            .parquet(f"{work}/{route}/batch=*").withColumn("route", F.lit(route))
            for route in ("high", "low")]
    return outs[0].unionByName(outs[1]).drop("batch")


def sensor_threshold_routing(spark: SparkSession, root: str) -> DataFrame:
    work = session.run_dir(spark, "sensor_threshold_routing")
    return routing_stream(spark, root, work)


def export_readings(spark: SparkSession, root: str, out: str, rows_per_file: int = 4_000_000) -> None:
    """Write readings as headerless CSV: two files, or more when these would pass ``rows_per_file``.

    One task writes a file and one reads it, so files must not grow with the feed.
    """
    files = max(2, -(-records(spark, root).count() // rows_per_file))
    file_sinks.write_csv(readings(spark, root).select("id", "ts", "temperature"), out, files=files)


def sensor_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Write readings as headerless CSV, then read the folder back."""
    work = session.run_dir(spark, "sensor_csv_export")
    out = f"{work}/csv"
    export_readings(spark, root, out)
    return file_sinks.read_csv(spark, out, "id string, ts bigint, temperature double")


def store_hash(readings: DataFrame, spec: TableSpec, name: str, batch_id: int, preview_rows: int = 0) -> None:
    """Set each sensor's latest reading as text in hash ``name``, unless the hash has a later one."""
    spark = readings.sparkSession
    texts = readings.withColumn("value", R.reading_text())
    rows = (texts.groupBy("id")
            .agg(F.max_by("value", "offset").alias("value"), F.max("offset").alias("offset"))
            .select(F.lit(name).alias("hash"), F.col("id").alias("field"), "value", "offset"))
    if spark.catalog.tableExists(spec.name):
        stored = read_table(spark, spec).join(rows.select("hash", "field"), ["hash", "field"], "left_semi")
        rows = (rows.unionByName(stored.select(*rows.columns)).groupBy("hash", "field")
                .agg(F.max_by("value", "offset").alias("value"), F.max("offset").alias("offset")))
    rows = rows.persist()
    try:
        upsert(spark, rows, spec, token=f"batch-{batch_id}", unique=True)
        if preview_rows:
            file_sinks.preview(rows.select("hash", "field", "value").orderBy("field"),
                               name, preview_rows).show(preview_rows, truncate=False)
    finally:
        rows.unpersist()


def hash_stream(spark: SparkSession, root: str, work: str, name: str = "sensor_temperature",
                max_files: int | None = None, preview_rows: int = 20) -> TableSpec:
    """Keep each sensor's latest reading as text in hash ``name``, as a stream.

    The hash is a keyed table (one row per field) that also keeps the offset
    of the stored reading, so across micro-batches the reading with the
    highest offset wins even when an old record is redelivered late.  Each
    batch is teed to a bounded console preview.  A live store is written with
    ``stores.write_hash`` and a client factory instead.
    """
    # a copy of a reading has its offset, so it replaces nothing
    stream = stream_readings(record_stream(spark, root, max_files), dedupe=False)
    spec = TableSpec(path=f"{work}/hash", name=_table_name(work, "hash"), keys=("hash", "field"))

    def write(batch: DataFrame, batch_id: int) -> None:
        store_hash(batch, spec, name, batch_id, preview_rows)

    run_to_end(stream, f"{work}/checkpoint", foreach_batch=write)
    return spec


def sensor_hash_sink(spark: SparkSession, root: str) -> DataFrame:
    """Latest reading per sensor as text in hash ``sensor_temperature``."""
    work = session.run_dir(spark, "sensor_hash_sink")
    return read_table(spark, hash_stream(spark, root, work)).select("hash", "field", "value")


def index_stream(spark: SparkSession, root: str, work: str,
                 max_files: int | None = None, with_ids: bool = False) -> DataFrame:
    """Index one ``{id, temperature, timestamp}`` document per reading.

    Documents are sent as one batch per micro-batch, into a folder per batch
    id that a replay replaces.  By default they carry no id, so equal
    readings at different offsets stay separate documents; ``with_ids`` adds
    a deterministic id (``partition-offset``) for stores that upsert by id.
    """
    stream, seen = record_stream(spark, root, max_files), SeenOffsets(f"{work}/seen")
    target = f"{work}/index"

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = stream_readings(seen.first_deliveries(batch, batch_id), dedupe=False).withColumnRenamed("ts", "timestamp").withColumn(
            "doc_id", F.concat_ws("-", F.col("partition").cast("string"),
                                  F.col("offset").cast("string")))
        docs = stores.documents(rows, ["id", "temperature", "timestamp"],
                                doc_id="doc_id" if with_ids else None)
        out = (docs.select(F.to_json(F.struct("_id", "source")).alias("value"))
               if with_ids else docs.select(F.col("source").alias("value")))
        out.write.mode("overwrite").text(f"{target}/sensor/batch={batch_id}")

    run_to_end(stream, f"{work}/checkpoint", foreach_batch=write)
    schema = "id string, temperature double, timestamp bigint"
    sent = spark.read.text(f"{target}/sensor/batch=*")
    if with_ids:
        sent = sent.select(F.get_json_object("value", "$.source").alias("value"))
    return sent.select(F.from_json("value", schema).alias("d")).select("d.*")


def sensor_index_stream(spark: SparkSession, root: str) -> DataFrame:
    work = session.run_dir(spark, "sensor_index_stream")
    return index_stream(spark, root, work)


def derby_url(work: str) -> str:
    """JDBC URL of an embedded Derby database in ``work`` (in-process only)."""
    path = work[len("file:"):] if work.startswith("file:") else work
    return f"jdbc:derby:{path}/sqldb;create=true"


class TemperatureTable:
    """SQL table ``sensor(id, temp)``: each sensor's latest temperature.

    ``id_length`` defaults to the longest text column that the database has.
    """

    def __init__(self, spark: SparkSession, url: str, id_length: int = 32672):
        self.url, self.id_type = url, f"VARCHAR({id_length})"
        stores.execute_sql(spark, url, [
            f"CREATE TABLE sensor (id {self.id_type} PRIMARY KEY, temp DOUBLE)",
            f"CREATE TABLE sensor_position (id {self.id_type} PRIMARY KEY, last_seq BIGINT)"])

    def store(self, rows: DataFrame) -> None:
        """Upsert readings; those older than what the table holds change nothing."""
        stores.upsert_jdbc(
            rows.sparkSession, rows.select("id", F.col("temperature").alias("temp"), "offset"),
            self.url, "sensor", ["id"], "offset", "sensor_position", column_types=f"id {self.id_type}")

    def read(self, spark: SparkSession) -> DataFrame:
        return read_jdbc(spark, self.url, "sensor").select(F.col("ID").alias("id"), F.col("TEMP").alias("temp"))


def sensor_last_temperature_sql(spark: SparkSession, root: str) -> DataFrame:
    """Maintain SQL table ``sensor(id, temp)`` by upsert and read it back."""
    table = TemperatureTable(spark, derby_url(session.run_dir(spark, "sensor_last_temperature_sql")))
    table.store(readings(spark, root))
    return table.read(spark)


def outage_stream(spark: SparkSession, root: str, work: str, silence: str = "1 hour", max_files: int | None = None) -> DataFrame:
    """Report when a sensor that was silent for longer than ``silence`` is heard again.

    What is kept per sensor is its stretches without such a silence, so the state
    grows with the outages, not with the readings.  A reading that comes late by
    offset joins the stretches around it, and copies change nothing.  Each batch
    writes the outages that its readings ended; the result is that of all batches.
    """
    state = BatchState(f"{work}/spans", "id string, partition int, first_offset long, first_ts timestamp, last_offset long, last_ts timestamp")

    def write(batch: DataFrame, batch_id: int) -> None:
        before = state.after(spark, batch_id - 1)
        spans = R.live_spans(stream_readings(batch, dedupe=False), silence)
        after = state.replace(R.join_spans(spans.unionByName(before), silence), batch_id)
        (R.outages(after).join(R.outages(before), ["partition", "offset"], "left_anti")
         .write.mode("overwrite").parquet(f"{work}/reported/batch={batch_id}"))

    run_to_end(record_stream(spark, root, max_files), f"{work}/checkpoint", foreach_batch=write)
    return R.outages(state.latest(spark))


def sensor_outages(spark: SparkSession, root: str) -> DataFrame:
    """Every time a sensor fell silent for more than an hour."""
    return outage_stream(spark, root, session.run_dir(spark, "sensor_outages"))


WINDOW = ["id", "window_start", "window_end"]


def published_windows(spark: SparkSession, root: str, work: str, delay: str = "10 minutes", seconds: int = 10,
                      max_files: int | None = None) -> DataFrame:
    """Publish each sensor's lowest temperature per window once the window has closed.

    Windows start every second.  One takes the readings appended before its end
    plus ``delay``; later ones go to a table of late readings.  It closes when its
    topic partition has come that far, since a sensor always uses one partition.
    Only open windows are kept between batches.  Readings outside the calendar are
    set aside.  The result has the published windows and those still open, with
    their late readings counted.

    A published row stands for its window and those that start in the seconds
    after it, ``windows`` in all, when they have the same minimum and readings.
    """
    seen = SeenOffsets(f"{work}/seen")
    windows = BatchState(f"{work}/open", "partition int, id string, first long, last long, min_temperature double, readings long")
    progress = BatchState(f"{work}/progress", "partition int, reached timestamp")
    none = F.lit(0).cast("long")

    def still_open(time: str) -> Column:
        """Start of the first window that is open when its partition has come to ``time``."""
        return F.unix_seconds(F.col(time) - F.expr(f"INTERVAL {delay}")) - seconds + 1

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = stream_readings(seen.first_deliveries(batch, batch_id), dedupe=False).persist()
        try:
            rows.filter(~R.in_calendar(margin=seconds)).write.mode("overwrite").parquet(f"{work}/quarantine/batch={batch_id}")
            reached = progress.replace(
                rows.select("partition", F.col("record_ts").alias("reached")).unionByName(progress.after(spark, batch_id - 1))
                .groupBy("partition").agg(F.max("reached").alias("reached")), batch_id)
            # A reading lies in the windows that start in seconds first to last; it is late for the earlier ones.
            placed = rows.filter(R.in_calendar(margin=seconds)).withColumns({"first": F.col("ts") - seconds + 1, "last": F.col("ts")})
            (placed.withColumn("last", F.least("last", still_open("record_ts") - 1)).filter("first <= last")
             .write.mode("overwrite").parquet(f"{work}/late/batch={batch_id}"))
            taken = (placed.withColumn("first", F.greatest("first", still_open("record_ts"))).filter("first <= last")
                     .select("partition", "id", "first", "last", F.col("temperature").alias("min_temperature"), F.lit(1).cast("long").alias("readings")))
            merged = (R.fold_runs(taken.unionByName(windows.after(spark, batch_id - 1)).withColumn("late", none), ["partition", "id"], seconds)
                      .drop("late").join(F.broadcast(reached), "partition").withColumn("open", still_open("reached")).drop("reached")).persist()
            try:
                closed = merged.withColumn("last", F.least("last", F.col("open") - 1)).filter("first <= last")
                (closed.select("partition", "id", F.timestamp_seconds("first").alias("window_start"),
                               F.timestamp_seconds(F.col("first") + seconds).alias("window_end"),
                               (F.col("last") - F.col("first") + 1).alias("windows"), "min_temperature", "readings")
                 .write.mode("overwrite").parquet(f"{work}/published/batch={batch_id}"))
                windows.replace(merged.withColumn("first", F.greatest("first", "open")).filter("first <= last").drop("open"), batch_id)
            finally:
                merged.unpersist()
        finally:
            rows.unpersist()

    run_to_end(record_stream(spark, root, max_files), f"{work}/checkpoint", foreach_batch=write)
    first = F.unix_seconds("window_start")
    published = (spark.read.schema("id string, window_start timestamp, windows long, min_temperature double, readings long")
                 .parquet(f"{work}/published/batch=*")
                 .select("id", first.alias("first"), (first + F.col("windows") - 1).alias("last"), "min_temperature", "readings"))
    late = (spark.read.schema("id string, first long, last long").parquet(f"{work}/late/batch=*")
            .select("*", F.lit(None).cast("double").alias("min_temperature"), none.alias("readings"), F.lit(1).cast("long").alias("late")))
    counted = published.unionByName(windows.latest(spark).drop("partition")).withColumn("late", none)
    return (R.fold_runs(counted.unionByName(late), ["id"], seconds)
            .withColumn("start", F.explode(F.sequence("first", "last")))
            .select("id", F.timestamp_seconds("start").alias("window_start"), F.timestamp_seconds(F.col("start") + seconds).alias("window_end"),
                    "min_temperature", "readings", "late"))


def sensor_windows_published(spark: SparkSession, root: str) -> DataFrame:
    """Each sensor's lowest temperature per 10-second window, published when the window has closed."""
    return published_windows(spark, root, session.run_dir(spark, "sensor_windows_published"))


def rolling_stream(spark: SparkSession, root: str, work: str, max_files: int | None = None) -> DataFrame:
    """As ``rolling_per_record``, one row per reading in the batch that brings it.

    Only each sensor's count and first time are kept between batches.  Batches
    must bring a sensor's readings in order of offset, as topics do.
    """
    seen = SeenOffsets(f"{work}/seen")
    state = BatchState(f"{work}/counts", "id string, n long, first_ts long")

    def write(batch: DataFrame, batch_id: int) -> None:
        new = stream_readings(seen.first_deliveries(batch, batch_id), dedupe=False)
        rows, counts = continue_ranks(R.rolling_per_record(new), state.after(spark, batch_id - 1), ["id"], ("first_ts",))
        rows.write.mode("overwrite").parquet(f"{work}/rows/batch={batch_id}")
        state.replace(counts, batch_id)

    run_to_end(record_stream(spark, root, max_files), f"{work}/checkpoint", foreach_batch=write)
    return spark.read.parquet(f"{work}/rows").drop("batch")


def sensor_rolling_stream(spark: SparkSession, root: str) -> DataFrame:
    """For every reading, as it comes, its sensor's first reading time and running count."""
    return rolling_stream(spark, root, session.run_dir(spark, "sensor_rolling_stream")).select(
        "partition", "offset", "id", "first_ts", "temperature", "n")


def sensor_threshold_crossings(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor, how often consecutive readings cross 30 degrees, up and down."""
    return R.threshold_crossings(readings(spark, root))


def fan_out_readings(spark: SparkSession, root: str, work: str, table: TemperatureTable,
                     max_files: int | None = None) -> tuple[TableSpec, str]:
    """Feed one stream of readings into a SQL table, a hash and an index.

    Each micro-batch is parsed once and written to the three in turn.  The SQL
    table and the hash never let an older reading replace a newer one, and the
    index keeps a folder per batch that a repeated batch replaces, so a batch
    that runs again changes nothing.  Malformed records are set aside.
    """
    records, seen = record_stream(spark, root, max_files), SeenOffsets(f"{work}/seen")
    spec = TableSpec(path=f"{work}/hash", name=_table_name(work, "hash"), keys=("hash", "field"))
    index = f"{work}/index/sensor"

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = R.classify_records(seen.first_deliveries(batch, batch_id)).persist()
        try:
            good = rows.filter(F.col("reason").isNull())
            table.store(good)
            store_hash(good, spec, "sensor_temperature", batch_id)
            documents = stores.documents(good.withColumnRenamed("timestamp", "appended").withColumnRenamed("ts", "timestamp"),
                                         ["id", "temperature", "timestamp"])
            documents.write.mode("overwrite").text(f"{index}/batch={batch_id}")
            (rows.filter(F.col("reason").isNotNull()).select("partition", "offset", F.col("text").alias("value"), "reason")
             .write.mode("overwrite").parquet(f"{work}/quarantine/batch={batch_id}"))
        finally:
            rows.unpersist()

    run_to_end(records, f"{work}/checkpoint", foreach_batch=write)
    return spec, index


def sensor_stores_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor, what the SQL table, the hash and the index hold after one stream fed them all."""
    work = session.run_dir(spark, "sensor_stores_fanout")
    table = TemperatureTable(spark, derby_url(work))
    spec, index = fan_out_readings(spark, root, work, table)
    indexed = (stores.read_index(spark, index, "id string").groupBy("id").agg(F.count("*").alias("documents")))
    hashed = read_table(spark, spec).select(F.col("field").alias("id"), F.col("value").alias("hash_value"))
    return (table.read(spark).withColumnRenamed("temp", "sql_temperature")
            .join(hashed, "id", "full").join(indexed, "id", "full")
            .select("id", "sql_temperature", "hash_value", F.coalesce("documents", F.lit(0)).alias("documents")))
