"""Jobs archiving topics and auditing their ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline import session
from tideline.operators import readings as R
from tideline.operators.messages import ENVELOPE_COLUMNS, append_suffix, archive_rows
from tideline.operators.tables import TableSpec, persist_rebalanced, read_table, upsert
from tideline.sinks.topics import write_topic
from tideline.sources.topics import read_records, stream_records
from tideline.streaming import progress
from tideline.streaming.offsets import SeenOffsets, gaps
from tideline.streaming.runner import run_to_end

RECORD_ID = ["topic", "partition", "offset"]


def archive_spec(path: str, name: str) -> TableSpec:
    """An archive table keyed by (topic, partition-offset), by record date."""
    return TableSpec(path=path, name=name,
                     keys=("kafka_topic", "kafka_partition_offset"),
                     partition_by=("partition_date",))


def batch_audit(records: DataFrame, batch_id: int) -> DataFrame:
    """One row per topic partition of a micro-batch: offset range and rows."""
    return (records.groupBy("topic", "partition")
            .agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
                 F.count(F.lit(1)).alias("rows"))
            .withColumn("batch_id", F.lit(batch_id).cast("long")))


def fan_out(targets: list[TableSpec], audit_path: str | None = None):
    """``foreachBatch`` function upserting each batch's envelopes into every target.

    The batch is cached once and written to each target in turn; every write
    is a keyed upsert with the batch id as staging token, so a replay or a
    crash between the two writes is repaired by running the batch again.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        cached = batch.persist()
        # Copies of a record are exact copies.  Hash-partitioning the records
        # on their identity is the one shuffle the dedupe needs; the distinct
        # then runs inside each partition.  The records left are brought
        # together by date once for all targets, before they grow into text.
        records = cached.repartition(*RECORD_ID).distinct().withColumn("date", F.to_date("timestamp"))
        rows = persist_rebalanced(archive_rows(records.hint("rebalance", "date")))
        try:
            for spec in targets:
                upsert(batch.sparkSession, rows, spec, token=f"batch-{batch_id}", unique=True, laid_out=True)
            if audit_path:
                (batch_audit(cached, batch_id).write.mode("overwrite")
                 .parquet(f"{audit_path}/batch={batch_id}"))
        finally:
            rows.unpersist()
            cached.unpersist()
    return write


def archive_topic(spark: SparkSession, root: str, tables: str | tuple[str, ...], work: str,
                  names: list[str], max_files: int | None = None) -> list[TableSpec]:
    """Stream one topic dump or several into one archive table per name."""
    session.configure(spark)
    tables = (tables,) if isinstance(tables, str) else tables
    stream = stream_records(spark, session.stream_path(spark, root, *tables), max_per_trigger=max_files)
    targets = [archive_spec(f"{work}/{n}", session.table_name(work, n)) for n in names]
    log = progress.watch(spark)
    try:
        run_to_end(stream, f"{work}/checkpoint",
                   foreach_batch=fan_out(targets, f"{work}/audit"))
    finally:
        progress.unwatch(spark, log)
    if log.events:
        log.table(spark).write.mode("append").parquet(f"{work}/events")
    return targets


def archive_gaps(records: DataFrame, archived: DataFrame) -> DataFrame:
    """Per topic, partition and date: distinct records in the topics against archived rows."""
    place = ["topic", "partition", "partition_date"]
    sent = (records.select(*RECORD_ID, F.date_format("timestamp", "yyyy-MM-dd").alias("partition_date")).distinct()
            .groupBy(*place).agg(F.count("*").alias("source_records")))
    offset = F.col("kafka_offset").cast("long")
    partition = F.substring_index("kafka_partition_offset", "-", 1).cast("int")
    held = (archived.groupBy(F.col("kafka_topic").alias("topic"), partition.alias("partition"), "partition_date")
            .agg(F.count("*").alias("archived_rows"), F.min(offset).alias("first_offset"), F.max(offset).alias("last_offset")))
    return (sent.join(held, place, "full").fillna(0, ["source_records", "archived_rows"])
            .select(*place, "source_records", "archived_rows", "first_offset", "last_offset"))


def multi_topic_archive_audit(spark: SparkSession, root: str) -> DataFrame:
    """Archive the sensor topic and the binlog as one stream, then compare the archive with both."""
    work = session.run_dir(spark, "multi_topic_archive_audit")
    target, = archive_topic(spark, root, ("sensor_feed", "change_feed"), work, ["topics_archive"])
    records = [read_records(spark, session.table_path(root, t)) for t in ("sensor_feed", "change_feed")]
    return archive_gaps(records[0].unionByName(records[1]), read_table(spark, target))


def received_offsets(spark: SparkSession, root: str, tables: tuple[str, ...], work: str, max_files: int | None = None) -> DataFrame:
    """Follow topic dumps as one stream and keep which runs of offsets came, see ``offsets.gaps``."""
    session.configure(spark)
    stream = stream_records(spark, session.stream_path(spark, root, *tables), max_per_trigger=max_files)
    seen = SeenOffsets(f"{work}/seen")

    def note(batch: DataFrame, batch_id: int) -> None:
        seen.add(batch.select(*RECORD_ID), batch_id)

    run_to_end(stream, f"{work}/checkpoint", foreach_batch=note)
    return gaps(seen.latest(spark))


def topic_offset_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Which offset ranges of the sensor topic and the binlog came, what is missing between them, and what came again."""
    return received_offsets(spark, root, ("sensor_feed", "change_feed"), session.run_dir(spark, "topic_offset_gaps"))


def topic_archive_two_tables(spark: SparkSession, root: str) -> DataFrame:
    work = session.run_dir(spark, "topic_archive_two_tables")
    targets = archive_topic(spark, root, "sensor_feed", work,
                            ["sensor_archive", "sensor_archive_copy"])
    return read_table(spark, targets[0]).select(*ENVELOPE_COLUMNS)


def binlog_archive(spark: SparkSession, root: str) -> DataFrame:
    work = session.run_dir(spark, "binlog_archive")
    targets = archive_topic(spark, root, "change_feed", work, ["binlog_archive"])
    return read_table(spark, targets[0]).select(*ENVELOPE_COLUMNS)


def relay(spark: SparkSession, root: str, work: str, suffix: str = "hello kafka",
          max_files: int | None = None) -> DataFrame:
    """Forward every sensor value with ``suffix`` appended to a second topic.

    Without a broker the second topic is a folder of topic-shaped files; the
    file sink's commit log makes the relay exactly-once across restarts.
    """
    session.configure(spark)
    stream = stream_records(spark, session.stream_path(spark, root, "sensor_feed"), max_per_trigger=max_files)
    out = append_suffix(stream, suffix).select("value", "partition", "offset", "topic")
    query = write_topic(out.withColumnRenamed("topic", "source_topic"), "sensor-relay",
                        f"{work}/checkpoint", fmt="parquet", target=f"{work}/topic")
    query.awaitTermination()
    if query.exception():
        raise RuntimeError(str(query.exception()))
    return (spark.read.schema("topic string, key string, value string, partition int, "
                              "offset bigint, source_topic string")
            .parquet(f"{work}/topic"))


def topic_suffix_relay(spark: SparkSession, root: str) -> DataFrame:
    """The relayed values, one per distinct source record."""
    work = session.run_dir(spark, "topic_suffix_relay")
    sent = relay(spark, root, work)
    return (sent.dropDuplicates(["source_topic", "partition", "offset"])
            .select("partition", "offset", "value"))


def audit_stream(spark: SparkSession, root: str, work: str,
                 max_files: int | None = None, block: int = 1 << 20) -> DataFrame:
    """Per-batch ingestion audit of the sensor topic, one row per partition.

    A ledger table of record ids (keyed by topic, partition and offset) keeps
    the batch that first delivered each.  Ids of earlier batches are copies; a
    batch that runs again finds its own ids and gives the same figures.
    The ledger is partitioned by topic partition and block of ``block``
    offsets, so a batch reads and rewrites only the blocks its offsets fall
    in, not the whole history.  Audit rows are written per batch id with
    ``overwrite``, so a replay does not double them.
    """
    session.configure(spark)
    stream = stream_records(spark, session.stream_path(spark, root, "sensor_feed"), max_per_trigger=max_files)
    ledger = TableSpec(path=f"{work}/ledger", name=session.table_name(work, "sensor_ledger"),
                       keys=("topic", "offset"), partition_by=("partition", "offset_block"))
    write = audit_batches(ledger, f"{work}/audit", block)
    log = progress.watch(spark)
    try:
        run_to_end(stream, f"{work}/checkpoint", foreach_batch=write)
    finally:
        progress.unwatch(spark, log)
    if log.events:
        log.table(spark).write.mode("append").parquet(f"{work}/events")
    return spark.read.parquet(f"{work}/audit")


def audit_batches(ledger: TableSpec, path: str, block: int):
    """``foreachBatch`` function writing a batch's audit rows (see ``audit_stream``)."""
    offset_block = F.floor(F.col("offset") / F.lit(block)).cast("long")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        per_record = (R.classify_records(batch).groupBy(*RECORD_ID)
                      .agg(F.count(F.lit(1)).alias("rows"),
                           F.max(F.col("reason").isNotNull()).alias("bad"))
                      .withColumn("offset_block", offset_block)).persist()
        try:
            if spark_.catalog.tableExists(ledger.name):
                blocks = per_record.select("partition", "offset_block").distinct()
                seen = (read_table(spark_, ledger)
                        .join(blocks, ["partition", "offset_block"], "left_semi")
                        .filter(F.col("first_batch") < batch_id).select(*RECORD_ID))
                marked = per_record.join(seen.withColumn("seen", F.lit(True)), RECORD_ID, "left")
            else:
                marked = per_record.withColumn("seen", F.lit(None).cast("boolean"))
            new = F.col("seen").isNull()
            audit = (marked.groupBy("partition")
                     .agg(F.min("offset").alias("first_offset"),
                          F.max("offset").alias("last_offset"),
                          F.sum("rows").alias("rows"),
                          F.count(F.when(new, 1)).alias("records"),
                          F.count(F.when(new & F.col("bad"), 1)).alias("malformed"))
                     .withColumn("copies", F.col("rows") - F.col("records"))
                     .withColumn("batch_id", F.lit(batch_id).cast("long")))
            audit.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
            upsert(spark_, marked.filter(new).select(
                *RECORD_ID, F.lit(batch_id).cast("long").alias("first_batch"), "offset_block"), ledger,
                   token=f"batch-{batch_id}", unique=True)
        finally:
            per_record.unpersist()
    return write


def sensor_stream_progress(spark: SparkSession, root: str) -> DataFrame:
    work = session.run_dir(spark, "sensor_stream_progress")
    audit = audit_stream(spark, root, work)
    return (audit.groupBy("partition")
            .agg(F.min("first_offset").alias("first_offset"),
                 F.max("last_offset").alias("last_offset"),
                 F.sum("records").cast("long").alias("records"),
                 F.sum("malformed").cast("long").alias("malformed"),
                 F.sum("copies").cast("long").alias("copies")))
