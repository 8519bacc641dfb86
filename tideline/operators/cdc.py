"""Change-data-capture: decode binlog messages and replay them into tables.

A binlog record's value is a JSON message
``{"database", "table", "type", "ts", "isDdl", "pkNames", "data", "old", ...}``.
Decoding is one ``from_json`` with a fixed envelope schema; rows of ``data``
stay ``map<string,string>`` so columns added mid-stream survive.  Order is the
record position ``(partition, offset)`` and then the element position in
``data``; the message ``ts`` never decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.functions.text import is_decimal, keep_number_text, number_text, valid_utf8_text
from tideline.operators.ordered import next_value

RECORD_ID = ["topic", "partition", "offset"]

ENVELOPE = T.StructType([
    T.StructField("database", T.StringType()),
    T.StructField("table", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("isDdl", T.BooleanType()),
    T.StructField("pkNames", T.ArrayType(T.StringType())),
    T.StructField("data", T.ArrayType(T.MapType(T.StringType(), T.StringType()))),
    T.StructField("_corrupt", T.StringType()),
])

UPSERT_TYPES = ("INSERT", "UPDATE")
DELETE_TYPES = ("DELETE",)


def parse_messages(records: DataFrame) -> DataFrame:
    """Add ``msg`` (the decoded envelope) and ``valid`` to topic records.

    A value that is not valid UTF-8 or JSON (truncated, empty or null) gives
    ``valid = false``.  Numbers inside ``data`` are to be read through
    ``number_text``.
    """
    text = keep_number_text(valid_utf8_text("value"))
    msg = F.from_json(text, ENVELOPE, {"columnNameOfCorruptRecord": "_corrupt",
                                       "mode": "PERMISSIVE"})
    return (records.withColumn("msg", msg)
            .withColumn("valid", F.col("msg").isNotNull() & F.col("msg._corrupt").isNull()))


def decode_changes(records: DataFrame, distinct: bool = True) -> DataFrame:
    """Valid change messages with the fixed envelope, one per record.

    Columns: topic, partition, offset, timestamp, database, tbl, type, ts,
    is_ddl, pk_names, data.  Redelivered copies count once when ``distinct``.
    Numbers in ``data`` keep their text, however many digits they have.
    """
    records = records.select("topic", "partition", "offset", "timestamp", "value")
    if distinct:
        # Redelivered copies are exact copies: a whole-row distinct (a hash
        # aggregate) removes them.  The unused key column is pruned first.
        records = records.distinct()
    rows = parse_messages(records).filter("valid")
    # Rebuilding each map applies the last-wins rule to a key named twice.
    data = F.transform(F.col("msg.data"),
                       lambda m: F.transform_values(F.map_from_entries(F.map_entries(m)), lambda _, v: number_text(v)))
    return rows.select(
        "topic", "partition", "offset", "timestamp",
        F.col("msg.database").alias("database"), F.col("msg.table").alias("tbl"),
        F.col("msg.type").alias("type"), F.col("msg.ts").alias("ts"),
        F.col("msg.isDdl").alias("is_ddl"), F.col("msg.pkNames").alias("pk_names"),
        data.alias("data"))


def for_database(changes: DataFrame, name: str) -> DataFrame:
    """Messages of one database, compared exactly (case-sensitive)."""
    return changes.filter(F.col("database") == F.lit(name))


def classify_ops(changes: DataFrame) -> DataFrame:
    """Add ``op``: ``upsert`` for INSERT/UPDATE, ``delete`` for DELETE.

    Other types (DDL, QUERY, ...) are dropped before their payload is read.
    """
    op = (F.when(F.col("type").isin(*UPSERT_TYPES), F.lit("upsert"))
          .when(F.col("type").isin(*DELETE_TYPES), F.lit("delete")))
    return changes.withColumn("op", op).filter(F.col("op").isNotNull())


def change_rows(changes: DataFrame) -> DataFrame:
    """One row per element of ``data`` with its position, op and key.

    ``key`` holds the values of the ``pk_names`` columns in order (null where
    the element lacks one).
    """
    ops = classify_ops(changes)
    exploded = ops.select("topic", "partition", "offset", "timestamp", "tbl", "op", "ts",
                          "pk_names", F.posexplode("data").alias("pos", "row"))
    key = F.transform(F.col("pk_names"), lambda k: F.try_element_at(F.col("row"), k))
    return exploded.select("topic", "partition", "offset", "timestamp",
                           F.col("pos").cast("int").alias("pos"), "tbl", "op",
                           key.alias("key"), "ts", "row", "pk_names")


def with_message_ts(rows: DataFrame) -> DataFrame:
    """Stored row: the element plus ``ts`` = message ts when it has no ``ts`` key."""
    row = F.when(F.array_contains(F.map_keys("row"), "ts"), F.col("row")).otherwise(
        F.map_concat(F.col("row"),
                     F.create_map(F.lit("ts"), F.col("ts").cast("string"))))
    return rows.withColumn("row", row)


def last_state(rows: DataFrame) -> DataFrame:
    """Last operation per (tbl, key) by (partition, offset, pos), deletes dropped.

    ``max_by`` over the position is a partial aggregate, so many changes to one
    key are reduced on the map side before the shuffle.
    """
    order = F.struct("partition", "offset", "pos")
    last = (rows.groupBy("tbl", "key")
            .agg(F.max_by(F.struct("op", "row"), order).alias("last")))
    return (last.filter(F.col("last.op") == "upsert")
            .select("tbl", "key", F.col("last.row").alias("row")))


def replay(records: DataFrame, database: str) -> DataFrame:
    """Final (tbl, key, row) of every surviving key of ``database``."""
    rows = change_rows(for_database(decode_changes(records), database))
    return last_state(with_message_ts(rows))


def final_changes(rows: DataFrame) -> DataFrame:
    """The last change of each key, with all columns that its table ever had.

    Keys that are empty or hold a null are left out.
    """
    order = F.struct("partition", "offset", "pos")
    last = (rows.filter((F.size("key") > 0) & ~F.exists("key", lambda k: k.isNull())).groupBy("tbl", "key")
            .agg(F.max_by(F.struct("op", "row", "pk_names"), order).alias("last")))
    columns = (rows.select("tbl", F.explode(F.map_keys("row")).alias("name")).distinct()
               .groupBy("tbl").agg(F.sort_array(F.collect_list("name")).alias("columns")))
    return last.join(columns, "tbl").select("tbl", "key", "last.*", "columns")


def balance_by_day(rows: DataFrame, days: DataFrame, column: str = "balance") -> DataFrame:
    """Rows alive and the sum of ``column`` at the end of each day from ``days.first`` to ``days.last``.

    The log position decides among the changes recorded until then.  A key's rows
    are reduced to one per day, so what is put in order is bounded by the days.
    Each day adds the difference that it made; text that is no decimal number is 0.
    """
    text = F.try_element_at("row", F.lit(column))
    amount = F.when(is_decimal(text), text.try_cast("decimal(38,12)"))
    alive = F.col("op") == "upsert"
    change = F.struct("partition", "offset", "pos", alive.cast("long").alias("rows"),
                      F.when(alive, F.coalesce(amount, F.lit(0))).otherwise(0).cast("decimal(38,12)").alias("amount"))
    daily = rows.groupBy("key", F.to_date("timestamp").alias("day")).agg(F.max(change).alias("last"))
    by_day = Window.partitionBy("key").orderBy("day")
    state = daily.withColumn("last", F.max("last").over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
    steps = (state.withColumn("before", F.lag("last").over(by_day))
             .select("day", *[(F.col(f"last.{c}") - F.coalesce(f"before.{c}", F.lit(0))).alias(c) for c in ("rows", "amount")])
             .groupBy("day").agg(F.sum("rows").alias("rows"), F.sum("amount").alias("amount")))
    every = days.filter(F.col("first").isNotNull()).select(F.explode(F.sequence("first", "last")).alias("day"))
    until = Window.orderBy("day")  # one row per day
    return every.join(steps, "day", "left").select(
        "day", F.coalesce(F.sum("rows").over(until), F.lit(0)).alias("accounts"),
        F.coalesce(F.sum("amount").over(until), F.lit(0)).cast("double").alias("balance"))


def column_names(rows: DataFrame) -> list[str]:
    """Sorted union of payload keys.  Only names reach the driver."""
    names = (rows.select(F.explode(F.map_keys("row")).alias("c")).distinct()
             .orderBy("c").collect())
    return [r[0] for r in names]


def schema_drift(rows: DataFrame) -> DataFrame:
    """Per table and payload column: elements having the key, and nulls among them."""
    entries = rows.select("tbl", F.explode("row").alias("column_name", "value"))
    return (entries.groupBy("tbl", "column_name")
            .agg(F.count(F.lit(1)).alias("present"),
                 F.count(F.when(F.col("value").isNull(), 1)).alias("nulls")))


def log_audit(records: DataFrame) -> DataFrame:
    """Records per database, table and type; invalid JSON under all-null keys."""
    parsed = parse_messages(records)
    per_record = (parsed.groupBy(*RECORD_ID)
                  .agg(F.count(F.lit(1)).alias("__rows"),
                       F.first(F.when(F.col("valid"), F.col("msg.database"))).alias("database"),
                       F.first(F.when(F.col("valid"), F.col("msg.table"))).alias("tbl"),
                       F.first(F.when(F.col("valid"), F.col("msg.type"))).alias("type"),
                       F.first(F.when(F.col("valid"), F.coalesce(F.size("msg.data"), F.lit(0)))
                               .otherwise(F.lit(0))).alias("__elements")))
    return (per_record.groupBy("database", "tbl", "type")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.sum(F.greatest(F.col("__elements"), F.lit(0))).cast("long").alias("elements"),
                 F.sum(F.col("__rows") - 1).cast("long").alias("copies")))


def key_history(rows: DataFrame) -> DataFrame:
    """Per (tbl, key): upserts, deletes, last op and whether the key is alive."""
    order = F.struct("partition", "offset", "pos")
    return (rows.groupBy("tbl", "key")
            .agg(F.count(F.when(F.col("op") == "upsert", 1)).alias("upserts"),
                 F.count(F.when(F.col("op") == "delete", 1)).alias("deletes"),
                 F.max_by("op", order).alias("last_op"))
            .withColumn("alive", F.col("last_op") == "upsert"))


def batch_changes(records: DataFrame, database: str) -> DataFrame:
    """Last change per (tbl, key) in one micro-batch: tbl, key, op, row, position.

    ``position`` is the change's place in the log: (partition, offset, pos).
    """
    rows = with_message_ts(change_rows(for_database(decode_changes(records), database)))
    order = F.struct("partition", "offset", "pos")
    return (rows.groupBy("tbl", "key")
            .agg(F.max_by(F.struct("op", "row"), order).alias("last"), F.max(order).alias("position"))
            .select("tbl", "key", F.col("last.op").alias("op"), F.col("last.row").alias("row"),
                    "position"))


def columns_gained(rows: DataFrame) -> DataFrame:
    """Per table: the columns that appear after its first change, and where.

    One aggregate finds where each column is first seen; the table's own first
    change is the least of those places (an empty element counts as a place
    without columns), so the window runs over one row per column.
    """
    seen = (rows.select("tbl", F.struct("partition", "offset", "pos").alias("at"),
                        F.explode_outer(F.map_keys("row")).alias("column_name"))
            .groupBy("tbl", "column_name").agg(F.min("at").alias("at")))
    start = F.min("at").over(Window.partitionBy("tbl"))
    return (seen.withColumn("start", start)
            .filter((F.col("at") > F.col("start")) & F.col("column_name").isNotNull())
            .select("tbl", "column_name", "at.*"))


def versions(rows: DataFrame, offset_span: int = 1 << 16) -> DataFrame:
    """Every version each row had: an upsert, and the key's next change that ends it.

    The log position alone decides what comes next; times are given as recorded.
    A key's changes are put in order by stretches of ``offset_span`` offsets.
    """
    stretch = F.struct("partition", F.floor(F.col("offset") / offset_span))
    return (next_value(with_message_ts(rows), ["tbl", "key"], ["partition", "offset", "pos"], stretch,
                       F.struct("timestamp", "op"), "end")
            .filter(F.col("op") == "upsert")
            .select("partition", "offset", "pos", "tbl", "key", "row",
                    F.col("timestamp").alias("valid_from"), F.col("end.timestamp").alias("valid_to"),
                    F.col("end.op").alias("ended_by")))
