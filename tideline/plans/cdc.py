"""Jobs over the binlog topic: decode, explode, audit and replay into tables."""

from __future__ import annotations

import datetime
import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline import session
from tideline.operators import cdc as C
from tideline.operators.tables import TableSpec, check_name, create_table, merge, quote_column, read_table
from tideline.sinks import mysql
from tideline.sources.topics import read_records, stream_records
from tideline.streaming.runner import run_to_end

TABLE = "change_feed"
DATABASE = "shopdb"


def records(spark: SparkSession, root: str) -> DataFrame:
    session.configure(spark)
    return read_records(spark, session.table_path(root, TABLE))


def messages(spark: SparkSession, root: str, database: str = DATABASE) -> DataFrame:
    return C.for_database(C.decode_changes(records(spark, root)), database)


def cdc_decode_messages(spark: SparkSession, root: str) -> DataFrame:
    return messages(spark, root).select("partition", "offset", "tbl", "type", "ts",
                                        "is_ddl", "pk_names", "data")


def change_rows(spark: SparkSession, root: str) -> DataFrame:
    return C.change_rows(messages(spark, root))


def cdc_change_rows(spark: SparkSession, root: str) -> DataFrame:
    return change_rows(spark, root).select("partition", "offset", "pos", "tbl", "op",
                                           "key", "ts", "row")


def cdc_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    return C.schema_drift(change_rows(spark, root))


def cdc_log_audit(spark: SparkSession, root: str) -> DataFrame:
    return C.log_audit(records(spark, root))


def cdc_key_history(spark: SparkSession, root: str) -> DataFrame:
    return C.key_history(change_rows(spark, root))


def cdc_table_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per replayed shopdb table: surviving rows and widened column count.

    ``columns`` is the number of distinct payload columns (``ts`` included)
    over the surviving rows, i.e. the width the widened table needs.
    Counted with an explode and a distinct, so no table's rows are gathered
    into one task.
    """
    state = C.replay(records(spark, root), DATABASE)
    rows = state.groupBy("tbl").agg(F.count(F.lit(1)).alias("rows"))
    cols = (state.select("tbl", F.explode(F.map_keys("row")).alias("column_name"))
            .distinct().groupBy("tbl").agg(F.count(F.lit(1)).alias("columns")))
    return rows.join(cols, "tbl", "left").select("tbl", "rows", "columns")


def cdc_columns_gained(spark: SparkSession, root: str) -> DataFrame:
    """Columns that shopdb tables gained after their first change, with the log position."""
    return C.columns_gained(change_rows(spark, root))


def cdc_mysql_script(spark: SparkSession, root: str) -> DataFrame:
    """A MySQL script that brings an older copy of the shopdb tables up to date, written as text files.

    One statement per key that ever changed; running the script again changes nothing.
    """
    work = session.run_dir(spark, "cdc_mysql_script")
    C.final_changes(change_rows(spark, root)).transform(mysql.statements).write.parquet(f"{work}/statements")
    statements = spark.read.parquet(f"{work}/statements")
    statements.select(F.concat("statement", F.lit(";"))).write.text(f"{work}/script")
    return statements


def accounts_balance_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Number of accounts and their total balance at the end of each day of the change log."""
    log = records(spark, root)
    days = log.agg(F.min(F.to_date("timestamp")).alias("first"), F.max(F.to_date("timestamp")).alias("last"))
    accounts = C.change_rows(C.for_database(C.decode_changes(log), DATABASE)).filter(F.col("tbl") == "accounts")
    return C.balance_by_day(accounts, days)


def write_history(spark: SparkSession, versions: DataFrame, work: str) -> dict[str, str]:
    """Write ``versions`` as one named history table per source table.

    One job writes them all; each catalog table lies over its own folder.
    Returns the catalog name of each source table's history.
    """
    path, prefix = f"{work}/history", session.table_name(work, "history")
    versions.withColumn("_folder", F.sha1(F.col("tbl").cast("binary"))).write.partitionBy("_folder").parquet(path)
    names = {}
    # Table names only: bounded by the schema, not the data.
    for tbl, folder in spark.read.parquet(path).select("tbl", "_folder").distinct().collect():
        names[tbl] = f"{prefix}_{catalog_name(tbl)}"
        spark.catalog.createTable(names[tbl], path=f"{path}/_folder={folder}", source="parquet", schema=versions.schema)
    return names


def cdc_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version each shopdb row had: when it began, when and by what it ended."""
    versions = C.versions(change_rows(spark, root))
    names = write_history(spark, versions, session.run_dir(spark, "cdc_version_history"))
    out = spark.createDataFrame([], versions.schema)
    for name in names.values():
        out = out.unionByName(spark.table(name))
    return out


def shipment_overview(spark: SparkSession, root: str) -> DataFrame:
    """One row per surviving shipment, with its account and the progress of its legs."""
    applier = replay_stream(spark, root, session.run_dir(spark, "shipment_overview"))
    tables = replayed_tables(spark, applier)

    def table(name: str, **columns: str) -> DataFrame:
        return tables.filter(F.col("tbl") == name).select(
            *[F.try_element_at("row", F.lit(c)).alias(alias) for alias, c in columns.items()])

    shipments = table("shipments", shipment_id="shipment_id", account_id="account_id", state="state", weight_kg="weight_kg")
    accounts = table("accounts", account_id="account_id", handle="handle", account_status="status")
    legs = (table("shipment_legs", shipment_id="shipment_id", done="done").groupBy("shipment_id")
            .agg(F.count("*").alias("legs"), F.count_if(F.col("done") == "1").alias("legs_done")))
    return (shipments.join(accounts, "account_id", "left").join(legs, "shipment_id", "left")
            .fillna(0, ["legs", "legs_done"])
            .select("shipment_id", "account_id", "state", "weight_kg", "handle", "account_status", "legs", "legs_done"))


AS_OF = datetime.datetime(2026, 3, 15, tzinfo=datetime.timezone.utc)


def tables_as_of(spark: SparkSession, root: str, when: datetime.datetime,
                 database: str = DATABASE) -> DataFrame:
    """Every table of ``database`` as it stood after the records appended by ``when``.

    The filter on the append time reaches the Parquet scan.
    """
    recs = records(spark, root).filter(F.col("timestamp") <= F.lit(when))
    return C.replay(recs, database)


def cdc_tables_as_of(spark: SparkSession, root: str) -> DataFrame:
    return tables_as_of(spark, root, AS_OF)


# --- streaming replay into one table per source table ---------------------

_SPELLED = "__spelled_"
# Columns that the replay adds; payload columns can't start like this.
_INTERNAL = "__tideline_"
KEY, ROW, POSITION, DELETED, TABLE_NAME, BUCKET = (
    _INTERNAL + c for c in ("key", "row", "position", "deleted", "table", "bucket"))


def catalog_name(tbl: str) -> str:
    """A name for source table ``tbl`` that catalogs accept.

    They ignore case and allow few characters, so any but a plain name in lower
    case is told apart by a hash.
    """
    if re.fullmatch("[a-z][a-z0-9_]*", tbl):
        return tbl
    plain = re.sub("[^a-z0-9_]", "_", tbl.lower())
    return f"{plain}_{hashlib.sha1(tbl.encode()).hexdigest()[:10]}"


def stored_names(names: list[str], known: list[str]) -> list[str]:
    """Column names for new payload columns of a table with the columns ``known``.

    Catalogs ignore case, so a name that differs from another in case only gets
    its exact spelling in hex after it.
    """
    taken, out = {c.lower() for c in known}, []
    for name in names:
        out.append(f"{name}{_SPELLED}{name.encode().hex()}" if name.lower() in taken else name)
        taken.add(name.lower())
    return out


def payload_name(stored: str) -> str:
    """The payload column that a stored column holds."""
    _, spelled, code = stored.rpartition(_SPELLED)
    return bytes.fromhex(code).decode() if spelled else stored


class ChangeApplier:
    """``foreachBatch`` function replaying change messages into keyed tables.

    Per micro-batch: decode once, keep the last change per (table, key), then
    run one merge per source table.  A table's columns are the sorted union of
    payload columns seen so far, all nullable text; a column first seen later
    is added to the catalog table and reads as null in older files.

    Each stored row keeps its place in the log, and deleted keys stay as marked
    rows.  A change applies only if it comes later in the log than what is
    stored, so redelivered records, in whatever batch, change nothing.  The
    element is stored as a map too, which tells a missing column from a JSON
    null.  Invalid messages are counted per batch in ``skipped``.

    Tables are partitioned by a hash bucket of the key, so a micro-batch that
    changes few keys rewrites only their buckets.
    """

    def __init__(self, root: str, database: str, prefix: str, buckets: int = 8):
        self.root = root.rstrip("/")
        self.database = database
        self.prefix = check_name(prefix)
        self.buckets = buckets
        self.skipped: dict[int, int] = {}

    def spec(self, tbl: str) -> TableSpec:
        """Where source table ``tbl`` is kept."""
        name = catalog_name(tbl)
        return TableSpec(path=f"{self.root}/{name}", name=f"{self.prefix}_{name}", keys=(KEY,),
                         partition_by=(BUCKET,))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            self.skipped[batch_id] = C.parse_messages(batch).filter(~F.col("valid")).count()
            changes = C.batch_changes(batch, self.database).persist()
            try:
                # Table and column names only: bounded by the schema, not the data.
                names = sorted({r[0] for r in changes.select("tbl").distinct().collect()})
                for tbl in names:
                    self._merge(spark, changes.filter(F.col("tbl") == tbl), tbl, batch_id)
            finally:
                changes.unpersist()
        finally:
            batch.unpersist()

    def _merge(self, spark: SparkSession, changes: DataFrame, tbl: str, batch_id: int) -> None:
        spec = self.spec(tbl)
        new_cols = C.column_names(changes.filter(F.col("op") == "upsert"))
        exists = spark.catalog.tableExists(spec.name)
        known = [c for c in read_table(spark, spec).columns if not c.startswith(_INTERNAL)] if exists else []
        stored_as = stored_names(sorted({*new_cols, "ts"} - {payload_name(c) for c in known}), known)
        columns = sorted({*known, *stored_as})
        kept = F.when(F.col("op") == "upsert", F.col("row"))
        rows = changes.select(
            F.col("key").alias(KEY), kept.alias(ROW), F.col("position").alias(POSITION),
            (F.col("op") == "delete").alias(DELETED), F.lit(tbl).alias(TABLE_NAME),
            *[F.try_element_at(kept, F.lit(payload_name(c))).alias(c) for c in columns],
            F.pmod(F.xxhash64("key"), F.lit(self.buckets)).alias(BUCKET))
        if not exists:
            create_table(spark, spec, rows.schema)
        else:
            added = [c for c in columns if c not in known]
            if added:
                cols = ", ".join(f"{quote_column(c)} STRING" for c in added)
                spark.sql(f"ALTER TABLE `{spec.name}` ADD COLUMNS ({cols})")
            stored = read_table(spark, spec).select(
                F.col(KEY).alias("_stored"), F.col(POSITION).alias("_at"), F.col(BUCKET).alias("_in"))
            rows = (rows.join(stored, F.col(KEY).eqNullSafe(F.col("_stored")) & (F.col(BUCKET) == F.col("_in")), "left")
                    .filter(F.col("_at").isNull() | (F.col(POSITION) > F.col("_at")))
                    .drop("_stored", "_at", "_in"))
        merge(spark, spec, upserts=rows, token=f"{spec.name}-{batch_id}", unique=True)


def replay_stream(spark: SparkSession, root: str, work: str, database: str = DATABASE,
                  max_files: int | None = None) -> ChangeApplier:
    """Replay the binlog dump in ``root`` as a stream into tables under ``work``."""
    session.configure(spark)
    stream = stream_records(spark, session.stream_path(spark, root, TABLE), max_per_trigger=max_files)
    applier = ChangeApplier(f"{work}/tables", database, session.table_name(work, "cdc"))
    run_to_end(stream, f"{work}/checkpoint", foreach_batch=applier)
    return applier


def replayed_tables(spark: SparkSession, applier: ChangeApplier) -> DataFrame:
    """(tbl, key, row) of every table the replay maintains."""
    prefix = f"{applier.prefix}_"
    frames = []
    for t in spark.catalog.listTables():
        if t.name.startswith(prefix):
            spark.catalog.refreshTable(t.name)
            frames.append(spark.table(t.name).filter(~F.col(DELETED)).select(
                F.col(TABLE_NAME).alias("tbl"), F.col(KEY).alias("key"), F.col(ROW).alias("row")))
    if not frames:
        return spark.createDataFrame([], "tbl string, key array<string>, row map<string,string>")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def cdc_replay_to_tables(spark: SparkSession, root: str) -> DataFrame:
    work = session.run_dir(spark, "cdc_replay_to_tables")
    return replayed_tables(spark, replay_stream(spark, root, work))


def replayed_table(spark: SparkSession, root: str, tbl: str, columns: list[str]) -> DataFrame:
    work = session.run_dir(spark, f"cdc_{tbl}")
    applier = replay_stream(spark, root, work)
    return read_table(spark, applier.spec(tbl)).filter(~F.col(DELETED)).select(*columns)


def cdc_accounts_table(spark: SparkSession, root: str) -> DataFrame:
    return replayed_table(spark, root, "accounts",
                          ["account_id", "handle", "email", "status", "balance",
                           "updated_at", "tier", "ts"])


def cdc_shipments_table(spark: SparkSession, root: str) -> DataFrame:
    return replayed_table(spark, root, "shipments",
                          ["shipment_id", "account_id", "state", "weight_kg", "ts"])


def cdc_shipment_legs_table(spark: SparkSession, root: str) -> DataFrame:
    return replayed_table(spark, root, "shipment_legs",
                          ["shipment_id", "leg_no", "hub", "eta", "done", "ts"])
