"""Jobs maintaining the keyed member table from its write log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline import session
from tideline.operators.tables import (
    TableSpec, delete, latest_per_key, merge, overwrite, query_table, read_table,
)
from tideline.schemas import MEMBER_DELETE, MEMBER_WRITE
from tideline.sources.files import from_rows

WRITES = "member_writes"
DELETES = "member_deletes"
COLUMNS = ["ts", "member_id", "name", "city", "score", "write_no", "seq"]


def writes(spark: SparkSession, root: str) -> DataFrame:
    session.configure(spark)
    return spark.read.schema(MEMBER_WRITE).parquet(session.table_path(root, WRITES))


def deletes(spark: SparkSession, root: str) -> DataFrame:
    session.configure(spark)
    return spark.read.schema(MEMBER_DELETE).parquet(session.table_path(root, DELETES))


def member_spec(work: str) -> TableSpec:
    """The member table: key member_id, partitioned and ordered by ts."""
    return TableSpec(path=f"{work}/member", name=session.table_name(work, "member"),
                     keys=("member_id",), partition_by=("ts",), order_by="ts")


def precombine(rows: DataFrame) -> DataFrame:
    """One row per (write_no, ts, member_id): the first to arrive (lowest seq).

    ``ts`` is both the ordering field and the partition, so rows sharing an
    identity always tie on it and arrival decides.
    """
    return latest_per_key(rows, ["write_no", "ts", "member_id"], order_by="ts", seq="seq")


def member_precombine(spark: SparkSession, root: str) -> DataFrame:
    return precombine(writes(spark, root)).select(
        "write_no", "seq", "member_id", "name", "city", "score", "ts")


def member_initial_load(spark: SparkSession, root: str) -> DataFrame:
    """Overwrite the member table with write 0, deduplicated, and read it back."""
    work = session.run_dir(spark, "member_initial_load")
    spec = member_spec(work)
    first = writes(spark, root).filter(F.col("write_no") == 0).select(*COLUMNS)
    overwrite(spark, first, spec, seq="seq")
    return read_table(spark, spec).select("ts", "member_id", "name", "city", "score", "seq")


def maintain(spark: SparkSession, root: str, work: str) -> TableSpec:
    """Build the table from write 0, then apply each later write in order.

    The write log is first reduced to one row per (write, ts, member_id) and
    written once, partitioned by write number, so each write reads only its
    own partition instead of scanning the whole log again.  Write 0 replaces
    the whole table.  Every later write is one merge: its rows upsert by
    (ts, member_id) and its deletes then remove keys, exactly or from every
    partition when the delete has no ts.  Each merge rewrites only the
    partitions it touches and re-syncs the catalog; re-running a write leaves
    the table unchanged.
    """
    spec = member_spec(work)
    log_path = f"{work}/writes_by_number"
    precombine(writes(spark, root).select(*COLUMNS)).write.mode("overwrite") \
        .partitionBy("write_no").parquet(log_path)
    w = spark.read.schema(MEMBER_WRITE).parquet(log_path).select(*COLUMNS)
    d = deletes(spark, root)
    # Write numbers only: a handful of values, not data rows.
    written = {r[0] for r in w.select("write_no").distinct().collect()}
    removed = {r[0] for r in d.select("write_no").distinct().collect()}
    for n in sorted(written | removed):
        batch = w.filter(F.col("write_no") == n) if n in written else None
        gone = (d.filter(F.col("write_no") == n).select("member_id", "ts")
                if n in removed else None)
        if n == 0:
            overwrite(spark, batch, spec, seq="seq", token=f"write-{n}")
            if gone is not None:
                merge(spark, spec, deletes=gone, token=f"delete-{n}")
        else:
            merge(spark, spec, upserts=batch, deletes=gone, seq="seq", token=f"write-{n}",
                  unique=True)
    return spec


def member_table_maintenance(spark: SparkSession, root: str) -> DataFrame:
    work = session.run_dir(spark, "member_table_maintenance")
    spec = maintain(spark, root, work)
    return read_table(spark, spec).select(*COLUMNS)


PARTITION_COUNTS_SQL = """
SELECT ts, count(*) AS rows, count(name) AS named
FROM members
GROUP BY ts
"""


def member_partition_counts(spark: SparkSession, root: str) -> DataFrame:
    """SQL over the final snapshot: stored and named rows per partition date."""
    work = session.run_dir(spark, "member_partition_counts")
    spec = maintain(spark, root, work)
    return query_table(spark, spec, "members", PARTITION_COUNTS_SQL)


def catalog_partitions(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """Partitions the catalog lists for the table, as typed ``ts`` values."""
    listed = spark.sql(f"SHOW PARTITIONS `{spec.name}`")
    return listed.select(F.regexp_extract("partition", r"^ts=(.*)$", 1)
                         .cast("date").alias("ts"))


def member_catalog_partitions(spark: SparkSession, root: str) -> DataFrame:
    work = session.run_dir(spark, "member_catalog_partitions")
    return catalog_partitions(spark, maintain(spark, root, work))


def change_log(written: DataFrame, removed: DataFrame) -> DataFrame:
    """What each write did to each stored row: insert, replace or delete.

    Told from the log alone, without building the table: a row is stored when
    the last event of its identity (ts, member_id) was a write.  A delete
    without ``ts`` is an event of every identity the member ever has; deletes
    that find nothing stored are dropped.
    """
    stores = precombine(written).select("member_id", "ts", "write_no", F.lit(0).alias("gone"), "seq")
    asked = removed.select("member_id", "write_no", F.col("ts").alias("only")).distinct()
    deletes = (stores.select("member_id", "ts").distinct().join(asked, "member_id")
               .filter(F.col("only").isNull() | (F.col("only") == F.col("ts")))
               .select("member_id", "ts", "write_no", F.lit(1).alias("gone"), F.lit(None).cast("long").alias("seq"))
               .distinct())
    before = Window.partitionBy("member_id", "ts").orderBy("write_no", "gone")
    events = stores.unionByName(deletes).withColumn("old", F.lag(F.struct("gone", "seq")).over(before))
    held = F.coalesce(F.col("old.gone") == 0, F.lit(False))
    action = (F.when(F.col("gone") == 1, F.when(held, F.lit("delete")))
              .when(held, F.lit("replace")).otherwise(F.lit("insert")))
    order = Window.partitionBy("member_id").orderBy("write_no", "gone", "ts")
    return (events.withColumn("action", action).filter(F.col("action").isNotNull())
            .select("member_id", F.row_number().over(order).alias("change_no"), "write_no", "ts", "action",
                    F.coalesce("seq", "old.seq").alias("seq")))


def member_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Per member, in write order, the writes that inserted, replaced or deleted its rows."""
    return change_log(writes(spark, root), deletes(spark, root))


def erase(spark: SparkSession, spec: TableSpec, ids: list[int], report: str) -> DataFrame:
    """Remove every stored row of ``ids`` and tell what was removed for each.

    The rows' dates are written to ``report`` before the table changes.  Fails
    if the table still holds a listed id afterwards.
    """
    listed = from_rows(spark, [(i,) for i in sorted(set(ids))], "member_id long")
    (read_table(spark, spec).join(F.broadcast(listed), "member_id").groupBy("member_id")
     .agg(F.count("*").alias("removed"), F.sort_array(F.collect_list("ts")).alias("dates"))
     .write.parquet(report))
    delete(spark, listed, spec)
    if not read_table(spark, spec).join(F.broadcast(listed), "member_id", "left_semi").isEmpty():
        raise RuntimeError(f"{spec.name} still holds members that were to be erased")
    found = spark.read.parquet(report)
    return listed.join(found, "member_id", "left").select(
        "member_id", F.coalesce("removed", F.lit(0)).cast("long").alias("removed"),
        F.coalesce("dates", F.array().cast("array<date>")).alias("dates"))


def member_erasure(spark: SparkSession, root: str, ids: tuple[int, ...] = (1, 2, 3, 5, 5, 8, 13, 0)) -> DataFrame:
    """Erase the listed members from the maintained table, in every partition."""
    work = session.run_dir(spark, "member_erasure")
    return erase(spark, maintain(spark, root, work), list(ids), f"{work}/erased")
