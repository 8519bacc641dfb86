"""Keyed tables on plain Parquet: dedupe, overwrite, upsert, delete, catalog.

A keyed table is a catalog table over a Parquet folder, optionally partitioned
by columns.  A stored row's identity is its partition values plus its key
columns.  Every change goes through Spark's own ``INSERT OVERWRITE``:

* the merged content of the partitions a change touches replaces them with a
  dynamic partition overwrite, so untouched partitions are neither read nor
  written (an unpartitioned table is rewritten whole, through a staging
  folder named by the caller's token);
* partitions a delete emptied are dropped with a static overwrite of nothing
  plus ``ALTER TABLE ... DROP PARTITION``, so no directory is removed by hand.

Writers are single-writer and not atomic across partitions: a crash between
two partitions leaves some replaced and some not, and re-running the same
change repairs it because every change is idempotent.
"""

from __future__ import annotations

import contextlib
import re
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]{0,127}$")


def check_name(name: str) -> str:
    """Return ``name`` if it is a plain SQL identifier, else raise.

    Table and column names that reach SQL text or paths go through here, so a
    name taken from data can never inject SQL or escape its folder.
    """
    if not isinstance(name, str) or not _NAME.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def _quote(name: str) -> str:
    return f"`{check_name(name)}`"


@dataclass(frozen=True)
class TableSpec:
    """Where a keyed table lives and how its rows are identified.

    ``keys`` are the record key columns, ``partition_by`` the partition
    columns (identity is partition values plus keys) and ``order_by`` the
    column that decides between rows of one identity inside a single write.
    ``name`` is the catalog name the table is registered under.
    """

    path: str
    name: str
    keys: tuple[str, ...]
    partition_by: tuple[str, ...] = ()
    order_by: str | None = None

    @property
    def identity(self) -> list[str]:
        return list(self.partition_by) + [k for k in self.keys if k not in self.partition_by]


def latest_per_key(df: DataFrame, keys: list[str], order_by: str | None = None,
                   seq: str | None = None, keep: str = "first") -> DataFrame:
    """One row per key: the greatest ``order_by``, ties broken by ``seq``.

    ``keep="first"`` keeps the lowest ``seq`` among tied rows (first arrival),
    ``keep="last"`` the highest.  ``row_number() = 1`` lets Spark insert a
    partial ``WindowGroupLimit`` before the shuffle, so even a key holding a
    large share of the rows is cut down on the map side.
    """
    order: list[Column] = []
    if order_by is not None:
        order.append(F.col(order_by).desc_nulls_last())
    if seq is not None:
        order.append(F.col(seq).asc() if keep == "first" else F.col(seq).desc())
    if not order:
        raise ValueError("need order_by or seq")
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("__rn", F.row_number().over(w))
              .filter(F.col("__rn") == 1).drop("__rn"))


@contextlib.contextmanager
def _conf(spark: SparkSession, key: str, value: str):
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_path(spark, path)
    return fs.exists(p)


def _remove_staging(spark: SparkSession, path: str) -> None:
    # Only staging folders this module created are ever removed.
    if "/_staging/" not in path:
        raise ValueError(f"refusing to remove {path}")
    fs, p = _jvm_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def _staging_path(spec: TableSpec, token: str) -> str:
    return f"{spec.path.rstrip('/')}__work/_staging/{token}"


def quote_column(name: str) -> str:
    """Any column name, quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def _named(columns: list[str]) -> list[Column]:
    """Columns by name, dots included."""
    return [F.col(quote_column(c)) for c in columns]


def create_table(spark: SparkSession, spec: TableSpec, schema) -> None:
    """Create the catalog table over ``spec.path`` if it does not exist."""
    cols = ", ".join(f"{quote_column(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    part = ""
    if spec.partition_by:
        part = " PARTITIONED BY (" + ", ".join(_quote(c) for c in spec.partition_by) + ")"
    location = spec.path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(spec.name)} ({cols}) "
              f"USING parquet{part} LOCATION '{location}'")


def sync_catalog(spark: SparkSession, spec: TableSpec) -> None:
    """Make the table's current files and partitions visible by name."""
    if spec.partition_by:
        spark.sql(f"ALTER TABLE {_quote(spec.name)} RECOVER PARTITIONS")
    spark.sql(f"REFRESH TABLE {_quote(spec.name)}")


def read_table(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """Current rows of the table (a snapshot read by catalog name).

    The file listing is refreshed first: streaming writers change the table
    from their own session, which leaves other sessions' listings stale.
    """
    spark.catalog.refreshTable(_quote(spec.name))
    return spark.table(_quote(spec.name))


def _ordered(df: DataFrame, spec: TableSpec) -> DataFrame:
    # INSERT matches columns by position: data columns first, then partitions.
    data = [c for c in df.columns if c not in spec.partition_by]
    return df.select(*_named([*data, *spec.partition_by]))


def persist_rebalanced(df: DataFrame) -> DataFrame:
    """Cache a frame that ends in a rebalance.

    Spark splits and joins the parts of a cached shuffle only if told so;
    otherwise a value with a large share of the rows stays in one task.
    """
    with _conf(df.sparkSession, "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true"):
        return df.persist()


def _lay_out(df: DataFrame, spec: TableSpec) -> DataFrame:
    # Rebalancing on the partition columns writes each partition value from
    # few tasks (few files) while AQE still splits a value that holds a large
    # share of the rows.
    return df.hint("rebalance", *spec.partition_by)


def _publish(spark: SparkSession, spec: TableSpec, merged: DataFrame, token: str,
             touched: list[tuple] | None) -> None:
    """Replace the touched partitions (or the whole table) with ``merged``."""
    # INSERT matches columns by position, so follow the table's own order.
    merged = merged.select(*_named(read_table(spark, spec).columns))
    if spec.partition_by:
        _publish_partitions(spark, spec, merged, touched or [])
    else:
        _publish_whole(spark, spec, merged, token)
    # Cached file listings of this session are refreshed.
    spark.sql(f"REFRESH TABLE {_quote(spec.name)}")


def _publish_partitions(spark: SparkSession, spec: TableSpec, merged: DataFrame,
                        touched: list[tuple]) -> None:
    # A dynamic partition overwrite commits all partitions it wrote after
    # every task has finished reading, so ``merged`` may read the very
    # partitions it replaces.  The partition values written are observed
    # during the write (a set bounded by ``touched``).
    seen = Observation(f"partitions_{uuid.uuid4().hex[:8]}")
    part_text = F.struct(*[F.col(c).cast("string").alias(c) for c in spec.partition_by])
    with _conf(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        (merged.observe(seen, F.collect_set(part_text).alias("parts"))
         .write.insertInto(_quote(spec.name), overwrite=True))
    written = {tuple(r) for r in (seen.get.get("parts") or [])}
    emptied = [values for values in touched if tuple(values) not in written]
    if not emptied:
        return
    # Partitions the change emptied: a static overwrite with no rows removes
    # their files, and the catalog forgets them.
    target = _quote(spec.name)
    types = dict(merged.dtypes)
    data_cols = ", ".join(_quote(c) for c in merged.columns if c not in spec.partition_by)
    view = f"tideline_empty_{uuid.uuid4().hex[:10]}"
    spark.createDataFrame([], merged.schema).createOrReplaceTempView(view)
    try:
        for values in emptied:
            pspec = ", ".join(f"{_quote(c)} = {_literal(v, types[c])}"
                              for c, v in zip(spec.partition_by, values))
            with _conf(spark, "spark.sql.sources.partitionOverwriteMode", "static"):
                spark.sql(f"INSERT OVERWRITE TABLE {target} PARTITION ({pspec}) "
                          f"SELECT {data_cols} FROM {view}")
            spark.sql(f"ALTER TABLE {target} DROP IF EXISTS PARTITION ({pspec})")
    finally:
        spark.catalog.dropTempView(view)


def _publish_whole(spark: SparkSession, spec: TableSpec, merged: DataFrame, token: str) -> None:
    # An unpartitioned table is replaced as a whole, which Spark refuses
    # while the same job reads it: the merged rows go to a staging folder
    # named by the token first (a retry reuses a complete one).
    staging = _staging_path(spec, token)
    if not path_exists(spark, f"{staging}/_SUCCESS"):
        merged.write.mode("overwrite").parquet(staging)
    view = f"tideline_staged_{uuid.uuid4().hex[:10]}"
    spark.read.schema(merged.schema).parquet(staging).createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {_quote(spec.name)} SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)
        _remove_staging(spark, staging)


def _literal(value: str | None, dtype: str) -> str:
    # Partition values travel as text (Spark's own rendering, which also
    # covers dates beyond year 9999); a partition spec casts a quoted value
    # to the column's type.
    if value is None:
        raise ValueError("null partition values are not supported")
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def overwrite(spark: SparkSession, df: DataFrame, spec: TableSpec,
              seq: str | None = None, token: str | None = None) -> None:
    """Replace the whole table with ``df``, one row per identity.

    Rows sharing an identity reduce to the greatest ``spec.order_by``, the
    lowest ``seq`` among ties.
    """
    rows = _dedupe(df, spec, seq)
    create_table(spark, spec, _ordered(rows, spec).schema)
    token = token or uuid.uuid4().hex
    merged = _ordered(rows, spec)
    staging = _staging_path(spec, token)
    if not path_exists(spark, f"{staging}/_SUCCESS"):
        merged.write.mode("overwrite").parquet(staging)
    staged = spark.read.schema(merged.schema).parquet(staging)
    view = f"tideline_staged_{uuid.uuid4().hex[:10]}"
    staged.createOrReplaceTempView(view)
    try:
        # A static overwrite of the whole table: every old partition goes.
        with _conf(spark, "spark.sql.sources.partitionOverwriteMode", "static"):
            if spec.partition_by:
                parts = ", ".join(_quote(c) for c in spec.partition_by)
                spark.sql(f"INSERT OVERWRITE TABLE {_quote(spec.name)} PARTITION ({parts}) "
                          f"SELECT * FROM {view}")
            else:
                spark.sql(f"INSERT OVERWRITE TABLE {_quote(spec.name)} SELECT * FROM {view}")
        if spec.partition_by:
            _drop_stale_partitions(spark, spec, staged)
        sync_catalog(spark, spec)
    finally:
        spark.catalog.dropTempView(view)
        _remove_staging(spark, staging)


def _drop_stale_partitions(spark: SparkSession, spec: TableSpec, staged: DataFrame) -> None:
    # After a full overwrite the catalog may still list partitions that no
    # longer have files; partition names are few, so they are compared here.
    listed = [r[0] for r in spark.sql(f"SHOW PARTITIONS {_quote(spec.name)}").collect()]
    live = {"/".join(f"{c}={v}" for c, v in zip(spec.partition_by, r))
            for r in _touched(staged, spec)}
    for name in listed:
        if name in live:
            continue
        pspec = ", ".join(f"{_quote(k)} = '{v}'" for k, v in
                          (kv.split("=", 1) for kv in name.split("/")))
        spark.sql(f"ALTER TABLE {_quote(spec.name)} DROP IF EXISTS PARTITION ({pspec})")


def _dedupe(df: DataFrame, spec: TableSpec, seq: str | None) -> DataFrame:
    if spec.order_by is None and seq is None:
        return df.dropDuplicates(spec.identity)
    return latest_per_key(df, spec.identity, spec.order_by, seq, keep="first")


def _touched(df: DataFrame, spec: TableSpec) -> list[tuple]:
    # Partition values as text, not data rows: bounded by the number of
    # partitions.
    cols = [F.col(c).cast("string").alias(c) for c in spec.partition_by]
    return [tuple(r) for r in df.select(*cols).distinct().collect()]


def _restrict(old: DataFrame, spec: TableSpec, touched: list[tuple]) -> DataFrame:
    """Rows of the touched partitions only; the filter prunes partitions."""
    types = dict(old.dtypes)
    if len(spec.partition_by) == 1:
        c = spec.partition_by[0]
        given = F.col(c).isin([F.lit(t[0]).cast(types[c]) for t in touched if t[0] is not None])
        return old.filter(given | F.col(c).isNull() if (None,) in touched else given)
    cond = F.lit(False)
    for values in touched:
        one = F.lit(True)
        for c, v in zip(spec.partition_by, values):
            one = one & F.col(c).eqNullSafe(F.lit(v).cast(types[c]))
        cond = cond | one
    return old.filter(cond)


def _delete_scope(old: DataFrame, deletes: DataFrame, spec: TableSpec):
    """Split delete keys into exact identities and keys to remove anywhere."""
    keys = list(spec.keys)
    parts = [c for c in spec.partition_by if c in deletes.columns]
    if not parts:
        return None, deletes.select(*keys).distinct()
    given = F.col(parts[0]).isNotNull()
    for c in parts[1:]:
        given = given & F.col(c).isNotNull()
    exact = deletes.filter(given).select(*spec.identity).distinct()
    anywhere = deletes.filter(~given).select(*keys).distinct()
    return exact, anywhere


def merge(spark: SparkSession, spec: TableSpec, upserts: DataFrame | None = None,
          deletes: DataFrame | None = None, seq: str | None = None,
          token: str | None = None, unique: bool = False, laid_out: bool = False) -> None:
    """Apply one write: upsert ``upserts``, then remove the ``deletes`` keys.

    Upserts are reduced to one row per identity (greatest ``order_by``, then
    lowest ``seq``) and replace the whole stored row, even an older one.
    A delete row that carries partition values removes that identity; one
    whose partition values are null (or absent) removes the key from every
    partition.  Deletes apply after the upserts of the same write.  Only the
    partitions that receive a row or lose one are read and rewritten, and
    the whole change is published with one overwrite.  ``unique=True``
    skips the per-identity reduction when the caller already guarantees one
    row per identity.  ``laid_out=True`` is for upserts whose rows the caller
    has rebalanced on the partition columns, say for several tables at once:
    only stored rows are then moved, if there are any.  The incoming rows are
    cached for the duration of the merge, since they are read several times;
    rows that the caller has cached stay cached.  A write without rows or
    deletes leaves the files alone.
    """
    rows = None
    if upserts is not None:
        rows = upserts if unique else _dedupe(upserts, spec, seq)
        cached = rows.is_cached
        rows = rows if cached else rows.persist()
    try:
        if rows is not None and deletes is None and rows.isEmpty():
            create_table(spark, spec, _ordered(rows, spec).schema)
            return
        _merge(spark, spec, rows, deletes, token, laid_out and deletes is None)
    finally:
        if rows is not None and not cached:
            rows.unpersist()


def _merge(spark: SparkSession, spec: TableSpec, rows: DataFrame | None,
           deletes: DataFrame | None, token: str | None, laid_out: bool) -> None:
    if rows is not None:
        create_table(spark, spec, _ordered(rows, spec).schema)
    elif not spark.catalog.tableExists(_quote(spec.name)):
        return
    old = read_table(spark, spec)
    if rows is not None:
        rows = rows.select(*_named(old.columns))
    token = token or uuid.uuid4().hex
    exact = anywhere = None
    if deletes is not None:
        exact, anywhere = _delete_scope(old, deletes, spec)

    touched: list[tuple] | None = None
    scope = old
    if spec.partition_by:
        parts = list(spec.partition_by)
        hit = [rows.select(*parts)] if rows is not None else []
        if anywhere is not None:
            hit.append(old.join(anywhere, list(spec.keys), "left_semi").select(*parts))
        if exact is not None:
            hit.append(old.join(exact, spec.identity, "left_semi").select(*parts))
        every = hit[0]
        for h in hit[1:]:
            every = every.unionByName(h)
        # One job finds every partition the write touches.
        touched = sorted(_touched(every, spec),
                         key=lambda t: tuple("" if v is None else v for v in t))
        if not touched:
            return
        scope = _restrict(old, spec, touched)

    merged = scope
    if laid_out and scope.isEmpty():
        # A large write to new partitions has no stored row to be compared
        # with, which would move the identities of all its rows.
        merged = rows
    elif rows is not None:
        # null-safe, since a row may have no partition value
        new = rows.select(*[F.col(c).alias(f"__new_{c}") for c in spec.identity])
        same = [F.col(c).eqNullSafe(F.col(f"__new_{c}")) for c in spec.identity]
        merged = merged.join(new, same, "left_anti")
        merged = (_lay_out(merged, spec) if laid_out else merged).unionByName(rows)
    if anywhere is not None:
        merged = merged.join(anywhere, list(spec.keys), "left_anti").select(*_named(old.columns))
    if exact is not None:
        merged = merged.join(exact, spec.identity, "left_anti").select(*_named(old.columns))
    if spec.partition_by and not laid_out:
        merged = _lay_out(merged, spec)
    _publish(spark, spec, merged, token, touched)


def upsert(spark: SparkSession, df: DataFrame, spec: TableSpec, seq: str | None = None,
           token: str | None = None, unique: bool = False, laid_out: bool = False) -> None:
    """Add new identities and replace the whole stored row of existing ones."""
    merge(spark, spec, upserts=df, seq=seq, token=token, unique=unique, laid_out=laid_out)


def delete(spark: SparkSession, keys_df: DataFrame, spec: TableSpec,
           token: str | None = None) -> None:
    """Remove rows by key; unknown keys change nothing (see ``merge``)."""
    merge(spark, spec, deletes=keys_df, token=token)


def query_table(spark: SparkSession, spec: TableSpec, view: str, sql: str) -> DataFrame:
    """Register the table's snapshot as ``view`` and run ``sql`` over it."""
    read_table(spark, spec).createOrReplaceTempView(check_name(view))
    return spark.sql(sql)
