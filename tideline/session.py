"""Session defaults, input tables and per-run work folders."""

from __future__ import annotations

import hashlib
import io
import os
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

# SQL settings every job relies on.  They are runtime settings, so they can be
# applied to a session someone else built.
SQL_DEFAULTS = {
    # Epoch and date arithmetic is defined in UTC throughout.
    "spark.sql.session.timeZone": "UTC",
    # A JSON object may name a key twice; the last value wins, as in most
    # JSON readers.
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Stateful streams keep their state in RocksDB so it can exceed memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's SQL defaults to ``spark`` and return it."""
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    ship_library(spark)
    return spark


_SHIPPED: set[str] = set()


def _package_zip() -> tuple[bytes, str]:
    root = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in sorted(os.walk(root)):
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    arc = os.path.join("tideline", os.path.relpath(full, root))
                    z.writestr(zipfile.ZipInfo(arc, (2020, 1, 1, 0, 0, 0)),
                               open(full, "rb").read())
    data = buf.getvalue()
    return data, hashlib.sha1(data).hexdigest()[:12]


def ship_library(spark: SparkSession) -> None:
    """Make this package importable by Python workers (``addPyFile``).

    Jobs that run Python on executors (the workbook parser, store clients)
    need the package there.  It is zipped once per application into the
    shared folder, so every executor can fetch it.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    data, digest = _package_zip()
    path = f"{shared_dir(spark)}/tideline/_lib/tideline-{digest}.zip"
    jvm = sc._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        out = fs.create(jpath, True)
        try:
            out.write(bytearray(data))
        finally:
            out.close()
    sc.addPyFile(path)
    _SHIPPED.add(sc.applicationId)


def build_session(master: str | None = None, app: str = "tideline",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library defaults."""
    builder = SparkSession.builder.appName(app).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def table_path(root: str, name: str) -> str:
    """Path of input table ``name`` stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read input table ``name`` from folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def stream_path(spark: SparkSession, root: str, *names: str) -> str:
    """Path pattern of exactly the input tables ``names`` for a file stream.

    A table may be one file or a folder of part files; file streams take a single
    file only by a pattern.  Patterns that match nothing give an empty stream, so
    a missing table is an error here.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(table_path(root, name))
        if not path.getFileSystem(conf).exists(path):
            raise FileNotFoundError(table_path(root, name))
    return table_path(root, "{" + ",".join(names) + "}")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    It is taken from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory).  Jobs that write tables refuse to run without one, because a
    machine-local folder would not survive the loss of an executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach")
    return path.rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run of job ``label``."""
    return f"{shared_dir(spark)}/tideline/{label}-{uuid.uuid4().hex[:12]}"


def table_name(work: str, label: str) -> str:
    """Catalog name for table ``label`` of the run in folder ``work``."""
    return f"{label}_{hashlib.sha1(work.encode()).hexdigest()[:12]}"
