"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math
import os

import duckdb
import pyarrow as pa
import pyarrow.compute as pc

TABLES = ["sensor_feed", "word_lines", "change_feed", "member_writes", "member_deletes",
          "workbook_files", "index_dump"]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def _plain(col: pa.ChunkedArray) -> list:
    t = col.type
    if pa.types.is_timestamp(t):
        col = pc.cast(col, pa.timestamp("us", tz="UTC")) if t.tz is None else col
        return pc.cast(pc.cast(col, pa.timestamp("us", tz="UTC")), pa.int64()).to_pylist()
    if pa.types.is_date(t):
        return pc.cast(col, pa.int32()).to_pylist()
    return col.to_pylist()


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        items = [_norm(x) for x in v]
        if items and all(isinstance(x, tuple) and len(x) == 2 for x in items):
            return tuple(sorted(items, key=repr))
        return tuple(items)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows(table: pa.Table, columns: list[str]) -> list[tuple]:
    cols = [_plain(table.column(c)) for c in columns]
    return sorted((tuple(_norm(v) for v in r) for r in zip(*cols)), key=repr)


def compare(spark_df, sql: str, sf_dir: str) -> tuple[list, list]:
    """Return (only in Spark, only in SQL) rows, compared by Spark's column names."""
    got = spark_df.toArrow()
    con = duck(sf_dir)
    want = con.sql(sql).to_arrow_table()
    columns = got.column_names
    a, b = rows(got, columns), rows(want, columns)
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    return list((ca - cb).elements()), list((cb - ca).elements())
