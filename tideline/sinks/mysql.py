"""Statements for MySQL, built as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def name(column: Column) -> Column:
    """A quoted identifier."""
    return F.concat(F.lit("`"), F.replace(column, F.lit("`"), F.lit("``")), F.lit("`"))


def value(column: Column) -> Column:
    """A text literal, or NULL."""
    escaped = F.replace(F.replace(column, F.lit("\\"), F.lit("\\\\")), F.lit("'"), F.lit("''"))
    return F.coalesce(F.concat(F.lit("'"), escaped, F.lit("'")), F.lit("NULL"))


def upsert(table: Column, columns: Column, row: Column) -> Column:
    """Insert a row (a map) or, if its key exists, replace all ``columns`` (an array)."""
    names = F.transform(columns, name)
    values = F.transform(columns, lambda c: value(F.try_element_at(row, c)))
    sets = F.transform(names, lambda c: F.concat(c, F.lit(" = VALUES("), c, F.lit(")")))
    return F.concat(F.lit("INSERT INTO "), name(table), F.lit(" ("), F.array_join(names, ", "), F.lit(") VALUES ("),
                    F.array_join(values, ", "), F.lit(") ON DUPLICATE KEY UPDATE "), F.array_join(sets, ", "))


def delete(table: Column, key_columns: Column, key: Column) -> Column:
    """Delete the row with a key."""
    same = F.zip_with(key_columns, key, lambda c, v: F.concat(name(c), F.lit(" = "), value(v)))
    return F.concat(F.lit("DELETE FROM "), name(table), F.lit(" WHERE "), F.array_join(same, " AND "))


def statements(changes: DataFrame) -> DataFrame:
    """(tbl, key, statement) for the last change of each key."""
    tbl = F.col("tbl")
    return changes.select("tbl", "key", F.when(F.col("op") == "upsert", upsert(tbl, F.col("columns"), F.col("row")))
                          .otherwise(delete(tbl, F.col("pk_names"), F.col("key"))).alias("statement"))
