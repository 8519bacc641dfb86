"""Documents exported from a search index (``doc_key, index_name, body``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions.text import keep_number_text, number_text
from tideline.operators.tables import check_name


def count_documents(docs: DataFrame) -> DataFrame:
    """Documents per index name, compared exactly; bodies are not parsed."""
    return docs.groupBy("index_name").agg(F.count(F.lit(1)).alias("documents"))


def read_documents(docs: DataFrame, index: str, field: str) -> DataFrame:
    """Every document of ``index`` with one top-level ``field`` of its body.

    A match-all scan: no query, scoring, order or page limit.  Strings come
    back unquoted, numbers and booleans as their JSON text, objects and
    arrays as JSON, and null where the field is missing or JSON null.
    """
    check_name(field)
    return (docs.filter(F.col("index_name") == F.lit(index))
            .select("doc_key", number_text(F.get_json_object(keep_number_text(F.col("body")), f"$.{field}")).alias("value")))
