"""Jobs over uploaded workbooks and the search-index dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline import session
from tideline.operators.tables import TableSpec, overwrite, read_table
from tideline.sinks import stores
from tideline.sources import documents as D
from tideline.sources import workbooks as X

WORKBOOKS = "workbook_files"
INDEX_DUMP = "index_dump"
STAFF_COLUMNS = ["emp_no", "full_name", "dept", "hired_on", "salary", "phone"]
STAFF_FIELDS = {"emp_no": "integer", "salary": "number", "full_name": "text", "dept": "text", "hired_on": "text", "phone": "text"}


def sheet_rows(spark: SparkSession, root: str) -> DataFrame:
    return X.read_sheet_rows(session.load(spark, root, WORKBOOKS))


def workbook_header_check(spark: SparkSession, root: str) -> DataFrame:
    session.configure(spark)
    return X.header_check(sheet_rows(spark, root))


def workbook_documents(spark: SparkSession, root: str) -> DataFrame:
    session.configure(spark)
    return X.documents(sheet_rows(spark, root))


def import_documents(spark: SparkSession, docs: DataFrame, work: str, index: str,
                     fields: dict[str, str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Index one document per row of ``docs``; return (documents of the index, all documents).

    The second frame adds ``refused_fields``.  An index with declared ``fields``
    refuses documents that don't fit them (see ``refused_fields``); those are
    kept with their values and the import continues.
    """
    refused = F.array().cast("array<string>") if fields is None else stores.refused_fields("doc", fields)
    docs.withColumn("refused_fields", refused).write.parquet(f"{work}/documents")
    judged = spark.read.parquet(f"{work}/documents")
    fit = judged.filter(F.size("refused_fields") == 0)
    stores.index_documents(stores.documents(fit, ["path", "row_no", "doc"]), index, f"{work}/index")
    return stores.read_index(spark, f"{work}/index/{index}", "path string, row_no int, doc map<string,string>"), judged


def workbook_import_to_index(spark: SparkSession, root: str) -> DataFrame:
    """Index one document per data row into index ``emp`` and read the index back."""
    work = session.run_dir(spark, "workbook_import_to_index")
    return import_documents(spark, workbook_documents(spark, root), work, "emp")[0]


def workbook_import_report(spark: SparkSession, root: str) -> DataFrame:
    """For each workbook row, whether an index with declared fields holds it, or why not."""
    work = session.run_dir(spark, "workbook_import_report")
    indexed, judged = import_documents(spark, workbook_documents(spark, root), work, "staff", STAFF_FIELDS)
    held = indexed.select("path", "row_no", F.lit(True).alias("indexed"))
    return judged.join(held, ["path", "row_no"], "left").select(
        "path", "row_no", F.coalesce("indexed", F.lit(False)).alias("indexed"), "refused_fields")


def workbook_rows_table(spark: SparkSession, root: str) -> DataFrame:
    """All workbooks as one table with fixed staff columns, written and read back."""
    work = session.run_dir(spark, "workbook_rows_table")
    rows = X.fixed_columns(workbook_documents(spark, root), STAFF_COLUMNS)
    spec = TableSpec(path=f"{work}/staff", name=session.table_name(work, "staff"),
                     keys=("path", "row_no"))
    overwrite(spark, rows, spec)
    return read_table(spark, spec).select("path", "row_no", *STAFF_COLUMNS)


def index_document_counts(spark: SparkSession, root: str) -> DataFrame:
    session.configure(spark)
    return D.count_documents(session.load(spark, root, INDEX_DUMP))


def index_field_scan(spark: SparkSession, root: str) -> DataFrame:
    session.configure(spark)
    return D.read_documents(session.load(spark, root, INDEX_DUMP), "emp", "dept")
