"""Prepare a training corpus: from raw documents to a file of token ids.

Each stage takes what the one before it kept:

1. language: documents without a language (no letters) go; a missing ``lang``
   is filled in,
2. near_duplicates: of texts that are nearly alike, one stays,
3. benchmarks: documents that hold a benchmark item go,
4. mixing: documents are repeated or left out so that sources get their weights,
5. tokens: the ids are written; the result lists each document's place in them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline import session
from tideline.llm import decontaminate, encode, language, mixing, queries, shingle_join, token_files


def _with_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Rows of ``docs`` whose doc_id is (``left_semi``) or isn't (``left_anti``) among ``ids``; null is an id."""
    rows = docs.select(F.struct("*").alias("row"))
    return rows.join(ids.select("doc_id").distinct(), F.col("row.doc_id").eqNullSafe(F.col("doc_id")), how).select("row.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null or have no letter; a missing ``lang`` becomes the language found.

    Without any labelled row no language can be told, and nothing is kept.
    """
    session.configure(spark)
    found = language.identify_languages(docs, docs.select("text", "lang")).filter(F.col("lang_pred") != language.UNDETERMINED)
    return found.select(*[
        (F.coalesce("row.lang", "lang_pred") if c == "lang" else F.col("row").getField(c)).alias(c) for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates, and of repeated rows one."""
    session.configure(spark)
    groups = shingle_join.near_duplicates(docs)
    stay = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    return _with_id(docs, stay, "left_semi").dropDuplicates(["doc_id", "text"])


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of table ``benchmark``; null and empty texts hold none."""
    session.configure(spark)
    return _with_id(docs, decontaminate.find_items(spark, docs, session.load(spark, sf_dir, "benchmark")), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights; a null source is a source."""
    session.configure(spark)
    return mixing.repeat_rows(docs, mixing.mix_sources(docs))


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write each text's ids and an end id as blocks; return each document's place in them (null texts: the end id)."""
    session.configure(spark)
    path = f"{session.run_dir(spark, 'corpus')}/blocks"
    token_files.write_tokens(spark, docs, path, encode.read_tokenizer(queries.tokenizer_path()), queries.END_ID)
    return token_files.digest_documents(spark, path)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmarks", drop_benchmark_items),
    ("mixing", mix_sources),
    ("tokens", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``sf_dir``; each result is written and read again."""
    session.configure(spark)
    work, docs = session.run_dir(spark, "pipeline"), session.load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
