"""Exact token counts for every context limit, from a histogram of lengths."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.llm.encode import encoder


def encoded_lengths(spark: SparkSession, docs: DataFrame, tokenizer_json: str, text: str = "text") -> DataFrame:
    """One row (n_tokens) for each row of ``docs``; a null text has no tokens."""
    model = spark.sparkContext.broadcast(tokenizer_json)

    def lengths(batches):
        own = encoder(model.value)
        for batch in batches:
            for _, _, bounds in own.encode(batch.column(0), ids=False):
                yield pa.RecordBatch.from_arrays([pa.array(bounds[1:] - bounds[:-1])], ["n_tokens"])

    return docs.select(F.col(text).cast("string")).mapInArrow(lengths, "n_tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """What each context limit costs, one row for each length that occurs.

    For limit ``n_tokens``: ``docs`` have exactly that length, ``docs_longer``
    are longer; ``tokens_within`` counts the tokens of documents that fit,
    ``tokens_truncated`` those that stay when longer documents are cut at the
    limit, and ``quantile`` is the share of documents that fit.  For a limit
    between two lengths L < limit, add (limit - L) * docs_longer to the row of
    L.  An empty table gives no rows.  Only the histogram, a row per distinct
    length, is put in order; the documents are summed where they lie.
    """
    histogram = lengths.groupBy("n_tokens").agg(F.count("*").alias("docs"))
    up = Window.orderBy("n_tokens")
    down = Window.orderBy(F.desc("n_tokens"))
    return (
        histogram
        .withColumn("docs_longer", F.sum("docs").over(down) - F.col("docs"))
        .withColumn("docs_within", F.sum("docs").over(up))
        .withColumn("tokens_within", F.sum(F.col("docs") * F.col("n_tokens")).over(up))
        .withColumn("tokens_truncated", F.col("tokens_within") + F.col("n_tokens") * F.col("docs_longer"))
        .withColumn("quantile", F.col("docs_within") / (F.col("docs_within") + F.col("docs_longer")))
    )


def limit_report(histogram: DataFrame, limits: DataFrame) -> DataFrame:
    """Totals for chosen limits (column ``context``): documents and tokens kept.

    Each limit takes the row of the greatest length that fits it; a limit
    below every length keeps ``context`` tokens of each document.
    """
    rows = histogram.select(F.struct("n_tokens", "docs_within", "docs_longer", "tokens_within").alias("h"))
    total = histogram.agg(F.sum("docs").alias("docs_all"))
    best = (
        limits.select("context").distinct()
        .join(F.broadcast(total))
        .join(rows, F.col("h.n_tokens") <= F.col("context"), "left")
        .groupBy("context", "docs_all").agg(F.max("h").alias("h"))
    )
    longer = F.coalesce("h.docs_longer", "docs_all", F.lit(0))
    return best.select(
        "context",
        F.coalesce("h.docs_within", F.lit(0)).alias("docs_within"),
        longer.alias("docs_longer"),
        (F.coalesce("h.tokens_within", F.lit(0)) + F.col("context") * longer).alias("tokens_truncated"),
    )
