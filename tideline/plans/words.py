"""Jobs over the text-line feed: batch, running, interval and sliding counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline import session
from tideline.functions.times import day_bucket
from tideline.operators import words as W
from tideline.operators.ordered import continue_ranks
from tideline.operators.tables import TableSpec, read_table, upsert
from tideline.schemas import WORD_LINE
from tideline.sinks.files import write_lines
from tideline.sources.files import read_lines, stream_lines
from tideline.streaming.merge import upsert_batches
from tideline.streaming.offsets import SeenOffsets
from tideline.streaming.runner import run_to_end
from tideline.streaming.state import BatchState

TABLE = "word_lines"


def lines(spark: SparkSession, root: str) -> DataFrame:
    """The feed's lines, read with a declared schema, one row per line_id."""
    session.configure(spark)
    raw = spark.read.schema(WORD_LINE).parquet(session.table_path(root, TABLE))
    return W.distinct_lines(raw)


def raw_lines(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """The line feed as a stream, replayed copies included."""
    return stream_lines(spark, session.stream_path(spark, root, TABLE), fmt="parquet", schema=WORD_LINE,
                        max_files_per_trigger=max_files)


def line_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """The line feed as a stream, each line once.

    Replayed copies share their ``line_id``.  Ids are remembered in the state
    store for good: lines come in no order of time, so no watermark could tell
    a copy from a late first delivery.
    """
    session.configure(spark)
    return raw_lines(spark, root, max_files).dropDuplicates(["line_id"])


def counts(spark: SparkSession, root: str) -> DataFrame:
    return W.word_count(lines(spark, root))


def batch_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every token, lines split on a single space."""
    return counts(spark, root)


def word_counts_per_source(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every token per collector (``source``), one-space split.

    Shows which collector feeds which vocabulary; summed over sources it
    gives the batch word count.
    """
    toks = W.tokens(lines(spark, root), keep=("source",))
    return toks.groupBy("source", "word").agg(F.count(F.lit(1)).alias("n"))


def top_words(spark: SparkSession, root: str) -> DataFrame:
    return W.top_words(counts(spark, root), 100)


def approx_distinct_words(spark: SparkSession, root: str) -> DataFrame:
    return W.approx_distinct(W.tokens(lines(spark, root)))


def approx_heavy_hitter_words(spark: SparkSession, root: str) -> DataFrame:
    return W.heavy_hitters(W.tokens(lines(spark, root)))


def running_word_count_per_record(spark: SparkSession, root: str) -> DataFrame:
    toks = W.tokens(lines(spark, root), keep=("line_id",), with_pos=True)
    ranked = W.running_per_record(toks.withColumn("pos", F.col("pos").cast("int")))
    return ranked.select("line_id", "pos", "word", "n")


def _table_name(work: str, label: str) -> str:
    return session.table_name(work, label)



def running_count_stream(spark: SparkSession, root: str, work: str,
                         max_files: int | None = None) -> DataFrame:
    """Running count per token since the job began, kept in the state store.

    Every trigger emits the tokens whose count changed and upserts them into
    the result table, so a restart from the checkpoint neither recounts nor
    loses lines.
    """
    toks = W.tokens(line_stream(spark, root, max_files))
    agg = toks.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    spec = TableSpec(path=f"{work}/counts", name=_table_name(work, "running_words"),
                     keys=("word",))
    run_to_end(agg, f"{work}/checkpoint", foreach_batch=upsert_batches(spec),
               output_mode="update")
    return read_table(spark, spec)


def running_word_count(spark: SparkSession, root: str) -> DataFrame:
    work = session.run_dir(spark, "running_word_count")
    return running_count_stream(spark, root, work)


def windowed_count_stream(spark: SparkSession, root: str, work: str, split: str,
                          size: str, slide: str | None,
                          max_files: int | None = None) -> DataFrame:
    """Tokens per window of arrival time, as a stream into a keyed table.

    No watermark bounds the windows, so late lines still count in their own
    window.  The stream counts tokens per pane (a tumbling window of length
    ``slide``, or ``size`` for tumbling windows); updated panes replace their
    rows in a table partitioned by bucket of days, and sliding windows are summed from
    panes on read, so state holds one entry per pane and word.
    """
    pane = slide or size
    toks = W.tokens(line_stream(spark, root, max_files), split=split, keep=("arrived",))
    panes = (W.windowed_count(toks, "arrived", pane)
             .select("window_start", "word", "n")
             .withColumn("window_bucket", day_bucket("window_start")))
    spec = TableSpec(path=f"{work}/counts", name=_table_name(work, "window_words"),
                     keys=("window_start", "word"), partition_by=("window_bucket",))
    run_to_end(panes, f"{work}/checkpoint", foreach_batch=upsert_batches(spec),
               output_mode="update")
    stored = read_table(spark, spec).drop("window_bucket")
    if slide is None:
        return stored.select("window_start", (F.col("window_start") + F.expr(
            f"INTERVAL {size}")).alias("window_end"), "word", "n")
    return W.windows_from_panes(stored, size, slide)


def microbatch_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Counts per two-second arrival interval, nothing carried between them."""
    work = session.run_dir(spark, "microbatch_word_count")
    return windowed_count_stream(spark, root, work, "space", "2 seconds", None)


def sliding_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Counts per 2-second window sliding by 1 second, split on whitespace runs."""
    work = session.run_dir(spark, "sliding_word_count")
    return windowed_count_stream(spark, root, work, "whitespace", "2 seconds", "1 second")


class NewLines(SeenOffsets):
    """Lines that a stream hasn't had yet, known by runs of ``line_id`` instead of one entry each."""

    def of(self, batch: DataFrame, batch_id: int) -> DataFrame:
        ids = {"topic": F.lit(TABLE), "partition": F.lit(0), "offset": F.col("line_id")}
        return self.first_deliveries(batch.withColumns(ids), batch_id).drop(*ids)


def closed_window_counts(spark: SparkSession, root: str, work: str, delay: str = "10 minutes", split: str = "space",
                         size: str = "2 seconds", slide: str | None = None, max_files: int | None = None) -> DataFrame:
    """Count tokens per window of arrival time and publish a window once it has closed.

    A window closes when the batches so far hold a line that arrived ``delay``
    after its end.  Only open windows are kept between batches, so state doesn't
    grow with the feed.  Tokens of windows that closed before their batch are set
    aside in a table; the result counts them as ``late``, so ``n + late`` is what
    the window holds however the feed is cut.
    """
    session.configure(spark)
    seen = NewLines(f"{work}/seen")
    windows = BatchState(f"{work}/open", "window_start timestamp, window_end timestamp, word string, n long")
    progress = BatchState(f"{work}/progress", "reached long")

    def closed(reached: int | None):
        """Whether a window closed by ``reached``, the latest arrival in microseconds."""
        return F.unix_micros(F.col("window_end") + F.expr(f"INTERVAL {delay}")) <= F.lit(reached) if reached is not None else F.lit(False)

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = seen.of(batch, batch_id).persist()
        try:
            before = progress.after(spark, batch_id - 1)
            arrived = lines.select(F.unix_micros("arrived").alias("reached"))
            reached = progress.replace(before.unionByName(arrived).agg(F.max("reached").alias("reached")), batch_id).first()
            earlier = before.first()
            known = closed(earlier and earlier["reached"])
            counts = W.windowed_count(W.tokens(lines, split=split, keep=("arrived",)), "arrived", size, slide)
            counts.filter(known).write.mode("overwrite").parquet(f"{work}/late/batch={batch_id}")
            merged = (counts.filter(~known).unionByName(windows.after(spark, batch_id - 1))
                      .groupBy("window_start", "window_end", "word").agg(F.sum("n").alias("n"))).persist()
            try:
                now = closed(reached["reached"])
                merged.filter(now).write.mode("overwrite").parquet(f"{work}/published/batch={batch_id}")
                windows.replace(merged.filter(~now), batch_id)
            finally:
                merged.unpersist()
        finally:
            lines.unpersist()

    run_to_end(raw_lines(spark, root, max_files), f"{work}/checkpoint", foreach_batch=write)
    stored = {kind: spark.read.schema(windows.schema).parquet(f"{work}/{kind}/batch=*") for kind in ("published", "late")}
    none = F.lit(0).cast("long")
    counted = stored["published"].unionByName(windows.latest(spark)).withColumn("late", none)
    return (counted.unionByName(stored["late"].withColumns({"late": F.col("n"), "n": none}))
            .groupBy("window_start", "window_end", "word").agg(F.sum("n").alias("n"), F.sum("late").alias("late")))


def word_windows_published(spark: SparkSession, root: str) -> DataFrame:
    """Tokens per two-second window, published when the window has closed, late ones apart."""
    return closed_window_counts(spark, root, session.run_dir(spark, "word_windows_published"))


def running_token_stream(spark: SparkSession, root: str, work: str, max_files: int | None = None) -> DataFrame:
    """As ``running_word_count_per_record``, one row per token in the batch that brings it.

    Only each word's count is kept between batches.  Within a batch lines count
    in order of ``line_id``; batches count in the order in which they come.
    """
    session.configure(spark)
    seen, state = NewLines(f"{work}/seen"), BatchState(f"{work}/counts", "word string, n long")

    def write(batch: DataFrame, batch_id: int) -> None:
        toks = W.tokens(seen.of(batch, batch_id), keep=("line_id",), with_pos=True)
        rows, counts = continue_ranks(W.running_per_record(toks), state.after(spark, batch_id - 1), ["word"])
        rows.select("line_id", "pos", "word", "n").write.mode("overwrite").parquet(f"{work}/rows/batch={batch_id}")
        state.replace(counts, batch_id)

    run_to_end(raw_lines(spark, root, max_files), f"{work}/checkpoint", foreach_batch=write)
    return spark.read.schema("line_id long, pos int, word string, n long").parquet(f"{work}/rows/batch=*")


def running_words_stream(spark: SparkSession, root: str) -> DataFrame:
    """For every token, as it comes, how often its word has occurred so far."""
    return running_token_stream(spark, root, session.run_dir(spark, "running_words_stream"))


def archive_lines(spark: SparkSession, lines_df: DataFrame, spec: TableSpec,
                  token: str | None = None) -> None:
    """Upsert lines by ``line_id`` into a table partitioned by arrival date."""
    rows = lines_df.select("line_id", "arrived", "source", "line",
                           F.date_format("arrived", "yyyy-MM-dd").alias("arrival_date"))
    upsert(spark, rows, spec, token=token)


def word_lines_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive the feed, one row per line_id; re-running changes nothing."""
    work = session.run_dir(spark, "word_lines_archive")
    spec = TableSpec(path=f"{work}/lines", name=_table_name(work, "word_lines"),
                     keys=("line_id",), partition_by=("arrival_date",))
    archive_lines(spark, lines(spark, root), spec)
    return read_table(spark, spec).select("line_id", "arrived", "source", "line",
                                          "arrival_date")


def text_files_word_report(spark: SparkSession, folder: str, archive: str, files: int = 2) -> DataFrame:
    """Count the words of all text files in ``folder``; archive one ``(word,n)`` per line.

    Replaces what ``archive`` held and returns its lines.
    """
    counted = W.word_count(read_lines(spark, folder), col="value")
    write_lines(counted.select(F.concat(F.lit("("), "word", F.lit(","), F.col("n").cast("string"), F.lit(")"))), archive, files)
    return read_lines(spark, archive).withColumnRenamed("value", "line")
