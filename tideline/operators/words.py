"""Word counts over text lines: batch, running, per interval and sliding.

Lines are split with JVM ``String.split`` rules (see ``tideline.functions``)
and tokens compare as exact strings.  Counting is a ``groupBy`` with a partial
hash aggregate, so a word holding a tenth of all tokens is combined on the map
side and never crowds one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.text import split_on_space, split_on_whitespace
from tideline.operators.ordered import running_rank

SPLITTERS = {"space": split_on_space, "whitespace": split_on_whitespace}


def distinct_lines(lines: DataFrame, key: str = "line_id") -> DataFrame:
    """One row per line: replayed copies (same ``key``) count once.

    Replays are exact copies, so a whole-row distinct (a hash aggregate)
    removes them; ``key`` names the column that identifies a line.
    """
    return lines.distinct()


def tokens(lines: DataFrame, col: str = "line", split: str = "space",
           keep: tuple[str, ...] = (), with_pos: bool = False) -> DataFrame:
    """One row per token (``word``), optionally with its 0-based ``pos``."""
    arr = SPLITTERS[split](F.col(col))
    if with_pos:
        return lines.select(*keep, F.posexplode(arr).alias("pos", "word"))
    return lines.select(*keep, F.explode(arr).alias("word"))


def word_count(lines: DataFrame, col: str = "line", split: str = "space") -> DataFrame:
    """Occurrences ``n`` of every distinct token ``word``."""
    return (tokens(lines, col, split).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n")))


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words, ties by word in code-point order.

    ``orderBy(...).limit(k)`` plans a ``TakeOrderedAndProject``: each task
    keeps its own top ``k`` and only those reach the final merge.
    """
    top = counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col("word").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "n")


def approx_distinct(words: DataFrame, lg_k: int = 16) -> DataFrame:
    """HyperLogLog estimate of distinct words and the exact token total.

    A DataSketches HLL sketch with ``2**lg_k`` buckets (64 KB at the
    default) has a relative standard error of about ``1.04 / 2**(lg_k/2)``,
    0.4% here, so the 2% bound sits five standard errors away; small
    cardinalities are counted exactly.  The sketch is one binary buffer per
    task, merged the same way however the input is partitioned.
    """
    return words.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_k)).cast("double")
        .alias("distinct_words"),
        F.count(F.lit(1)).alias("total_tokens"))


def heavy_hitters(words: DataFrame, share: float = 0.01, support: float = 0.005) -> DataFrame:
    """Words making up at least ``share`` of all tokens, with their counts.

    Pass 1 finds candidates with Spark's frequent-items sketch at ``support``
    (half of ``share``): it keeps at most about ``1 / support`` counters, so
    the candidate list has a proven size bound and is safe to broadcast.
    Pass 2 counts only the candidates and the total, and keeps those at or
    above ``share``.  No word below ``support`` can be reported because its
    count is exact.
    """
    cands = words.stat.freqItems(["word"], support)
    cand = (cands.select(F.explode(F.col("word_freqItems")).alias("word"))
            .withColumn("__cand", F.lit(True)))
    # One scan counts every candidate and, under a null word, all the rest.
    flagged = words.join(F.broadcast(cand), "word", "left")
    per_word = (flagged.groupBy(F.when(F.col("__cand"), F.col("word")).alias("word"))
                .agg(F.count(F.lit(1)).alias("c")))
    # per_word has at most one row per candidate plus one: a tiny frame.
    total = F.sum("c").over(Window.partitionBy())
    return (per_word.withColumn("__total", total)
            .filter(F.col("word").isNotNull() & (F.col("c") >= F.col("__total") * F.lit(share)))
            .select("word", F.col("c").cast("double").alias("n_est")))


def running_per_record(line_tokens: DataFrame, line_span: int = 4096) -> DataFrame:
    """Running count of each word in arrival order (line_id, then pos).

    Each word's occurrences are bucketed by blocks of ``line_span`` lines, so
    the commonest word is ranked by many tasks (see ``running_rank``).
    """
    return running_rank(line_tokens, keys=["word"], order=["line_id", "pos"],
                        bucket=F.floor(F.col("line_id") / F.lit(line_span)))


def windowed_count(line_tokens: DataFrame, time: str, size: str,
                   slide: str | None = None) -> DataFrame:
    """Tokens per tumbling (``slide`` None) or sliding window over ``time``."""
    w = F.window(F.col(time), size, slide) if slide else F.window(F.col(time), size)
    return (line_tokens.groupBy(w.alias("w"), "word")
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "word", "n"))


def windows_from_panes(panes: DataFrame, size: str, slide: str) -> DataFrame:
    """Sliding-window counts summed from pane counts (``window_start`` = pane start)."""
    w = F.window(F.col("window_start"), size, slide)
    return (panes.groupBy(w.alias("w"), "word").agg(F.sum("n").alias("n"))
            .select(F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "word", "n"))


def tokenize(df: DataFrame, col: str, pattern: str = " ") -> Column:
    """Token array of ``col``: ``" "`` for single spaces, else runs of whitespace."""
    return split_on_space(col) if pattern == " " else split_on_whitespace(col)
