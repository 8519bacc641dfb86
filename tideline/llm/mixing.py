"""Mix sources to target weights by entropy balancing.

Each source gets a target number of words.  Among all document rates between 0
and ``MAX_COPIES`` that meet the targets, the one of least relative entropy to
"take everything once" tilts each document exponentially by its size:

    rate = MAX / (1 + (MAX - 1) * exp(-lambda * size / mean size))

with one multiplier ``lambda`` per source.  The multipliers solve the convex
dual, which Newton steps do over the histogram of sizes; the rates are then
rounded into whole copies.  Everything is DataFrame code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.llm.tables import keep

WEIGHTS = (5.0, 2.0, 1.0)
MAX_COPIES = 3
NEWTON_STEPS = 40
TOLERANCE = 1e-4
ROUNDING_OFFSETS = 32
_RANK_ROWS = 500


def word_count(text: Column) -> Column:
    """Words of a text, split at ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """(source, source_size, target): all words shared out by weight.

    Sources in code point order, null last, take the weights in turn.  A target
    stops at ``MAX_COPIES`` times its source's size and the rest is shared
    again, so uncapped sources stand at one level per unit of weight.  That
    level is found over the sources in order of cap per weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    full = totals.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(MAX_COPIES))
    everything = Window.partitionBy()
    earlier = Window.orderBy(F.col("cap") / F.col("weight"), "weight").rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
    return (
        full.withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everything))
        .select("source", "source_size", F.least(F.col("level") * F.col("weight"), "cap").alias("target"))
    )


def _rate(multiplier: Column, size: Column, mean: Column) -> Column:
    tilted = MAX_COPIES / (1 + (MAX_COPIES - 1) * F.exp(-multiplier * size / mean))
    return F.when(multiplier.isNull(), F.lit(float(MAX_COPIES))).otherwise(tilted)


def solve_multipliers(histogram: DataFrame, targets: DataFrame) -> DataFrame:
    """The dual's solution: ``targets`` with ``mean`` and ``multiplier`` per source.

    A step that leaves the bracket around the root halves it instead.  Sources
    at their cap need every copy; their multiplier is infinite, stored as null.
    """
    counts = histogram.groupBy("source").agg(F.sum("docs").alias("docs"))
    state = keep(
        targets.alias("t").join(counts.alias("c"), F.col("t.source").eqNullSafe(F.col("c.source")))
        .select("t.*", F.greatest(F.col("source_size") / F.col("docs"), F.lit(1.0)).alias("mean"),
                F.when((F.col("target") < MAX_COPIES * F.col("source_size") * (1 - 1e-9)) | (F.col("source_size") == 0),
                       F.lit(0.0)).alias("multiplier"),
                F.lit(-1e9).alias("low"), F.lit(1e9).alias("high"), F.lit(1.0).alias("miss")), "multipliers")
    for _ in range(NEWTON_STEPS):
        size = F.col("size")
        rate = _rate(F.col("multiplier"), size, F.col("mean"))
        words = F.col("docs") * size * rate
        moments = (
            histogram.alias("h").join(F.broadcast(state).alias("s"), F.col("h.source").eqNullSafe(F.col("s.source")))
            .groupBy("s.source")
            .agg(F.sum(words).alias("taken"), F.sum(words * (1 - rate / MAX_COPIES) * size / F.col("mean")).alias("slope"))
        )
        over = F.col("taken") - F.col("target")
        low = F.when(over < 0, F.col("multiplier")).otherwise(F.col("low"))
        high = F.when(over > 0, F.col("multiplier")).otherwise(F.col("high"))
        reach = 4 * F.greatest(F.abs("multiplier"), F.lit(1.0))
        step = F.greatest(F.least(-over / F.greatest("slope", F.lit(1e-300)), reach), -reach)
        new = F.col("multiplier") + step
        miss = F.when(F.col("multiplier").isNull() | (F.col("source_size") == 0), F.lit(0.0)).otherwise(
            F.abs(over) / F.greatest("target", F.lit(1.0)))
        state = keep(
            state.alias("s").join(moments.alias("m"), F.col("s.source").eqNullSafe(F.col("m.source")))
            .select("s.source", "source_size", "target", "mean",
                    F.when(miss < TOLERANCE, F.col("multiplier"))
                    .when((new > low) & (new < high), new).otherwise((low + high) / 2).alias("multiplier"),
                    low.alias("low"), high.alias("high"), miss.alias("miss")), "multipliers")
        if (state.agg(F.max("miss")).first()[0] or 0.0) < TOLERANCE:
            break
    return state.select("source", "source_size", "target", "mean", "multiplier")


def round_copies(histogram: DataFrame, solved: DataFrame) -> DataFrame:
    """Whole copies for each group of equal source and size: (source, size, docs, copies).

    Going down the sizes, the copies given so far follow the running total of
    the rates, so that roundings cancel and a source misses its target by less
    than its largest document.  Of several starting offsets the best is kept.
    """
    down = Window.partitionBy("source").orderBy(F.desc("size"))
    ideal = F.col("docs") * F.col("rate")
    groups = (
        histogram.alias("h").join(F.broadcast(solved).alias("s"), F.col("h.source").eqNullSafe(F.col("s.source")))
        .select("h.*", _rate(F.col("multiplier"), F.col("size"), F.col("mean")).alias("rate"))
        .withColumn("after", F.sum(ideal).over(down)).withColumn("before", F.col("after") - ideal)
    )
    offsets = [(k + 0.5) / ROUNDING_OFFSETS for k in range(ROUNDING_OFFSETS)]

    def copies(offset: Column) -> Column:
        return F.least(F.floor(F.col("after") + offset) - F.floor(F.col("before") + offset), F.col("docs") * MAX_COPIES)

    misses = groups.groupBy("source").agg(*[
        F.abs(F.sum((copies(F.lit(o)) - ideal) * F.col("size"))).alias(f"miss{k}") for k, o in enumerate(offsets)])
    best = misses.select("source", F.array_min(F.array(*[
        F.struct(F.col(f"miss{k}").alias("miss"), F.lit(o).alias("offset")) for k, o in enumerate(offsets)])).offset.alias("offset"))
    return (
        groups.alias("g").join(F.broadcast(best).alias("b"), F.col("g.source").eqNullSafe(F.col("b.source")))
        .select("g.source", "size", "docs", F.greatest(copies(F.col("offset")), F.lit(0)).alias("copies"))
    )


def deal_copies(sizes: DataFrame, groups: DataFrame) -> DataFrame:
    """Give each document of a group its share of the group's copies.

    What doesn't divide evenly goes to the documents first in order of a hash.
    A large group is ranked in buckets, so that no task holds it whole.
    """
    buckets = F.ceil(F.col("docs") / _RANK_ROWS)
    rows = (
        sizes.alias("d").join(groups.alias("g"), F.col("d.source").eqNullSafe(F.col("g.source")) & (F.col("d.size") == F.col("g.size")))
        .select("d.*", "docs", F.col("copies").alias("group_copies"))
        .withColumn("order", F.xxhash64("doc_id"))
        .withColumn("bucket", F.pmod(F.col("order"), buckets))
    )
    # (source, size) in one column: null sources join too
    key = F.to_json(F.struct("source", "size"))
    rows = rows.withColumn("group", key)
    counts = rows.groupBy("group", "bucket").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("group").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("group", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    rank = F.col("first") + F.row_number().over(Window.partitionBy("group", "bucket").orderBy("order", "doc_id")) - 1
    share = F.floor(F.col("group_copies") / F.col("docs"))
    extra = F.col("group_copies") - share * F.col("docs")
    return (
        rows.join(counts, ["group", "bucket"]).withColumn("rank", rank)
        .withColumn("copies", (share + (F.col("rank") < extra).cast("int")).cast("int"))
        .select(*sizes.columns, "copies")
    )


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """How often to take each document so that sources meet their weights.

    Returns (doc_id, source, size, source_size, target, copies, taken), one row
    for each row of ``docs``.  Null texts have size 0; documents of size 0 are
    taken once.  A null source is a source.  An empty table gives no rows.
    """
    sizes = keep(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    histogram = keep(sizes.groupBy("source", "size").agg(F.count("*").alias("docs")), "histogram")
    solved = solve_multipliers(histogram, source_targets(sizes, weights))
    copies = deal_copies(sizes, round_copies(histogram, solved))
    return (
        copies.alias("c").join(F.broadcast(solved).alias("s"), F.col("c.source").eqNullSafe(F.col("s.source")))
        .select("c.*", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
    )


def repeat_rows(docs: DataFrame, copies: DataFrame) -> DataFrame:
    """``docs`` with each row as often as ``copies`` (doc_id, copies) says, whatever its columns are called."""
    per_id = copies.groupBy("doc_id").agg(F.max("copies").alias("copies"))
    return (
        docs.select(F.struct("*").alias("row")).join(per_id, F.col("row.doc_id").eqNullSafe(F.col("doc_id")))
        .select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies"))).alias("copy"))
        .select("row.*")
    )
