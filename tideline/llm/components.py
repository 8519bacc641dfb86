"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.tables import keep


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, from the smaller node to the larger, and none from a node to itself."""
    return links.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, label) for every node that ``links`` (a, b: long) link with another.

    ``label`` is the smallest node that can be reached.  Each round puts the
    nodes in a new random order, moves every node to the first of itself and its
    neighbours, and keeps only the links between nodes that moved apart.  A
    family of copies is gone after a round or two, and a long chain halves each
    time.  Rounds read written tables, hence none repeats another.
    """
    left = keep(_ordered(links), "links")
    moves: list[DataFrame] = []
    while left.head(1):

        def place(node: str, number: int = len(moves)) -> Column:
            return F.xxhash64(node, F.lit(number))

        ends = left.select(F.explode(F.array(
            F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
            F.struct(F.col("b").alias("node"), F.col("a").alias("other")))).alias("end")).select("end.*")
        nearest = ends.groupBy("node").agg(F.min_by("other", place("other")).alias("other"))
        moves.append(keep(nearest.select(
            "node", F.when(place("node") < place("other"), F.col("node")).otherwise(F.col("other")).alias("label")), "moves"))
        one, two = (moves[-1].toDF(end, f"{end}_label") for end in ("a", "b"))
        left = keep(_ordered(left.join(one, "a").join(two, "b").select(
            F.col("a_label").alias("a"), F.col("b_label").alias("b"))), "links")
    if not moves:
        return left.toDF("node", "label")
    labels = moves.pop()
    while moves:
        later = labels.toDF("label", "last")
        labels = moves.pop().join(later, "label", "left").select("node", F.coalesce("last", "label").alias("label"))
    labels = keep(labels, "labels")
    smallest = labels.groupBy("label").agg(F.min("node").alias("smallest"))
    return keep(labels.join(smallest, "label").select("node", F.col("smallest").alias("label")), "labels")
