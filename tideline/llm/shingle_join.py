"""Near-duplicate texts: join of word-shingle sets by Jaccard similarity.

Texts link when their sets of five-word shingles have similarity 0.8 or more.
Jaccard distance is a metric, but nearly all pairs of texts are at distance 1,
so distances to whole texts alone can't divide a corpus.  The join works in
three steps:

1. Regions.  A text falls into one region per band: the one named by its
   shingles nearest to five pivots, each pivot being a random order of all
   shingles (a MinHash).  Two texts choose alike with a chance equal to their
   similarity, so linked texts share one of the 50 regions but for a chance of
   3e-9 at the threshold, and less above it.
2. Pivot texts.  Each region has one, and a text is compared with a few of
   those of its regions, exactly.  Being the smallest by hash they are mostly
   the same for a family of near copies, which joins with few comparisons.
3. The rest.  Where a region still holds several components, their texts'
   nearest shingles tell which components may link.  These are brought together
   and compared exactly, block by block; what has been joined isn't compared
   again, so no step gives out all pairs of a family.

Texts with equal sets are one node throughout.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm import words
from tideline.llm.bitmaps import bitmap, may_hold
from tideline.llm.components import connected_components
from tideline.llm.tables import keep

BANDS, BAND_SIZE = 50, 5
PIVOTS = BANDS * BAND_SIZE
#: Estimated similarity, six standard errors under the threshold.
LEAST_AGREEMENT = int(0.648 * PIVOTS)
#: Pivot texts that each text is compared with before the rest.
NEAR_PIVOTS = 4
_BLOCK_ROWS = 256


def _orders() -> np.ndarray:
    return (words.mix(np.arange(1, PIVOTS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def shingle_sets(texts: pa.Array):
    """Yield the sorted distinct shingles of each text."""
    for _, hashes, bounds in words.word_hashes(texts):
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            yield np.unique(words.shingles(hashes[a:b]))


def _node(found: np.ndarray) -> int:
    """A set's name: equal sets have the same."""
    total = words.mix(found ^ np.uint64(0x5DEECE66D)).sum(dtype=np.uint64) + np.uint64(len(found))
    return int(words.mix(total[None])[0].astype(np.int64)) if len(found) else 0


def _sketches(batches):
    orders = _orders()
    for batch in batches:
        ids, sets = batch.column(0), list(shingle_sets(batch.column(1)))
        sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        full = np.flatnonzero(sizes)
        nearest = np.full((len(sets), PIVOTS), 0, np.uint32)
        if len(full):
            low = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
            starts = np.append(0, np.cumsum(sizes[full])[:-1])
            for k, order in enumerate(orders):
                nearest[full, k] = np.minimum.reduceat(low * order, starts)
        regions = np.zeros((len(sets), BANDS), np.uint64)
        bands = nearest.reshape(len(sets), BANDS, BAND_SIZE).astype(np.uint64)
        for k in range(BAND_SIZE):
            regions = words.mix(regions + bands[:, :, k] + np.uint64(1))
        regions += np.arange(BANDS, dtype=np.uint64)
        yield pa.RecordBatch.from_arrays([
            ids, pa.array(sizes), pa.array([_node(s) for s in sets], pa.int64()),
            pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * BANDS, pa.int32()), pa.array(regions.ravel().view(np.int64))),
            pa.array([row.tobytes() for row in nearest.astype(np.uint8)], pa.binary())],
            ["doc_id", "n_shingles", "node", "regions", "nearest"])


def _agree(left: pa.Array, right: pa.Array) -> np.ndarray:
    a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(-1, PIVOTS) for x in (left, right))
    return (a == b).sum(1) >= LEAST_AGREEMENT


def _likely(batches):
    for batch in batches:
        yield batch.filter(pa.array(_agree(batch.column(2), batch.column(3)))).select([0, 1])


def _verify(batches):
    """Keep pairs whose sets have 100 * intersection >= 80 * union."""
    for batch in batches:
        keep_rows = []
        for left, right in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
            a, b = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
            both = len(np.intersect1d(a, b, assume_unique=True))
            keep_rows.append(100 * both >= 80 * (len(a) + len(b) - both))
        yield batch.filter(pa.array(keep_rows, pa.bool_())).select([0, 1])


def _sets(wanted):
    """Shingle sets of the texts whose ids may be wanted."""

    def sets(batches):
        for batch in batches:
            ids = batch.column(0).fill_null(0).to_numpy(zero_copy_only=False)
            texts = batch.column(1).filter(pa.array(may_hold(wanted.value, ids)))
            found = list(shingle_sets(texts))
            yield pa.RecordBatch.from_arrays(
                [pa.array([_node(s) for s in found], pa.int64()), pa.array([s.tobytes() for s in found], pa.binary())],
                ["node", "shingles"])

    return sets


def _choices(repeated):
    """(node, band, region) of the regions that more than one text may share."""

    def choices(batches):
        for batch in batches:
            regions = batch.column(1).flatten().to_numpy()
            place = np.flatnonzero(may_hold(repeated.value, regions))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(place // BANDS)), pa.array((place % BANDS).astype(np.int32)), pa.array(regions[place])],
                ["node", "band", "region"])

    return choices


def _within_blocks(batches):
    """Pairs of components that link in each pair of blocks.

    Rows come sorted by (group, low, high).  With shingle sets, links are
    verified; without, they are likely.
    """
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        keys = np.stack([table.column(k).to_numpy() for k in range(3)])
        cuts = np.append(0, np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1)
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            yield from _links(table.slice(a, b - a))
        rest = table.slice(cuts[-1]).combine_chunks()
    if rest is not None:
        yield from _links(rest)


def _links(group: pa.Table):
    low, high, block, part, size = (group.column(k).to_numpy() for k in range(1, 6))
    nearest = np.frombuffer(b"".join(group.column(6).to_pylist()), np.uint8).reshape(-1, PIVOTS)
    exact = group.num_columns > 7
    sets = [np.frombuffer(x, np.uint64) for x in group.column(7).to_pylist()] if exact else []
    left, right = np.flatnonzero(block == low[0]), np.flatnonzero(block == high[0])
    now, found = part.copy(), []
    for i in left:
        j = right[(now[right] != now[i]) & (5 * np.minimum(size[right], size[i]) >= 4 * np.maximum(size[right], size[i]))]
        j = j[(nearest[j] == nearest[i]).sum(1) >= LEAST_AGREEMENT]
        if exact and len(j):
            shingles = np.concatenate([sets[x] for x in j])
            spot = np.minimum(np.searchsorted(sets[i], shingles), len(sets[i]) - 1)
            both = np.bincount(np.repeat(np.arange(len(j)), size[j]), sets[i][spot] == shingles, len(j))
            j = j[100 * both >= 80 * (size[i] + size[j] - both)]
        if len(j):
            others, first = np.unique(now[j], return_index=True)
            found += [(part[i], part[x]) for x in j[first]]
            now[np.isin(now, others)] = now[i]
    if found:
        a, b = np.array(found, np.int64).T
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _in_blocks(rows: DataFrame, group: str, details: DataFrame) -> DataFrame:
    """Pairs of components that link, from each ``group`` of ``rows`` (group, node, part).

    A group is joined with itself in pairs of blocks of bounded size.  Its
    largest component has blocks of its own, which are not joined with each
    other: a great family with a few strays costs no more than reading it.
    ``details`` holds what is compared, by node.
    """
    sizes = rows.groupBy(group, "part").agg(F.count("*").alias("texts"))
    largest = F.max(F.struct("texts", "part"))
    groups = keep(
        sizes.groupBy(group).agg(largest.alias("main"), F.sum("texts").alias("texts"), F.count("*").alias("parts")).filter("parts > 1")
        .select(group, F.col("main.part").alias("main"), F.ceil(F.col("main.texts") / _BLOCK_ROWS).cast("int").alias("own"),
                F.ceil((F.col("texts") - F.col("main.texts")) / _BLOCK_ROWS).cast("int").alias("rest")), "groups")
    in_main, spread = F.col("part") == F.col("main"), F.xxhash64("node")
    more = ["shingles"] if "shingles" in details.columns else []
    dealt = (
        rows.join(groups, group).join(details, "node")
        .withColumn("block", F.when(in_main, F.pmod(spread, F.col("own"))).otherwise(F.col("own") + F.pmod(spread, F.col("rest"))).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.when(in_main, F.col("own")).otherwise(0), F.col("own") + F.col("rest") - 1)))
        .select(group, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                "block", "part", "n_shingles", "nearest", *more)
    )
    return (dealt.repartition(group, "low", "high").sortWithinPartitions(group, "low", "high")
            .mapInArrow(_within_blocks, "a long, b long"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    ``component_id`` is the smallest doc_id that links reach, the row's own
    included.  Null, empty and wordless texts have no shingles and link with
    nothing; a text of fewer than five words is one shingle.  Repeated rows
    link as copies.  An empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = keep(texts.mapInArrow(
        _sketches, "doc_id long, n_shingles long, node long, regions array<long>, nearest binary"), "sketches")
    distinct = keep(
        sketches.filter("n_shingles > 0").groupBy("node", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), F.first("regions").alias("regions"), F.first("nearest").alias("nearest")), "nodes")

    send = docs.sparkSession.sparkContext.broadcast
    shared = keep(distinct.select("node", F.explode("regions").alias("region"))
                  .groupBy("region").agg(F.count("*").alias("texts"), F.min("node").alias("pivot")).filter("texts > 1").drop("texts"), "shared")
    chosen = distinct.select("node", "regions").mapInArrow(
        _choices(send(bitmap(shared, "region"))), "node long, band int, region long")
    members = keep(chosen.join(shared, "region"), "members")

    wanted = keep(distinct.join(members.select("node").distinct(), "node", "left_semi").drop("regions"), "wanted")
    sets = keep(
        texts.mapInArrow(_sets(send(bitmap(wanted, "doc_id"))), "node long, shingles binary")
        .join(wanted.select("node"), "node", "left_semi").dropDuplicates(["node"]), "sets")

    def with_both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
        one = table.select(F.col("node").alias("a"), F.col(column).alias("left"))
        two = table.select(F.col("node").alias("b"), F.col(column).alias("right"))
        return pairs.select("a", "b").join(one, "a").join(two, "b").select("a", "b", "left", "right")

    def verified(pairs: DataFrame) -> DataFrame:
        return with_both(pairs, sets, "shingles").mapInArrow(_verify, "a long, b long")

    stars = (
        members.filter("node <> pivot").groupBy("node").agg(F.sort_array(F.collect_set("pivot")).alias("pivots"))
        .select(F.col("node").alias("a"), F.explode(F.slice("pivots", 1, NEAR_PIVOTS)).alias("b")))
    likely = with_both(stars, wanted, "nearest").mapInArrow(_likely, "a long, b long")
    links = keep(verified(likely), "links")
    parts = connected_components(links)

    placed = keep(wanted.join(parts, "node", "left").withColumn("part", F.coalesce("label", "node"))
                  .select("node", "part", "n_shingles", "nearest"), "placed")
    details = placed.select("node", "n_shingles", "nearest")
    parted = members.select("region", "node").join(placed.select("node", "part"), "node")
    likely = _in_blocks(parted, "region", details)
    families = connected_components(likely).toDF("part", "family")
    family = keep(placed.select("node", "part").join(families, "part"), "family")
    more = connected_components(_in_blocks(family, "family", details.join(sets, "node"))).toDF("part", "label")
    final = placed.select("node", "part").join(more, "part", "left").select("node", F.coalesce("label", "part").alias("label"))

    named = sketches.select("doc_id", "n_shingles", "node").join(final, "node", "left").withColumn("label", F.coalesce("label", "node"))
    smallest = keep(named.filter("n_shingles > 0").groupBy("label").agg(F.min("doc_id").alias("component_id")), "components")
    return (
        named.join(smallest.withColumnRenamed("label", "part"), (F.col("label") == F.col("part")) & (F.col("n_shingles") > 0), "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )
