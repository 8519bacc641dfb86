"""Near-duplicate vectors: an epsilon grid order join.

Unit vectors with cosine c are sqrt(2 - 2c) apart, so a cosine bound is a
radius epsilon.  Vectors are sorted by their cells of width epsilon on the
leading principal dimensions and cut into intervals of that order.  Pairs of
intervals are joined recursively: a pair whose bounding boxes are further apart
than epsilon is dropped with all that lies in it, any other is split, down to
single blocks.  Only then are vectors compared, in double precision.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.llm.components import connected_components
from tideline.llm.tables import keep

LEAST_COSINE = 0.9
AXES = 16
BLOCK_ROWS = 2048
_FAN = 4
#: Rounding in the principal coordinates must never drop a pair.
_SLACK = 1e-6


def _matrix(column: pa.ListArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the vectors of ``width`` that are finite and not zero, and these at unit length."""
    places = np.flatnonzero(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False) == width)
    # a null component becomes NaN
    x = column.take(pa.array(places)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    most = np.abs(x).max(1, initial=0)
    fit = np.isfinite(most) & (most > 0)
    return places[fit], _units(x[fit])


def _units(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def _unpacked(values: bytes, kind: str, rows: int) -> np.ndarray:
    """Packed vectors at unit length."""
    return _units(np.frombuffer(values, kind).astype(np.float64).reshape(rows, -1))


def _principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """The leading axes from the second moments of all vectors of ``width``."""

    def moments(batches):
        total = np.zeros((width, width))
        for batch in batches:
            x = _matrix(batch.column(0), width)[1]
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(total.tolist(), pa.list_(pa.float64()))], ["row", "sums"])

    sums = (vectors.mapInArrow(moments, "row long, sums array<double>")
            .groupBy("row").agg(*[F.sum(F.col("sums")[k]).alias(f"s{k}") for k in range(width)]).sort("row").collect())
    values, axes = np.linalg.eigh(np.array([r[1:] for r in sums], float))
    return axes[:, ::-1][:, :AXES]


def _blocks(ordered: DataFrame, axes: np.ndarray, kind: str) -> DataFrame:
    """Blocks of the sorted order with their bounding boxes on the axes."""

    def cut(batches):
        from pyspark import TaskContext

        part, number, held, size = TaskContext.get().partitionId(), 0, [], 0

        def block(rows: pa.Table):
            vectors = b"".join(rows.column(2).to_pylist())
            x = _unpacked(vectors, kind, len(rows)) @ axes
            values = [part, number, rows.column(0).to_pylist(), rows.column(1).to_pylist(), vectors, x.min(0).tolist(), x.max(0).tolist()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types, strict=True)], names)

        for batch in batches:
            held.append(pa.Table.from_batches([batch]))
            size += len(batch)
            while size >= BLOCK_ROWS:
                table = pa.concat_tables(held)
                yield block(table.slice(0, BLOCK_ROWS))
                held, size, number = [table.slice(BLOCK_ROWS)], size - BLOCK_ROWS, number + 1
        if size:
            yield block(pa.concat_tables(held))

    names = ["part", "number", "nodes", "copies", "vectors", "least", "most"]
    types = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.float64()), pa.list_(pa.float64())]
    return ordered.mapInArrow(
        cut, "part int, number int, nodes array<long>, copies array<long>, vectors binary, least array<double>, most array<double>")


def _near(radius: float):
    gap = F.zip_with(F.zip_with("a_least", "b_most", lambda x, y: x - y), F.zip_with("b_least", "a_most", lambda x, y: x - y),
                     lambda x, y: F.greatest(x, y, F.lit(0.0)))
    return F.aggregate(gap, F.lit(0.0), lambda s, g: s + g * g) <= radius * radius + _SLACK


def _block_pairs(boxes: DataFrame, count: int, radius: float) -> DataFrame:
    """Pairs (a, b), a <= b, of blocks that may hold neighbours."""
    levels = [boxes.select("place", "least", "most")]
    size = count
    while size > 1:
        corner = lambda fold, c: F.array(*[fold(F.get(c, F.lit(k))) for k in range(AXES)]).alias(c)
        levels.append(keep(
            levels[-1].withColumn("place", F.floor(F.col("place") / _FAN)).withColumn("axes", F.size("least"))
            .groupBy("place").agg(corner(F.min, "least"), corner(F.max, "most"))
            .select("place", F.filter("least", lambda x: x.isNotNull()).alias("least"), F.filter("most", lambda x: x.isNotNull()).alias("most")),
            "intervals"))
        size = -(-size // _FAN)
    pairs = levels[-1].select(F.col("place").alias("a"), F.col("place").alias("b"))
    for boxes in reversed(levels[:-1]):
        inside = F.array(*map(F.lit, range(_FAN)))
        one = boxes.select(F.col("place").alias("a"), F.col("least").alias("a_least"), F.col("most").alias("a_most"))
        two = boxes.select(F.col("place").alias("b"), F.col("least").alias("b_least"), F.col("most").alias("b_most"))
        pairs = keep(
            pairs.withColumn("x", F.explode(inside)).withColumn("y", F.explode(inside))
            .select((F.col("a") * _FAN + F.col("x")).alias("a"), (F.col("b") * _FAN + F.col("y")).alias("b")).filter("a <= b")
            .join(one, "a").join(two, "b").filter(_near(radius)).select("a", "b"), "pairs")
    return pairs


def _join_blocks(least: float, kind: str):
    """Link counts and the joined vectors of each block pair."""

    def join(batches):
        for batch in batches:
            for place in range(len(batch)):
                row = batch.slice(place, 1).to_pylist()[0]
                a, b = (np.array(row[k], np.int64) for k in ("nodes", "other_nodes"))
                x, y = _unpacked(row["vectors"], kind, len(a)), _unpacked(row["other_vectors"], kind, len(b))
                # Single precision, with room for its rounding, finds the candidates that double precision decides.
                near, rough_x, rough_y = least - 2e-7 * (x.shape[1] + 8), x.astype(np.float32), y.astype(np.float32).T
                hits = []
                for i in range(0, len(a), 256):
                    r, c = np.nonzero(rough_x[i : i + 256] @ rough_y >= near)
                    r += i
                    linked = np.concatenate([np.einsum("ij,ij->i", x[r[k : k + 65536]], y[c[k : k + 65536]]) >= least
                                             for k in range(0, len(r) + 1, 65536)])
                    hits.append((r[linked], c[linked]))
                r, c = (np.concatenate(h) for h in zip(*hits, strict=True))
                same = row["a"] == row["b"]
                r, c = (r[a[r] != b[c]], c[a[r] != b[c]]) if same else (r, c)
                if not len(r):
                    continue
                copies, other = np.array(row["copies"]), np.array(row["other_copies"])
                links = np.bincount(r, other[c], len(a)).astype(np.int64)
                back = np.bincount(c, copies[r], len(b)).astype(np.int64)
                # the smallest vector that each reaches inside this pair of blocks
                label, label_b = a.copy(), b.copy()
                while True:
                    old, old_b = label.copy(), label_b.copy()
                    np.minimum.at(label, r, label_b[c])
                    np.minimum.at(label_b, c, label[r])
                    if (old == label).all() and (old_b == label_b).all():
                        break
                nodes, labels, counts = a[links > 0], label[links > 0], links[links > 0]
                if not same:
                    nodes, labels, counts = (np.append(u, v[back > 0]) for u, v in ((nodes, b), (labels, label_b), (counts, back)))
                yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(labels), pa.array(counts)], ["a", "b", "links"])

    return join


def linked_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors``.

    Vectors (vec_id, embedding) link when their cosine is ``least_cosine`` or
    more.  ``component_id`` is the smallest vec_id that links reach.  Vectors
    that are null, empty, zero or hold null or non-finite numbers link with
    nothing, and none links with one of another width.  Equal vectors are
    compared once and counted as often as they occur.  An empty table gives no
    rows.
    """

    # Vectors travel as packed numbers of their own precision.
    number = "float" if isinstance(vectors.schema["embedding"].dataType.elementType, T.FloatType) else "double"
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{number}>"))
    found = None
    for width in sorted(r.width for r in rows.select(F.size("embedding").alias("width")).filter("width > 0").distinct().collect()):
        part = _links_of_width(rows.filter(F.size("embedding") == width), width, least_cosine, "f4" if number == "float" else "f8")
        found = part if found is None else found.union(part)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = keep(found, "found")
    labels = connected_components(found.select("a", "b"))
    counts = found.groupBy("a").agg(F.sum("links").alias("links"))
    keys = keep(rows.mapInArrow(_keyed(None), "vec_id long, key binary"), "keys")
    distinct = keys.filter("key is not null").groupBy("key").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    nodes = keep(
        distinct.join(counts, F.col("node") == F.col("a"), "left")
        .join(labels.withColumnRenamed("node", "id"), F.col("node") == F.col("id"), "left")
        .select("key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("label", "node").alias("component_id")),
        "nodes")
    component = F.coalesce("component_id", "vec_id")
    return keys.join(nodes, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def _keyed(kind: str | None):
    """Name each vector by a hash of its direction, null if it links with nothing; with ``kind``, pack it too."""

    def key(batches):
        for batch in batches:
            column = batch.column(1)
            keys: list = [None] * len(batch)
            packed: list = [None] * len(batch)
            for width in np.unique(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)):
                if not width:
                    continue
                places, units = _matrix(column, width)
                # adding zero turns -0.0 into 0.0
                for i, u in zip(places, units + 0.0, strict=True):
                    keys[i] = hashlib.blake2b(u.tobytes(), digest_size=16).digest()
                if kind:
                    x = column.take(pa.array(places)).flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(-1, width)
                    for i, v in zip(places, x, strict=True):
                        packed[i] = v.tobytes()
            columns = [batch.column(0), pa.array(keys, pa.binary())] + ([pa.array(packed, pa.binary())] if kind else [])
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "key", "vector"][: len(columns)])

    return key


def _links_of_width(rows: DataFrame, width: int, least: float, kind: str) -> DataFrame:
    radius = max(float(np.sqrt(max(2 - 2 * least, 0))), 1e-3)
    axes = _principal_axes(rows.select("embedding"), width)

    def cells(batches):
        for batch in batches:
            if len(batch):
                x = _unpacked(b"".join(batch.column(2).to_pylist()), kind, len(batch)) @ axes
                # unsigned and with the high byte first, so that bytes sort as the cells do
                cell = (np.floor(x / radius) + 2**15).astype(">u2")
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([c.tobytes() for c in cell], pa.binary())],
                                                 ["node", "copies", "vector", "cell"])

    distinct = (rows.mapInArrow(_keyed(kind), "vec_id long, key binary, vector binary").filter("key is not null").groupBy("key")
                .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("vector").alias("vector")))
    ordered = (distinct.select("node", "copies", "vector").mapInArrow(cells, "node long, copies long, vector binary, cell binary")
               .repartitionByRange("cell", "node").sortWithinPartitions("cell", "node").select("node", "copies", "vector"))
    blocks = keep(_blocks(ordered, axes, kind), "blocks")
    # only the number of blocks of each part comes to the driver
    base, count = {}, 0
    for part, n in sorted(map(tuple, blocks.groupBy("part").count().collect())):
        base[part], count = count, count + n
    if not count:
        return rows.sparkSession.createDataFrame([], "a long, b long, links long")
    starts = F.create_map(*[F.lit(v) for item in base.items() for v in item])
    placed = blocks.withColumn("place", (starts[F.col("part")] + F.col("number")).cast("long"))
    pairs = _block_pairs(keep(placed.select("place", "least", "most"), "boxes"), count, radius)
    # Each pair is put under one of its two blocks, by turns, so that all have about as many.
    turned = (F.col("a") + F.col("b")) % 2 == 1
    partners = keep(pairs.select(F.when(turned, F.col("b")).otherwise(F.col("a")).alias("a"), F.when(turned, F.col("a")).otherwise(F.col("b")).alias("b"))
                    .groupBy("a").agg(F.collect_list("b").alias("partners")), "partners")
    body = placed.select("place", "nodes", "copies", "vectors")
    other = body.select(F.col("place").alias("b"), *[F.col(c).alias(f"other_{c}") for c in ("nodes", "copies", "vectors")])
    # A block has many partners.  Sending it to each would move data that grows with the square of the table,
    # so tasks read the blocks where they are stored.
    return (body.withColumnRenamed("place", "a").join(partners, "a").join(other.hint("shuffle_replicate_nl"), F.array_contains("partners", F.col("b")))
            .drop("partners").mapInArrow(_join_blocks(least, kind), "a long, b long, links long"))
