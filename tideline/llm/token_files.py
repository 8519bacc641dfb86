"""Token ids as fixed-width bit-packed blocks that can be read at random.

A table of blocks is written as Parquet, so Spark commits it and any store
works.  A block holds whole documents in ascending order of id:

* ``part``, ``start``: the range partition, and the ids before the block in it,
* ``first_doc``, ``last_doc``: the smallest and largest doc_id, which Parquet's
  statistics use to skip blocks when one document is wanted,
* ``bits``: bits of each id, the fewest that hold the whole vocabulary,
* ``doc_ids``, ``ends``: the documents and where each ends, in tokens,
* ``payload``: the ids, packed without gaps, lowest bit first.

Id number ``i`` of a block is found at bit ``i * bits`` of its payload.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.encode import encoder

BLOCK_TOKENS = 1 << 18
BLOCK_SCHEMA = ("part int, start long, first_doc long, last_doc long, bits int, "
                "doc_ids array<long>, ends array<long>, payload binary")


def id_bits(vocabulary: int) -> int:
    """The fewest bits that hold every id below ``vocabulary``."""
    return max(int(vocabulary - 1).bit_length(), 1)


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids into ``bits`` bits each, lowest bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    planes = (ids.astype(np.uint32)[:, None] >> np.arange(bits, dtype=np.uint32)) & np.uint32(1)
    return np.packbits(planes.astype(np.uint8).ravel(), bitorder="little").tobytes()


def unpack(payload: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a packed block, as uint32."""
    if bits in (8, 16, 32):
        width = bits // 8
        return np.frombuffer(payload, f"<u{width}", stop - start, start * width).astype(np.uint32)
    low = start * bits
    raw = np.frombuffer(payload, np.uint8)[low // 8 : (stop * bits + 7) // 8]
    planes = np.unpackbits(raw, bitorder="little")[low % 8 :][: (stop - start) * bits]
    return planes.reshape(-1, bits).astype(np.uint32) @ (np.uint32(1) << np.arange(bits, dtype=np.uint32))


def write_tokens(spark: SparkSession, docs: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Encode ``docs`` (doc_id, text) whole and write the blocks to ``path``.

    Every document ends with ``end_id``; a null or empty text has only that.
    Rows of the same doc_id are neighbours; rows without doc_id come first.
    """
    from tokenizers import Tokenizer

    bits = id_bits(max(Tokenizer.from_str(tokenizer_json).get_vocab_size(), end_id + 1))
    model = spark.sparkContext.broadcast(tokenizer_json)

    def blocks(batches):
        from pyspark import TaskContext

        own, part, start = encoder(model.value), TaskContext.get().partitionId(), 0
        held, size = [], 0

        def block():
            ids = [i for i, _ in held]
            ends = np.cumsum([len(x) + 1 for _, x in held])
            flat = np.full(ends[-1], end_id, np.uint32)
            inside = np.ones(len(flat), bool)
            inside[ends - 1] = False
            flat[inside] = np.concatenate([x for _, x in held])
            known = [i for i in ids if i is not None]
            row = [part, start, min(known, default=None), max(known, default=None), bits, ids, ends, pack(flat, bits)]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], names)

        for batch in batches:
            ids = batch.column(0).to_pylist()
            for first, tokens, bounds in own.encode(batch.column(1)):
                for i in range(len(bounds) - 1):
                    held.append((ids[first + i], tokens[bounds[i] : bounds[i + 1]]))
                    size += len(held[-1][1]) + 1
                    if size >= BLOCK_TOKENS:
                        yield block()
                        held, size, start = [], 0, start + size
        if held:
            yield block()

    names = [x.split()[0] for x in BLOCK_SCHEMA.split(", ")]
    types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(),
             pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(blocks, BLOCK_SCHEMA)
     .write.option("compression", "none").parquet(path))


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks with ``offset``, the ids in all blocks before each.

    One number for each part comes to the driver: as many as tasks wrote.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    sizes = blocks.groupBy("part").agg(F.sum(F.element_at("ends", -1)).alias("size")).collect()
    bases, total = [], 0
    for part, size in sorted((r.part, r.size) for r in sizes):
        bases.append((part, total))
        total += size
    base = F.broadcast(spark.createDataFrame(bases, "part int, base long"))
    return blocks.join(base, "part").withColumn("offset", F.col("base") + F.col("start")).drop("base")


def digest_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read every document back: doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the ids before the document, ``n_tokens`` its own with the
    end id, ``ids_crc32`` is the checksum of its ids as little-endian uint32.
    """

    def digests(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.asarray(row["ends"], np.int64)
                starts = np.append(0, ends[:-1])
                ids = unpack(row["payload"], row["bits"], 0, int(ends[-1])).astype("<u4")
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["offset"]),
                     pa.array(ends - starts), pa.array(crc, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    blocks = read_blocks(spark, path).select("offset", "bits", "doc_ids", "ends", "payload")
    return blocks.mapInArrow(digests, "doc_id long, start long, n_tokens long, ids_crc32 long")


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[np.ndarray]:
    """The ids of one document (each of its rows), reading only its blocks."""
    found = (spark.read.schema(BLOCK_SCHEMA).parquet(path)
             .filter((F.col("first_doc") <= doc_id) & (F.col("last_doc") >= doc_id)))
    out = []
    for row in found.sort("part", "start").toLocalIterator():
        starts = [0, *row.ends]
        out += [unpack(bytes(row.payload), row.bits, starts[i], starts[i + 1])
                for i, d in enumerate(row.doc_ids) if d == doc_id]
    return out
