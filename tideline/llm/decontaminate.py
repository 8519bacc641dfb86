"""Find benchmark items inside documents.

Windows of an item's length slide over the document's words.  Each window and
each item has a 64-bit SimHash of its words.  Fingerprints are indexed in
``RADIUS + 1`` blocks of bits: two that differ in at most ``RADIUS`` bits agree
in one block at least, so the index misses none of them.  What it finds is then
verified: the weighted similarity of the five-word shingles must be 0.8.

Two word sequences at that similarity differ in about a seventh of their bits,
9.6 of 64 with a deviation of 2.9.  The radius lies more than four deviations
above.  Blocks are narrow at such a radius, so each item length has an index of
its own.

A window without any shingle of the benchmark has similarity 0 and is skipped,
and so is an item that has no shingle in common with the text.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm import words

LEAST_SIMILARITY = 0.8
RADIUS = 22
ITEMS_PER_INDEX = 20_000
_BITS = 64
_EDGES = np.linspace(0, _BITS, RADIUS + 2).astype(int)
_FILTER_BITS = 22


def _votes(hashes: np.ndarray) -> np.ndarray:
    """+1 or -1 for each bit of each word."""
    bits = np.unpackbits(hashes[:, None].view(np.uint8), axis=1, bitorder="little")
    return bits.astype(np.int32) * 2 - 1


def _fingerprints(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """SimHash of word ranges, from the running sums of the votes."""
    return np.packbits(running[ends] - running[starts] > 0, axis=1, bitorder="little").view(np.uint64)[:, 0]


def _running(hashes: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros((1, _BITS), np.int32), np.cumsum(_votes(hashes), axis=0, dtype=np.int32)])


def _block(fingerprints: np.ndarray, k: int) -> np.ndarray:
    low, high = int(_EDGES[k]), int(_EDGES[k + 1])
    return ((fingerprints >> np.uint64(low)) & np.uint64((1 << (high - low)) - 1)).astype(np.int64)


@dataclass
class ItemIndex:
    """Fingerprints, blocks and weighted shingles of one set of items."""

    ids: list
    sizes: np.ndarray
    sets: list
    weights: dict
    default_weight: float
    short: dict

    def __post_init__(self):
        self.shingles = np.unique(np.concatenate([np.zeros(0, np.uint64), *self.sets]))
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.shingles & np.uint64((1 << _FILTER_BITS) - 1)] = True
        self.owners: dict[int, list] = {}
        for item, own in enumerate(self.sets):
            for shingle in own.tolist():
                self.owners.setdefault(shingle, []).append(item)
        self.totals = np.array([sum(self.weights[int(s)] for s in own) for own in self.sets])

    def set_fingerprints(self, fingerprints: np.ndarray) -> None:
        self.fingerprints = fingerprints
        self.blocks = {}
        for size in np.unique(self.sizes).tolist():
            items = np.flatnonzero(self.sizes == size)
            self.blocks[size] = []
            for k in range(RADIUS + 1):
                values = _block(fingerprints[items], k)
                order = np.argsort(values, kind="stable")
                bounds = np.searchsorted(values[order], np.arange((1 << int(_EDGES[k + 1] - _EDGES[k])) + 1))
                self.blocks[size].append((items[order], bounds))

    def near(self, fingerprints: np.ndarray, size: int, likely: np.ndarray) -> np.ndarray:
        """(window, item) pairs within the radius, for the ``likely`` items (a mask) of ``size`` words."""
        found = []
        for k, (items, bounds) in enumerate(self.blocks[size]):
            value = _block(fingerprints, k)
            count = bounds[value + 1] - bounds[value]
            window = np.repeat(np.arange(len(value)), count)
            place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(bounds[value], count)
            item = items[place]
            right = likely[item]
            window, item = window[right], item[right]
            close = np.bitwise_count(fingerprints[window] ^ self.fingerprints[item]) <= RADIUS
            found.append(window[close] * len(self.ids) + item[close])
        pairs = np.unique(np.concatenate(found))
        return np.stack([pairs // len(self.ids), pairs % len(self.ids)], 1)

    def similarity(self, window: np.ndarray, item: int) -> float:
        own = self.sets[item]
        both = sum(self.weights[int(s)] for s in np.intersect1d(window, own, assume_unique=True))
        all_of_window = sum(self.weights.get(int(s), self.default_weight) for s in window)
        return both / (all_of_window + self.totals[item] - both)


def build_index(items: pa.Table) -> ItemIndex | None:
    """Index items (item_id, text); None if none has a word.

    A shingle weighs more the fewer items have it.  Items under five words are one
    sequence each.
    """
    ids, sizes, sets, prints, short = [], [], [], [], {}
    for batch in items.to_batches():
        for first, hashes, bounds in words.word_hashes(batch.column(1), plain=True):
            for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                if b - a >= words.SHINGLE_WORDS:
                    ids.append(batch.column(0)[first + i].as_py())
                    sizes.append(b - a)
                    sets.append(np.unique(words.shingles(hashes[a:b])))
                    prints.append(_fingerprints(_running(hashes[a:b]), np.array([0]), np.array([b - a]))[0])
                elif b > a:
                    short.setdefault(int(words.shingles(hashes[a:b])[0]), []).append(batch.column(0)[first + i].as_py())
    if not ids and not short:
        return None
    shingles, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets]), return_counts=True)
    weights = {int(s): 1 + math.log(len(ids) / c) for s, c in zip(shingles, counts, strict=True)}
    index = ItemIndex(ids, np.array(sizes, np.int64), sets, weights, 1 + math.log(max(len(ids), 1)), short)
    index.set_fingerprints(np.array(prints, np.uint64))
    return index


def _search(index: ItemIndex, hashes: np.ndarray, shingles: np.ndarray, hits: np.ndarray):
    """Best window for each item found in one document."""
    best = {}
    owners = np.unique([i for s in np.unique(shingles[hits]).tolist() for i in index.owners[s]])
    likely = np.zeros(len(index.ids), bool)
    likely[owners] = True
    first = int(max(hits[0] - index.sizes.max(), 0))
    last = int(min(hits[-1] + index.sizes.max() + words.SHINGLE_WORDS, len(hashes)))
    running = _running(hashes[first:last])
    for size in np.unique(index.sizes[owners]).tolist():
        length = min(size, len(hashes))
        reach = length - words.SHINGLE_WORDS
        near = np.zeros(len(hashes) + 1, np.int32)
        np.add.at(near, np.maximum(hits - reach, 0), 1)
        np.add.at(near, hits + 1, -1)
        starts = np.flatnonzero(np.cumsum(near)[: len(hashes) - length + 1] > 0)
        prints = _fingerprints(running, starts - first, starts - first + length)
        for window, item in index.near(prints, size, likely):
            start = int(starts[window])
            own = np.unique(shingles[start : start + length - words.SHINGLE_WORDS + 1])
            score = index.similarity(own, item)
            if score >= LEAST_SIMILARITY and score > best.get(item, (0.0,))[0]:
                best[item] = (score, start, length)
    return best


def find_items(spark: SparkSession, docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, similarity, first_word, n_words) for items found in ``docs``.

    One row, that of the most similar and then first window, for each document
    and item.  Upper and lower case are alike and punctuation doesn't
    count.  Null and empty texts contain nothing; a document somewhat shorter than
    the item can still match as a whole.  An item under five words is found where
    it is the whole text, since longer texts hold such phrases by chance.  Equal
    items are each reported.  Items are searched in sets of about
    ``ITEMS_PER_INDEX``, so what is sent to the tasks is bounded however many
    there are.
    """
    schema = "doc_id long, item_id long, similarity double, first_word int, n_words int"
    items = items.select(F.col("item_id").cast("long"), F.lower(F.col("text").cast("string")).alias("text"))
    texts = docs.select(F.col("doc_id").cast("long"), F.lower(F.col("text").cast("string")).alias("text"))
    sets = -(-items.count() // ITEMS_PER_INDEX) or 1
    found = None
    for k in range(sets):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(2 * sets)).isin(2 * k, 2 * k + 1)) if sets > 1 else items
        index = build_index(part.toArrow())
        if index is None:
            continue
        rows = texts.mapInArrow(_finder(spark.sparkContext.broadcast(index)), schema)
        found = rows if found is None else found.union(rows)
    return found if found is not None else spark.createDataFrame([], schema)


def _finder(shared):
    def find(batches):
        index = shared.value
        mask = np.uint64((1 << _FILTER_BITS) - 1)
        for batch in batches:
            out = []
            for first, hashes, bounds in words.word_hashes(batch.column(1), plain=True):
                lengths = np.diff(bounds)
                for i in np.flatnonzero((lengths > 0) & (lengths < words.SHINGLE_WORDS)) if index.short else ():
                    whole = int(words.shingles(hashes[bounds[i] : bounds[i + 1]])[0])
                    out += [(batch.column(0)[first + int(i)].as_py(), item, 1.0, 0, int(lengths[i])) for item in index.short.get(whole, ())]
                if len(hashes) < words.SHINGLE_WORDS:
                    continue
                shingles = words.shingles(hashes)
                likely = np.flatnonzero(index.filter[shingles & mask])
                likely = likely[np.isin(shingles[likely], index.shingles)]
                text = np.searchsorted(bounds, likely, "right") - 1
                inside = likely + words.SHINGLE_WORDS <= bounds[text + 1]
                likely, text = likely[inside], text[inside]
                for i in np.unique(text):
                    a, b = bounds[i], bounds[i + 1]
                    best = _search(index, hashes[a:b], shingles[a : b - words.SHINGLE_WORDS + 1], likely[text == i] - a)
                    doc = batch.column(0)[first + int(i)].as_py()
                    out += [(doc, index.ids[item], *found) for item, found in best.items()]
            columns = list(zip(*out, strict=True)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.int32(), pa.int32()), strict=True)],
                ["doc_id", "item_id", "similarity", "first_word", "n_words"])

    return find
