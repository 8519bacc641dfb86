"""How the tokens of two tokenizers lie over each other in a corpus.

Two tokens of a text are linked where their byte ranges overlap.  For each pair of
token ids the documents that link them are kept as bitmaps of a block of
documents: one for each binary digit of how often a document links the pair.
Joined by OR they are the pair's documents, and their counts weighted by digit are
its links.  The same bitmaps lead from a pair's total back to its documents, so
links are never written out one by one.
"""

from __future__ import annotations

import hashlib
import json

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm import pieces
from tideline.llm.tables import keep

_BLOCK_ROWS = 1 << 16
_BLOCK_CHARACTERS = 4 << 20
_SCORES = ("n_a", "n_b", "n_groups", "n_links")


def _byte_of_character() -> dict[str, int]:
    """The bytes behind the characters of byte-level vocabularies: printable ones stand for themselves."""
    plain = [b for b in range(256) if chr(b).isprintable() and b not in (32, 173)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


#: How byte-level vocabularies divide texts before they join bytes.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class Aligner:
    """Encodes texts with both tokenizers and lays the tokens over each other."""

    def __init__(self, byte_level_json: str, model: bytes):
        import tiktoken

        code, file = _byte_of_character(), json.loads(byte_level_json)
        special = {t["content"] for t in file["added_tokens"]}
        spelled = {bytes(map(code.__getitem__, t)): i for t, i in file["model"]["vocab"].items() if t not in special}
        merged = [spelled[bytes(code[c] for c in "".join(m) if c != " ")] for m in file["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("ids of the byte-level tokenizer must follow the order of its merges")
        self.encode_a = tiktoken.Encoding("a", pat_str=_WORDS, mergeable_ranks=spelled, special_tokens={}).encode_ordinary
        self.b = pieces.encoder(model)
        self.a_bytes = self._lengths({i: len(t) for t, i in spelled.items()})
        self.b_bytes = self._lengths({i: len(t.replace(pieces.SPACE, " ").encode()) for t, i in self.b.ids.items()}
                                     | dict.fromkeys(self.b.bytes.values(), 1))
        self.texts = [f"{i}{end}" for i in range(max(len(self.a_bytes), len(self.b_bytes))) for end in ",|;"]

    @staticmethod
    def _lengths(of: dict[int, int]) -> np.ndarray:
        out = np.zeros(max(of) + 1, np.int64)
        out[list(of)] = list(of.values())
        return out

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of both; none if the pieces would turn a character of the text into a space."""
        if not text or pieces.SPACE in text:
            return np.zeros(0, np.int32), np.zeros(0, np.int32)
        return np.array(self.encode_a(f" {text}"), np.int32), np.frombuffer(self.b.encode(text), np.int32)


class Block:
    """The aligned tokens of some texts, laid end to end.

    Between two neighbouring places where a token of either tokenizer ends lies
    one link: the overlap of the two tokens there.
    """

    def __init__(self, own: Aligner, texts: list[tuple[np.ndarray, np.ndarray]]):
        self.size, self.names = len(texts), own.texts
        self.a, self.b = (np.concatenate(ids) for ids in zip(*texts))
        self.n_a, self.n_b = (np.array([len(ids) for ids in column]) for column in zip(*texts))
        a_ends, b_ends = np.cumsum(own.a_bytes[self.a]), np.cumsum(own.b_bytes[self.b])
        ends = np.zeros(int(a_ends[-1]) + 1 if len(a_ends) else 1, np.uint8)
        ends[a_ends] = 1
        ends[b_ends] += 2
        ends = ends[ends > 0]
        self.ends_a, self.ends_b, self.ends_both = (ends & 1) > 0, ends > 1, ends == 3
        # the link at which each text's last token ends
        last = np.append(0, np.flatnonzero(self.ends_a) + 1)[np.cumsum(self.n_a)]
        self.n_links = np.diff(last, prepend=0)
        self.n_groups = np.diff(np.append(0, np.cumsum(self.ends_both))[last], prepend=0)

    def links(self) -> np.ndarray:
        """Each link as one number: its ids and its text."""
        a = self.a[np.cumsum(self.ends_a) - self.ends_a].astype(np.int64)
        b = self.b[np.cumsum(self.ends_b) - self.ends_b].astype(np.int64)
        return a << 40 | b << 16 | np.repeat(np.arange(self.size), self.n_links)

    def groups(self) -> list[str]:
        """The groups of each text, as ``a1,a2|b1;a3|b2,b3``."""
        group = np.cumsum(self.ends_both) - self.ends_both
        of_a, of_b = group[self.ends_a], group[self.ends_b]
        out = np.empty(len(of_a) + len(of_b), np.int64)
        # A's tokens come after B's of earlier groups, and B's after A's of the same group
        out[np.arange(len(of_a)) + np.searchsorted(of_b, of_a)] = self.a * 3 + self.ends_both[self.ends_a]
        out[np.arange(len(of_b)) + np.searchsorted(of_a, of_b, "right")] = self.b * 3 + 2 * self.ends_both[self.ends_b]
        ends = np.cumsum(self.n_a + self.n_b).tolist()
        return ["".join(map(self.names.__getitem__, out[i:j].tolist()))[:-1] for i, j in zip([0, *ends], ends)]


def pack(slots: np.ndarray, size: int) -> bytes:
    """A bitmap of ``size`` places: the places themselves or all bits, whichever is shorter, and which of these."""
    if len(slots) * 16 <= size:
        return slots.astype("<u2").tobytes() + b"\0"
    bits = np.zeros(size, bool)
    bits[slots] = True
    return np.packbits(bits).tobytes() + b"\1"


def unpack(bitmap: bytes) -> np.ndarray:
    if bitmap[-1]:
        return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)[:-1]))
    return np.frombuffer(bitmap, "<u2", len(bitmap) // 2)


def _postings(links: np.ndarray, size: int) -> list[pa.Array]:
    """For each pair of ids in a block: a, b, documents, links, digits and their bitmaps."""
    found, times = np.unique(links, return_counts=True)
    digits = [np.flatnonzero(times >> k & 1) for k in range(int(times.max(initial=0)).bit_length())]
    at = np.concatenate([*digits, np.zeros(0, np.int64)])
    # all bitmaps of a pair one after the other, by digit
    order = np.argsort((found[at] // _BLOCK_ROWS) * 64 + np.repeat(np.arange(len(digits)), [len(d) for d in digits]), kind="stable")
    digit = np.repeat(np.arange(len(digits)), [len(d) for d in digits])[order]
    pair, slot = found[at][order] // _BLOCK_ROWS, found[at][order] % _BLOCK_ROWS
    begins = np.flatnonzero(np.diff(pair * 64 + digit, prepend=-1))
    bitmaps = [pack(slot[i:j], size) for i, j in zip(begins.tolist(), [*begins[1:].tolist(), len(slot)])]
    own_pairs, first, docs = np.unique(found // _BLOCK_ROWS, return_index=True, return_counts=True)
    offsets = pa.array(np.append(np.searchsorted(pair[begins], own_pairs), len(begins)), pa.int32())
    return [pa.array(own_pairs >> 24, pa.int32()), pa.array(own_pairs & 0xFFFFFF, pa.int32()), pa.array(docs, pa.int64()),
            pa.array(np.add.reduceat(times, first) if len(first) else docs, pa.int64()),
            pa.ListArray.from_arrays(offsets, pa.array(digit[begins], pa.int32())),
            pa.ListArray.from_arrays(offsets, pa.array(bitmaps, pa.binary()))]


_POSTING = "a int, b int, docs long, links long, digits array<int>, bitmaps array<binary>"


def _aligned(docs: DataFrame, byte_level_json: str, model: bytes, digest: bool) -> DataFrame:
    """Rows of two kinds, told apart by whether ``doc`` or ``posting`` is null, written once.

    Blocks are numbered by the task that made them, so only the written rows fit together.
    """
    sent = docs.sparkSession.sparkContext.broadcast((byte_level_json, model))
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*others).alias("row"), F.col("text").cast("string").alias("text"))

    def run(batches):
        own, number = Aligner(*sent.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            first, texts = 0, batch.column(1)
            while first < len(texts):
                found, characters, last = [], 0, first
                while last < len(texts) and last - first < _BLOCK_ROWS and characters < _BLOCK_CHARACTERS:
                    text = texts[last].as_py() or ""
                    found.append(own.encode(text))
                    characters, last = characters + len(text), last + 1
                block = Block(own, found)
                groups = block.groups()
                if digest:
                    groups = [g and hashlib.sha256(g.encode()).hexdigest() for g in groups]
                yield _batch(number, batch.column(0).slice(first, block.size), [
                    pa.array(np.arange(block.size), pa.int32()), *[pa.array(getattr(block, n), pa.int64()) for n in _SCORES],
                    pa.array(groups, pa.string())])
                postings = _postings(block.links(), block.size)
                yield _batch(number, pa.nulls(len(postings[0]), batch.column(0).type), None, postings)
                number, first = number + 1, last

    def _batch(number, row, doc, posting=None):
        doc_type = pa.struct([("slot", pa.int32()), *[(n, pa.int64()) for n in _SCORES], ("groups", pa.string())])
        posting_type = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("docs", pa.int64()), ("links", pa.int64()),
                                  ("digits", pa.list_(pa.int32())), ("bitmaps", pa.list_(pa.binary()))])
        return pa.RecordBatch.from_arrays([
            pa.array(np.full(len(row), number)), row,
            pa.nulls(len(row), doc_type) if doc is None else pa.StructArray.from_arrays(doc, fields=list(doc_type)),
            pa.nulls(len(row), posting_type) if posting is None else pa.StructArray.from_arrays(posting, fields=list(posting_type)),
        ], ["block", "row", "doc", "posting"])

    doc = f"slot int, {', '.join(f'{n} long' for n in _SCORES)}, groups string"
    return keep(rows.mapInArrow(run, f"block long, row {rows.schema['row'].dataType.simpleString()}, doc struct<{doc}>, posting struct<{_POSTING}>"), "aligned")


def _score_block(postings: pa.Table) -> pa.Table:
    """Sums over the links of each document in a block."""
    best, total = np.zeros(_BLOCK_ROWS, np.int64), np.zeros(_BLOCK_ROWS, np.int64)
    columns = [postings.column(c).to_pylist() for c in ("digits", "bitmaps", "count", "is_best")]
    for digits, bitmaps, count, is_best in zip(*columns):
        for digit, bitmap in zip(digits, bitmaps):
            slots = unpack(bitmap)
            total[slots] += count << digit
            if is_best:
                best[slots] += 1 << digit
    slots = np.flatnonzero(total)
    return pa.table({"block": pa.array(np.full(len(slots), postings.column("block")[0].as_py())), "slot": pa.array(slots, pa.int32()),
                     "n_best": pa.array(best[slots]), "count_sum": pa.array(total[slots])})


def align_tokenizers(docs: DataFrame, byte_level_json: str, model: bytes, digest: bool = False) -> tuple[DataFrame, DataFrame]:
    """How each document's tokens are linked, and the pairs of ids with their counts.

    Tokenizer A is byte-level and encodes a space and the text; B is a
    SentencePiece model, which adds that space itself.  The documents come back
    with ``text`` replaced by: the tokens of each, the groups between places where
    both end one, the links, how many of these belong to their B id's most
    frequent pairs, the sum of the links' counts in the corpus, and the groups as
    ``a1,a2|b1;a3|b2,b3`` (with ``digest`` their SHA-256, which takes far less
    room).  Null and empty texts, and those that the tokens don't spell exactly,
    have no tokens.  Pairs have (a, b, docs, links).

    A block of documents holds four million characters, or a single longer text.
    """
    aligned = _aligned(docs, byte_level_json, model, digest)
    postings = aligned.filter("posting IS NOT NULL").select("block", "posting.*")
    pairs = keep(postings.groupBy("a", "b").agg(F.sum("docs").alias("docs"), F.sum("links").alias("links")), "pairs")
    most = pairs.groupBy("b").agg(F.max("links").alias("most"))
    scores = pairs.join(most, "b").select("a", "b", F.col("links").alias("count"), (F.col("links") == F.col("most")).alias("is_best"))
    # Pairs grow with the corpus, so they are never sent to every task.
    summed = (postings.select("block", "a", "b", "digits", "bitmaps").join(scores.hint("merge"), ["a", "b"]).drop("a", "b")
              .groupBy("block").applyInArrow(_score_block, "block long, slot int, n_best long, count_sum long"))
    found = (aligned.filter("doc IS NOT NULL").select("block", "doc.slot", "row", "doc").join(summed, ["block", "slot"], "left")
             .select("row.*", *[f"doc.{n}" for n in _SCORES], F.coalesce("n_best", F.lit(0)).alias("n_best"),
                     F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "doc.groups"))
    return found, pairs
