"""Byte-pair pieces of a SentencePiece model, found prefix by prefix.

Byte-pair encoding joins the neighbours with the best score first, the leftmost
of equals.  It gives each prefix of a text one last token: the only one that can
follow the last token of the prefix before it, where two tokens can be neighbours
if encoding their joined text gives these two again.  So a single run over the
text, with an automaton that names the pieces ending at each character, fills a
table of last tokens, and the encoding is read off backwards.

No piece goes from one word into the white space after it.  Texts are therefore
cut there, and a worker encodes each distinct stretch once.
"""

from __future__ import annotations

import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACE = "\u2581"
_KEPT = 250_000  # stretches that a worker keeps, and as many older ones
_KEPT_PAIRS = 1_000_000  # tokens tested as neighbours that it keeps
_OUT = 4 << 20  # bytes of ids or text in a batch that a task hands on
_NEVER = float("inf")


def read_model(path: str) -> bytes:
    """The model file, to be sent to the tasks."""
    with open(path, "rb") as f:
        return f.read()


def library(model: bytes):
    """The sentencepiece library's own reader of a model."""
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model)


class Lookup(dict):
    """A dict that works out what it lacks."""

    def __init__(self, work_out):
        super().__init__()
        self.work_out = work_out

    def __missing__(self, key):
        self[key] = found = self.work_out(key)
        return found


class PieceEncoder(dict):
    """Stretches of text and their ids, as bytes of int32; one that is missing is encoded.

    ``cut`` divides a text into such stretches.
    """

    def __init__(self, model: bytes):
        import ahocorasick

        super().__init__()
        self.model = library(model)
        every = range(self.model.vocab_size())
        special = {i for i in every if self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i)}
        self.bytes = {int(self.model.id_to_piece(i)[3:5], 16): i for i in special if self.model.is_byte(i)}
        if len(self.bytes) < 256 or any(map(self.model.is_unused, every)):
            raise ValueError("the model must have all byte pieces and no unused ones")
        self.ids = {self.model.id_to_piece(i): i for i in every if i not in special}
        self.rank = {piece: -self.model.get_score(i) for piece, i in self.ids.items()}
        #: Ids of a token from its end; one that is no piece consists of byte pieces.
        self.numbers = Lookup(lambda token: [self.bytes[b] for b in reversed(token.encode())])
        self.numbers.update((piece, [i]) for piece, i in self.ids.items())
        self.merges = Lookup(self._merges)
        self.fits, self.tested = Lookup(lambda one: Lookup(lambda two: self._can_follow(one, two))), 0
        self.older: dict[str, bytes] = {}
        self.cut = self._cutter()
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            if self.merges[piece][0][-1][1] == piece:  # else no text is ever encoded so
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()

    def _cutter(self):
        """Finds stretches that end where white space follows a word, unless a piece spans that."""
        spans = {b for p in self.ids for a, b in zip(p, p[1:]) if a not in f" \n\t\r{SPACE}"}
        ends = "".join(c for c in " \n\t" if c.replace(" ", SPACE) not in spans)
        if not ends:
            return lambda text: [text]
        gap, word = rf"[\s{SPACE}]", rf"[^\s{SPACE}]"
        find = re.compile(f"{gap}*{word}*(?:(?![{ends}]){gap}+{word}*)*").findall
        return lambda text: find(text)[:-1]

    def _merges(self, piece: str) -> tuple[list, list]:
        """How a piece is joined from characters: the rank of each merge, with the first and the last part until then."""
        parts, first, last = list(piece), [], []
        while not first or first[-1][0] < _NEVER:
            ranks = [self.rank.get(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
            best = min(ranks, default=_NEVER)
            first.append((best, parts[0]))
            last.append((best, parts[-1]))
            if best < _NEVER:
                at = ranks.index(best)
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return first, last

    def _can_follow(self, one: str, two: str) -> bool:
        """Whether two tokens stay apart: at no time is joining their inner ends the best merge."""
        self.tested += 1
        if self.tested % _KEPT_PAIRS == 0:
            self.fits.clear()
        left, right = iter(self.merges[one][1]), iter(self.merges[two][0])
        (next_left, a), (next_right, b) = next(left), next(right)
        while True:
            across = self.rank.get(a + b, _NEVER)
            if across < next_left and across <= next_right:  # of equals the leftmost comes first
                return False
            if next_left == next_right == _NEVER:
                return True
            if next_left <= next_right:
                next_left, a = next(left)
            else:
                next_right, b = next(right)

    def _encode(self, text: str) -> bytes:
        last: list = [None] * len(text)  # the last token of each prefix, if it is longer than a character
        fits = self.fits
        for end, piece in self.automaton.iter(text):
            if last[end] is None:
                before = end - len(piece)
                if before < 0 or fits[last[before] or text[before]][piece]:
                    last[end] = piece
        out, end = [], len(text)
        while end:
            piece = last[end - 1] or text[end - 1]
            out += self.numbers[piece]
            end -= len(piece)
        return array("i", reversed(out)).tobytes()

    def __missing__(self, stretch: str) -> bytes:
        found = self.older.get(stretch)
        if found is None:
            found = self._encode(stretch.replace(" ", SPACE))
        if len(self) >= _KEPT:
            self.older = dict(self)
            self.clear()
        self[stretch] = found
        return found

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; null and empty texts have none."""
        return b"".join(map(self.__getitem__, self.cut(f" {text}"))) if text else b""


_encoders: dict[bytes, PieceEncoder] = {}


def encoder(model: bytes) -> PieceEncoder:
    """This worker's encoder for a model."""
    if model not in _encoders:
        _encoders.clear()
        _encoders[model] = PieceEncoder(model)
    return _encoders[model]


def _replace(rows: DataFrame, old: str, new: T.StructField, convert) -> DataFrame:
    """``rows`` with column ``old`` replaced by ``new``; ``convert`` yields arrays for successive rows of a batch."""
    others = [c for c in rows.columns if c not in (old, new.name)]
    schema = T.StructType([*rows.select(*[F.col(f"`{c}`") for c in others]).schema, new])

    def run(batches):
        for batch in batches:
            at = 0
            for values in convert(batch.column(len(others))):
                kept = batch.slice(at, len(values)).columns[:-1]
                yield pa.RecordBatch.from_arrays([*kept, values], schema.names)
                at += len(values)

    return rows.select(*[F.col(f"`{c}`") for c in others], F.col(f"`{old}`")).mapInArrow(run, schema)


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with ``ids`` instead of ``text``: those that the sentencepiece library gives the whole text.

    The model must leave characters as they are and add a space in front.  Null
    and empty texts have no ids.  Other columns stay, but for one named ``ids``.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def convert(texts):
        own, found, size = encoder(sent.value), [], 0

        def lists() -> pa.Array:
            ends = np.cumsum([0, *map(len, found)]) // 4
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))

        for text in texts:
            found.append(own.encode(text.as_py()))
            size += len(found[-1])
            if size > _OUT:
                yield lists()
                found, size = [], 0
        if found:
            yield lists()

    return _replace(docs, "text", T.StructField("ids", T.ArrayType(T.IntegerType())), convert)


def decode_texts(tokens: DataFrame, model: bytes) -> DataFrame:
    """``tokens`` with ``text`` instead of ``ids``; no ids (or null) give an empty text."""
    sent = tokens.sparkSession.sparkContext.broadcast(model)

    def convert(lists):
        decode = library(sent.value).decode
        texts, size = [], 0
        ids, ends = lists.flatten().to_numpy(), np.cumsum(pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False))
        for begin, end in zip([0, *ends[:-1].tolist()], ends.tolist()):
            texts.append(decode(ids[begin:end].tolist()) if end > begin else "")
            size += len(texts[-1])
            if size > _OUT:
                yield pa.array(texts, pa.string())
                texts, size = [], 0
        if texts:
            yield pa.array(texts, pa.string())

    return _replace(tokens, "ids", T.StructField("text", T.StringType()), convert)
