"""Encode whole texts with a tokenizer, each distinct word only once.

A tokenizer that splits at white space gives a text the ids of its words one
after the other.  Words recur, so a worker keeps the ids of those it has met
and looks them up by hash; the result is that of encoding the whole text.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from tideline.llm import words

_KEPT_WORDS = 4_000_000  # beyond it a worker forgets its words and starts again
_encoders: dict[int, "WordEncoder"] = {}


def read_tokenizer(path: str) -> str:
    """The tokenizer file's JSON, to be sent to the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encoder(json_text: str) -> "WordEncoder":
    """This worker's encoder for a tokenizer."""
    key = hash(json_text)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(json_text)
    return _encoders[key]


class WordEncoder:
    def __init__(self, json_text: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(json_text)
        self.special = sorted(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.place = np.zeros(0, np.int64)
        self.starts = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, data: np.ndarray, starts: np.ndarray, hashes: np.ndarray, first: np.ndarray) -> None:
        """Encode the words whose hashes are new; ``first`` is one place of each."""
        raw, ends = data.tobytes(), np.append(starts[1:], len(data))
        new = self._encode([raw[a:b].strip(b" \t\n\v\f\r").decode("utf-8") for a, b in
                            zip(starts[first].tolist(), ends[first].tolist(), strict=True)])
        lengths = np.fromiter(map(len, new), np.int64, len(new))
        place = len(self.starts) - 1 + np.arange(len(new))
        self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(lengths))
        self.ids = np.append(self.ids, np.concatenate([np.asarray(x, np.uint32) for x in new]))
        at = np.searchsorted(self.known, hashes)
        self.known, self.place = np.insert(self.known, at, hashes), np.insert(self.place, at, place)

    def encode(self, texts: pa.Array, ids: bool = True):
        """Yield (first text, ids, bounds) for pieces of the texts.

        ``ids[bounds[i]:bounds[i + 1]]`` are those of text ``first + i``.
        Without ``ids`` only the bounds are worked out.
        """
        for first, data, starts, hashes, bounds in words.word_spans(texts):
            found, at, back = np.unique(hashes, return_index=True, return_inverse=True)
            if len(self.known) > _KEPT_WORDS:
                self._forget()
            spot = np.searchsorted(self.known, found)
            new = np.ones(len(found), bool)
            inside = spot < len(self.known)
            new[inside] = self.known[spot[inside]] != found[inside]
            if new.any():
                self._learn(data, starts, found[new], at[new])
            place = self.place[np.searchsorted(self.known, found)][back]
            begin = self.starts[place]
            lengths = self.starts[place + 1] - begin if len(place) else begin
            ends = np.append(0, np.cumsum(lengths))
            out = self.ids[np.repeat(begin - ends[:-1], lengths) + np.arange(ends[-1])] if ids else None
            yield first, *self._with_special(texts, first, data, bounds, out, ends[bounds])

    def _with_special(self, texts, first, data, bounds, out, ends):
        """Texts that spell a special token are encoded whole: case matters there."""
        raw = data.tobytes()
        if not any(s.encode() in raw for s in self.special):
            return out, ends
        parts, lengths = [], []
        for i in range(len(bounds) - 1):
            text = texts[first + i].as_py() or ""
            if any(s in text for s in self.special):
                own = np.asarray(self._encode([text])[0], np.uint32)
                lengths.append(len(own))
            else:
                own = out[ends[i] : ends[i + 1]] if out is not None else None
                lengths.append(int(ends[i + 1] - ends[i]))
            parts.append(own)
        return (None if out is None else np.concatenate(parts)), np.append(0, np.cumsum(lengths))
