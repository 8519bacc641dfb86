"""Distinct words of texts and the byte n-grams inside them, for models of spelling."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tideline.llm import words

BEGIN, END = 1, 2


@dataclass
class Piece:
    """Some texts: word ``i`` is distinct word ``which[i]``; texts' words lie between ``bounds``."""

    first: int
    bounds: np.ndarray
    which: np.ndarray
    letters: np.ndarray  # bytes of the distinct words, one after the other
    lengths: np.ndarray
    hashes: np.ndarray


def pieces(texts: pa.Array):
    """The texts' words without punctuation; pass texts in lower case."""
    for first, data, starts, hashes, bounds in words.word_spans(texts, words._PLAIN):
        inside = words._PLAIN[data] != 0
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        last[starts[starts > 0] - 1] |= inside[starts[starts > 0] - 1]
        lengths = np.flatnonzero(last) + 1 - starts
        found, at, which = np.unique(hashes, return_index=True, return_inverse=True)
        sizes = lengths[at]
        ends = np.cumsum(sizes)
        places = np.repeat(starts[at] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)
        yield Piece(first, bounds, which, data[places], sizes, found)


def framed(piece: Piece, before: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words with ``before`` begin marks and an end mark: (bytes, word of each, place in its word)."""
    sizes = piece.lengths + before + 1
    ends = np.cumsum(sizes)
    word = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(word)) - np.repeat(ends - sizes, sizes)
    out = np.full(len(word), BEGIN, np.int64)
    out[ends - 1] = END
    out[(place >= before) & (place < before + np.repeat(piece.lengths, sizes))] = piece.letters
    return out, word, place
