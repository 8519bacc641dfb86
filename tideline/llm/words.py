"""Words and word shingles of whole texts, as numpy arrays inside a task.

A word is a run of bytes other than space and tab to carriage return, with A-Z
in lower case; other letters stay as they are.  Words are handled by 64-bit
hashes that are the same in every process.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
_PRIME = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_PIECE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_values() -> np.ndarray:
    """A value for each byte of a word: 0 for white space, that of a-z for A-Z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * _PRIME) | np.uint64(1)
    values[65:91] = values[97:123]
    values[[9, 10, 11, 12, 13, 32]] = 0
    return values


_BYTES = byte_values()
#: ASCII punctuation separates words too, so "end," and "end" are alike.
_PLAIN = np.where([chr(b).isalnum() or b > 127 for b in range(256)], _BYTES, np.uint64(0))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _grown(name: str, step: np.uint64, size: int) -> np.ndarray:
    if len(_powers[name]) < size:
        steps = np.full(max(size, _PIECE_BYTES), step)
        steps[0] = 1
        _powers[name] = np.multiply.accumulate(steps)
    return _powers[name]


def _pieces(offsets: np.ndarray, size: int = _PIECE_BYTES):
    """Ranges of texts of ``size`` together (about a megabyte), one text at least."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def word_hashes(texts: pa.Array, plain: bool = False):
    """Yield (first text, word hashes, bounds) for pieces of the texts.

    ``bounds[i]`` to ``bounds[i + 1]`` are the words of text ``first + i``.
    Null and empty texts have no words.  ``plain`` words end at ASCII
    punctuation as well.
    """
    for first, _, _, hashes, bounds in word_spans(texts, _PLAIN if plain else _BYTES):
        yield first, hashes, bounds


def word_spans(texts: pa.Array, table: np.ndarray = _BYTES):
    """As ``word_hashes``, with the piece's bytes and where each word starts."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    for first, last in _pieces(offsets):
        ends = offsets[first : last + 1] - offsets[first]
        values = table[data[offsets[first] : offsets[last]]]
        inside = values != 0
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        cuts = ends[:-1][ends[:-1] < len(values)]
        begins[cuts] = inside[cuts]
        starts = np.flatnonzero(begins)
        bounds = np.searchsorted(starts, ends)
        if len(starts):
            values *= _grown("up", _PRIME, len(values))[: len(values)]
            hashes = np.add.reduceat(values, starts) * _grown("down", _INVERSE, len(values))[starts]
        else:
            hashes = np.zeros(0, np.uint64)
        yield first, data[offsets[first] : offsets[last]], starts, mix(hashes), bounds


def shingles(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of the word sequences of ``size``; a shorter text is one sequence."""
    if not len(words):
        return words
    n = max(len(words) - size + 1, 1)
    total = np.zeros(n, np.uint64)
    for k in range(min(size, len(words))):
        total = total * _PRIME + words[k : k + n]
    return mix(total + np.uint64(min(size, len(words))))
