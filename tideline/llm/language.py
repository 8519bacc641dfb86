"""Language of texts, word by word, with a linear-chain conditional random field.

Each word's language depends on its spelling (prefixes, suffixes and n-grams
inside the word), on the word as a whole and on the languages around it.  The
forward-backward recursion gives each word's chances; a text's language is the
one with most words by these chances.

The field is trained on distinct labelled texts, about as many of each language
(``TEXTS_PER_LANGUAGE``), or all where there are fewer.  Stretches of
different texts are put one after the other, so it also learns how often a text
in several languages switches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm import characters, words
from tideline.llm.words import mix

#: Distinct texts in the training sample for each language, and characters taken from each.
TEXTS_PER_LANGUAGE = 1_000
SAMPLE_CHARS = 600
SAMPLE_STRETCHES = 6
UNDETERMINED = "und"
SLOTS = 1 << 18
SEQUENCE_WORDS = 48
SWITCH_EVERY = 16
#: Words that training and labelling work on at once; bounds their memory.
STEP_WORDS = 512 * SEQUENCE_WORDS
STEPS = 60
_SIZES = (1, 2, 3, 4, 5)
_BLOCK = 32


def _spellings(piece: characters.Piece) -> tuple[np.ndarray, np.ndarray]:
    """(slot, word): n-grams with word ends marked, and each word itself."""
    data, word, _ = characters.framed(piece, 1)
    values = mix(np.arange(256, dtype=np.uint64) + np.uint64(77))[data]
    slots, owners = [piece.hashes], [np.arange(len(piece.lengths))]
    gram = np.zeros(len(data), np.uint64)
    for n in range(1, max(_SIZES) + 1):
        gram = gram[: len(data) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + values[n - 1 :]
        whole = word[: len(gram)] == word[n - 1 :]
        if n in _SIZES:
            slots.append(mix(gram[whole]))
            owners.append(word[: len(gram)][whole])
    return (np.concatenate(slots) & np.uint64(SLOTS - 1)).astype(np.int32), np.concatenate(owners).astype(np.int32)


def _word_scores(slots: np.ndarray, owners: np.ndarray, n: int, weights: np.ndarray) -> np.ndarray:
    """Mean weight of each word's features, for each language."""
    count = np.maximum(np.bincount(owners, minlength=n), 1)
    return np.stack([np.bincount(owners, w[slots], n) / count for w in weights.T], 1)


def _normal(x: np.ndarray) -> np.ndarray:
    return x / x.sum(-1, keepdims=True)


def marginals(scores: np.ndarray, bounds: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Chance of each language for each word, by forward-backward.

    ``scores`` are log-potentials (words x languages), ``moves`` those of going
    from one language to the next.  All texts are worked on at once in blocks of
    words: first what each whole block does to a distribution, then the
    distributions between blocks, then the words inside.
    """
    n, k = scores.shape
    if not n:
        return np.zeros((0, k))
    counts = np.diff(bounds)
    blocks = -(-counts // _BLOCK)
    first = np.cumsum(blocks) - blocks
    text = np.repeat(np.arange(len(counts)), counts)
    inside = np.arange(n) - bounds[text]
    cell = (first[text] + inside // _BLOCK, inside % _BLOCK)
    local = np.ones((blocks.sum(), _BLOCK, k))
    local[cell] = np.exp(scores - scores.max(1, keepdims=True))
    real = np.zeros(local.shape[:2], bool)
    real[cell] = True
    go = np.exp(moves - moves.max())

    through = np.broadcast_to(np.eye(k), (len(local), k, k))
    for t in range(_BLOCK):
        on = real[:, t]
        stepped = (through[on] @ go) * local[on, t, None, :]
        through = through.copy() if t == 0 else through
        through[on] = stepped / stepped.sum((1, 2), keepdims=True)
    # such that the first word of a text, which nothing precedes, has no move
    begin = np.linalg.lstsq(go.T, np.ones(k), rcond=None)[0]
    enter, leave = np.tile(begin, (len(local), 1)), np.ones((len(local), k))
    for b in range(1, blocks.max(initial=0)):
        now = first[blocks > b] + b
        enter[now] = _normal(np.einsum("nk,nkj->nj", enter[now - 1], through[now - 1]))
        back = first[blocks > b] + blocks[blocks > b] - 1 - b
        leave[back] = _normal(np.einsum("nj,nkj->nk", leave[back + 1], through[back + 1]))
    ahead = np.empty_like(local)
    state = enter
    for t in range(_BLOCK):
        state = np.where(real[:, t, None], _normal((state @ go) * local[:, t]), state)
        ahead[:, t] = state
    behind, state = np.empty_like(local), leave
    for t in range(_BLOCK - 1, -1, -1):
        behind[:, t] = state
        state = np.where(real[:, t, None], _normal((state * local[:, t]) @ go.T), state)
    return _normal(ahead[cell] * behind[cell])


def train(texts: list[str], labels: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """(languages, feature weights, log-potentials of moves) by gradient steps."""
    languages = sorted(set(labels))
    if len(languages) < 2:
        return languages, np.zeros((SLOTS, len(languages)), np.float32), np.zeros((len(languages),) * 2)
    told = np.searchsorted(languages, labels)
    rng = np.random.default_rng(7)
    stretches = []
    for piece in characters.pieces(pa.array(texts)):
        for i, (a, b) in enumerate(zip(piece.bounds[:-1], piece.bounds[1:], strict=True)):
            stretches += [(piece.hashes[piece.which[c : min(c + SWITCH_EVERY, b)]], told[piece.first + i]) for c in range(a, b, SWITCH_EVERY)]
    vocabulary, spelled = {}, []
    for piece in characters.pieces(pa.array(texts)):
        slots, owners = _spellings(piece)
        new = np.array([h not in vocabulary for h in piece.hashes.tolist()], bool)
        place = np.cumsum(new) - 1 + len(vocabulary)
        vocabulary.update(zip(piece.hashes[new].tolist(), place[new].tolist(), strict=True))
        spelled.append((slots[new[owners]], place[owners[new[owners]]].astype(np.int32)))
    slots, owners = (np.concatenate(x) for x in zip(*spelled, strict=True))
    # half of the stretches stay with their text, half are shuffled
    order = np.arange(len(stretches))
    moved = rng.random(len(order)) < 0.5
    order[moved] = rng.permutation(order[moved])
    words = np.array([vocabulary[h] for i in order for h in stretches[i][0].tolist()])
    truth = np.concatenate([np.full(len(stretches[i][0]), stretches[i][1]) for i in order])
    n, k = len(vocabulary), len(languages)
    weights, moves = np.zeros((SLOTS, k), np.float32), np.zeros((k, k))
    seen_w, seen_m = np.full((SLOTS, k), 1e-8, np.float32), np.full((k, k), 1e-8)
    per_word = np.maximum(np.bincount(owners, minlength=n), 1)
    same = np.arange(1, len(words)) % SEQUENCE_WORDS != 0
    real_moves = np.zeros((k, k))
    np.add.at(real_moves, (truth[:-1][same], truth[1:][same]), 1)
    for _ in range(STEPS):
        scores = _word_scores(slots, owners, n, weights)
        expected, misses = np.zeros((k, k)), np.zeros((k, n))
        for a in range(0, len(words), STEP_WORDS):
            part = words[a : a + STEP_WORDS]
            chance = marginals(scores[part], np.append(np.arange(0, len(part), SEQUENCE_WORDS), len(part)), moves)
            # chance of each move, given both neighbours' chances
            pair = chance[:-1, :, None] * np.exp(moves)[None] * chance[1:, None, :]
            expected += (pair / pair.sum((1, 2), keepdims=True))[same[a : a + len(part) - 1]].sum(0)
            miss = -chance
            miss[np.arange(len(part)), truth[a : a + STEP_WORDS]] += 1
            for c in range(k):
                misses[c] += np.bincount(part, miss[:, c], n)
        for c in range(k):
            slope = np.bincount(slots, (misses[c] / per_word)[owners], SLOTS) - 1e-3 * weights[:, c]
            seen_w[:, c] += slope**2
            weights[:, c] += 1.0 * slope / np.sqrt(seen_w[:, c])
        slope = real_moves - expected
        seen_m += slope**2
        moves += 0.2 * slope / np.sqrt(seen_m)
    return languages, weights, moves


def spread_stretches(text: Column) -> Column:
    """About ``SAMPLE_CHARS`` characters from all over a text, without the words cut at their ends."""
    size, last = SAMPLE_CHARS // SAMPLE_STRETCHES, SAMPLE_STRETCHES - 1
    parts = []
    for i in range(SAMPLE_STRETCHES):
        part = text.substr(F.floor((F.length(text) - size) * i / last).cast("int") + 1, F.lit(size))
        part = F.regexp_replace(part, r"^\S+\s", "") if i > 0 else part
        parts.append(F.regexp_replace(part, r"\s\S+$", "") if i < last else part)
    return F.when(F.length(text) <= SAMPLE_CHARS, text).otherwise(F.concat_ws(" ", *parts))


def sample_texts(labelled: DataFrame) -> DataFrame:
    """(lang, order, text): the training sample of ``labelled`` (text, lang).

    However often a text is repeated, it counts once for each of its languages.
    """
    known = labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()).select(
        "lang", F.xxhash64("text").alias("order"), "text")
    sizes = known.select("lang", "order").distinct().groupBy(F.col("lang").alias("of")).agg(F.count("*").alias("texts"))
    # hashes are spread evenly, so those under a limit are the wanted share of texts
    within = (F.col("order") / 2.0**64 + 0.5) * F.col("texts") <= TEXTS_PER_LANGUAGE
    return (known.join(F.broadcast(sizes), F.col("lang") == F.col("of")).filter(within)
            .groupBy("lang", "order").agg(F.min("text").alias("text")))


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """(row, lang_pred, score) for every row of ``docs``, which ``row`` holds whole.

    Languages are learnt from ``labelled`` (text, lang).  ``score`` is the
    share of the text's words, by their chances, in the language found.  Texts
    that are null or have no letter are ``und`` with score 0, as is every text
    when nothing is labelled.
    """
    sample = (sample_texts(labelled).select("order", "lang", F.lower(spread_stretches(F.col("text"))).alias("text"))
              .toArrow().sort_by([("order", "ascending"), ("lang", "ascending")]))
    languages, weights, moves = train(sample["text"].to_pylist(), sample["lang"].to_pylist())
    row = F.struct("*").alias("row")
    if not languages:
        return docs.select(row, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    model = docs.sparkSession.sparkContext.broadcast((languages, weights, moves))

    def label(texts: pa.Array) -> pa.Array:
        languages, weights, moves = model.value
        best, share = [], []
        for piece in characters.pieces(texts):
            slots, owners = _spellings(piece)
            scores = _word_scores(slots, owners, len(piece.lengths), weights)
            for first, last in words._pieces(piece.bounds, STEP_WORDS):
                bounds = piece.bounds[first : last + 1] - piece.bounds[first]
                chance = marginals(scores[piece.which[piece.bounds[first] : piece.bounds[last]]], bounds, moves)
                running = np.concatenate([np.zeros((1, len(languages))), np.cumsum(chance, 0)])
                total = running[bounds[1:]] - running[bounds[:-1]]
                known = total.sum(1) > 0
                best += [languages[i] if ok else UNDETERMINED for i, ok in zip(total.argmax(1), known, strict=True)]
                share += np.where(known, total.max(1) / np.maximum(total.sum(1), 1e-9), 0.0).clip(0, 1).tolist()
        return pa.StructArray.from_arrays([pa.array(best, pa.string()), pa.array(share, pa.float64())], ["lang_pred", "score"])

    # Only texts go to Python; the rest of a row stays with Spark.  A filter on the
    # language must not run the model again, which Spark does for deterministic functions.
    found = F.arrow_udf(label, "lang_pred string, score double").asNondeterministic()
    text = F.col("text").cast("string")
    return (docs.select(row, found(F.when(text.rlike(r"\p{L}"), F.lower(text))).alias("found"))
            .select("row", "found.lang_pred", "found.score"))
