"""Phrases whose words occur together more often than chance explains.

Toivonen's method finds every phrase of up to five words that occurs often
enough.  A sample proposes phrases.  A pass over all documents counts them and
their negative border exactly: the phrases not proposed whose two longest parts
are.  If one of the border turns out to be frequent, a second pass counts every
phrase that may be frequent because of it.  So the sample decides whether that
pass is needed, never what is found.

Phrases are counted by 64-bit hash and language; texts are only looked up for
phrases that are frequent.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.llm import bitmaps, words
from tideline.llm.tables import keep

LONGEST = 5
NO_LANGUAGE = "und"
#: Share of the documents that proposes phrases.
SAMPLE = 0.125
_BREAK_BYTES = b".,;:!?\n\v\f\r"
_BREAKS = np.isin(np.arange(256), list(_BREAK_BYTES))
#: Bytes of words, with A-Z as a-z; breaks, space and tab have none.
_WORDS = np.where(_BREAKS, np.uint64(0), words.byte_values())
_STEP = np.uint64(0x9E3779B97F4A7C15)
_LENGTH = np.uint64(7)
_SHARE = 16  # one in so many occurrences of a phrase is looked at first for its text
_HELD = 1 << 22  # hashes that a task holds before it hands on their counts


class Grams:
    """The phrases of some texts: ``hashes[k][i]`` is that of ``k`` words from word ``i`` on.

    It holds the language too, and ``k`` in its last three bits.  ``whole[k][i]`` tells whether those words lie in
    one piece of one text.
    """

    def __init__(self, data, starts, hashes, bounds, languages):
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        piece = np.cumsum(_BREAKS[data])[starts] + text
        self.text, self.hashes, self.whole = text, [words.mix(languages[text]) & ~_LENGTH], [np.ones(len(text), bool)]
        for k in range(1, LONGEST + 1):
            n = max(len(text) - k + 1, 0)
            mixed = words.mix(self.hashes[-1][:n] * _STEP + hashes[k - 1 : k - 1 + n])
            self.hashes.append(mixed & ~_LENGTH | np.uint64(k))
            self.whole.append(piece[:n] == piece[k - 1 : k - 1 + n])

    def to_count(self, bits: np.ndarray, fresh: np.ndarray | None, deep: bool):
        """For phrases of 2, 3, ... words: their length, and where one lies on the border of ``bits``.

        With ``fresh`` only phrases that hold one of those count.  With ``deep`` a
        phrase on the border may be part of a longer one there.
        """
        part = bitmaps.may_hold(bits, self.hashes[1])
        new = None if fresh is None else bitmaps.may_hold(fresh, self.hashes[1])
        for k in range(2, LONGEST + 1):
            n = len(self.hashes[k])
            border = self.whole[k] & part[:n] & part[1 : n + 1]
            if new is not None:
                new = new[:n] | new[1 : n + 1]
                border &= new
                new |= bitmaps.may_hold(fresh, self.hashes[k])
            yield k, border
            part = bitmaps.may_hold(bits, self.hashes[k])
            if deep:
                part |= border


def _grams(batch: pa.RecordBatch):
    languages = batch.column("language").to_numpy().view(np.uint64)
    for first, data, starts, hashes, bounds in words.word_spans(batch.column("text"), _WORDS):
        yield first, data, starts, Grams(data, starts, hashes, bounds, languages[first : first + len(bounds) - 1])


def _count(docs: DataFrame, bits: np.ndarray | None, fresh: np.ndarray | None, deep: bool) -> DataFrame:
    """(hash, n) of the phrases on the border of ``bits``, see ``Grams.to_count``.

    Without ``fresh`` all words are counted as well, and all words of a language
    together as its phrase of no words.
    """
    sent = docs.sparkSession.sparkContext.broadcast((bits, fresh))

    def reduce(found: list[np.ndarray]) -> pa.RecordBatch:
        hashes, n = np.unique(np.concatenate(found), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(n)], ["hash", "n"])

    def count(batches):
        bits, fresh = sent.value
        found = []
        for batch in batches:
            for _, _, _, grams in _grams(batch):
                if fresh is None:
                    found += grams.hashes[:2]
                if bits is not None:
                    found += [grams.hashes[k][border] for k, border in grams.to_count(bits, fresh, deep)]
                if sum(map(len, found)) > _HELD:
                    yield reduce(found)
                    found = []
        if found:
            yield reduce(found)

    return docs.mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))


def _mine(docs: DataFrame, least: int, proposed: np.ndarray | None = None) -> tuple[DataFrame, np.ndarray]:
    """Every phrase that occurs ``least`` times, as a table of (hash, n), and a bitmap of them.

    ``proposed`` is a bitmap of phrases to start with.  Every part of a frequent
    phrase is frequent, so once a pass finds nothing that the bitmap lacks, no
    phrase is missing.  Where proposals fall short, the next pass looks at longer
    phrases around the new ones too, as there are few of them.  That pass is the
    last: a frequent phrase that the first one didn't count holds one of the new
    ones, and so do those of its parts that weren't counted either.  The bitmap
    then lacks what the last pass found.
    """
    found = keep(_count(docs, proposed, None, False).filter(F.col("n") >= least), "phrases")
    bits = np.zeros(bitmaps.BITS // 64, np.int64) if proposed is None else proposed
    deep, last = proposed is not None, found
    while (fresh := bitmaps.bitmap(last, "hash") & ~bits).any():
        bits = bits | fresh
        last = keep(_count(docs, bits, fresh, deep).filter(F.col("n") >= least), "phrases")
        found = found.unionByName(last)
        if deep:
            break
    # a phrase counted by two passes has the same count in both
    return found.distinct(), bits


def frequent_phrases(docs: DataFrame, least: int = 100) -> DataFrame:
    """(hash, n) of each phrase of up to five words with ``least`` occurrences in a language.

    ``docs`` has ``text`` and ``language``, a hash.
    """
    sample = keep(docs.sample(SAMPLE, seed=7), "sample")
    # two standard deviations below what the sample holds of a phrase that is just frequent
    expected = SAMPLE * least
    _, proposed = _mine(sample, max(int(expected - 2 * expected**0.5), 2))
    return keep(_mine(docs, least, proposed)[0], "phrases")


def _texts(docs: DataFrame, bits: np.ndarray, share: int) -> DataFrame:
    """The phrases of two words or more in ``bits``, once each, with text and parts.

    Of their occurrences, about one in ``share`` is looked at.
    ``heads`` are the hashes of the first 1, 2, ... words, ``tails`` those of the
    rest; ``all_words`` is the hash under which the language's words are counted.
    """
    sent = docs.sparkSession.sparkContext.broadcast(bits)

    def lists(columns: list[np.ndarray]) -> pa.Array:
        flat = np.stack(columns, 1).view(np.int64).ravel()
        return pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, len(columns), np.int32), flat)

    def look_up(batches):
        bits, told = sent.value, set()
        for batch in batches:
            languages = batch.column("lang")
            for first, data, starts, grams in _grams(batch):
                raw, ends = data.tobytes(), np.append(starts, len(data)).tolist()
                for k in range(2, LONGEST + 1):
                    at = np.flatnonzero(grams.whole[k] & bitmaps.may_hold(bits, grams.hashes[k]))
                    at = at[words.mix(grams.hashes[k][at] + starts[at].astype(np.uint64)) % np.uint64(share) == 0]
                    own, once = np.unique(grams.hashes[k][at], return_index=True)
                    at = at[once[[h not in told for h in own.tolist()]]]
                    told.update(own.tolist())
                    if not len(at):
                        continue
                    yield pa.RecordBatch.from_arrays([
                        pa.array(grams.hashes[k][at].view(np.int64)),
                        languages.take(pa.array(first + grams.text[at])),
                        pa.array([_phrase(raw[ends[i] : ends[i + k]]) for i in at.tolist()], pa.string()),
                        pa.array(grams.hashes[0][at].view(np.int64)),
                        lists([grams.hashes[c][at] for c in range(1, k)]),
                        lists([grams.hashes[k - c][at + c] for c in range(1, k)]),
                    ], ["hash", "lang", "phrase", "all_words", "heads", "tails"])
                if len(told) > _HELD:
                    told.clear()

    schema = "hash long, lang string, phrase string, all_words long, heads array<long>, tails array<long>"
    return docs.mapInArrow(look_up, schema).distinct()


def _with_texts(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """``counts`` of phrases with their texts and parts.

    A frequent phrase has many occurrences, and tasks that each told all they
    know would repeat each other.  So a share of the occurrences is looked at
    first, and all of them only for the few phrases that this leaves out.
    """
    known = keep(_texts(docs, bitmaps.bitmap(counts, "hash"), _SHARE).join(counts, "hash"), "phrases")
    others = keep(counts.join(known, "hash", "left_anti"), "phrases")
    return known.unionByName(keep(_texts(docs, bitmaps.bitmap(others, "hash"), 1).join(others, "hash"), "phrases"))


def _phrase(span: bytes) -> str:
    """The words of a stretch of text with single spaces."""
    return b" ".join(span.rstrip(_BREAK_BYTES + b" \t").lower().split()).decode()


def collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much oftener they occur than chance explains.

    ``docs`` has ``text`` and ``lang`` (null: ``und``); A-Z count as a-z, and a
    phrase doesn't go beyond ``. , ; : ! ?`` or the end of a line.  With ``a``
    occurrences of the phrase, ``n`` words in its language, and ``l`` and ``r``
    occurrences of the parts before and after a cut, the score is
    floor(1000 * a * n / (l * r)) at the cut where that is lowest.  A phrase that
    occurs only inside one longer phrase is left out.  Empty and null texts have
    no phrases, and repeated rows count as often as they stand there.  An empty
    table gives no rows.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE))
    docs = docs.select(F.col("text").cast("string").alias("text"), lang.alias("lang"), F.xxhash64(lang).alias("language"))
    counts = frequent_phrases(docs, least)
    phrases = _with_texts(docs, counts.withColumnRenamed("n", "a").filter(F.col("hash").bitwiseAND(int(_LENGTH)) > 1))

    def count_of(part: str, name: str) -> DataFrame:
        return counts.select(F.col("hash").alias(part), F.col("n").alias(name))

    cuts = phrases.select("hash", "a", "all_words", F.posexplode(F.arrays_zip("heads", "tails")).alias("cut", "part"))
    totals = phrases.select("all_words").distinct().join(count_of("all_words", "n"), "all_words")
    scored = (
        cuts.select("*", "part.*").join(count_of("heads", "l"), "heads").join(count_of("tails", "r"), "tails").join(totals, "all_words")
        # the products may pass 64 bits, hence decimals of 38 digits
        .withColumn("score", F.expr("(CAST(1000 AS DECIMAL(38, 0)) * a * n) DIV (CAST(l AS DECIMAL(38, 0)) * r)"))
        .groupBy("hash").agg(F.min(F.struct("score", "cut", "l", "r", "n")).alias("best"))
    )
    # A phrase inside a longer one that occurs as often is also inside one that is a single word longer.
    inside = (phrases.filter(F.size("heads") > 1)
              .select("a", F.explode(F.array(F.element_at("heads", -1), F.element_at("tails", 1))).alias("hash"))
              .groupBy("hash").agg(F.max("a").alias("longer")))
    left = (phrases.join(inside, "hash", "left").filter(F.col("longer").isNull() | (F.col("longer") < F.col("a")))
            .join(scored, "hash").select("lang", "hash", "phrase", "a", "best.l", "best.r", "best.n", "best.score"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First the best of each share of a language, then the best of those.
    share = F.pmod("hash", F.lit(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    best = left.withColumn("rank", F.row_number().over(Window.partitionBy("lang", share).orderBy(*order))).filter(F.col("rank") <= top)
    return (best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
            .filter(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
