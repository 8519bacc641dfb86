"""Phrase mining against plain counting."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tideline.llm import bitmaps, phrases


def expected(rows, least, top):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i : i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = {}
    for (lang, p), a in counts.items():
        if len(p) < 2 or a < least:
            continue
        if any(len(q) > len(p) and own == lang and n >= a and any(q[i : i + len(p)] == p for i in range(len(q)))
               for (own, q), n in counts.items() if n >= least):
            continue
        score, _, l, r = min((1000 * a * totals[lang] // (counts[lang, p[:k]] * counts[lang, p[k:]]), k,
                              counts[lang, p[:k]], counts[lang, p[k:]]) for k in range(1, len(p)))
        found.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), l, r, totals[lang], score))
    return sorted((lang, i + 1, p.decode(), -a, l, r, n, score) for lang, own in found.items()
                  for i, (_, a, p, l, r, n, score) in enumerate(sorted(own)[:top]))


def test_phrases_equal_plain_counting(spark):
    # A burst in one document alone escapes the sample, so passes over all documents must extend the search.
    rows = [(f"The quick  brown\tfox jumps over it {i % 7}, x{i % 3} y{i % 5} Quick brown fox. New york city!", "en") for i in range(60)]
    rows += [("alpha beta gamma delta epsilon zeta " * 30, "en"), ("a a a a a a a a a a a a a a a a", "de"), ("été à Paris\nété à PARIS " * 12, None),
             ("", "en"), (None, "en"), (" \t. ,", "fr"), ("one", None), ("quick brown fox " * 15, "de")]
    docs = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "text string, lang string, hash long").repartition(3)
    for least, top in ((10, 3), (5, 2000)):
        got = sorted(map(tuple, phrases.collocations(docs, least, top).collect()))
        assert got == expected(rows, least, top)


def test_one_more_pass_finds_what_the_proposals_lack(spark, monkeypatch):
    draw = random.Random(3)
    texts = [" ".join(draw.choices("abcdefgh", [40, 20, 10, 8, 5, 3, 2, 1], k=40)) for _ in range(40)]
    texts += ["p q r s t u " * 9, "p q r s t u " * 9, "", None, texts[0], texts[0]]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("language", F.xxhash64(F.lit("en"))).repartition(3)
    counts = Counter(tuple(w[i : i + k]) for w in [(t or "").split() for t in texts] for k in range(1, 6) for i in range(len(w) - k + 1))
    least = 12
    want = sorted([sum(len((t or "").split()) for t in texts), *[n for n in counts.values() if n >= least]])
    passes, count = [], phrases._count
    monkeypatch.setattr(phrases, "_count", lambda *args: passes.append(args) or count(*args))
    every, _ = phrases._mine(docs, least)
    hashes = every.orderBy("hash")
    assert sorted(r["n"] for r in every.collect()) == want
    for share in (0, 2, 3):  # proposals: none, and some phrases without their parts or what they are part of
        proposed = np.zeros(bitmaps.BITS // 64, np.int64) if not share else bitmaps.bitmap(hashes.filter(F.pmod(F.shiftright("hash", 3), F.lit(share)) == 0), "hash")
        passes.clear()
        got, _ = phrases._mine(docs, least, proposed)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, every.collect()))
        assert len(passes) == 2


def test_no_documents_have_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
