"""Operators on texts, over small tables with odd rows, against brute force."""

import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tideline.llm import (decontaminate, encode, language, mixing, queries, secrets, shingle_join, token_files,
                          token_lengths, toxicity, url_filter)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, node string"
LONG = " ".join(f"w{i % 977}x{i}" for i in range(30_000))
BASE = [f"word{i}" for i in range(60)]


@pytest.fixture(scope="module")
def docs(spark):
    near = BASE[:59] + ["changed"]
    rows = [(1, " ".join(BASE), "en", "a"), (2, " ".join(near), "en", "a"), (3, " ".join(BASE).upper(), None, None),
            (4, None, "en", "b"), (5, "", "de", "b"), (6, "one two", "de", "b"), (7, "one two", "de", "b"),
            (8, LONG, "en", "a"), (8, LONG, "en", "a"), (9, " \t\n ", None, "a"), (None, "other text of no id at all", "en", "c"),
            (10, "<|endoftext|> Straße é 12,5 it's　wide", "de", "c"), (11, "7 88 999", "en", "c")]
    return spark.createDataFrame([(*r, "extra") for r in rows], SCHEMA).cache()


def words_of(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def shingles(text):
    w = words_of(text)
    return {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()


def test_near_duplicates_equal_brute_force(docs):
    rows = [(r.doc_id, shingles(r.text)) for r in docs.collect()]
    group = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    want = sorted(((d, len(s), min((rows[k][0] for k, g in enumerate(group) if g == group[i] and rows[k][0] is not None), default=None))
                   for i, (d, s) in enumerate(rows)), key=str)
    assert sorted(map(tuple, shingle_join.near_duplicates(docs).collect()), key=str) == want


@pytest.mark.parametrize("pivots", [0, 1, 4])
def test_families_across_blocks_join(spark, monkeypatch, pivots):
    # small blocks, and few or no pivot texts, leave most links to the joins of blocks
    monkeypatch.setattr(shingle_join, "_BLOCK_ROWS", 2)
    monkeypatch.setattr(shingle_join, "NEAR_PIVOTS", pivots)
    # each text differs from the one before in one word, so only neighbours link
    texts = [" ".join([f"n{k}" if k < i else f"o{k}" for k in range(70)]) for i in range(0, 12)]
    found = shingle_join.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.component_id for r in found.collect()} == {0}


def test_token_files_round_trip(spark, docs, work):
    from tokenizers import Tokenizer
    text = encode.read_tokenizer(queries.tokenizer_path())
    plain = Tokenizer.from_str(text)
    token_files.write_tokens(spark, docs, f"{work}/t", text, 1)
    got = sorted(map(tuple, token_files.digest_documents(spark, f"{work}/t").collect()), key=lambda r: r[1])
    start, want = 0, []
    for r in sorted(docs.collect(), key=lambda r: -1 if r.doc_id is None else r.doc_id):
        ids = np.array([*plain.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4")
        want.append((r.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert got == want
    assert token_files.read_document(spark, f"{work}/t", 6)[0].tolist() == plain.encode("one two").ids + [1]
    lengths = token_lengths.encoded_lengths(spark, docs, text)
    histogram = token_lengths.length_histogram(lengths)
    sizes = [w[2] - 1 for w in want]
    for r in histogram.collect():
        assert r.tokens_truncated == sum(min(s, r.n_tokens) for s in sizes)
    limits = spark.createDataFrame([(0,), (3,), (10**6,)], "context long")
    assert {r.context: r.tokens_truncated for r in token_lengths.limit_report(histogram, limits).collect()} == {
        c: sum(min(s, c) for s in sizes) for c in (0, 3, 10**6)}


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 32])
def test_packed_ids_unpack_anywhere(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1001, dtype=np.uint64).astype(np.uint32)
    packed = token_files.pack(ids, bits)
    assert len(packed) == -(-1001 * bits // 8)
    for a, b in ((0, 1001), (3, 4), (500, 777), (9, 9)):
        assert (token_files.unpack(packed, bits, a, b) == ids[a:b]).all()


def test_mix_meets_targets(spark, docs):
    big = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("word "), (F.col("id") * 37 % 90 + 10).cast("int")).alias("text"),
        F.when(F.col("id") % 3 == 0, "x").when(F.col("id") % 3 == 1, "y").alias("source"))
    rows = mixing.mix_sources(big).groupBy("source", "target").agg(F.sum("taken").alias("taken"), F.max("copies").alias("most")).collect()
    total = sum(r.target for r in rows)
    assert [r.target / total for r in sorted(rows, key=lambda r: r.source or "~")] == pytest.approx([5 / 8, 2 / 8, 1 / 8])
    assert all(abs(r.taken / r.target - 1) < 0.01 and r.most <= 3 for r in rows)
    odd = mixing.mix_sources(docs).collect()
    assert len(odd) == docs.count()
    assert {r.doc_id: r.size for r in odd}[4] == 0


def test_benchmark_items_are_found(spark, docs):
    item = " ".join(BASE[20:50])
    items = spark.createDataFrame([(1, item), (2, "one two"), (3, None), (4, "never seen " * 8)], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.first_word, r.n_words) for r in decontaminate.find_items(spark, docs, items).collect()}
    assert found == {(d, 1, 20, 30) for d in (1, 2, 3)} | {(d, 2, 0, 2) for d in (6, 7)}
    assert decontaminate.find_items(spark, docs, items.limit(0)).count() == 0


def test_shortened_benchmark_items_are_found(spark, data_root):
    # items of the benchmark with words cut off their ends, alone and inside other words
    items = spark.read.parquet(f"{data_root}/sf0.1/benchmark.parquet").select("item_id", "text")
    plain = {r.item_id: re.sub(r"[!-/:-@\[-`{-~]", " ", r.text.lower()).split() for r in items.collect()}
    weight = {}
    for w in plain.values():
        for g in {tuple(w[i : i + 5]) for i in range(len(w) - 4)}:
            weight[g] = weight.get(g, 0) + 1
    top = 1 + np.log(len(plain))

    def similarity(a, b):
        a, b = ({tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (a, b))
        total = {g: top - np.log(weight.get(g, 1)) for g in a | b}
        return sum(total[g] for g in a & b) / sum(total.values())

    rows, want = [], set()
    for item, w in plain.items():
        for cut in range(9):
            rest = w[: len(w) - cut]
            around = [f"before{k}" for k in range(30)], [f"after{k}" for k in range(60)]
            for text, window in ((rest, rest), (around[0] + rest + around[1], rest + around[1][:cut])):
                if len(rest) > 4 and similarity(window, w) >= 0.8 + 1e-9:
                    want.add((len(rows), item))
                rows.append((len(rows), " ".join(text)))
    found = decontaminate.find_items(spark, spark.createDataFrame(rows, "doc_id long, text string"), items)
    missed = want - {(r.doc_id, r.item_id) for r in found.collect()}
    assert len(want) > 1000 and not missed


def test_languages_of_held_out_texts(spark, docs, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    held = F.col("doc_id") % 4 == 0
    found = language.identify_languages(table.filter(held), table.filter(~held).select("text", "lang"))
    right = found.select((F.col("row.lang") == F.col("lang_pred")).cast("int").alias("ok")).agg(F.avg("ok")).first()[0]
    assert right > 0.95
    odd = {r.row.doc_id: r.lang_pred for r in language.identify_languages(docs, docs.select("text", "lang")).collect()}
    assert [odd[k] for k in (4, 5, 9, 11)] == ["und"] * 4


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(1)
    scores, moves = rng.normal(size=(6, 2)), rng.normal(size=(2, 2))
    paths = np.array(np.meshgrid(*[[0, 1]] * 6)).reshape(6, -1).T
    weight = np.exp([sum(scores[t, p[t]] for t in range(6)) + sum(moves[p[t], p[t + 1]] for t in range(5)) for p in paths])
    want = np.array([[weight[paths[:, t] == k].sum() for k in (0, 1)] for t in range(6)]) / weight.sum()
    got = language.marginals(np.concatenate([scores, scores]), np.array([0, 6, 6, 12]), moves)
    assert np.allclose(got, np.concatenate([want, want]))


def test_toxic_texts_are_told(spark, docs):
    # invented texts: every fourth one holds an invented insult
    rows = [(i, " ".join(f"{'bcdfg'[(i * k) % 5]}a{'lmnr'[(i + k) % 4]}o" for k in range(1, 40)) + (" zwurkel" if i % 4 == 0 else "")) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = table.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    found = toxicity.score_toxicity(table, labels, F.col("doc_id") % 5 == 0).filter("held_out").collect()
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in found) >= 0.95 * len(found)
    none = toxicity.score_toxicity(docs, labels.limit(0), F.lit(False)).collect()
    assert len(none) == docs.count() and {r.predicted for r in none} == {0}


def test_urls(spark):
    urls = ["http://a.net/x", "https://EXAMPLE.net/en/1", "http://m.example.com/de/2?q", "http://x.org/fr/", "http://x.org?/fr/", None, "no scheme", "http://notnet/"]
    urls += [f"http://ads.site{i % 7}.com/p" for i in range(30)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, queries.URL_RULES, queries.SEED_WORDS).collect()}
    assert [got[k] for k in range(8)] == [
        ("a.net", "/x", "net/", "block"), ("example.net", "/en/1", "example.net/en/", "allow"),
        ("m.example.com", "/de/2", "example.com/de/", "block"), ("x.org", "/fr/", "org/fr/", "allow"), ("x.org", "", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("notnet", "/", None, "allow")]
    assert {got[k][3] for k in range(8, 38)} == {"block"}


def test_secret_candidates_keep_their_surroundings(spark, docs):
    # the key is made up for this test
    text = 'set key = "AbC123dEf456GhI789jKl" here, not supercalifragilistic'
    table = spark.createDataFrame([(1, text, "a"), (2, None, "a"), (3, "", None)], "doc_id long, text string, source string")
    (row,) = secrets.find_candidates(table).collect()
    assert (row.before, row.candidate, row.after) == ('set key = "', "AbC123dEf456GhI789jKl", '" here, not supercalifragilistic'[:40])


def test_empty_table(docs):
    none = docs.limit(0)
    assert shingle_join.near_duplicates(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert language.identify_languages(none, none.select("text", "lang")).count() == 0


def test_words_are_hashed_alike_everywhere():
    from tideline.llm import words
    texts = pa.array(["The cat", None, "", "a THE  cat\n", "é " * 5]).slice(0)
    ((_, hashes, bounds),) = words.word_hashes(texts)
    assert bounds.tolist() == [0, 2, 2, 2, 5, 10]
    assert hashes[0] == hashes[3] and hashes[1] == hashes[4] and len(set(hashes.tolist())) == 4
