"""Piece encoding against the sentencepiece library."""

import hashlib
import random
from array import array

import pytest
import sentencepiece

from tideline.llm import pieces, queries

SPACES = [" ", "  ", "   ", "\n", "\t", "\r", ";\r", "▁", "　", "\x1c"]
PARTS = [*SPACES, *"abeht01_-=;)(.", "the", "in", "ing", "aa", "eee", "...", "é", "é", "日本", "🙂", "\x00", "<s>", "<0x41>"]


def encoded(own, text):
    return array("i", own.encode(text)).tolist()


@pytest.fixture(scope="module")
def model():
    return pieces.read_model(queries.tokenizer_path(queries.PIECES))


def test_encoder_equals_library(model):
    library, own = sentencepiece.SentencePieceProcessor(model_proto=model), pieces.PieceEncoder(model)
    pick = random.Random(5)
    for _ in range(4000):
        text = "".join(pick.choices(PARTS, k=pick.randint(0, 30)))
        assert encoded(own, text) == library.encode(text), repr(text)
    for text in ("a" * 5000, " " * 3001 + "x", "ab" * 4000, "word " * 9000):
        assert encoded(own, text) == library.encode(text)


def test_forgetting_changes_nothing(model, monkeypatch):
    monkeypatch.setattr(pieces, "_KEPT", 3)
    monkeypatch.setattr(pieces, "_KEPT_PAIRS", 2)
    own = pieces.PieceEncoder(model)
    text = "many different words come and many different words go"
    assert encoded(own, text) == own.model.encode(text)


def test_tables_of_texts_go_there_and_back(spark, model, monkeypatch):
    texts = [None, "", " ", "Straße  und\tWeg\n", "same", "same", "▁ x", " lead", "long " * 30_000]
    docs = spark.createDataFrame([(i, t, "kept", [1]) for i, t in enumerate(texts)], "`doc id` long, text string, value string, ids array<int>")
    tokens = pieces.encode_texts(docs, model)
    assert tokens.columns == ["doc id", "value", "ids"]
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert {r[0]: r["ids"] for r in tokens.collect()} == {i: library.encode(t or "") for i, t in enumerate(texts)}
    back = {r[0]: r["text"] for r in pieces.decode_texts(tokens, model).collect()}
    assert back == {i: library.decode(library.encode(t or "")) for i, t in enumerate(texts)}
    assert pieces.encode_texts(docs.limit(0), model).count() == 0


def test_digests(spark, tmp_path, model):
    spark.createDataFrame([(1, "two words"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    ids = sentencepiece.SentencePieceProcessor(model_proto=model).encode("two words")
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert sorted(map(tuple, queries.piece_round_trip(spark, str(tmp_path)).collect())) == [
        (1, len(ids), digest(",".join(map(str, ids))), digest("two words")), (2, 0, digest(""), digest(""))]
