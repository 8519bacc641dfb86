"""Aligned tokens against all overlapping pairs of byte ranges."""

from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tideline.llm import alignment, encode, pieces, queries

TEXTS = ["The quick brown fox", "the the  the\n the", None, "", " ", "Straße 日本語 naïve 🙂", "<|endoftext|> x", "a▁b", "same text", "same text",
         "\ttabs\r\nand lines\n\n", "unbelievable " * 70, "x" * 300, "1234567890 ;\r y"]


def ranges(parts):
    ends = list(accumulate(map(len, parts)))
    return list(zip([0, *ends], ends))


def expected(byte_level, model):
    a_tokenizer, b_tokenizer = Tokenizer.from_str(byte_level), sentencepiece.SentencePieceProcessor(model_proto=model)
    a_tokenizer.encode_special_tokens = True
    code = alignment._byte_of_character()
    rows, counts = [], Counter()
    for text in TEXTS:
        a = a_tokenizer.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = b_tokenizer.encode(text) if text else []
        a_bytes = [bytes(code[c] for c in a_tokenizer.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if b_tokenizer.is_byte(i) else p.replace("▁", " ").encode()
                   for i in b for p in [b_tokenizer.id_to_piece(i)]]
        if not text or {b"".join(a_bytes), b"".join(b_bytes)} != {f" {text}".encode()}:
            rows.append(([], [], [], []))
            continue
        a_at, b_at = ranges(a_bytes), ranges(b_bytes)
        links = [(i, j) for i, (s, e) in zip(a, a_at) for j, (t, f) in zip(b, b_at) if s < f and t < e]
        cuts = sorted({e for _, e in a_at} & {e for _, e in b_at})
        groups = [tuple(",".join(str(i) for i, (_, e) in zip(ids, at) if start < e <= cut) for ids, at in ((a, a_at), (b, b_at)))
                  for start, cut in zip([0, *cuts], cuts)]
        counts.update(links)
        rows.append((a, b, links, groups))
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    return counts, [(k, len(a), len(b), len(groups), len(links), sum(counts[p] == best[p[1]] for p in links),
                     sum(counts[p] for p in links), ";".join(map("|".join, groups))) for k, (a, b, links, groups) in enumerate(rows)]


@pytest.mark.parametrize("characters", [8 << 20, 40])
def test_alignment_equals_all_overlaps(spark, monkeypatch, characters):
    monkeypatch.setattr(alignment, "_BLOCK_CHARACTERS", characters)
    byte_level, model = encode.read_tokenizer(queries.tokenizer_path(queries.BYTE_LEVEL)), pieces.read_model(queries.tokenizer_path(queries.PIECES))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, block int").repartition(2)
    found, pairs = alignment.align_tokenizers(docs, byte_level, model)
    counts, rows = expected(byte_level, model)
    assert sorted(map(tuple, found.drop("block").collect())) == rows
    assert {(r.a, r.b): r.links for r in pairs.collect()} == counts
    assert alignment.align_tokenizers(docs.limit(0), byte_level, model)[0].count() == 0


def test_bitmaps_go_there_and_back():
    for size, slots in ((5, [0, 4]), (70000, [1, 65535]), (64, []), (100, range(100))):
        assert alignment.unpack(alignment.pack(np.array(slots, np.int64), size)).tolist() == list(slots)
