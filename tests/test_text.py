import pytest
from pyspark.sql import functions as F

from tideline.functions.text import keep_number_text, number_text, split_on_space, split_on_whitespace, strip_control
from tideline.operators import words as W


@pytest.mark.parametrize("line, tokens", [
    ("a  b  ", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("", [""]),
    ("  ", []),
    ("x", ["x"]),
    ("a\tb c", ["a\tb", "c"]),
    ("a　b", ["a　b"]),
])
def test_split_on_space_follows_jvm_rules(spark, line, tokens):
    got = spark.createDataFrame([(line,)], "l string").select(split_on_space("l")).first()[0]
    assert got == tokens


@pytest.mark.parametrize("line, tokens", [
    (" a\tb \n", ["", "a", "b"]),
    ("\t\x0b\f\r", []),
    ("", [""]),
    ("a　b  c", ["a　b", "c"]),
])
def test_split_on_whitespace_follows_jvm_rules(spark, line, tokens):
    got = spark.createDataFrame([(line,)], "l string").select(split_on_whitespace("l")).first()[0]
    assert got == tokens


def test_strip_control_removes_tabs_and_spaces(spark):
    got = spark.createDataFrame([(" \t a b\t\n",)], "s string").select(strip_control("s")).first()[0]
    assert got == "a b"


def test_word_count_of_six_lines(spark):
    # Made-up lines: 16 tokens, 12 distinct words.
    lines = ["world book mac a1", "world b1 c1", "book mac d1 e1", "world f1", "g1 h1", "i1"]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "line_id long, line string")
    counts = {r["word"]: r["n"] for r in W.word_count(df).collect()}
    assert sum(counts.values()) == 16 and len(counts) == 12
    assert counts["world"] == 3 and counts["book"] == 2 and counts["mac"] == 2


def test_case_punctuation_and_unicode_forms_stay_distinct(spark):
    nfd = "saüi"
    df = spark.createDataFrame([(1, "Ka ka ka, saüi " + nfd)], "line_id long, line string")
    counts = {r["word"]: r["n"] for r in W.word_count(df).collect()}
    assert counts == {"Ka": 1, "ka": 1, "ka,": 1, "saüi": 1, nfd: 1}


def test_top_words_rank_ties_by_code_point(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("Z", 2)], "word string, n long")
    got = [tuple(r) for r in W.top_words(df, 3).collect()]
    assert got == [(1, "c", 5), (2, "Z", 2), (3, "a", 2)]


def test_running_per_record_matches_sequential_count(spark):
    # Many lines of one hot word spread over several buckets.
    rows = [(i, "hot " + ("cold" if i % 3 == 0 else "hot")) for i in range(200)]
    df = spark.createDataFrame(rows, "line_id long, line string")
    toks = W.tokens(df, keep=("line_id",), with_pos=True)
    got = {(r["line_id"], r["pos"]): r["n"]
           for r in W.running_per_record(toks, line_span=7).collect()}
    seen = {}
    for line_id, line in rows:
        for pos, word in enumerate(line.split(" ")):
            seen[word] = seen.get(word, 0) + 1
            assert got[(line_id, pos)] == seen[word]


def test_heavy_hitters_report_exact_counts(spark):
    words = ["w%d" % (i % 400) for i in range(4000)] + ["big"] * 100 + ["mid"] * 30
    df = spark.createDataFrame([(w,) for w in words], "word string")
    got = {r["word"]: r["n_est"] for r in W.heavy_hitters(df).collect()}
    assert got == {"big": 100.0}


@pytest.mark.parametrize("value, text", [
    ("1.50", "1.50"),
    ("12345678901234567890.125", "12345678901234567890.125"),
    ("12345678901234567890", "12345678901234567890"),
    ("-0", "-0"),
    ("1E+2", "1E+2"),
    ('"1.50 \\" 2.0"', '1.50 " 2.0'),
    ('{"b":1.50,"c":["x",2.0]}', '{"b":1.50,"c":["x",2.0]}'),
    ("true", "true"),
    ("null", None),
])
def test_numbers_in_json_keep_their_text(spark, value, text):
    body = f'{{"n": 7, "a": {value}, "z": "3.10, 4.0"}}'
    json = keep_number_text(F.col("b"))
    row = spark.createDataFrame([(body,)], "b string").select(
        number_text(F.get_json_object(json, "$.a")), number_text(F.from_json(json, "map<string,string>")["a"]),
        F.get_json_object(json, "$.z")).first()
    assert tuple(row) == (text, text, "3.10, 4.0")


@pytest.mark.parametrize("broken", ['{"a": 01.5}', '{"a": 1.5.2}', '{"a": 1.50', "", '{"a": "1.5}'])
def test_broken_json_is_not_repaired(spark, broken):
    got = spark.createDataFrame([(broken,)], "b string").select(
        F.get_json_object(keep_number_text(F.col("b")), "$.b"), F.from_json(keep_number_text(F.col("b")), "a string, bad string", {
            "columnNameOfCorruptRecord": "bad"}).alias("d")).first()
    assert got["d"] is None or got["d"]["bad"] is not None or broken == ""
