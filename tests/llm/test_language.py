"""Which texts the languages are learnt from."""

from pyspark.sql import functions as F

from tideline.llm import language


def test_repeated_texts_leave_room_for_other_languages(spark):
    # invented texts: one is repeated more often than the sample has places, one language is rare
    often = spark.range(5000).select(F.lit("zum gruss alle leute").alias("text"), F.lit("aa").alias("lang"))
    many = spark.range(5000).select(F.concat(F.lit("the cat number "), "id").alias("text"), F.lit("bb").alias("lang"))
    rare = spark.createDataFrame([("ola mundo bonito", "cc")], "text string, lang string")
    labelled = often.union(many).union(rare)
    sizes = {r.lang: r["count"] for r in language.sample_texts(labelled).groupBy("lang").count().collect()}
    assert sizes["aa"] == sizes["cc"] == 1 and abs(sizes["bb"] / language.TEXTS_PER_LANGUAGE - 1) < 0.2
    asked = spark.createDataFrame([("the cat number",), ("ola mundo bonito",), ("zum gruss alle leute",)], "text string")
    found = [r.lang_pred for r in language.identify_languages(asked, labelled).orderBy("row.text").collect()]
    assert found == ["cc", "bb", "aa"]


def test_languages_are_learnt_from_whole_texts(spark):
    # invented texts: all open alike, and only what follows tells the languages apart
    opening = "lorem ipsum dolor " * 50
    own = {"aa": "zum gruss alle leute ", "bb": "the cat sat down "}
    labelled = spark.createDataFrame([(f"{opening}{i} {words * 50}", lang) for i in range(20) for lang, words in own.items()], "text string, lang string")
    asked = spark.createDataFrame([(words, lang) for lang, words in own.items()], "text string, lang string")
    assert all(r.row.lang == r.lang_pred and r.score > 0.8 for r in language.identify_languages(asked, labelled).collect())


def test_only_texts_are_sent_to_the_model_and_once(spark):
    # invented texts
    labelled = spark.createDataFrame([("zum gruss alle leute", "aa"), ("the cat sat down", "bb")], "text string, lang string")
    asked = spark.createDataFrame([("the cat", "x" * 50), (None, "y"), ("12 34", "z")], "text string, note string")
    found = language.identify_languages(asked, labelled).filter(F.col("lang_pred") != language.UNDETERMINED)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "MapInArrow" not in plan
    assert [(r.row.note, r.lang_pred) for r in found.collect()] == [("x" * 50, "bb")]
