"""Secrets in texts: a pattern finds candidates, a random forest drops false ones.

The forest learns from labelled findings.  It looks at a candidate's length, at
how often its characters change between digits, small and capital letters, at
how much of it is made of dictionary words, at its path and at the words around
it.  Everything is DataFrame code.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.tables import keep

#: What a secret is called, with the sign that gives it its value.
_NAME = r"(?i:pass(?:word|wd|phrase|code)?|pwd|secret|token|key|credential)s?[\"']?\s{0,3}[:=]>?\s{0,3}"
#: After such a name any value counts, in quotes with its spaces.
_NAMED = (rf"(?<=[:=]>?\s{{0,3}}[\"'])(?<={_NAME}[\"'])[^\"'\n]+(?=[\"'])"
          rf"|(?<=[:=]>?\s{{0,3}}[\"']?)(?<={_NAME}[\"']?)[^\s\"'<>:=](?:(?![&,;][\w.\-]+=)[^\s\"'<>])*(?<![.,;:)\]}}])")
#: Elsewhere, long runs of the characters that keys and tokens are written in, but for words in small letters.
#: An equals sign belongs to a run as padding, not where a value follows it.
_RUN = r"(?<![A-Za-z0-9+/_\-])(?=[a-z]*[A-Z0-9+/_\-])[A-Za-z0-9+/_\-]{16,}+(?:={1,2}(?![A-Za-z0-9+/_\-]))?"
CANDIDATE = f"{_NAMED}|{_RUN}"
CONTEXT_CHARS = 40
DICTIONARY_WORDS = 300
TRAINING_ROWS = 50_000
TREES, DEPTH = 40, 8
_NUMBERS = ("length", "changes", "digits", "capitals", "variety", "covered")


def find_candidates(docs: DataFrame) -> DataFrame:
    """(doc_id, path, place, before, candidate, after) for each candidate of a text.

    Texts are split at their candidates, so the pieces between them are the
    neighbouring text.  The text before also takes in the candidate before, which
    may be the name that a value is given to.
    """
    text = F.col("text").cast("string")
    found = (
        docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("path"),
                    F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)).alias("found"), text.alias("text"))
        .filter(F.size("found") > 0)
        .withColumn("gaps", F.transform(F.split("text", CANDIDATE, -1), lambda g: F.struct(
            F.right(g, F.lit(CONTEXT_CHARS)).alias("end"), F.left(g, F.lit(CONTEXT_CHARS)).alias("start"))))
        .drop("text")
    )
    last = F.concat(F.array(F.lit("")), F.transform("found", lambda c: F.right(c, F.lit(CONTEXT_CHARS))))
    rows = found.withColumn("last", last).select("doc_id", "path", "gaps", "last", F.posexplode("found").alias("place", "candidate"))
    before = F.concat(F.element_at("last", F.col("place") + 1), F.element_at("gaps", F.col("place") + 1).end)
    return rows.select(
        "doc_id", "path", "place", F.right(before, F.lit(CONTEXT_CHARS)).alias("before"), "candidate",
        F.element_at("gaps", F.col("place") + 2).start.alias("after"))


def common_words(findings: DataFrame) -> list[str]:
    """The dictionary: the most frequent words of four letters or more around findings."""
    words = findings.select(F.explode(F.regexp_extract_all(
        F.lower(F.concat_ws(" ", "before", "after")), F.lit(r"\p{L}{4,}"), F.lit(0))).alias("word"))
    rows = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS).collect()
    return [r.word for r in rows]


def _left_over(text: Column, pattern: str) -> Column:
    return F.length(F.regexp_replace(text, pattern, ""))


def _features(findings: DataFrame, dictionary: list[str]) -> DataFrame:
    """The forest's inputs; nulls count as empty texts."""
    c = F.coalesce(F.col("candidate"), F.lit(""))
    size = F.greatest(F.length(c), F.lit(1))
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(c, "[0-9]+", "9"), "[a-z]+", "a"), "[A-Z]+", "A")
    pattern = "|".join(sorted(dictionary, key=lambda w: (-len(w), w))) or "(?!)"
    near = F.concat(
        F.transform(F.regexp_extract_all(F.lower(F.coalesce("before", F.lit(""))), F.lit(r"\p{L}+|[=:\"'(/@]"), F.lit(0)), lambda w: F.concat(F.lit("b "), w)),
        F.transform(F.regexp_extract_all(F.lower(F.coalesce("path", F.lit(""))), F.lit(r"\p{L}+"), F.lit(0)), lambda w: F.concat(F.lit("p "), w)))
    return findings.select(
        "*", F.length(c).cast("double").alias("length"), (F.length(kinds) / size).alias("changes"),
        (1 - _left_over(c, "[0-9]") / size).alias("digits"), (1 - _left_over(c, "[A-Z]") / size).alias("capitals"),
        (F.size(F.array_distinct(F.split(c, ""))) / size).alias("variety"),
        (1 - _left_over(F.lower(c), pattern) / size).alias("covered"), near.alias("near"))


def sample_findings(findings: DataFrame) -> DataFrame:
    """About ``TRAINING_ROWS`` labelled findings, or all if there are fewer.

    A finding is taken if its hash lies under a limit, so every task picks its
    own.  Repeated findings count once.
    """
    labelled = findings.filter(F.col("is_secret").isNotNull()).select("path", "before", "candidate", "after", "is_secret")
    total = labelled.count()
    if total > TRAINING_ROWS:
        labelled = labelled.filter((F.xxhash64("candidate", "before") / 2.0**64 + 0.5) * total <= TRAINING_ROWS)
    return keep(labelled.distinct(), "findings")


def train(rows: DataFrame) -> tuple[PipelineModel, list[str]]:
    """Forest and dictionary from labelled findings (path, before, candidate, after, is_secret) of both kinds."""
    dictionary = common_words(rows)
    stages = [HashingTF(numFeatures=256, binary=True, inputCol="near", outputCol="near_words"),
              VectorAssembler(inputCols=[*_NUMBERS, "near_words"], outputCol="features"),
              RandomForestClassifier(labelCol="label", numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="0.3", seed=7)]
    labelled = _features(rows, dictionary).withColumn("label", F.col("is_secret").cast("double"))
    return Pipeline(stages=stages).fit(labelled), dictionary


def scan_secrets(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """(doc_id, place, before, candidate, after, score, is_secret) for each candidate.

    ``place`` counts a text's candidates from 0.  Null and empty texts have
    none.  Repeated rows are each scanned.  ``findings`` of one kind only teach
    nothing but that kind; without any, no candidate is known to be false and all
    count as secrets.
    """
    known = sample_findings(findings)
    kinds = {r.is_secret for r in known.select("is_secret").distinct().collect()}
    if len(kinds) == 2:
        model, dictionary = train(known)
        scored, score = model.transform(_features(find_candidates(docs), dictionary)), vector_to_array("probability")[1]
    else:
        scored, score = find_candidates(docs), F.lit(0.0 if kinds == {False} else 1.0)
    return scored.select("doc_id", "place", "before", "candidate", "after", score.alias("score"), (score >= 0.5).alias("is_secret"))
