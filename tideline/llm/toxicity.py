"""Toxic texts, told by class-conditional Kneser-Ney models of spelling.

One model learns from toxic texts, one from ordinary texts.  Both give the
chance of each byte after the ``ORDER - 1`` bytes before it in its word.  What
one class has rarely seen falls back on counts that the classes share: in how
many different places a short ending occurs.  So an unknown word speaks for
neither class, and a known stem speaks whatever its ending.

A word's evidence is the difference of its two log-likelihoods.  A text is
described by its evidence per byte and by its strongest words and passages, and
a logistic curve, fitted on texts that the models haven't seen, turns this into
a score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm import characters
from tideline.llm.tables import keep
from tideline.llm.words import mix

ORDER = 6
DISCOUNT = 0.85
SLOTS = 1 << 21
#: The curve is fitted on at most this many labelled texts.
CURVE_ROWS = 20_000
PASSAGE_WORDS = 8
_SHORT = 3


def _grams(piece: characters.Piece) -> tuple[np.ndarray, np.ndarray]:
    """(n-gram as a number, its word) for each byte of each distinct word."""
    data, word, place = characters.framed(piece, ORDER - 1)
    gram = np.zeros(max(len(data) - ORDER + 1, 0), np.int64)
    for k in range(ORDER):
        gram = (gram << 8) | data[k : k + len(gram)]
    whole = place[ORDER - 1 :] >= ORDER - 1
    return gram[whole], word[ORDER - 1 :][whole]


def _slot(values: np.ndarray) -> np.ndarray:
    return (mix(values.view(np.uint64)) & np.uint64(SLOTS - 1)).astype(np.int64)


def _count(batches):
    """Occurrences of each n-gram in toxic and in ordinary texts."""
    for batch in batches:
        toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
        for piece in characters.pieces(batch.column(0)):
            label = np.repeat(toxic[piece.first : piece.first + len(piece.bounds) - 1], np.diff(piece.bounds))
            n = len(piece.lengths)
            times = np.stack([np.bincount(piece.which[label == c], minlength=n) for c in (True, False)])
            gram, word = _grams(piece)
            found, which = np.unique(gram, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found), *[pa.array(np.bincount(which, t[word], len(found)).astype(np.int64)) for t in times]],
                ["gram", "toxic", "ordinary"])


def train(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Evidence of n-grams and of contexts, from all of ``texts`` (text, toxic).

    The tables have ``SLOTS`` places, whatever the corpus; n-grams that share a
    place share their mean evidence.
    """
    grams = keep(texts.mapInArrow(_count, "gram long, toxic long, ordinary long")
                 .groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
                 .withColumn("context", F.shiftright("gram", 8))
                 .withColumn("short", F.col("gram").bitwiseAND((1 << 8 * _SHORT) - 1)), "grams")
    # shared backoff: different places in which a short ending and a byte occur
    endings = grams.groupBy("short").agg(F.count("*").alias("places")).withColumn("before", F.shiftright("short", 8))
    before = endings.groupBy("before").agg(F.sum("places").alias("all"), F.count("*").alias("kinds"))
    shared = keep(endings.join(before, "before").select(
        "short", ((F.col("places") - DISCOUNT + DISCOUNT * F.col("kinds") / 64) / F.col("all")).alias("chance")), "shared")
    contexts = keep(grams.groupBy("context").agg(
        *[F.sum(c).alias(f"{c}_all") for c in ("toxic", "ordinary")],
        *[F.count_if(F.col(c) > 0).alias(f"{c}_kinds") for c in ("toxic", "ordinary")]), "contexts")

    def left(c: str):
        """What the discounts of a context leave for the backoff."""
        return F.when(F.col(f"{c}_all") > 0, DISCOUNT * F.col(f"{c}_kinds") / F.col(f"{c}_all")).otherwise(1.0)

    def chance(c: str):
        own = F.when(F.col(c) > 0, (F.col(c) - DISCOUNT) / F.col(f"{c}_all")).otherwise(0.0)
        return own + left(c) * F.col("chance")

    seen = grams.join(contexts, "context").join(shared, "short").select(
        F.col("gram").alias("key"), F.log(chance("toxic") / chance("ordinary")).alias("evidence"))
    unseen = contexts.select(F.col("context").alias("key"), F.log(left("toxic") / left("ordinary")).alias("evidence"))
    return _table(seen), _table(unseen)


def _table(evidence: DataFrame) -> np.ndarray:
    def placed(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_slot(batch.column(0).to_numpy())), batch.column(1)], ["slot", "evidence"])

    rows = (evidence.mapInArrow(placed, "slot long, evidence double")
            .groupBy("slot").agg(F.avg("evidence").cast("float").alias("evidence")).toArrow())
    out = np.full(SLOTS, np.nan, np.float32)
    out[rows.column(0).to_numpy()] = rows.column(1).to_numpy()
    return out


def _features(piece: characters.Piece, seen: np.ndarray, unseen: np.ndarray) -> np.ndarray:
    gram, word = _grams(piece)
    evidence = seen[_slot(gram)]
    missing = np.isnan(evidence)
    evidence[missing] = np.nan_to_num(unseen[_slot(gram[missing] >> 8)])
    each = np.clip(np.bincount(word, evidence, len(piece.lengths)), -20, 20)
    told, sizes = each[piece.which], piece.lengths[piece.which] + 1
    out = np.zeros((len(piece.bounds) - 1, 5))
    running = np.append(0, np.cumsum(told))
    bytes_so_far = np.append(0, np.cumsum(sizes))
    for i, (a, b) in enumerate(zip(piece.bounds[:-1], piece.bounds[1:], strict=True)):
        if b > a:
            n = min(PASSAGE_WORDS, b - a)
            passages = (running[a + n : b + 1] - running[a : b + 1 - n]) / (bytes_so_far[a + n : b + 1] - bytes_so_far[a : b + 1 - n])
            top = np.sort(np.partition(told[a:b], -3)[-3:] if b - a > 3 else told[a:b])
            out[i] = [(running[b] - running[a]) / (bytes_so_far[b] - bytes_so_far[a]), passages.max(), top[-1], top[0], np.log1p(b - a)]
    return out


def _describe(models):
    def describe(batches):
        seen, unseen = models.value
        for batch in batches:
            rows = [_features(p, seen, unseen) for p in characters.pieces(batch.column(batch.num_columns - 1))]
            rows = np.concatenate(rows) if rows else np.zeros((0, 5))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(rows.tolist(), pa.list_(pa.float64()))], [*batch.schema.names[:-1], "features"])

    return describe


def _fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, slightly pulled towards 0."""
    x = np.column_stack([x, np.ones(len(x))])
    w, pull = np.zeros(x.shape[1]), np.diag([*[0.1] * (x.shape[1] - 1), 1e-6])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull, x.T @ (p - y) + pull @ w)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out, threshold: float = 0.3) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs``.

    ``labels`` (doc_id, toxic) are learnt only where ``held_out``, a column of
    doc_id, is false.  The models learn from three quarters of those rows and
    the curve from the rest.  Null and empty texts are scored as texts without
    evidence.  Without labels of both kinds every score is the share of toxic
    ones, or 0.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.lower(F.col("text").cast("string")).alias("text"))
    known = labels.filter(~held_out & F.col("toxic").isNotNull()).select("doc_id", (F.col("toxic") == 1).alias("toxic")).dropDuplicates(["doc_id"])
    known = known.hint("merge")  # labels grow with the corpus, so they are never sent to every task
    for_curve = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    labelled = texts.join(known, "doc_id")
    models = spark.sparkContext.broadcast(train(labelled.filter(~for_curve).select("text", "toxic")))
    curve = (texts.join(known.filter(for_curve).orderBy(F.xxhash64("doc_id", F.lit(1))).limit(CURVE_ROWS), "doc_id")
             .select("toxic", "text").mapInArrow(_describe(models), "toxic boolean, features array<double>").toArrow())
    y = curve.column(0).to_numpy().astype(float)
    if len(set(y)) == 2:
        weights = _fit(np.array(curve.column(1).to_pylist()), y)
    else:
        share = float(y.mean()) if len(y) else 0.0
        weights = np.array([0.0] * 5 + [30.0 if share == 1 else -30.0])
    sum_of = sum((F.col("features")[k] * float(w) for k, w in enumerate(weights[:-1])), F.lit(float(weights[-1])))
    return (
        texts.select("doc_id", "text").mapInArrow(_describe(models), "doc_id long, features array<double>")
        .select("doc_id", held_out.alias("held_out"), (1 / (1 + F.exp(-sum_of))).alias("score"))
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))
    )
