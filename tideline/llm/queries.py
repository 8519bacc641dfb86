"""Each operator applied to its whole table; every job takes (spark, root)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline import session
from tideline.llm import alignment, decontaminate, encode, language, mixing, phrases, pieces, shingle_join, token_files, token_lengths, toxicity, url_filter, vector_join

TOKENIZER = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
BYTE_LEVEL = "byte_bpe_50k.json"
END_ID = 1
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Words of hosts that serve advertisements or adult content.
SEED_WORDS = ("ads", "adult", "casino", "porn", "track", "xxx")


def tokenizer_path(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Documents by encoded length, with the totals of every context limit."""
    session.configure(spark)
    tokenizer = encode.read_tokenizer(tokenizer_path())
    return token_lengths.length_histogram(
        token_lengths.encoded_lengths(spark, session.load(spark, root, "documents"), tokenizer))


def packed_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as packed token ids and check them by reading back."""
    session.configure(spark)
    path = f"{session.run_dir(spark, 'tokens')}/blocks"
    token_files.write_tokens(spark, session.load(spark, root, "documents"), path,
                             encode.read_tokenizer(tokenizer_path()), END_ID)
    return token_files.digest_documents(spark, path)


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix at weights 5, 2, 1 takes."""
    session.configure(spark)
    return mixing.mix_sources(session.load(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def near_duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    """Component of each document under links of shingle similarity 0.8."""
    session.configure(spark)
    return shingle_join.near_duplicates(session.load(spark, root, "documents"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and component of each vector at cosine 0.9."""
    session.configure(spark)
    return vector_join.linked_vectors(session.load(spark, root, "embeddings"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and where it begins."""
    session.configure(spark)
    return decontaminate.find_items(
        spark, session.load(spark, root, "documents"), session.load(spark, root, "benchmark"))


def held_out():
    """Documents whose labels are never learnt, so that results can be judged on them."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2


def toxic_texts(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of each document."""
    session.configure(spark)
    return toxicity.score_toxicity(
        session.load(spark, root, "documents"), session.load(spark, root, "labels"), held_out())


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document."""
    session.configure(spark)
    docs = session.load(spark, root, "documents")
    found = language.identify_languages(
        docs.select("doc_id", "text"), docs.filter(~held_out()).select("text", "lang"))
    return found.select("row.doc_id", "lang_pred", "score").select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is blocked, and by which rule."""
    session.configure(spark)
    return url_filter.judge_urls(session.load(spark, root, "pages"), URL_RULES, SEED_WORDS)


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    session.configure(spark)
    return phrases.collocations(session.load(spark, root, "documents"))


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's ids and of the text they decode to."""
    session.configure(spark)
    model = pieces.read_model(tokenizer_path(PIECES))
    encoded = pieces.encode_texts(session.load(spark, root, "documents").select("doc_id", "text"), model)
    digests = encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), "ids")
    return pieces.decode_texts(digests, model).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def linked_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers are linked in each document."""
    session.configure(spark)
    found, _ = alignment.align_tokenizers(
        session.load(spark, root, "documents").select("doc_id", "text"), encode.read_tokenizer(tokenizer_path(BYTE_LEVEL)),
        pieces.read_model(tokenizer_path(PIECES)), digest=True)
    return found.withColumnRenamed("groups", "groups_sha256")
