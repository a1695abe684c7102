"""The operators on the tables of a data set, with the settings used in production.

Every function takes the session and the folder of the data set, reads whole tables and returns
the full result.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm import exact_search, fuzzy_lines, language_id, packing, passages, pseudonyms, templates, token_counts, token_files, toxicity
from vigil.llm.near_duplicates import near_duplicate_classes
from vigil.llm.storage import shared_path


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and which are over 1,024 tokens."""
    return token_counts.token_counts(_table(spark, sf_dir, "documents"), _vocabulary(), 1024)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1,024 tokens, with a checksum of its ids."""
    pieces = packing.pack(_table(spark, sf_dir, "documents"), _vocabulary(), 1024)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and say where each document lies in them."""
    files = token_files.write_token_files(_table(spark, sf_dir, "documents"), shared_path(spark, "token-files"), _vocabulary())
    return token_files.read_documents(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 5 highest inner products of every fiftieth embedding with all others, in whole numbers of 1/256."""
    finite = "embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    terms = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long"))
    vectors = _table(spark, sf_dir, "embeddings").where(finite).select("vec_id", terms.alias("terms"))
    return exact_search.top_matches(vectors, vectors.where("vec_id % 50 = 0"), 5)


def _held_out() -> Column:
    """Whether a document is kept from learning: a fifth of them, by a checksum of the id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is toxic, and its toxic passages; learned from four fifths of the labelled ones."""
    docs = _table(spark, sf_dir, "documents")
    model = toxicity.fit(docs.where(~_held_out()), _table(spark, sf_dir, "labels"))
    found = docs.select("doc_id", _held_out().alias("held_out"), toxicity.toxicity("text", model).alias("found"))
    return found.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.passages")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones; the others are held out."""
    docs = _table(spark, sf_dir, "documents")
    model = language_id.fit(docs.where(~_held_out()))
    found = docs.select("doc_id", _held_out().alias("held_out"), language_id.language("text", model).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def pseudonymous_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its personal data under pseudonyms.

    The key comes from the setting ``vigil.pseudonym.key``; without it, a new one is drawn for each run.
    """
    key = spark.conf.get("vigil.pseudonym.key", None) or secrets.token_hex(32)
    return pseudonyms.pseudonymise(_table(spark, sf_dir, "documents"), key.encode())


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that hold benchmark items, as they are or with other numbers, names or units."""
    found = templates.leaks(_table(spark, sf_dir, "documents").select("doc_id", "text"), _table(spark, sf_dir, "benchmark").select("item_id", "text"))
    return found.withColumnRenamed("id", "doc_id")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to; alone, a document is its own class."""
    return near_duplicate_classes(_table(spark, sf_dir, "documents")).select("doc_id", "class_id")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document repeat a passage of 20 words or more, and a checksum of those left."""
    found = passages.without_repeats(_table(spark, sf_dir, "documents"))
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda n, r: n + r["stop"] - r["start"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("text", 256).alias("kept_sha256"))


def distinct_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that are similar to an earlier one, and how many it lost."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    return fuzzy_lines.without_repeated_lines(docs, "n_removed")
