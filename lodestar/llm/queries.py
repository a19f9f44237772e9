"""The corpus operators applied to whole tables of a folder of Parquet files.

Every function takes ``(spark, tables_dir)`` and returns one row for each document,
page, query or piece, in the plain columns that reports and comparisons need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm import (
    byte_bpe, host_rules, knn_join, line_dedup, near_dup, packing, passage_quality, pii, prefix_trie, secrets, text_likelihood,
    vector_codes, warc_zip,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches by inner product for every twentieth vector."""
    vectors = _table(spark, tables_dir, "embeddings")
    return knn_join.knn_join(vectors, F.col("vec_id") % 20 == 0, k=20, scale=64)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    model = passage_quality.fit_on_labels(docs, labels)
    scored = passage_quality.score_documents(docs, model, ["doc_id"])
    good = (F.col("score") >= passage_quality.GOOD_SCORE).cast("int")
    return scored.select("doc_id", passage_quality.held_out("doc_id").alias("held_out"), "score", good.alias("predicted"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, as counts and spans."""
    found = secrets.find_secrets(_table(spark, tables_dir, "documents"))
    counts = [secrets.count_of(F.col("strong"), kind).alias(f"n_{kind}") for kind in secrets.KINDS[:3]]
    digest = F.sha2(secrets.listed(F.col("strong")), 256).alias("base_sha256")
    return found.select(F.col("doc").alias("doc_id"), *counts, digest, secrets.listed(F.col("spans")).alias("spans"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    return byte_bpe.round_trip_digests(_table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_dup.near_duplicates(_table(spark, tables_dir, "documents"))


def shared_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the lines that many share."""
    kept = line_dedup.drop_shared_lines(_table(spark, tables_dir, "documents"), ["doc_id"])
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as its record in freshly written web archives has it."""
    archives = warc_zip.archive_pages(_table(spark, tables_dir, "pages"))
    records = warc_zip.read_archives(archives, payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, as counts and spans."""
    return pii.find_personal_data(_table(spark, tables_dir, "documents"))


def host_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document judged by its own text and by its host."""
    return host_rules.judge_documents(_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of 4096 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), capacity=4096, end_id=1)


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is under models of the corpus's own words."""
    return text_likelihood.document_likelihoods(_table(spark, tables_dir, "documents"))


def vector_codes_with_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector in 16 bytes, with what that loses, and a digest of the codebooks."""
    codes, books = vector_codes.compress_vectors(_table(spark, tables_dir, "embeddings"))
    return codes.withColumn("codebooks_sha256", F.lit(vector_codes.codebook_digest(books)))


def conversation_beginnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trie of conversation beginnings, after every five conversations were given common ones.

    Conversations start with up to eight turns of the first of their five, as many as their id's
    checksum says, so that beginnings of every length are shared.
    """
    own = prefix_trie.conversation_paths(_table(spark, tables_dir, "conversations"))
    first_of_five, turns = F.col("conv") - F.col("conv") % 5, F.crc32(F.col("conv").cast("string").cast("binary")) % 9
    return prefix_trie.prefix_trie(prefix_trie.with_shared_beginnings(own, first_of_five, turns, most=8))
