"""Prepare a document corpus for training, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame that is written
as Parquet and read again as the next stage's documents. All stages but the last
return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.line_dedup import drop_shared_lines
from lodestar.llm.near_dup import near_duplicates
from lodestar.llm.packing import pack_documents
from lodestar.llm.passage_quality import GOOD_SCORE, fit_on_labels, score_documents
from lodestar.llm.secrets import redact_secrets
from lodestar.llm.shared import intermediate_tables, join_small, written


def _bundled(docs: DataFrame) -> DataFrame:
    """The id and text, with the whole row beside them, so that no column name can clash."""
    return docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the classifier, fitted on the folder's labels, rejects."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    model = fit_on_labels(docs, labels)
    scored = score_documents(_bundled(docs), model, ["row"])
    return scored.where(F.col("score") >= GOOD_SCORE).select("row.*")


def shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that many documents share; documents with nothing else left go too."""
    kept = drop_shared_lines(_bundled(docs), ["row"])
    some = kept.where((F.col("n_dropped") == 0) | (F.trim("kept_text") != ""))
    text = F.when(F.col("n_dropped") > 0, F.col("kept_text")).otherwise(F.col("row.text"))
    changed = {"text": text, "n_chars": F.when(F.col("n_dropped") > 0, F.length(text)).otherwise(F.col("row.n_chars"))}
    return some.select(*[changed.get(c, F.col(f"row.`{c}`")).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    groups = near_duplicates(docs)
    gone = written(groups.where(~F.col("kept")).select(F.col("doc_id").alias("_gone")).distinct(), "near_copies")
    return join_small(docs, gone, docs["doc_id"] == gone["_gone"]).where("_gone IS NULL").select(*[docs[c] for c in docs.columns])


def secret_removal(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return redact_secrets(docs)


def sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", quality),
    ("line dedup", shared_lines),
    ("near duplicates", near_copies),
    ("secret scan", secret_removal),
    ("sequence packing", sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the folder's documents, each written before the next begins."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        with intermediate_tables(spark):
            docs = written(stage(spark, docs, tables_dir), name.replace(" ", "_"), intermediate=False)
    return docs
