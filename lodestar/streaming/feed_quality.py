"""Continuous quality monitoring of landed feed rows, exact under restarts.

Each micro-batch is reduced to partial counts per (extract, line content)
and written under its batch id with dynamic partition overwrite, so a batch
replayed after a restart replaces its own partials instead of adding to them;
the stream checkpoint records which input files were consumed. The result
folds all partials: line counts add up, and distinct line contents count once
across batches, which gives exact repeated-line counts however the stream was
split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lodestar.functions.coerce import parse_date
from lodestar.functions.text import is_null_token, strip_ws
from lodestar.operators.clean import has_key
from lodestar.sources.warehouse import path_exists
from lodestar.spec import EXOPLANETS, EntitySpec


def batch_partials(rows: DataFrame, spec: EntitySpec = EXOPLANETS) -> DataFrame:
    """Per (extract, content fingerprint): rows, rows without a key, bad dates."""
    d = F.col(spec.watermark)
    present = d.isNotNull() & ~is_null_token(d) & (strip_ws(d) != "")
    content = F.sha2(F.to_json(F.struct(*[F.col(c) for c in spec.business])), 256)
    return rows.groupBy("extract_id", content.alias("content_hash")).agg(
        F.count("*").alias("rows"),
        F.count_if(~has_key(spec.key)).alias("null_keys"),
        F.count_if(present & parse_date(d).isNull()).alias("bad_dates"),
    )


def start_feed_quality(
    spark: SparkSession,
    source_path: str,
    schema: StructType,
    state_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    spec: EntitySpec = EXOPLANETS,
) -> StreamingQuery:
    """Stream Parquet feed files from ``source_path`` into per-batch partials."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source_path)
    partials_path = f"{state_dir}/partials"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (
            batch_partials(batch, spec)
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(partials_path)
        )

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{state_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def late_landings(extracts: DataFrame) -> DataFrame:
    """Extracts that landed before some extract with a smaller id.

    The window runs over the extract list, one row per landed file.
    """
    w = Window.orderBy("extract_id").rowsBetween(Window.unboundedPreceding, -1)
    return extracts.select(
        "extract_id",
        F.coalesce(F.max("landed_at").over(w) > F.col("landed_at"), F.lit(False)).alias("late_landing"),
    )


def feed_quality_result(spark: SparkSession, state_dir: str, extracts: DataFrame) -> DataFrame:
    """Per extract seen so far: lines, missing keys, bad dates, repeats, late landing."""
    partials_path = f"{state_dir}/partials"
    schema = "extract_id long, content_hash string, rows long, null_keys long, bad_dates long, batch_id long"
    if not path_exists(spark, partials_path):
        return spark.createDataFrame([], schema).select("extract_id")
    partials = spark.read.schema(schema).parquet(partials_path)
    per_content = partials.groupBy("extract_id", "content_hash").agg(
        F.sum("rows").alias("rows"), F.sum("null_keys").alias("null_keys"), F.sum("bad_dates").alias("bad_dates")
    )
    per = per_content.groupBy("extract_id").agg(
        F.sum("rows").cast("long").alias("lines"),
        F.sum("null_keys").cast("long").alias("null_keys"),
        F.sum("bad_dates").cast("long").alias("bad_dates"),
        (F.sum("rows") - F.count("*")).cast("long").alias("repeated_lines"),
    )
    return per.join(late_landings(extracts), "extract_id", "left").select(
        "extract_id", "lines", "null_keys", "bad_dates", "repeated_lines",
        F.coalesce("late_landing", F.lit(False)).alias("late_landing"),
    )
