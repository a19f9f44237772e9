"""Landed rows stored with a typed date and clustered by it, so that a watermark skips files.

Landed rows carry their date as text, which has to be parsed in every row before a filter
can tell new from old. Stored this way they are parsed once; a scan past the watermark
then reads only the files and row groups that reach beyond it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.coerce import parse_date
from lodestar.spec import EXOPLANETS, EntitySpec

#: The typed date beside the landed columns.
DATE = "parsed_date"


def store_by_date(feed: DataFrame, path: str, row_id: str = "row_id", spec: EntitySpec = EXOPLANETS) -> None:
    """Append ``feed`` to the landing at ``path``; the row id spreads a date that very many rows share."""
    dated = feed.withColumn(DATE, parse_date(spec.watermark))
    dated.repartitionByRange(DATE, row_id).sortWithinPartitions(DATE, row_id).write.mode("append").parquet(path)


def rows_after(spark: SparkSession, path: str, watermark: dt.date | None) -> DataFrame:
    """The landed rows dated after ``watermark``, as they landed; all rows without one."""
    rows = spark.read.parquet(path)
    if watermark is not None:
        rows = rows.where(F.col(DATE) > F.lit(watermark))
    return rows.drop(DATE)
