"""Reading the catalogue's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType


#: Rows of a raw input that one task types, sorts and hashes.
ROWS_PER_TASK = 250_000


def spread(df: DataFrame) -> DataFrame:
    """Deal out an input that plans to fewer tasks than its rows or the cluster's cores call for.

    So a task holds as many rows of a large input as of a small one, however few files
    it came in. Rows are dealt by their hash, which takes no sorting and is the same when
    a task is repeated. A landing of many small files is left alone.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    tasks = max(cores, -(-df.count() // ROWS_PER_TASK))
    return df.repartition(tasks, *df.columns) if df.rdd.getNumPartitions() < tasks else df


def read_table(spark: SparkSession, folder: str, name: str, spread_rows: bool = False) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; zone-less timestamps stay TIMESTAMP_NTZ.

    ``spread_rows`` spreads a large raw input over all cores (see ``spread``).
    """
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    if spread_rows:
        df = spread(df)
    casts = {
        f.name: F.col(f.name).cast(TimestampNTZType())
        for f in df.schema.fields
        if isinstance(f.dataType, TimestampType)
    }
    return df.withColumns(casts) if casts else df


def max_value(df: DataFrame, column: str):
    """Greatest value of one column as a Python scalar (one partial/final aggregate)."""
    return df.agg(F.max(column).alias("m")).first()["m"]
