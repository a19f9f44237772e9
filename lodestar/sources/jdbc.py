"""Relational tables over JDBC: watermark read, staging and log appends.

The caller supplies the URL and connection properties (credentials included);
nothing here has a default password. Reads of large tables split on a numeric
column into parallel range queries; writes append in parallel batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict,
    partition_column: str | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Read a table; with a partition column, as parallel range queries."""
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    bounds = (
        spark.read.jdbc(
            url,
            f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b",
            properties=properties,
        ).first()
    )
    lo, hi = bounds[0], bounds[1]
    if lo is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=int(lo),
        upperBound=int(hi) + 1,
        numPartitions=num_partitions,
        properties=properties,
    )


def read_watermark(spark: SparkSession, url: str, table: str, column: str, properties: dict):
    """The greatest value of ``column``, computed by the database."""
    q = f"(SELECT MAX({column}) AS wm FROM {table}) w"
    return spark.read.jdbc(url, q, properties=properties).first()[0]


def append(df: DataFrame, url: str, table: str, properties: dict, batch_size: int = 10000) -> None:
    """Append rows to an existing table (created with the frame's schema if absent)."""
    props = dict(properties)
    props.setdefault("batchsize", str(batch_size))
    df.write.mode("append").jdbc(url, table, properties=props)


def count_rows(spark: SparkSession, url: str, table: str, properties: dict) -> int:
    """Row count of a table, computed by the database."""
    return int(spark.read.jdbc(url, f"(SELECT COUNT(*) AS n FROM {table}) c", properties=properties).first()[0])
