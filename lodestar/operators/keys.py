"""Surrogate keys without a single-partition sort.

A global ``row_number() OVER (ORDER BY ...)`` moves every row into one task.
Instead rows are range-partitioned on the order columns and sorted within
each partition; the partitioned frame is checkpointed so its ranges stay fixed
when recomputed after an executor loss. Each row's position within its
partition plus the row count of all earlier partitions (one number per
partition) gives a gap-free global sequence. The number of ranges follows the
number of rows, so that tasks stay equally small however many there are.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.sources.warehouse import shared_root

#: Rows that one task sorts and numbers.
ROWS_PER_RANGE = 250_000


def assign_ordered_ids(
    df: DataFrame, order: list[Column | str], start: int, id_col: str = "id", rows_per_range: int = ROWS_PER_RANGE
) -> DataFrame:
    """Add ``id_col`` = start, start+1, ... following ``order`` (ascending, nulls first)."""
    spark = df.sparkSession
    shared_root(spark)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    # Counted, sampled for the ranges and then sorted: kept meanwhile, so that it is worked out once.
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    ranges = -(-kept.count() // rows_per_range) or 1
    ranged = (
        kept.repartitionByRange(ranges, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("long"), 33))
        .checkpoint(eager=True)
    )
    kept.unpersist()
    counts = sorted((r["_part"], r["count"]) for r in ranged.groupBy("_part").count().collect())
    offsets, running = [], 0
    for part, cnt in counts:
        offsets.append((int(part), running))
        running += int(cnt)
    # One row per partition: small by construction, so it is broadcast.
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_part int, _offset long")
    return (
        ranged.join(F.broadcast(offset_df), "_part")
        .withColumn(id_col, F.lit(start).cast("long") + F.col("_offset") + F.col("_pos"))
        .drop("_part", "_pos", "_offset")
    )
