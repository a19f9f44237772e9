"""Merging runs into the stored dimension, bucket by bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lodestar.operators.merge import merged_rows, with_new_ids
from lodestar.sources.warehouse import Warehouse, conform, path_exists


def publish_merge(warehouse: Warehouse, source: DataFrame, version: int, closed_runs: list[dict] = ()) -> None:
    """Apply the staged runs in ``source`` and publish the outcome as ``version``.

    Only buckets that hold keys of ``source`` are read, once, and written again; the new
    version shares all others with the old one. Rows of new keys are written apart first, as
    their ids depend on all of them. ``closed_runs`` are the last log events of the runs, which
    take effect together with the version.
    """
    spec, spark = warehouse.spec, warehouse.spark
    touched, buckets = warehouse.touched_buckets(source), warehouse.current_buckets()
    last_id, _ = warehouse.dimension_limits()
    rows = merged_rows(warehouse.dimension(touched), source, spec)
    fields = spec.dimension_schema().fields
    merged = StructType([type(fields[0])("id", fields[0].dataType), *fields[1:]]).add("_first_run", "long")
    path = warehouse.new_dimension_path(version)
    placed = conform(rows, merged).withColumns({"new": F.col("id").isNull(), "bucket": warehouse.bucket_of(buckets)})
    placed.write.partitionBy("new", "bucket").parquet(path)
    files = []
    if path_exists(spark, f"{path}/new=false"):
        files += warehouse.bucket_files(f"{path}/new=false")
    if path_exists(spark, f"{path}/new=true"):
        new = spark.read.schema(merged).parquet(f"{path}/new=true")
        files += warehouse.write_buckets(with_new_ids(new, last_id + 1, spec), f"{path}-new", buckets)
    warehouse.publish_changes(version, files, touched, closed_runs)
