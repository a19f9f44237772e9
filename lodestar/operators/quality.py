"""Checks on the dimension and staging: counts, duplicates, the load gate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.spec import EXOPLANETS, EntitySpec


class GateFailed(RuntimeError):
    """The post-load duplicate gate found repeated keys."""

    def __init__(self, duplicate_count: int):
        super().__init__(f"data quality gate failed: {duplicate_count} key(s) occur in more than one dimension row")
        self.duplicate_count = duplicate_count


def high_watermark(dimension: DataFrame, spec: EntitySpec = EXOPLANETS) -> DataFrame:
    """One row: the latest publication date, current or not; null if none."""
    return dimension.agg(F.max(spec.watermark).alias("watermark"))


def check_row_count(dimension: DataFrame) -> DataFrame:
    return dimension.agg(F.count("*").alias("dim_row_count"))


def check_key_duplicates(dimension: DataFrame, spec: EntitySpec = EXOPLANETS) -> DataFrame:
    """Keys occurring in more than one dimension row, with their row count."""
    return dimension.groupBy(spec.key).agg(F.count("*").alias("cnt")).where("cnt > 1")


def check_stage_duplicates(staging: DataFrame, spec: EntitySpec = EXOPLANETS) -> DataFrame:
    """Staged (run, key, date) groups occurring more than once; null dates group."""
    return (
        staging.groupBy("source_run_id", spec.key, spec.watermark)
        .agg(F.count("*").alias("cnt"))
        .where("cnt > 1")
    )


def duplicate_gate(dimension: DataFrame, spec: EntitySpec = EXOPLANETS) -> DataFrame:
    """One row: how many keys occur in more than one row (groups, not surplus rows)."""
    return check_key_duplicates(dimension, spec).agg(F.count("*").alias("duplicate_count"))


def enforce_gate(result: DataFrame) -> int:
    """Raise ``GateFailed`` when the gate's duplicate_count is positive."""
    count = int(result.first()["duplicate_count"])
    if count > 0:
        raise GateFailed(count)
    return count


def batch_metrics(batches: DataFrame, spec: EntitySpec = EXOPLANETS) -> DataFrame:
    """Per batch: the rows a run stages and its latest date, as the run log records."""
    return batches.groupBy("extract_id").agg(
        F.count("*").alias("rows_staged"), F.max(spec.watermark).alias("watermark_after")
    )


# Reference SQL (DuckDB, over views named like the tables) stating what the
# checks return.
REFERENCE_SQL = {
    "check_row_count": "SELECT count(*) AS dim_row_count FROM planet_dim",
    "check_key_duplicates": "SELECT pl_name, count(*) AS cnt FROM planet_dim GROUP BY pl_name HAVING count(*) > 1",
    "check_stage_duplicates": (
        "SELECT source_run_id, pl_name, disc_pubdate, count(*) AS cnt FROM stage_rows "
        "GROUP BY source_run_id, pl_name, disc_pubdate HAVING count(*) > 1"
    ),
    "duplicate_gate": (
        "SELECT count(*) AS duplicate_count FROM "
        "(SELECT pl_name FROM planet_dim GROUP BY pl_name HAVING count(*) > 1)"
    ),
    "high_watermark": "SELECT max(disc_pubdate) AS watermark FROM planet_dim",
}
