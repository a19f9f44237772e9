"""The scheduled form of the daily run, its duplicate gate, and replay laws."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.operators.quality import GateFailed, duplicate_gate
from lodestar.plans.replay import RunFailed, run_once
from lodestar.sources.warehouse import Warehouse


class GateOutcome(GateFailed):
    """The gate failed; ``recorded`` is the outcome row written before raising."""

    def __init__(self, duplicate_count: int, recorded: DataFrame):
        super().__init__(duplicate_count)
        self.recorded = recorded


def run_gate(warehouse: Warehouse, dimension: DataFrame, extra: dict | None = None) -> DataFrame:
    """Record the duplicate count (with ``extra`` columns), then raise if positive."""
    result = duplicate_gate(dimension, warehouse.spec)
    if extra:
        result = result.select(*[F.lit(v).cast(t).alias(k) for k, (v, t) in extra.items()], "duplicate_count")
    result = result.withColumn("gate_passed", F.col("duplicate_count") == 0)
    recorded = warehouse.record("gate", result)
    count = int(recorded.first()["duplicate_count"])
    if count > 0:
        raise GateOutcome(count, recorded)
    return recorded


def scheduled_load(warehouse: Warehouse, feed: DataFrame, extracts: DataFrame, extract_id: int) -> DataFrame:
    """The daily run, then the gate. The gate never changes the logged run."""
    run_id = warehouse.next_run_id()
    try:
        run = run_once(warehouse, feed, extracts, extract_id, run_id=run_id)
        status, rows = "SUCCESS", (run or {}).get("rows_loaded")
    except RunFailed:
        status, rows = "FAILED", None
    extra = {"run_id": (int(run_id), "long"), "status": (status, "string"), "rows_loaded": (rows, "long")}
    result = run_gate(warehouse, warehouse.dimension(), extra)
    return result.select(
        F.col("run_id").cast("long"),
        "status",
        F.col("rows_loaded").cast("long"),
        F.col("duplicate_count").cast("long"),
        "gate_passed",
    )


def replay_invariants(before: DataFrame, after: DataFrame, key: str = "pl_name", date: str = "disc_pubdate") -> DataFrame:
    """Violations of the laws a replay keeps: ids and first-seen times stay, and so on.

    Rows of both dimensions are counted together, once by id and once by name.
    """
    max_before, wm_before = before.agg(F.max("id"), F.max(date)).first()
    columns = ["id", key, "first_seen_dttm", date]
    rows = before.select(*columns, F.lit(1).alias("was"), F.lit(0).alias("now")).unionByName(
        after.select(*columns, F.lit(0).alias("was"), F.lit(1).alias("now"))
    )
    sides = [F.sum("was").alias("was"), F.sum("now").alias("now")]
    times = rows.groupBy("id", "first_seen_dttm").agg(*sides)
    ids = times.groupBy("id").agg(*sides, F.sum(F.col("was") * F.col("now")).alias("same"))
    # A null id or name equals no other.
    by_id = ids.agg(
        F.sum(F.when((F.col("now") == 0) | F.col("id").isNull(), F.col("was"))).alias("id_kept"),
        F.sum(F.when(F.col("id").isNotNull(), F.col("was") * F.col("now") - F.col("same"))).alias("first_seen_kept"),
        F.count_if(F.col("now") > 1).alias("id_unique"),
        F.sum(F.when((F.col("was") == 0) & (F.col("id") <= F.lit(max_before)), F.col("now"))).alias("new_ids_above"),
    ).first()
    names = rows.groupBy(key).agg(*sides, F.max(F.when(F.col("now") == 1, F.col(date))).alias("latest"))
    repeated, wm_after = names.agg(
        F.count_if((F.col("now") > 1) & ((F.col("was") < 2) | F.col(key).isNull())), F.max("latest")
    ).first()
    counts = {law: n or 0 for law, n in by_id.asDict().items()} | {
        "watermark_rises": int(wm_before is not None and (wm_after is None or wm_after < wm_before)),
        "no_new_duplicates": repeated,
    }
    return before.sparkSession.createDataFrame(list(counts.items()), "law string, violations long")
