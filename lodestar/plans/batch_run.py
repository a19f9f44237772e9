"""Runs over a batch that is ready to merge: refreshes, retries and recovery.

The daily run finds its own batch past the watermark (``plans.replay``). The runs
here are given one, whatever its dates, and stage, merge, publish and log it by
the same rules.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.operators.clean import clean_batches, keep_last, too_long
from lodestar.operators.keys import assign_ordered_ids
from lodestar.operators.merge import source_key_conflicts
from lodestar.plans.publish import publish_merge
from lodestar.plans.replay import end_time, failed
from lodestar.sources.tables import max_value
from lodestar.sources.warehouse import Warehouse, midnight


def run_batch(warehouse: Warehouse, read_batch: Callable[[], DataFrame], now: dt.datetime) -> dict:
    """Load the typed, fingerprinted rows of ``read_batch()`` as one run with the clock ``now``.

    The run is logged RUNNING before the batch is read. Any error, from whatever
    step, is logged as FAILED and raised; the dimension then stays as it was.
    """
    spec = warehouse.spec
    run_id = warehouse.next_run_id()
    run = {
        "id": run_id, "entity_name": spec.entity_name, "start_time": now, "status": "RUNNING",
        "watermark_before": midnight(warehouse.dimension_limits()[1]),
    }
    warehouse.log_events([run])
    try:
        stamps = {"source_run_id": F.lit(run_id), "load_dttm": F.lit(str(now)).cast("timestamp_ntz")}
        rows = read_batch().select(*spec.business, "source_row_hash").withColumns(stamps)
        warehouse.write_staging(assign_ordered_ids(rows, [spec.key, spec.watermark], warehouse.max_staging_id() + 1))
        staged = warehouse.staged_run(run_id)
        count, latest = staged.agg(F.count("*"), F.max(spec.watermark)).first()
        if not source_key_conflicts(staged, spec).isEmpty():
            raise ValueError(f"IntegrityError: run {run_id}: one key occurs more than once in the batch")
        done = run | {
            "status": "SUCCESS", "rows_loaded": count, "end_time": end_time(now), "closed": True,
            "watermark_after": midnight(latest) or run["watermark_before"],
        }
        if count:
            publish_merge(warehouse, staged, run_id, [done])
        else:
            warehouse.log_events([done])
    except Exception as error:
        warehouse.log_events([failed(run, error)])
        raise
    return done


def with_retries(load: Callable[[int], dict], retries: int = 2, wait_seconds: float = 300) -> dict:
    """Call ``load(attempt)`` until it succeeds; the error of the last attempt is raised."""
    for attempt in range(1, retries + 1):
        try:
            return load(attempt)
        except Exception:  # The run has logged it; the next attempt is a run of its own.
            time.sleep(wait_seconds)
    return load(retries + 1)


def full_refresh(warehouse: Warehouse, feed: DataFrame, extracts: DataFrame) -> dict | None:
    """Merge the newest landed values of every key, whatever the watermark, as one run.

    Rows with texts too long to store, and extracts with a fractional year, are
    left out and recorded as ``too_long`` and ``rejected_extracts``.
    """
    spec = warehouse.spec
    landed = max_value(extracts, "landed_at")
    if landed is None:
        return None

    def newest() -> DataFrame:
        batches = clean_batches(feed, extracts, spec)
        warehouse.record("rejected_extracts", batches.rejected)
        cleaned = warehouse.record("cleaned", batches.rows)
        warehouse.record("too_long", cleaned.where(too_long(spec)))
        fits = cleaned.where(~too_long(spec)).join(extracts.select("extract_id", "landed_at"), "extract_id")
        # A null date orders before every date, so an undated row counts only where no other exists.
        dated = fits.withColumn("_date", F.col(spec.watermark))
        return keep_last(dated, [spec.key], ["landed_at", "extract_id", "_date"])

    return run_batch(warehouse, newest, landed.replace(microsecond=landed.microsecond // 1000 * 1000))


def restore(warehouse: Warehouse, staging: DataFrame, run_log: DataFrame) -> DataFrame:
    """Publish the dimension that the successful runs in ``staging`` leave, merged in run order.

    A run that staged a key twice changes nothing; such runs are recorded as ``skipped_runs``.
    """
    spec = warehouse.spec
    ok = run_log.where(F.col("status") == "SUCCESS").select(F.col("id").alias("source_run_id"))
    rows = staging.join(ok, "source_run_id", "left_semi")
    repeated = rows.groupBy("source_run_id", spec.key).count().where("count > 1")
    skipped = warehouse.record("skipped_runs", repeated.groupBy("source_run_id").agg(F.count("*").alias("repeated_keys")))
    clocks = rows.groupBy("source_run_id").agg(F.max("load_dttm").alias("load_dttm"))
    source = rows.join(skipped, "source_run_id", "left_anti").drop("load_dttm").join(clocks, "source_run_id")
    last = max_value(source, "source_run_id")
    if last is not None:
        publish_merge(warehouse, source, last)
    return warehouse.dimension()


def run_report(warehouse: Warehouse, first_run: int) -> DataFrame:
    """Each run from ``first_run`` on: its log row and the rows that staging keeps under its id."""
    staged = warehouse.staging().where(F.col("source_run_id") >= first_run)
    counts = staged.groupBy(F.col("source_run_id").alias("id")).agg(F.count("*").alias("staged_rows"))
    log = warehouse.run_log().where(F.col("id") >= first_run).join(counts, "id", "left")
    return log.withColumn("staged_rows", F.coalesce("staged_rows", F.lit(0)).cast("long"))
