"""Loading landed extracts as runs: stage, merge, publish and log.

A run over extract E with dimension D uses the clock NOW (E's landing time
truncated to milliseconds) and the watermark W (D's latest publication date).
Its batch is E's rows dated after W (all rows when W is null), typed,
deduplicated and fingerprinted. The run fails, leaving D unchanged, when the
batch holds a fractional year, a value longer than the text limit, or one key
twice; the first two reject the batch before staging, a repeated key fails
the merge after staging.

Runs over many extracts are replayed as one set of Spark jobs rather than one
job chain per extract. A run's outcome depends on D only through W, and W
after a successful run is max(W, the batch's latest date). Each failure
condition is "some witness row is dated after W", so a handful of figures per
extract (one small row each, collected to the driver) decide every run's
watermark and status in order. With those fixed, staging for all runs is one
partitioned write and the merge of all successful runs is one shuffle on the
key (``publish_merge``), which leaves the dimension a one-by-one replay would.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.operators.clean import dedup_keep_last, too_long, typed_rows, with_fingerprint
from lodestar.operators.keys import assign_ordered_ids
from lodestar.plans.publish import publish_merge
from lodestar.sources.warehouse import Warehouse, midnight
from lodestar.spec import EXOPLANETS, EntitySpec


class RunFailed(RuntimeError):
    """A load run failed; its log row says FAILED with this message."""

    def __init__(self, run_id: int, message: str):
        super().__init__(message)
        self.run_id = run_id


@dataclass
class ReplayResult:
    runs: list[dict] = field(default_factory=list)
    published_version: int | None = None
    staged_counts: dict = field(default_factory=dict)


def _later(d: dt.date | None, w: dt.date | None) -> bool:
    """Whether a witness date d makes its condition hold for watermark w."""
    return d is not None and (w is None or d > w)


def batch_candidates(feed: DataFrame, spec: EntitySpec = EXOPLANETS) -> tuple[DataFrame, DataFrame]:
    """Typed rows and their keep-last survivors, before any watermark filter.

    Dedup groups are (extract, key, date), so filtering by date afterwards
    equals filtering first.
    """
    typed = typed_rows(feed, spec)
    survivors = with_fingerprint(dedup_keep_last(typed, spec), spec)
    return typed, survivors


def extract_profiles(
    typed: DataFrame, survivors: DataFrame, extracts: DataFrame, spec: EntitySpec = EXOPLANETS
) -> list:
    """Per extract, the figures that decide a run's outcome for any watermark.

    The window per (extract, key) spans one survivor per distinct date, so it
    is bounded by the calendar, not by the data volume.
    """
    d, k = spec.watermark, spec.key
    frac = typed.groupBy("extract_id").agg(
        F.max(F.col("fractional").cast("int")).alias("frac_any"),
        F.max(F.when(F.col("fractional"), F.col(d))).alias("frac_max"),
    )
    by_key = Window.partitionBy("extract_id", k)
    by_key_date = by_key.orderBy(F.col(d).desc_nulls_last())
    surv = (
        survivors.withColumn("_long", too_long(spec))
        .withColumn("_n", F.count("*").over(by_key))
        .withColumn("_rn", F.row_number().over(by_key_date))
        .groupBy("extract_id")
        .agg(
            F.count("*").alias("rows"),
            F.max(d).alias("max_date"),
            F.max(F.col("_long").cast("int")).alias("long_any"),
            F.max(F.when(F.col("_long"), F.col(d))).alias("long_max"),
            F.max((F.col("_n") >= 2).cast("int")).alias("dup_any"),
            F.max(F.when(F.col("_rn") == 2, F.col(d))).alias("dup_second"),
        )
    )
    prof = (
        extracts.select("extract_id", "landed_at")
        .join(frac, "extract_id", "left")
        .join(surv, "extract_id", "left")
        .orderBy("landed_at", "extract_id")
    )
    return prof.collect()


def plan_runs(profiles: list, watermark: dt.date | None, run_ids: list[int], entity: str) -> list[dict]:
    """Fold the extract figures in landing order into one planned run each."""
    runs = []
    w = watermark
    for p, run_id in zip(profiles, run_ids):
        now = p["landed_at"].replace(microsecond=p["landed_at"].microsecond // 1000 * 1000)
        if w is None:
            frac, long_, dup = bool(p["frac_any"]), bool(p["long_any"]), bool(p["dup_any"])
            batch_max = p["max_date"]
            empty = not p["rows"]
        else:
            frac = _later(p["frac_max"], w)
            long_ = _later(p["long_max"], w)
            dup = _later(p["dup_second"], w)
            batch_max = p["max_date"] if _later(p["max_date"], w) else None
            empty = batch_max is None
        eid = p["extract_id"]
        error = None
        if frac:
            error = f"ValueError: extract {eid}: disc_year holds a fractional year that cannot be stored as an integer"
        elif long_:
            error = f"DataError: extract {eid}: a text value is longer than the stored column allows"
        elif dup:
            error = f"IntegrityError: extract {eid}: one key occurs more than once in the batch; the merge cannot apply it"
        runs.append(
            {
                "id": run_id,
                "extract_id": eid,
                "entity_name": entity,
                "start_time": now,
                "watermark_date": w,
                "watermark_before": midnight(w),
                "status": "FAILED" if error else "SUCCESS",
                "error_message": error,
                "stage": not (frac or long_) and not empty,
                "merge": error is None and not empty,
                "batch_max": batch_max,
            }
        )
        if error is None and batch_max is not None:
            w = batch_max if w is None else max(w, batch_max)
    return runs


def preview(warehouse: Warehouse, feed: DataFrame, extracts: DataFrame) -> DataFrame:
    """What a replay of ``extracts`` would do, one row per run, writing nothing."""
    spec = warehouse.spec
    typed, survivors = batch_candidates(feed, spec)
    profiles = extract_profiles(typed, survivors, extracts, spec)
    first = warehouse.next_run_id()
    _, watermark = warehouse.dimension_limits()
    runs = plan_runs(profiles, watermark, list(range(first, first + len(profiles))), spec.entity_name)
    rows = [
        (r["id"], r["extract_id"], r["start_time"], r["status"], r["watermark_before"],
         (midnight(r["batch_max"]) or r["watermark_before"]) if r["status"] == "SUCCESS" else None,
         r["stage"], r["merge"], r["error_message"])
        for r in runs
    ]
    return warehouse.spark.createDataFrame(
        rows,
        "run_id long, extract_id long, start_time timestamp_ntz, status string, watermark_before timestamp_ntz, "
        "watermark_after timestamp_ntz, stages boolean, merges boolean, error_message string",
    )


def _batch_rows(survivors: DataFrame, runs: list[dict], spec: EntitySpec) -> DataFrame:
    spark = survivors.sparkSession
    staged = [(r["extract_id"], r["id"], r["watermark_date"], r["start_time"]) for r in runs if r["stage"]]
    # One row per run, so it is broadcast.
    run_df = spark.createDataFrame(
        staged, "extract_id long, source_run_id long, _wm date, load_dttm timestamp_ntz"
    )
    d = spec.watermark
    return (
        survivors.join(F.broadcast(run_df), "extract_id")
        .where(F.col("_wm").isNull() | (F.col(d) > F.col("_wm")))
        .select(*spec.business, "source_row_hash", "source_run_id", "load_dttm")
    )


def replay(
    warehouse: Warehouse,
    feed: DataFrame,
    extracts: DataFrame,
    run_ids: list[int] | None = None,
    halt_after_staging: bool = False,
) -> ReplayResult:
    """Load every extract in ``extracts`` as its own run, in landing order.

    ``feed`` holds the landed rows of those extracts. Run ids count up from
    the log's next id unless given. With ``halt_after_staging`` the runs stop
    after staging, leaving their log rows RUNNING, as a stopped process would.
    """
    spec = warehouse.spec
    typed, survivors = batch_candidates(feed, spec)
    # Used by the profiles, the id assignment's range sampling and its
    # checkpoint; kept for the replay (spilling to disk, rebuilt from lineage
    # if an executor is lost) instead of being cleaned three times.
    survivors = survivors.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _replay(warehouse, typed, survivors, extracts, run_ids, halt_after_staging)
    finally:
        survivors.unpersist()


def _replay(warehouse, typed, survivors, extracts, run_ids, halt_after_staging) -> ReplayResult:
    """Log the runs RUNNING before any row is read; log any error as FAILED and raise it."""
    spec = warehouse.spec
    order = extracts.select("extract_id", "landed_at").orderBy("landed_at", "extract_id").collect()
    if not order:
        return ReplayResult()
    if run_ids is None:
        first = warehouse.next_run_id()
        run_ids = list(range(first, first + len(order)))
    _, watermark = warehouse.dimension_limits()
    # Only the first run's watermark is known yet; the others' follow from the runs before them.
    started = [
        {
            "id": run_id, "entity_name": spec.entity_name, "extract_id": r["extract_id"], "status": "RUNNING",
            "start_time": r["landed_at"].replace(microsecond=r["landed_at"].microsecond // 1000 * 1000),
            "watermark_before": None if n else midnight(watermark),
        }
        for n, (r, run_id) in enumerate(zip(order, run_ids))
    ]
    warehouse.log_events(started)
    try:
        return _load(warehouse, typed, survivors, extracts, run_ids, watermark, halt_after_staging)
    except Exception as error:
        warehouse.log_events([failed(r, error) for r in started])
        raise


def end_time(start: dt.datetime) -> dt.datetime:
    """The present time, or the run's clock where that lies ahead."""
    return max(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), start)


def failed(run: dict, error: Exception) -> dict:
    """The log event that ends ``run`` with an error."""
    return run | {"status": "FAILED", "error_message": str(error), "end_time": end_time(run["start_time"])}


def staged_by(warehouse: Warehouse, run_ids: list[int]) -> DataFrame:
    """The staged rows of the given runs; the small join prunes staging to their partitions."""
    runs = warehouse.spark.createDataFrame([(r,) for r in run_ids], "source_run_id long")
    return warehouse.staging().join(F.broadcast(runs), "source_run_id", "left_semi")


def _load(warehouse, typed, survivors, extracts, run_ids, watermark, halt_after_staging) -> ReplayResult:
    spec = warehouse.spec
    profiles = extract_profiles(typed, survivors, extracts, spec)
    runs = plan_runs(profiles, watermark, run_ids, spec.entity_name)
    staged_ids = [r["id"] for r in runs if r["stage"]]
    counts = {}
    if staged_ids:
        rows = _batch_rows(survivors, runs, spec)
        rows = assign_ordered_ids(rows, ["source_run_id", spec.key, spec.watermark], warehouse.max_staging_id() + 1)
        written = warehouse.write_staging(rows)
        # Of several runs, each one's share is read off its own partition.
        shares = staged_by(warehouse, staged_ids).groupBy("source_run_id").count().collect() if len(staged_ids) > 1 else []
        counts = dict(map(tuple, shares)) or {staged_ids[0]: written}
    if halt_after_staging:
        return ReplayResult(runs=[r | {"status": "RUNNING"} for r in runs], staged_counts=counts)
    merged = [r["id"] for r in runs if r["merge"]]
    final = []
    for r in runs:
        ok = r["status"] == "SUCCESS"
        final.append(
            {
                "id": r["id"],
                "entity_name": r["entity_name"],
                "start_time": r["start_time"],
                "end_time": end_time(r["start_time"]),
                "status": r["status"],
                "rows_loaded": int(counts.get(r["id"], 0)) if ok else None,
                "watermark_before": r["watermark_before"],
                "watermark_after": (midnight(r["batch_max"]) or r["watermark_before"]) if ok else None,
                "error_message": r["error_message"],
                "extract_id": r["extract_id"],
                "closed": True,
            }
        )
    if merged:
        # The log events take effect with the version, so a stop in between leaves neither or both.
        publish_merge(warehouse, staged_by(warehouse, merged), max(merged), final)
    else:
        warehouse.log_events(final)
    return ReplayResult(runs=final, published_version=max(merged, default=None), staged_counts=counts)


def run_once(
    warehouse: Warehouse,
    feed: DataFrame,
    extracts: DataFrame,
    extract_id: int,
    run_id: int | None = None,
    halt_after_staging: bool = False,
) -> dict | None:
    """One daily run over one extract; raises ``RunFailed`` after logging a failure.

    Returns the run's log row. A run that a restart finds finished is not repeated.
    """
    done = None if run_id is None else warehouse.closed_run(run_id)
    if done is not None and done["status"] == "SUCCESS":
        return done
    one = extracts.where(F.col("extract_id") == F.lit(extract_id))
    rows = feed.where(F.col("extract_id") == F.lit(extract_id))
    result = replay(
        warehouse, rows, one, run_ids=None if run_id is None else [run_id], halt_after_staging=halt_after_staging
    )
    if not result.runs:
        return None
    run = result.runs[0]
    if run["status"] == "FAILED":
        raise RunFailed(run["id"], run["error_message"])
    return run


def stage_append(warehouse: Warehouse, feed: DataFrame, extracts: DataFrame, extract_id: int, run_id: int | None = None) -> int:
    """Append one extract's batch to staging under a new run id, without merging it.

    Returns the number of rows written: 0 for a batch that is empty or refused.
    """
    rows = feed.where(F.col("extract_id") == F.lit(extract_id))
    one = extracts.where(F.col("extract_id") == F.lit(extract_id))
    result = replay(warehouse, rows, one, None if run_id is None else [run_id], halt_after_staging=True)
    return sum(result.staged_counts.values())
