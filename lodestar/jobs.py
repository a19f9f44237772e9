"""Catalogue jobs: each reads the catalogue tables from one folder and runs.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``planet_feed``, ``feed_extracts``, ``extract_files``, ``planet_dim``,
``stage_rows`` and ``load_runs`` as Parquet, and returns a DataFrame. Jobs
that write (loads, staging, recorded reports) put their tables in a fresh
folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.coerce import parse_date, parse_double, parse_year, year_is_fractional
from lodestar.functions.hashing import row_hash as fingerprint
from lodestar.operators import clean as C
from lodestar.operators import history as H
from lodestar.operators import landing as N
from lodestar.operators import merge as M
from lodestar.operators import profile as P
from lodestar.operators import quality as Q
from lodestar.operators import reports as R
from lodestar.operators import runlog as L
from lodestar.operators import upkeep as U
from lodestar.operators.keys import assign_ordered_ids
from lodestar.plans.batch_run import full_refresh, restore
from lodestar.plans.publish import publish_merge
from lodestar.plans.replay import RunFailed, preview, replay, run_once
from lodestar.plans.replay import stage_append as append_batch
from lodestar.sources.csv_landing import files_as_feed, lowercase_header, parse_csv_files
from lodestar.sources.dated_landing import rows_after, store_by_date
from lodestar.sources.tables import max_value, read_table
from lodestar.sources.warehouse import Warehouse, new_warehouse_root
from lodestar.spec import EXOPLANETS, RUN_LOG_SCHEMA
from lodestar.streaming.feed_quality import feed_quality_result, start_feed_quality
from lodestar.streaming.recurring import finish_load, start_recurring_load

SPEC = EXOPLANETS


def _feed(spark, d):
    return read_table(spark, d, "planet_feed", spread_rows=True)


def _extracts(spark, d):
    return read_table(spark, d, "feed_extracts")


def _dim(spark, d):
    return read_table(spark, d, "planet_dim")


def _stage(spark, d):
    return read_table(spark, d, "stage_rows")


def _runs(spark, d):
    return read_table(spark, d, "load_runs")


def _watermark(dim: DataFrame):
    return max_value(dim, SPEC.watermark)


def _seeded(spark, d, name: str, staging: bool = True) -> Warehouse:
    """A fresh warehouse continuing the catalogue's dimension, staging and log."""
    return Warehouse(
        spark,
        new_warehouse_root(spark, name),
        SPEC,
        seed_dimension=_dim(spark, d),
        seed_staging=_stage(spark, d) if staging else None,
        seed_log=_runs(spark, d),
    )


def _latest_extract_id(extracts: DataFrame) -> int:
    return extracts.orderBy(F.desc("landed_at"), F.desc("extract_id")).first()["extract_id"]


# --- cleaning -------------------------------------------------------------


def clean_key(spark: SparkSession, d: str) -> DataFrame:
    """Feed rows with a usable planet name, the name normalised."""
    return C.clean_key(_feed(spark, d)).select("row_id", SPEC.key)


def coerce_date(spark: SparkSession, d: str) -> DataFrame:
    """Every feed row's publication date parsed from ISO text, else null."""
    return _feed(spark, d).select("row_id", parse_date(SPEC.watermark).alias(SPEC.watermark))


def coerce_int(spark: SparkSession, d: str) -> DataFrame:
    """Every feed row's discovery year as a whole number, with fractional years flagged."""
    return _feed(spark, d).select(
        "row_id", parse_year(SPEC.year).alias(SPEC.year), year_is_fractional(SPEC.year).alias("fractional")
    )


def coerce_double(spark: SparkSession, d: str) -> DataFrame:
    """Every feed row's five measures parsed as doubles, else null."""
    return _feed(spark, d).select("row_id", *[parse_double(m).alias(m) for m in SPEC.measures])


def row_hash(spark: SparkSession, d: str) -> DataFrame:
    """The fingerprint of every dimension row, recomputed from its values."""
    return _dim(spark, d).select("id", fingerprint(SPEC).alias("row_hash"))


def dedup_keep_last(spark: SparkSession, d: str) -> DataFrame:
    """Per extract, the last line of every (name, date), with the group's size."""
    typed = C.typed_rows(_feed(spark, d))
    return C.dedup_keep_last(typed, SPEC, count_as="lines").select(
        "extract_id", SPEC.key, SPEC.watermark, "row_id", "lines"
    )


def clean_batch(spark: SparkSession, d: str) -> DataFrame:
    """Every extract's typed, deduplicated, fingerprinted batch.

    Extracts rejected for a fractional year are recorded; the session's view
    ``rejected_extracts`` lists them.
    """
    wh = Warehouse(spark, new_warehouse_root(spark, "clean_batch"), SPEC)
    batches = C.clean_batches(_feed(spark, d), _extracts(spark, d), store=lambda rejected: wh.record("rejected_extracts", rejected))
    batches.rejected.createOrReplaceTempView("rejected_extracts")
    return batches.rows


def audit_stamp(spark: SparkSession, d: str) -> DataFrame:
    """Per cleaned batch: its row count and the one load timestamp all rows share."""
    rows = C.clean_batches(_feed(spark, d), _extracts(spark, d)).rows
    return rows.groupBy("extract_id").agg(F.count("*").alias("rows"), F.max("load_dttm").alias("load_dttm"))


def lowercase_columns(spark: SparkSession, d: str) -> DataFrame:
    """Each landed CSV file's header names in lower case."""
    return lowercase_header(read_table(spark, d, "extract_files", spread_rows=True))


def quarantine_rows(spark: SparkSession, d: str) -> DataFrame:
    """Feed rows cleaning drops, with the reason; written out as a quarantine table."""
    wh = Warehouse(spark, new_warehouse_root(spark, "quarantine"), SPEC)
    return wh.record("quarantine", C.quarantine_rows(_feed(spark, d)))


def csv_extract(spark: SparkSession, d: str) -> DataFrame:
    """Every landed CSV file parsed into text rows of the catalogue columns."""
    return parse_csv_files(read_table(spark, d, "extract_files", spread_rows=True))


# --- feed profiles --------------------------------------------------------


def extract_summary(spark: SparkSession, d: str) -> DataFrame:
    return P.extract_summary(_feed(spark, d), _extracts(spark, d))


def feed_column_profile(spark: SparkSession, d: str) -> DataFrame:
    return P.feed_column_profile(_feed(spark, d))


def coercion_failure_counts(spark: SparkSession, d: str) -> DataFrame:
    return P.coercion_failure_counts(_feed(spark, d))


def exact_duplicate_lines(spark: SparkSession, d: str) -> DataFrame:
    return P.exact_duplicate_lines(_feed(spark, d))


def same_day_revisions(spark: SparkSession, d: str) -> DataFrame:
    return P.same_day_revisions(_feed(spark, d))


def case_variant_keys(spark: SparkSession, d: str) -> DataFrame:
    return P.case_variant_keys(_dim(spark, d), _feed(spark, d))


def hash_drift(spark: SparkSession, d: str) -> DataFrame:
    return P.hash_drift(_dim(spark, d))


def republished_planets(spark: SparkSession, d: str) -> DataFrame:
    extracts = _extracts(spark, d)
    rows = C.clean_batches(_feed(spark, d), extracts).rows
    return P.republished_planets(rows, extracts)


def hot_name_share(spark: SparkSession, d: str) -> DataFrame:
    return P.hot_name_share(_feed(spark, d), top=10)


def landing_gaps(spark: SparkSession, d: str) -> DataFrame:
    return P.landing_gaps(_extracts(spark, d), _feed(spark, d))


def late_rows_report(spark: SparkSession, d: str) -> DataFrame:
    return P.late_rows_report(_feed(spark, d), _watermark(_dim(spark, d)))


def batch_key_conflicts(spark: SparkSession, d: str) -> DataFrame:
    return P.batch_key_conflicts(_feed(spark, d), _watermark(_dim(spark, d)))


def missed_corrections(spark: SparkSession, d: str) -> DataFrame:
    dim = _dim(spark, d)
    rows = C.clean_batches(_feed(spark, d), _extracts(spark, d)).rows
    return P.missed_corrections(rows, dim, _watermark(dim))


def enforce_constraints(spark: SparkSession, d: str) -> DataFrame:
    """Per batch and rule, the violations of the stored-table rules.

    Batches that break no rule are then written; the others are refused whole.
    """
    wh = Warehouse(spark, new_warehouse_root(spark, "constraints"), SPEC)
    rows = wh.record("cleaned", C.clean_batches(_feed(spark, d), _extracts(spark, d)).rows)
    violations = wh.record("violations", P.enforce_constraints(rows))
    try:
        P.write_if_valid(rows, violations, f"{wh.outputs_path}/batches")
    except P.ConstraintViolation:
        pass  # the refusal is the expected outcome on dirty batches; the counts say why
    return violations


def batch_metrics(spark: SparkSession, d: str) -> DataFrame:
    rows = C.clean_batches(_feed(spark, d), _extracts(spark, d)).rows
    return Q.batch_metrics(rows)


def incremental_scan(spark: SparkSession, d: str) -> DataFrame:
    """Feed rows dated strictly after the dimension's high watermark (all if none)."""
    landing = f"{new_warehouse_root(spark, 'incremental_scan')}/landing"
    store_by_date(_feed(spark, d), landing)
    return rows_after(spark, landing, _watermark(_dim(spark, d)))


def surrogate_keys(spark: SparkSession, d: str) -> DataFrame:
    """Ids for feed names the dimension lacks, continuing its sequence by name."""
    dim = _dim(spark, d)
    names = C.clean_key(_feed(spark, d).select(SPEC.key)).distinct()
    new = names.join(dim.select(SPEC.key), SPEC.key, "left_anti")
    start = (max_value(dim, "id") or 0) + 1
    return assign_ordered_ids(new, [SPEC.key], start).select(SPEC.key, "id")


# --- dimension and staging checks ----------------------------------------


def high_watermark(spark: SparkSession, d: str) -> DataFrame:
    return Q.high_watermark(_dim(spark, d))


def check_row_count(spark: SparkSession, d: str) -> DataFrame:
    return Q.check_row_count(_dim(spark, d))


def check_key_duplicates(spark: SparkSession, d: str) -> DataFrame:
    return Q.check_key_duplicates(_dim(spark, d))


def check_stage_duplicates(spark: SparkSession, d: str) -> DataFrame:
    return Q.check_stage_duplicates(_stage(spark, d))


def duplicate_gate(spark: SparkSession, d: str) -> DataFrame:
    """The gate's count of repeated names; recorded first, then the gate fails if positive."""
    from lodestar.plans.scheduled import GateOutcome, run_gate

    wh = Warehouse(spark, new_warehouse_root(spark, "duplicate_gate"), SPEC)
    try:
        return run_gate(wh, _dim(spark, d)).select("duplicate_count")
    except GateOutcome as failed:
        return failed.recorded.select("duplicate_count")


def current_view(spark: SparkSession, d: str) -> DataFrame:
    return R.current_view(_dim(spark, d))


def discoveries_by_year_method(spark: SparkSession, d: str) -> DataFrame:
    return R.discoveries_by_year_method(R.current_view(_dim(spark, d)))


def planets_per_host(spark: SparkSession, d: str) -> DataFrame:
    return R.planets_per_host(R.current_view(_dim(spark, d)))


def approx_distinct_names_per_extract(spark: SparkSession, d: str) -> DataFrame:
    return R.approx_distinct_names(_feed(spark, d))


def approx_measure_quantiles(spark: SparkSession, d: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of each measure of the reporting view."""
    view = R.current_view(_dim(spark, d))
    return R.approx_measure_quantiles(view, [SPEC.view_names[m] for m in SPEC.measures])


def approx_hot_names(spark: SparkSession, d: str) -> DataFrame:
    return P.heavy_hitters(_feed(spark, d), share=0.01)


# --- staging history and run log -----------------------------------------


def _successful_stage(spark, d):
    return H.successful_stage(_stage(spark, d), _runs(spark, d))


def planet_version_history(spark: SparkSession, d: str) -> DataFrame:
    return H.version_history(_successful_stage(spark, d))


def latest_staged_values(spark: SparkSession, d: str) -> DataFrame:
    return H.latest_staged_values(_successful_stage(spark, d))


def most_revised_planets(spark: SparkSession, d: str) -> DataFrame:
    return H.most_revised(H.version_history(_successful_stage(spark, d)), top=20)


def recent_runs(spark: SparkSession, d: str) -> DataFrame:
    return L.recent_runs(_runs(spark, d))


def stale_runs(spark: SparkSession, d: str) -> DataFrame:
    return L.stale_runs(_runs(spark, d))


def watermark_regressions(spark: SparkSession, d: str) -> DataFrame:
    return L.watermark_regressions(_runs(spark, d))


def run_duration_stats(spark: SparkSession, d: str) -> DataFrame:
    return L.run_duration_stats(_runs(spark, d))


def failure_reasons(spark: SparkSession, d: str) -> DataFrame:
    return L.failure_reasons(_runs(spark, d))


def stage_log_reconcile(spark: SparkSession, d: str) -> DataFrame:
    return L.stage_log_reconcile(_runs(spark, d), _stage(spark, d))


def run_history_daily(spark: SparkSession, d: str) -> DataFrame:
    return L.run_history_daily(_runs(spark, d))


# --- merge of the latest successful staged run ---------------------------


def _latest_staged_source(spark, d) -> tuple[int | None, DataFrame]:
    """Run R (greatest SUCCESS run with staged rows... by log) and its staged rows."""
    ok = _runs(spark, d).where(F.col("status") == "SUCCESS").select(F.col("id").alias("source_run_id"))
    stage = _stage(spark, d)
    run_id = max_value(stage.join(ok, "source_run_id", "left_semi"), "source_run_id")
    source = stage.where(F.col("source_run_id") == F.lit(run_id))
    return run_id, source


def stage_run_scan(spark: SparkSession, d: str) -> DataFrame:
    _, source = _latest_staged_source(spark, d)
    return source.select(*SPEC.business, "source_row_hash")


def merge_changed_rows(spark: SparkSession, d: str) -> DataFrame:
    _, source = _latest_staged_source(spark, d)
    return M.changed_rows(_dim(spark, d), source)


def merge_new_rows(spark: SparkSession, d: str) -> DataFrame:
    _, source = _latest_staged_source(spark, d)
    return M.new_rows(_dim(spark, d), source)


def merge_unchanged_rows(spark: SparkSession, d: str) -> DataFrame:
    _, source = _latest_staged_source(spark, d)
    return M.unchanged_rows(_dim(spark, d), source)


def merge_outcome_counts(spark: SparkSession, d: str) -> DataFrame:
    run_id, source = _latest_staged_source(spark, d)
    fails = not M.source_key_conflicts(source).isEmpty()
    counts = M.outcome_counts(_dim(spark, d), source)
    return counts.select(F.lit(run_id).cast("long").alias("run_id"), *counts.columns, F.lit(fails).alias("fails"))


def merge_upsert(spark: SparkSession, d: str) -> DataFrame:
    """Upsert the latest successful staged run into the dimension and publish it.

    A source that repeats a key fails the merge and leaves the dimension as it was.
    """
    run_id, source = _latest_staged_source(spark, d)
    wh = Warehouse(spark, new_warehouse_root(spark, "merge_upsert"), SPEC, seed_dimension=_dim(spark, d))
    if run_id is None or M.source_key_conflicts(source).limit(1).count() > 0:
        return wh.dimension()
    now = max_value(source, "load_dttm")
    source = source.withColumn("load_dttm", F.lit(now).cast("timestamp_ntz"))
    publish_merge(wh, source, run_id)
    return wh.dimension()


# --- loads -------------------------------------------------------------------


def incremental_load(spark: SparkSession, d: str) -> DataFrame:
    """The daily run over the newest extract; a failed run leaves the dimension as it was."""
    wh = _seeded(spark, d, "incremental_load")
    extracts = _extracts(spark, d)
    try:
        run_once(wh, _feed(spark, d), extracts, _latest_extract_id(extracts))
    except RunFailed:
        pass  # logged FAILED by the run; the published dimension is unchanged
    return wh.dimension()


def run_log(spark: SparkSession, d: str) -> DataFrame:
    """The audit row of the daily run, after its start and end transitions."""
    wh = _seeded(spark, d, "run_log")
    extracts = _extracts(spark, d)
    run_id = wh.next_run_id()
    try:
        run_once(wh, _feed(spark, d), extracts, _latest_extract_id(extracts), run_id=run_id)
    except RunFailed:
        pass  # the log row says FAILED
    return wh.run_log().where(F.col("id") == F.lit(run_id))


def scheduled_load_with_gate(spark: SparkSession, d: str) -> DataFrame:
    """The daily run, then the duplicate gate on the resulting dimension.

    The outcome row is recorded before the gate raises, so a failing gate
    fails the job without changing the logged run.
    """
    from lodestar.plans.scheduled import GateOutcome, scheduled_load

    wh = _seeded(spark, d, "scheduled_load")
    extracts = _extracts(spark, d)
    try:
        return scheduled_load(wh, _feed(spark, d), extracts, _latest_extract_id(extracts))
    except GateOutcome as failed:
        return failed.recorded


def check_rerun_stable(spark: SparkSession, d: str) -> DataFrame:
    """Dimension size after the daily run and after repeating it (same extract, same clock)."""
    wh = _seeded(spark, d, "rerun")
    feed, extracts = _feed(spark, d), _extracts(spark, d)
    eid = _latest_extract_id(extracts)
    counts = []
    for _ in range(2):
        try:
            run_once(wh, feed, extracts, eid)
        except RunFailed:
            pass  # a failed run leaves the dimension unchanged
        counts.append(wh.dimension().count())
    return spark.createDataFrame([tuple(counts)], "dim_row_count long, dim_row_count_after_second_run long")


def restart_interrupted_run(spark: SparkSession, d: str) -> DataFrame:
    """A daily run stopped after staging, then started again for the same run id."""
    wh = _seeded(spark, d, "restart")
    feed, extracts = _feed(spark, d), _extracts(spark, d)
    eid = _latest_extract_id(extracts)
    run_id = wh.next_run_id()
    run_once(wh, feed, extracts, eid, run_id=run_id, halt_after_staging=True)
    try:
        run_once(wh, feed, extracts, eid, run_id=run_id)
    except RunFailed:
        pass  # logged FAILED; the dimension is unchanged
    return wh.dimension()


def stage_append(spark: SparkSession, d: str) -> DataFrame:
    """Staging after appending the newest extract's batch under a new run id."""
    wh = _seeded(spark, d, "stage_append")
    extracts = _extracts(spark, d)
    append_batch(wh, _feed(spark, d), extracts, _latest_extract_id(extracts))
    return wh.staging()


def initial_full_load(spark: SparkSession, d: str) -> DataFrame:
    """First run: the earliest extract with rows into an empty dimension, run id 1."""
    wh = Warehouse(spark, new_warehouse_root(spark, "initial_load"), SPEC)
    wh.bootstrap()
    feed, extracts = _feed(spark, d), _extracts(spark, d)
    with_rows = extracts.join(feed.select("extract_id").distinct(), "extract_id", "left_semi")
    first = with_rows.orderBy("landed_at", "extract_id").first()
    if first is not None:
        try:
            run_once(wh, feed, extracts, first["extract_id"], run_id=1)
        except RunFailed:
            pass  # logged FAILED; the dimension stays empty
    return wh.dimension()


def catch_up_load(spark: SparkSession, d: str) -> DataFrame:
    """Every landed extract replayed in landing order, each as its own run."""
    wh = _seeded(spark, d, "catch_up")
    replay(wh, _feed(spark, d), _extracts(spark, d))
    return wh.dimension()


def catch_up_preview(spark: SparkSession, d: str) -> DataFrame:
    """Dry run of the catch-up: each planned run's outcome, watermarks and error, nothing written."""
    wh = Warehouse(spark, new_warehouse_root(spark, "preview"), SPEC, seed_dimension=_dim(spark, d), seed_log=_runs(spark, d))
    return preview(wh, _feed(spark, d), _extracts(spark, d))


def catch_up_run_log(spark: SparkSession, d: str) -> DataFrame:
    """The run-log rows the catch-up replay writes, one per extract."""
    wh = _seeded(spark, d, "catch_up_log")
    first = wh.next_run_id()
    replay(wh, _feed(spark, d), _extracts(spark, d))
    return wh.run_log().where(F.col("id") >= F.lit(first))


def rebuild_dimension(spark: SparkSession, d: str) -> DataFrame:
    """The dimension rebuilt from nothing by replaying every extract; ids and runs from 1."""
    wh = Warehouse(spark, new_warehouse_root(spark, "rebuild"), SPEC)
    wh.bootstrap()
    replay(wh, _feed(spark, d), _extracts(spark, d))
    return wh.dimension()


def load_csv_landing(spark: SparkSession, d: str) -> DataFrame:
    """Raw landed CSV files loaded one run per file, in landing order."""
    feed, extracts = files_as_feed(read_table(spark, d, "extract_files", spread_rows=True))
    wh = _seeded(spark, d, "csv_landing")
    replay(wh, feed, extracts)
    return wh.dimension()


def _feed_stream(spark, d):
    """The feed as a stream's source path and schema."""
    path = f"{d.rstrip('/')}/planet_feed.parquet"
    # A stream takes a pattern, but no single file.
    return f"{path}*", spark.read.parquet(path).schema


def recurring_stream_load(spark: SparkSession, d: str) -> DataFrame:
    """The dimension kept current from the feed as a stream, each extract one run."""
    extracts = _extracts(spark, d)
    wh = _seeded(spark, d, "stream_load")
    start_recurring_load(wh, *_feed_stream(spark, d), extracts, f"{wh.root}/checkpoint").awaitTermination()
    finish_load(wh, extracts)
    return wh.dimension()


def stream_feed_quality(spark: SparkSession, d: str) -> DataFrame:
    """Line, key and date quality of every extract of the streamed feed."""
    state = new_warehouse_root(spark, "stream_quality")
    start_feed_quality(spark, *_feed_stream(spark, d), state).awaitTermination()
    return feed_quality_result(spark, state, _extracts(spark, d))


def full_refresh_load(spark: SparkSession, d: str) -> DataFrame:
    """The dimension after merging the newest landed values of every planet, without a watermark."""
    wh = _seeded(spark, d, "full_refresh", staging=False)
    full_refresh(wh, _feed(spark, d), _extracts(spark, d))
    return wh.dimension()


def dimension_invariants(spark: SparkSession, d: str) -> DataFrame:
    """Laws the catch-up replay keeps against the starting dimension, with violations."""
    from lodestar.plans.scheduled import replay_invariants

    start = _dim(spark, d)
    wh = _seeded(spark, d, "invariants")
    replay(wh, _feed(spark, d), _extracts(spark, d))
    return replay_invariants(start, wh.dimension())


# --- upkeep ------------------------------------------------------------------


def table_bootstrap(spark: SparkSession, d: str) -> DataFrame:
    """Create the tables missing beside an existing dimension; list every table's columns and size."""
    wh = Warehouse(spark, new_warehouse_root(spark, "bootstrap"), SPEC, seed_dimension=_dim(spark, d))
    for _ in range(2):  # The second time finds every table in place.
        wh.bootstrap()
    tables = {
        "stage_rows": (SPEC.staging_schema(), wh.staging()),
        "planet_dim": (SPEC.dimension_schema(), wh.dimension()),
        "load_runs": (RUN_LOG_SCHEMA, wh.run_log()),
    }
    rows = []
    for name, (schema, table) in tables.items():
        size = table.count()
        rows += [(name, i, f.name, f.dataType.simpleString(), not f.nullable, size) for i, f in enumerate(schema.fields, 1)]
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, required boolean, table_rows long"
    )


def restore_from_staging(spark: SparkSession, d: str) -> DataFrame:
    """A lost dimension, recovered by merging every successful staged run again."""
    wh = Warehouse(spark, new_warehouse_root(spark, "restore"), SPEC)
    return restore(wh, _stage(spark, d), _runs(spark, d))


def repair_duplicate_planets(spark: SparkSession, d: str) -> DataFrame:
    """The dimension with one row per planet name; removed rows are recorded with the id kept."""
    dim = _dim(spark, d)
    wh = Warehouse(spark, new_warehouse_root(spark, "repair"), SPEC, seed_dimension=dim)
    repaired = wh.record("repaired", U.one_row_per_key(dim))
    wh.record("removed_rows", U.removed_rows(dim, repaired))
    Q.enforce_gate(Q.duplicate_gate(repaired))
    wh.publish_dimension(repaired, 1)
    return wh.dimension()


def retire_withdrawn_planets(spark: SparkSession, d: str) -> DataFrame:
    """The dimension, current only where the newest full scan still lists the planet."""
    dim, feed = _dim(spark, d), _feed(spark, d)
    wh = Warehouse(spark, new_warehouse_root(spark, "retire"), SPEC, seed_dimension=dim)
    scan = U.newest_full_scan(_extracts(spark, d), feed)
    if scan is not None:
        listed = C.clean_key(feed.where(F.col("extract_id") == F.lit(scan["extract_id"])).select(SPEC.key))
        wh.publish_dimension(U.judge_current(dim, listed, scan["landed_at"]), 1)
    after = wh.dimension()
    flips = U.version_diff(dim, after).groupBy(F.when(F.col("new_is_current"), "returned").otherwise("retired").alias("change"))
    wh.record("retirement", flips.agg(F.count("*").alias("planets")))
    return after


def dimension_version_diff(spark: SparkSession, d: str) -> DataFrame:
    """The rows a catch-up load added to the dimension or changed, before and after."""
    return U.version_diff(_dim(spark, d), catch_up_load(spark, d))


def staging_retention(spark: SparkSession, d: str) -> DataFrame:
    """Old staged runs that could be removed, as no dimension row depends on them."""
    return U.removable_runs(_stage(spark, d), _runs(spark, d), _dim(spark, d))


def landing_completeness(spark: SparkSession, d: str) -> DataFrame:
    """Every announced or landed file, and whether it arrived whole."""
    landed = N.landed_sizes(_extracts(spark, d), _feed(spark, d), read_table(spark, d, "extract_files", spread_rows=True))
    return N.landing_completeness(landed, read_table(spark, d, "landing_manifests"))


def new_discoveries_by_month(spark: SparkSession, d: str) -> DataFrame:
    """New planets by month of landing and discovery method."""
    extracts = _extracts(spark, d)
    batches = C.clean_batches(_feed(spark, d), extracts).rows
    return N.new_discoveries_by_month(batches, extracts, _dim(spark, d))


def backfill_plan(spark: SparkSession, d: str) -> DataFrame:
    """The publication days that no complete extract covers, as windows to request again."""
    extracts = _extracts(spark, d)
    truncated = landing_completeness(spark, d).where("verdict = 'truncated'")
    return N.backfill_plan(extracts, truncated, C.clean_batches(_feed(spark, d), extracts).rows)
