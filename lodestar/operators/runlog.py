"""Analyses of the run audit log (one row per run)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.text import strip_ws


def recent_runs(log: DataFrame, top: int = 20) -> DataFrame:
    """The latest runs by id, newest first."""
    return log.orderBy(F.desc("id")).limit(top).select(
        "id", "entity_name", "status", "rows_loaded", "watermark_before", "watermark_after",
        "start_time", "end_time", "error_message",
    )


def stale_runs(log: DataFrame) -> DataFrame:
    """RUNNING rows a later run of the same entity has overtaken.

    The window per entity spans the log, one row per run.
    """
    w = Window.partitionBy("entity_name").orderBy("start_time", "id")
    return (
        log.withColumn("superseded_by", F.lead("id").over(w))
        .where((F.col("status") == "RUNNING") & F.col("superseded_by").isNotNull())
        .select("id", "entity_name", "start_time", "superseded_by")
    )


def watermark_regressions(log: DataFrame) -> DataFrame:
    """Runs whose watermark went backwards or does not continue the last success."""
    w = Window.partitionBy("entity_name").orderBy("start_time", "id").rowsBetween(Window.unboundedPreceding, -1)
    good_after = F.when((F.col("status") == "SUCCESS") & F.col("watermark_after").isNotNull(), F.col("watermark_after"))
    marked = log.withColumn("expected", F.last(good_after, ignorenulls=True).over(w))
    backwards = (
        F.col("watermark_before").isNotNull()
        & F.col("watermark_after").isNotNull()
        & (F.col("watermark_after") < F.col("watermark_before"))
    )
    gap = F.col("expected").isNotNull() & ~F.col("watermark_before").eqNullSafe(F.col("expected"))
    return marked.where(backwards | gap).select(
        "id",
        "entity_name",
        F.when(backwards, F.lit("backwards")).otherwise(F.lit("gap")).alias("kind"),
        "watermark_before",
        F.when(backwards, F.lit(None)).otherwise(F.col("expected")).cast("timestamp_ntz").alias("expected_before"),
    )


def run_duration_stats(log: DataFrame) -> DataFrame:
    """Per (entity, status): runs, finished runs, durations and staged rows."""
    secs = F.timestamp_diff("MICROSECOND", F.col("start_time"), F.col("end_time")).cast("double") / 1e6
    return log.groupBy("entity_name", "status").agg(
        F.count("*").alias("runs"),
        F.count("end_time").alias("finished"),
        F.min(secs).alias("min_seconds"),
        F.max(secs).alias("max_seconds"),
        F.avg(secs).alias("avg_seconds"),
        F.coalesce(F.sum("rows_loaded"), F.lit(0)).cast("long").alias("rows_loaded_total"),
    )


def error_class(message) -> F.Column:
    """Text before the first ':' of the last non-blank line; 'unknown' otherwise."""
    msg = F.col(message) if isinstance(message, str) else message
    lines = F.filter(F.split(msg, "\n"), lambda line: strip_ws(line) != "")
    last = F.try_element_at(lines, F.lit(-1))
    return (
        F.when(msg.isNull() | (F.size(lines) == 0), F.lit("unknown"))
        .when(F.instr(last, ":") > 0, strip_ws(F.substring_index(last, ":", 1)))
        .otherwise(F.lit("unknown"))
    )


def failure_reasons(log: DataFrame) -> DataFrame:
    """Failed runs grouped by entity and error class."""
    failed = log.where(F.col("status") == "FAILED").withColumn("error_class", error_class("error_message"))
    return failed.groupBy("entity_name", "error_class").agg(
        F.count("*").alias("failures"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
    )


def stage_log_reconcile(log: DataFrame, staging: DataFrame) -> DataFrame:
    """Each run's logged row count against the rows it left in staging."""
    staged = staging.groupBy(F.col("source_run_id").alias("run_id")).agg(F.count("*").alias("staged"))
    runs = log.select(F.col("id").alias("run_id"), "status", "rows_loaded")
    j = runs.join(staged, "run_id", "full_outer").withColumn("staged", F.coalesce("staged", F.lit(0)).cast("long"))
    # A run without a log row is not a success either.
    success = F.col("status").eqNullSafe("SUCCESS")
    ok = (success & (F.col("rows_loaded") == F.col("staged"))) | (~success & (F.col("staged") == 0))
    orphan = ~success & (F.col("staged") > 0)
    verdict = F.when(F.coalesce(ok, F.lit(False)), "ok").when(orphan, "orphan_stage").otherwise("mismatch")
    return j.select("run_id", "status", "rows_loaded", "staged", verdict.alias("verdict"))


def run_history_daily(log: DataFrame) -> DataFrame:
    """Per entity and start day: runs, outcomes, staged rows, latest watermark."""
    status = F.col("status")
    return log.groupBy("entity_name", F.to_date("start_time").alias("run_date")).agg(
        F.count("*").alias("runs"),
        F.count_if(status == "SUCCESS").alias("succeeded"),
        F.count_if(status == "FAILED").alias("failed"),
        F.count_if(status == "RUNNING").alias("running"),
        F.coalesce(F.sum(F.when(status == "SUCCESS", F.col("rows_loaded"))), F.lit(0)).cast("long").alias("rows_loaded"),
        F.max("watermark_after").alias("max_watermark_after"),
    )


# Reference SQL (DuckDB, over views named like the tables) stating what the
# run-log analyses return.
REFERENCE_SQL = {
    "recent_runs": (
        "SELECT id, entity_name, status, rows_loaded, watermark_before, watermark_after, start_time, end_time, "
        "error_message FROM load_runs ORDER BY id DESC LIMIT 20"
    ),
    "stale_runs": (
        "SELECT id, entity_name, start_time, superseded_by FROM (SELECT *, lead(id) OVER "
        "(PARTITION BY entity_name ORDER BY start_time, id) AS superseded_by FROM load_runs) "
        "WHERE status = 'RUNNING' AND superseded_by IS NOT NULL"
    ),
    "run_duration_stats": (
        "SELECT entity_name, status, count(*) AS runs, count(end_time) AS finished, "
        "min(date_diff('microsecond', start_time, end_time) / 1e6) AS min_seconds, "
        "max(date_diff('microsecond', start_time, end_time) / 1e6) AS max_seconds, "
        "avg(date_diff('microsecond', start_time, end_time) / 1e6) AS avg_seconds, "
        "coalesce(sum(rows_loaded), 0) AS rows_loaded_total FROM load_runs GROUP BY entity_name, status"
    ),
    "run_history_daily": (
        "SELECT entity_name, CAST(start_time AS DATE) AS run_date, count(*) AS runs, "
        "count(*) FILTER (WHERE status = 'SUCCESS') AS succeeded, count(*) FILTER (WHERE status = 'FAILED') AS failed, "
        "count(*) FILTER (WHERE status = 'RUNNING') AS running, "
        "coalesce(sum(rows_loaded) FILTER (WHERE status = 'SUCCESS'), 0) AS rows_loaded, "
        "max(watermark_after) AS max_watermark_after FROM load_runs GROUP BY entity_name, CAST(start_time AS DATE)"
    ),
    "stage_log_reconcile": (
        "WITH s AS (SELECT source_run_id AS run_id, count(*) AS staged FROM stage_rows GROUP BY source_run_id), "
        "j AS (SELECT coalesce(l.id, s.run_id) AS run_id, l.status, l.rows_loaded, coalesce(s.staged, 0) AS staged "
        "FROM load_runs l FULL OUTER JOIN s ON l.id = s.run_id) "
        "SELECT run_id, status, rows_loaded, staged, CASE "
        "WHEN (status = 'SUCCESS' AND rows_loaded = staged) OR (status IS DISTINCT FROM 'SUCCESS' AND staged = 0) THEN 'ok' "
        "WHEN status IS DISTINCT FROM 'SUCCESS' AND staged > 0 THEN 'orphan_stage' ELSE 'mismatch' END AS verdict FROM j"
    ),
    "watermark_regressions": (
        "WITH m AS (SELECT *, last_value(CASE WHEN status = 'SUCCESS' THEN watermark_after END IGNORE NULLS) OVER "
        "(PARTITION BY entity_name ORDER BY start_time, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS expected "
        "FROM load_runs), k AS (SELECT *, watermark_after < watermark_before AS backwards, "
        "expected IS NOT NULL AND watermark_before IS DISTINCT FROM expected AS gap FROM m) "
        "SELECT id, entity_name, CASE WHEN backwards THEN 'backwards' ELSE 'gap' END AS kind, watermark_before, "
        "CASE WHEN backwards THEN NULL ELSE expected END AS expected_before FROM k "
        "WHERE coalesce(backwards, false) OR gap"
    ),
}
