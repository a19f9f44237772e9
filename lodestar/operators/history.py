"""Version history derived from the staging table of successful runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.operators.clean import keep_last
from lodestar.spec import EXOPLANETS, EntitySpec

_ORDER = ["load_dttm", "source_run_id", "id"]


def successful_stage(staging: DataFrame, run_log: DataFrame) -> DataFrame:
    """Staged rows of runs the log marks SUCCESS."""
    ok = run_log.where(F.col("status") == "SUCCESS").select(F.col("id").alias("source_run_id"))
    return staging.join(ok, "source_run_id", "left_semi")


def latest_staged_values(staged: DataFrame, spec: EntitySpec = EXOPLANETS) -> DataFrame:
    """Per key, the row with the greatest (load_dttm, source_run_id, id)."""
    cols = [*spec.business, "source_row_hash", "source_run_id", "load_dttm"]
    last = keep_last(staged.select(*cols, "id"), [spec.key], _ORDER)
    return last.select(*cols)


def version_history(staged: DataFrame, spec: EntitySpec = EXOPLANETS) -> DataFrame:
    """One row per run of equal fingerprints per key: a version with its validity.

    The window per key holds one row per staging of that key, at most a few
    per run, so it is bounded by the number of runs.
    """
    k = spec.key
    w = Window.partitionBy(k).orderBy(*_ORDER)
    marked = staged.withColumn(
        "_start", F.coalesce(F.lag("source_row_hash").over(w) != F.col("source_row_hash"), F.lit(True)).cast("int")
    ).withColumn("version", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    versions = marked.groupBy(k, "version").agg(
        F.min(F.struct(*_ORDER, F.struct(*spec.attributes, "source_row_hash").alias("_v"))).alias("_first"),
        F.count("*").alias("runs"),
    )
    vw = Window.partitionBy(k).orderBy("version")
    return versions.select(
        k,
        "version",
        F.col("_first._v.source_row_hash").alias("source_row_hash"),
        F.col("_first.load_dttm").alias("valid_from"),
        F.lead("_first.load_dttm").over(vw).alias("valid_to"),
        "runs",
        *[F.col(f"_first._v.{c}").alias(c) for c in spec.attributes],
    )


def most_revised(history: DataFrame, top: int = 20, spec: EntitySpec = EXOPLANETS) -> DataFrame:
    """The keys with the most versions, ties by key in code-point order."""
    k = spec.key
    return (
        history.groupBy(k)
        .agg(
            F.count("*").alias("versions"),
            F.min("valid_from").alias("first_valid_from"),
            F.max("valid_from").alias("last_valid_from"),
        )
        .orderBy(F.desc("versions"), F.asc(k))
        .limit(top)
    )


_SUCCESS_STAGE = (
    "SELECT * FROM stage_rows WHERE source_run_id IN (SELECT id FROM load_runs WHERE status = 'SUCCESS')"
)
_BUSINESS = "hostname, discoverymethod, disc_year, disc_pubdate, pl_orbper, pl_rade, pl_bmasse, st_teff, sy_dist"
_VERSIONS = (
    f"WITH s AS ({_SUCCESS_STAGE}), "
    "m AS (SELECT *, CASE WHEN lag(source_row_hash) OVER (PARTITION BY pl_name ORDER BY load_dttm, source_run_id, id) "
    "IS DISTINCT FROM source_row_hash THEN 1 ELSE 0 END AS st FROM s), "
    "v AS (SELECT *, CAST(sum(st) OVER (PARTITION BY pl_name ORDER BY load_dttm, source_run_id, id "
    "ROWS UNBOUNDED PRECEDING) AS INTEGER) AS version FROM m), "
    "f AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY pl_name, version "
    "ORDER BY load_dttm, source_run_id, id) = 1), "
    "c AS (SELECT pl_name, version, count(*) AS runs FROM v GROUP BY pl_name, version) "
    "SELECT f.pl_name, f.version, f.source_row_hash, f.load_dttm AS valid_from, "
    "lead(f.load_dttm) OVER (PARTITION BY f.pl_name ORDER BY f.version) AS valid_to, c.runs, "
    + ", ".join(f"f.{c}" for c in _BUSINESS.split(", "))
    + " FROM f JOIN c USING (pl_name, version)"
)

# Reference SQL (DuckDB, over views named like the tables) stating what the
# staging-history queries return.
REFERENCE_SQL = {
    "latest_staged_values": (
        f"SELECT pl_name, {_BUSINESS}, source_row_hash, source_run_id, load_dttm FROM ({_SUCCESS_STAGE}) "
        "QUALIFY row_number() OVER (PARTITION BY pl_name ORDER BY load_dttm DESC, source_run_id DESC, id DESC) = 1"
    ),
    "planet_version_history": _VERSIONS,
    "most_revised_planets": (
        f"SELECT pl_name, count(*) AS versions, min(valid_from) AS first_valid_from, max(valid_from) AS last_valid_from "
        f"FROM ({_VERSIONS}) GROUP BY pl_name ORDER BY versions DESC, pl_name LIMIT 20"
    ),
}
