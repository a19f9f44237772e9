"""Upkeep of a loaded dimension: repair, retirement, audits and clean-up of staging."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.operators.clean import clean_key
from lodestar.spec import EXOPLANETS, EntitySpec


def one_row_per_key(dimension: DataFrame, spec: EntitySpec = EXOPLANETS) -> DataFrame:
    """The dimension with its best row for each key: current, last seen, greatest id.

    The kept row takes the earliest ``first_seen_dttm`` of its key and loses no other value.
    """
    rest = [c for c in dimension.columns if c != spec.key]
    best = F.max(F.struct("is_current", "last_seen_dttm", "id", F.struct(*rest).alias("row")))["row"]
    kept = dimension.groupBy(spec.key).agg(best.alias("row"), F.min("first_seen_dttm").alias("first"))
    value = {c: F.col(f"row.{c}") for c in rest} | {spec.key: F.col(spec.key), "first_seen_dttm": F.col("first")}
    return kept.select(*[value[c].alias(c) for c in dimension.columns])


def removed_rows(dimension: DataFrame, repaired: DataFrame, spec: EntitySpec = EXOPLANETS) -> DataFrame:
    """Rows that a repair took out, each with the id of the row kept for its key."""
    kept = repaired.select(spec.key, F.col("id").alias("kept_id"))
    return dimension.join(kept, spec.key).where(F.col("id") != F.col("kept_id"))


def newest_full_scan(extracts: DataFrame, feed: DataFrame, spec: EntitySpec = EXOPLANETS):
    """The latest extract requested without a cutoff that lists any key; None without one."""
    scans = extracts.where(F.col("requested_cutoff").isNull())
    listed = clean_key(feed.select("extract_id", spec.key), spec).select("extract_id").distinct()
    return scans.join(listed, "extract_id", "left_semi").orderBy(F.desc("landed_at"), F.desc("extract_id")).first()


def judge_current(
    dimension: DataFrame, listed: DataFrame, scanned_at: dt.datetime, spec: EntitySpec = EXOPLANETS
) -> DataFrame:
    """Mark rows current exactly if ``listed`` holds their key; rows first seen after the scan stay."""
    names = listed.select(F.col(spec.key).alias("_listed")).distinct()
    judged = dimension.join(names, F.col(spec.key) == F.col("_listed"), "left")
    known = F.col("first_seen_dttm") <= F.lit(str(scanned_at)).cast("timestamp_ntz")
    current = F.when(known, F.col("_listed").isNotNull()).otherwise(F.col("is_current"))
    return judged.select(*[current.alias(c) if c == "is_current" else F.col(c) for c in dimension.columns])


def version_diff(old: DataFrame, new: DataFrame, spec: EntitySpec = EXOPLANETS) -> DataFrame:
    """Rows that ``new`` adds to ``old`` or changes in any column, with the values before and after.

    Rows are matched by id. Loads never remove one, so rows only in ``old`` are not looked for.
    """
    before = old.select(*[F.col(c).alias(f"old_{c}") for c in old.columns])
    pairs = new.join(before, F.col("id") == F.col("old_id"), "left")
    same = F.lit(True)
    for c in new.columns:
        same = same & F.col(c).eqNullSafe(F.col(f"old_{c}"))
    shown = [*spec.attributes, "source_row_hash", "last_seen_dttm", "is_current"]
    change = F.when(F.col("old_id").isNull(), "inserted").otherwise("updated")
    values = [x for c in shown for x in (F.col(f"old_{c}"), F.col(c).alias(f"new_{c}"))]
    return pairs.where(F.col("old_id").isNull() | ~same).select("id", change.alias("change"), spec.key, *values)


def removable_runs(
    staging: DataFrame, run_log: DataFrame, dimension: DataFrame, days: int = 90, spec: EntitySpec = EXOPLANETS
) -> DataFrame:
    """Staged runs over ``days`` old on which no dimension row depends.

    A row depends on the latest successful run that staged its key with its fingerprint.
    """
    staged = staging.groupBy(F.col("source_run_id").alias("run_id")).agg(
        F.max("load_dttm").alias("load_dttm"), F.count("*").alias("staged_rows")
    )
    runs = staged.join(run_log.select(F.col("id").alias("run_id"), "status"), "run_id", "left")
    version = [spec.key, "source_row_hash"]
    good = runs.where(F.col("status") == "SUCCESS").select("run_id", F.col("load_dttm").alias("_clock"))
    sources = (
        staging.select(*version, F.col("source_run_id").alias("run_id"))
        .join(good, "run_id")
        .groupBy(*version)
        .agg(F.max(F.struct("_clock", "run_id"))["run_id"].alias("run_id"))
    )
    needed = sources.join(dimension.select(*version), version, "left_semi").select("run_id").distinct()
    newest = staging.agg(F.max("load_dttm").alias("_newest"))
    old = runs.join(F.broadcast(newest), F.col("load_dttm") < F.col("_newest") - F.make_dt_interval(F.lit(days)))
    return old.join(needed, "run_id", "left_anti").select("run_id", "status", "load_dttm", "staged_rows")


_NEWEST = "(SELECT max(load_dttm) FROM stage_rows)"

# Reference SQL (DuckDB, over views named like the tables) stating what a repair
# leaves and which staged runs could be removed.
REFERENCE_SQL = {
    "repair_duplicate_planets": (
        "SELECT * REPLACE ((SELECT min(e.first_seen_dttm) FROM planet_dim e WHERE e.pl_name = d.pl_name) AS first_seen_dttm) "
        "FROM planet_dim d QUALIFY row_number() OVER "
        "(PARTITION BY pl_name ORDER BY is_current DESC, last_seen_dttm DESC, id DESC) = 1"
    ),
    "staging_retention": (
        "WITH runs AS (SELECT source_run_id AS run_id, max(load_dttm) AS load_dttm, count(*) AS staged_rows "
        "FROM stage_rows GROUP BY source_run_id), "
        "good AS (SELECT r.* FROM runs r JOIN load_runs l ON l.id = r.run_id WHERE l.status = 'SUCCESS'), "
        "needed AS (SELECT (SELECT arg_max(g.run_id, (g.load_dttm, g.run_id)) FROM good g JOIN stage_rows s "
        "ON s.source_run_id = g.run_id WHERE s.pl_name = d.pl_name AND s.source_row_hash = d.source_row_hash) AS run_id "
        "FROM planet_dim d) "
        "SELECT r.run_id, l.status, r.load_dttm, r.staged_rows FROM runs r LEFT JOIN load_runs l ON l.id = r.run_id "
        f"WHERE r.load_dttm < {_NEWEST} - INTERVAL 90 DAY "
        "AND NOT EXISTS (SELECT 1 FROM needed n WHERE n.run_id = r.run_id)"
    ),
}
