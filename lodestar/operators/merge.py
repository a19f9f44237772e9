"""Hash-gated upsert of staged runs into a type-1 dimension.

Names match exactly (case-sensitive). A matched dimension row whose
fingerprint differs takes every business value from the source, nulls
included, with ``last_seen_dttm`` = the run's clock and ``is_current`` true;
``id`` and ``first_seen_dttm`` stay. Equal fingerprints and unmatched rows
are untouched. A name absent from the dimension is inserted with the next id.

``merge_runs`` applies any number of runs at once and gives the dimension a
one-run-at-a-time replay would leave: per name only the run sequence matters,
so one shuffle on the key replaces a loop of full-table rewrites. A stored dimension
is merged by ``plans.publish``, which reads and rewrites only the buckets it has to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.operators.keys import assign_ordered_ids
from lodestar.spec import EXOPLANETS, EntitySpec


def _source_summary(source: DataFrame, spec: EntitySpec) -> DataFrame:
    """One row per key: its first run, and the last run that brought a new fingerprint.

    ``source`` holds the staged rows of the runs to apply, at most one row per
    key and run, with ``source_run_id`` giving run order and ``load_dttm`` the
    run clock. A run that repeats the fingerprint before it changes nothing, even
    where its values differ. The window per key holds at most one row per run.
    """
    k = spec.key
    w = Window.partitionBy(k).orderBy("source_run_id")
    seq = source.withColumn("_prev_hash", F.lag("source_row_hash").over(w))
    differs = ~F.col("source_row_hash").eqNullSafe(F.col("_prev_hash"))
    values = [*spec.attributes, "source_row_hash", "load_dttm"]
    return seq.groupBy(k).agg(
        F.min(F.struct("source_run_id", "source_row_hash", "load_dttm")).alias("_first"),
        F.max(F.when(differs, F.struct("source_run_id", *values))).alias("_last"),
    )


def merged_rows(dimension: DataFrame, source: DataFrame, spec: EntitySpec = EXOPLANETS) -> DataFrame:
    """The dimension after applying the runs in ``source``, new keys still without an id.

    One full outer join on the key. ``_first_run`` is the run that brought a new key.
    """
    both = dimension.join(_source_summary(source, spec), spec.key, "full_outer")
    new = F.col("id").isNull()
    changed = new | (F.col("_last.source_run_id") > F.col("_first.source_run_id")) | (
        F.col("_first.source_row_hash") != F.col("source_row_hash")
    )

    def taken(column: str, value) -> Column:
        return F.when(changed, value).otherwise(F.col(column)).alias(column)

    return both.select(
        "id",
        spec.key,
        *[taken(c, F.col(f"_last.{c}")) for c in (*spec.attributes, "source_row_hash")],
        F.coalesce("first_seen_dttm", "_first.load_dttm").alias("first_seen_dttm"),
        taken("last_seen_dttm", F.col("_last.load_dttm")),
        taken("is_current", F.lit(True)),
        F.when(new, F.col("_first.source_run_id")).alias("_first_run"),
    )


def with_new_ids(rows: DataFrame, start: int, spec: EntitySpec = EXOPLANETS) -> DataFrame:
    """Give new keys their ids, by the run that brought them and then by key."""
    return assign_ordered_ids(rows.drop("id"), ["_first_run", spec.key], start).drop("_first_run")


def merge_runs(dimension: DataFrame, source: DataFrame, spec: EntitySpec = EXOPLANETS) -> DataFrame:
    """The dimension after applying the runs in ``source`` in run order."""
    rows = merged_rows(dimension, source, spec)
    last = dimension.agg(F.max("id")).first()[0] or 0
    new = with_new_ids(rows.where(F.col("id").isNull()), last + 1, spec)
    return rows.where(F.col("id").isNotNull()).drop("_first_run").unionByName(new)


def source_key_conflicts(source: DataFrame, spec: EntitySpec = EXOPLANETS) -> DataFrame:
    """Keys a single run's source delivers more than once (which fail its merge)."""
    return source.groupBy(spec.key).agg(F.count("*").alias("rows")).where("rows > 1")


def outcome_counts(dimension: DataFrame, source: DataFrame, spec: EntitySpec = EXOPLANETS) -> DataFrame:
    """One row counting what a merge of one run's source does to the dimension."""
    k = spec.key
    versions = source.groupBy(F.col(k).alias("_k"), F.col("source_row_hash").alias("_hash")).agg(F.count("*").alias("_rows"))
    both = dimension.select(k, "source_row_hash").join(versions, F.col(k) == F.col("_k"), "full_outer")
    met = F.col(k).isNotNull() & F.col("_k").isNotNull()
    same = F.col("source_row_hash") == F.col("_hash")
    counted = both.agg(
        F.sum(F.when(F.col(k).isNull(), F.col("_rows"))).alias("inserted"),
        F.sum(F.when(met & ~same, F.col("_rows"))).alias("updated"),
        F.count_if(met & same).alias("unchanged"),
        F.count_if(F.col("_k").isNull()).alias("untouched"),
    )
    return counted.select(*[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counted.columns])


def changed_rows(dimension: DataFrame, source: DataFrame, spec: EntitySpec = EXOPLANETS) -> DataFrame:
    """Dimension rows the source would update: same key, different fingerprint."""
    k = spec.key
    s = source.select(k, *[F.col(c).alias(f"_s_{c}") for c in spec.attributes], F.col("source_row_hash").alias("new_hash"))
    j = dimension.join(s, k).where(F.col("source_row_hash") != F.col("new_hash"))
    diff = sum(
        (~F.col(c).eqNullSafe(F.col(f"_s_{c}"))).cast("int") for c in spec.attributes
    )
    return j.select("id", k, F.col("source_row_hash").alias("old_hash"), "new_hash", diff.cast("int").alias("changed_columns"))


def new_rows(dimension: DataFrame, source: DataFrame, spec: EntitySpec = EXOPLANETS) -> DataFrame:
    """Source rows whose key no dimension row has: the rows an upsert inserts."""
    return source.join(dimension.select(spec.key), spec.key, "left_anti").select(*spec.business, "source_row_hash")


def unchanged_rows(dimension: DataFrame, source: DataFrame, spec: EntitySpec = EXOPLANETS) -> DataFrame:
    """Dimension rows the source matches with an equal fingerprint."""
    s = source.select(spec.key, "source_row_hash").distinct()
    return dimension.join(s, [spec.key, "source_row_hash"]).select("id", spec.key, "last_seen_dttm")


def untouched_rows(dimension: DataFrame, source: DataFrame, spec: EntitySpec = EXOPLANETS) -> DataFrame:
    """Dimension rows whose key the source does not deliver."""
    return dimension.join(source.select(spec.key), spec.key, "left_anti")


_RUN = (
    "(SELECT max(source_run_id) FROM stage_rows WHERE source_run_id IN "
    "(SELECT id FROM load_runs WHERE status = 'SUCCESS'))"
)
_ATTRS = ["hostname", "discoverymethod", "disc_year", "disc_pubdate", "pl_orbper", "pl_rade", "pl_bmasse", "st_teff", "sy_dist"]

# Reference SQL (DuckDB, over views named like the tables) stating what the
# merge listings return for the latest successful staged run.
REFERENCE_SQL = {
    "stage_run_scan": (
        "SELECT pl_name, " + ", ".join(_ATTRS) + f", source_row_hash FROM stage_rows WHERE source_run_id = {_RUN}"
    ),
    "merge_new_rows": (
        "SELECT pl_name, " + ", ".join(_ATTRS) + ", source_row_hash FROM stage_rows s "
        f"WHERE source_run_id = {_RUN} AND NOT EXISTS (SELECT 1 FROM planet_dim d WHERE d.pl_name = s.pl_name)"
    ),
    "merge_unchanged_rows": (
        "SELECT DISTINCT d.id, d.pl_name, d.last_seen_dttm FROM planet_dim d JOIN stage_rows s "
        f"ON s.pl_name = d.pl_name AND s.source_row_hash = d.source_row_hash WHERE s.source_run_id = {_RUN}"
    ),
    "merge_changed_rows": (
        "SELECT d.id, d.pl_name, d.source_row_hash AS old_hash, s.source_row_hash AS new_hash, CAST("
        + " + ".join(f"CAST(d.{c} IS DISTINCT FROM s.{c} AS INTEGER)" for c in _ATTRS)
        + " AS INTEGER) AS changed_columns FROM planet_dim d JOIN stage_rows s ON s.pl_name = d.pl_name "
        f"WHERE s.source_run_id = {_RUN} AND s.source_row_hash <> d.source_row_hash"
    ),
}
