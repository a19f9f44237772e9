"""The reporting view and catalogue reports over it, exact and approximate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.operators.clean import clean_key
from lodestar.spec import EXOPLANETS, EntitySpec

VIEW_NAME = "vw_exoplanets_latest"


def current_view(dimension: DataFrame, spec: EntitySpec = EXOPLANETS, register: bool = True) -> DataFrame:
    """Current rows under business names; id, fingerprint and flag hidden."""
    view = dimension.where(F.col("is_current")).select(
        *[F.col(c).alias(spec.view_names[c]) for c in spec.business], "first_seen_dttm", "last_seen_dttm"
    )
    if register:
        view.createOrReplaceTempView(VIEW_NAME)
    return view


def discoveries_by_year_method(view: DataFrame) -> DataFrame:
    return view.groupBy("discovery_year", "discovery_method").agg(
        F.count("*").alias("planets"),
        F.count("planet_radius_earth").alias("with_radius"),
        F.avg("planet_radius_earth").alias("avg_radius_earth"),
        F.avg("planet_mass_earth").alias("avg_mass_earth"),
    )


def planets_per_host(view: DataFrame, top: int = 20) -> DataFrame:
    return (
        view.where(F.col("host_star_name").isNotNull())
        .groupBy("host_star_name")
        .agg(
            F.count("*").alias("planets"),
            F.min("system_distance_parsec").alias("nearest_distance_parsec"),
            F.count_distinct("discovery_method").alias("methods"),
        )
        .orderBy(F.desc("planets"), F.asc("host_star_name"))
        .limit(top)
    )


def approx_distinct_names(feed: DataFrame, rsd: float = 0.01, spec: EntitySpec = EXOPLANETS) -> DataFrame:
    """HyperLogLog estimate of distinct cleaned names per extract and overall."""
    keyed = clean_key(feed.select("extract_id", spec.key), spec)
    return keyed.rollup("extract_id").agg(
        F.approx_count_distinct(spec.key, rsd).cast("long").alias("approx_names")
    )


PROBABILITIES = (0.25, 0.5, 0.75, 0.99)


def approx_measure_quantiles(
    view: DataFrame, columns: list[str], accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles per measure; one mergeable sketch per column."""
    probs = list(PROBABILITIES)
    one = view.agg(*[F.percentile_approx(c, probs, accuracy).alias(c) for c in columns])
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.lit(p).alias("probability"), F.col(c)[i].alias("value"))
        for c in columns
        for i, p in enumerate(probs)
    ]
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


_VIEW_SELECT = (
    "SELECT pl_name AS planet_name, hostname AS host_star_name, discoverymethod AS discovery_method, "
    "disc_year AS discovery_year, disc_pubdate AS discovery_publication_date, pl_orbper AS orbital_period_days, "
    "pl_rade AS planet_radius_earth, pl_bmasse AS planet_mass_earth, st_teff AS star_temperature_kelvin, "
    "sy_dist AS system_distance_parsec, first_seen_dttm, last_seen_dttm FROM planet_dim WHERE is_current"
)

# Reference SQL (DuckDB, over views named like the tables) stating what the
# view and its reports return.
REFERENCE_SQL = {
    "current_view": _VIEW_SELECT,
    "discoveries_by_year_method": (
        f"SELECT discovery_year, discovery_method, count(*) AS planets, count(planet_radius_earth) AS with_radius, "
        f"avg(planet_radius_earth) AS avg_radius_earth, avg(planet_mass_earth) AS avg_mass_earth "
        f"FROM ({_VIEW_SELECT}) GROUP BY discovery_year, discovery_method"
    ),
    "planets_per_host": (
        f"SELECT host_star_name, count(*) AS planets, min(system_distance_parsec) AS nearest_distance_parsec, "
        f"count(DISTINCT discovery_method) AS methods FROM ({_VIEW_SELECT}) WHERE host_star_name IS NOT NULL "
        f"GROUP BY host_star_name ORDER BY planets DESC, host_star_name LIMIT 20"
    ),
}
