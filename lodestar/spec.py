"""Entity specification: the ordered, typed business columns of one table.

Operators take a spec so the same code serves any entity with a business key,
a date watermark column, free-text, integer and floating-point attributes.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Texts that pandas' CSV reader treats as missing values by default; a field
# equal to one of them (exactly, case-sensitively) counts as null.
NULL_TOKENS = (
    "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None",
    "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)


@dataclass(frozen=True)
class EntitySpec:
    """Describes one incrementally loaded entity."""

    entity_name: str
    key: str
    watermark: str
    year: str
    texts: tuple[str, ...]
    measures: tuple[str, ...]
    business: tuple[str, ...]
    view_names: dict = field(default_factory=dict)
    max_text_length: int = 255
    length_checked: tuple[str, ...] = ()

    @property
    def attributes(self) -> tuple[str, ...]:
        """Business columns other than the key."""
        return tuple(c for c in self.business if c != self.key)

    def business_type(self, name: str):
        if name == self.year:
            return IntegerType()
        if name == self.watermark:
            return DateType()
        if name in self.measures:
            return DoubleType()
        return StringType()

    def business_fields(self) -> list[StructField]:
        return [StructField(c, self.business_type(c), c != self.key) for c in self.business]

    def dimension_schema(self) -> StructType:
        return StructType(
            [StructField("id", LongType(), False)]
            + self.business_fields()
            + [
                StructField("source_row_hash", StringType(), False),
                StructField("first_seen_dttm", TimestampNTZType(), False),
                StructField("last_seen_dttm", TimestampNTZType(), False),
                StructField("is_current", BooleanType(), False),
            ]
        )

    def staging_schema(self) -> StructType:
        return StructType(
            [StructField("id", LongType(), False)]
            + self.business_fields()
            + [
                StructField("source_row_hash", StringType(), False),
                StructField("source_run_id", LongType(), False),
                StructField("load_dttm", TimestampNTZType(), False),
            ]
        )


RUN_LOG_SCHEMA = StructType(
    [
        StructField("id", LongType(), False),
        StructField("entity_name", StringType(), False),
        StructField("start_time", TimestampNTZType(), False),
        StructField("end_time", TimestampNTZType(), True),
        StructField("status", StringType(), False),
        StructField("rows_loaded", LongType(), True),
        StructField("watermark_before", TimestampNTZType(), True),
        StructField("watermark_after", TimestampNTZType(), True),
        StructField("error_message", StringType(), True),
    ]
)

# The exoplanet catalogue: business columns in fingerprint order, and the
# business names the reporting view exposes.
EXOPLANETS = EntitySpec(
    entity_name="exoplanets",
    key="pl_name",
    watermark="disc_pubdate",
    year="disc_year",
    texts=("pl_name", "hostname", "discoverymethod"),
    measures=("pl_orbper", "pl_rade", "pl_bmasse", "st_teff", "sy_dist"),
    business=(
        "pl_name", "hostname", "discoverymethod", "disc_year", "disc_pubdate",
        "pl_orbper", "pl_rade", "pl_bmasse", "st_teff", "sy_dist",
    ),
    view_names={
        "pl_name": "planet_name",
        "hostname": "host_star_name",
        "discoverymethod": "discovery_method",
        "disc_year": "discovery_year",
        "disc_pubdate": "discovery_publication_date",
        "pl_orbper": "orbital_period_days",
        "pl_rade": "planet_radius_earth",
        "pl_bmasse": "planet_mass_earth",
        "st_teff": "star_temperature_kelvin",
        "sy_dist": "system_distance_parsec",
    },
    max_text_length=255,
    length_checked=("pl_name", "hostname", "discoverymethod"),
)
