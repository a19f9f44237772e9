"""Cleaning of landed text rows into typed, deduplicated, fingerprinted batches.

A feed frame has one row per landed line: ``row_id``, ``extract_id``,
``line_no`` and the business columns as text. Each extract is its own batch.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.functions.coerce import (
    fractional_from_decimal,
    parse_date,
    parse_double,
    year_decimal,
    year_from_decimal,
)
from lodestar.functions.hashing import row_hash
from lodestar.functions.text import null_if_token, strip_ws
from lodestar.spec import EXOPLANETS, EntitySpec


def key_text(c) -> Column:
    """The cleaned business key: token-nulled, then stripped of edge white space."""
    return strip_ws(null_if_token(c))


def has_key(c) -> Column:
    """True when the cleaned key is neither null nor empty."""
    k = key_text(c)
    return k.isNotNull() & (k != "")


def clean_key(feed: DataFrame, spec: EntitySpec = EXOPLANETS) -> DataFrame:
    """Rows with a usable key, the key normalised; padding never matters, case does."""
    return feed.where(has_key(spec.key)).withColumn(spec.key, key_text(spec.key))


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name of a frame."""
    return df.toDF(*[c.lower() for c in df.columns])


def typed_rows(feed: DataFrame, spec: EntitySpec = EXOPLANETS) -> DataFrame:
    """Type every feed row; keeps all rows and adds ``fractional`` and ``keyed``.

    Texts equal to a missing-value token are null; the key is stripped; the
    date, year and measures are parsed leniently; other texts stay verbatim.
    Stripping, parsing and the year's integer check are separate projections:
    each stays small enough for whole-stage code generation, and Catalyst
    keeps them apart because each stripped text is used more than once.
    """
    others = [c for c in feed.columns if c not in spec.business]
    parsed = [spec.watermark, spec.year, *spec.measures]
    stripped = feed.select(
        *others,
        *[null_if_token(c).alias(c) for c in spec.business if c not in parsed and c != spec.key],
        strip_ws(null_if_token(spec.key)).alias(spec.key),
        *[strip_ws(null_if_token(c)).alias(f"_s_{c}") for c in parsed],
    )
    typed = stripped.select(
        *others,
        *[c for c in spec.business if c not in parsed],
        parse_date(F.col(f"_s_{spec.watermark}"), stripped=True).alias(spec.watermark),
        year_decimal(F.col(f"_s_{spec.year}"), stripped=True).alias("_year_dec"),
        *[parse_double(F.col(f"_s_{m}"), stripped=True).alias(m) for m in spec.measures],
    )
    dec = F.col("_year_dec")
    return typed.select(
        *others,
        *[year_from_decimal(dec).alias(c) if c == spec.year else F.col(c) for c in spec.business],
        fractional_from_decimal(dec).alias("fractional"),
        (F.col(spec.key).isNotNull() & (F.col(spec.key) != "")).alias("keyed"),
    )


def fractional_extracts(typed: DataFrame) -> DataFrame:
    """Extracts holding at least one fractional year, with how many such rows.

    Counted before it is filtered: a filter on the rows would parse every year many times.
    """
    counts = typed.groupBy("extract_id").agg(F.count_if("fractional").alias("fractional_rows"))
    return counts.where("fractional_rows > 0")


def too_long(spec: EntitySpec = EXOPLANETS) -> Column:
    """Whether any text of a row is longer than its stored column allows."""
    longest = F.greatest(*[F.coalesce(F.length(c), F.lit(0)) for c in spec.length_checked])
    return longest > spec.max_text_length


def keep_last(
    df: DataFrame, keys: list[str], order: list[str], count_as: str | None = None
) -> DataFrame:
    """Keep, per ``keys`` group, the row with the greatest ``order`` values.

    A grouped max over a struct led by the order columns: unlike a window it
    aggregates partially on the map side, so one hot key never lands whole in
    a single task. Null keys form one group.
    """
    rest = [c for c in df.columns if c not in keys]
    # Each column is packed once: the whole struct goes through the shuffle.
    packed = F.struct(*order, *[c for c in rest if c not in order])
    aggs = [F.max(packed).alias("_last")]
    if count_as:
        aggs.append(F.count("*").alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    extra = [count_as] if count_as else []
    return out.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in rest], *extra)


def dedup_keep_last(typed: DataFrame, spec: EntitySpec = EXOPLANETS, count_as: str | None = None) -> DataFrame:
    """Last line per (extract, cleaned key, parsed date); undated rows group per key."""
    keyed = typed.where("keyed")
    return keep_last(keyed, ["extract_id", spec.key, spec.watermark], ["line_no", "row_id"], count_as)


def with_fingerprint(df: DataFrame, spec: EntitySpec = EXOPLANETS) -> DataFrame:
    return df.withColumn("source_row_hash", row_hash(spec))


@dataclass
class CleanedBatches:
    """Clean batches of every extract, and the extracts rejected outright."""

    rows: DataFrame
    rejected: DataFrame


def clean_batches(
    feed: DataFrame,
    extracts: DataFrame,
    spec: EntitySpec = EXOPLANETS,
    store: Callable[[DataFrame], DataFrame] | None = None,
) -> CleanedBatches:
    """Typed, deduplicated and fingerprinted batch of every extract.

    An extract with any fractional year (in any row, kept or not) is rejected
    whole and reported. Every row of a batch carries the extract's landing
    time, truncated to milliseconds, as ``load_dttm``. ``store`` writes the list of
    rejected extracts and returns it read back, so that it is worked out only once
    where it is also a result.
    """
    typed = typed_rows(feed, spec)
    rejected = fractional_extracts(typed)
    if store is not None:
        rejected = store(rejected)
    # Both lists have one row per extract, so they are broadcast and no feed row moves for them.
    accepted = typed.join(F.broadcast(rejected), "extract_id", "left_anti").drop("fractional")
    survivors = dedup_keep_last(accepted, spec)
    landed = extracts.select("extract_id", F.date_trunc("millisecond", "landed_at").cast("timestamp_ntz").alias("load_dttm"))
    stamped = with_fingerprint(survivors, spec).join(F.broadcast(landed), "extract_id")
    rows = stamped.select("extract_id", *spec.business, "source_row_hash", "load_dttm")
    return CleanedBatches(rows=rows, rejected=rejected)


def quarantine_rows(feed: DataFrame, spec: EntitySpec = EXOPLANETS) -> DataFrame:
    """Every feed row cleaning drops, with the first reason that applies."""
    typed = typed_rows(feed, spec)
    rejected = fractional_extracts(typed).select("extract_id", F.lit(True).alias("_rejected"))
    survivors = dedup_keep_last(typed, spec).select("row_id", F.lit(True).alias("_survives"))
    raw_key = null_if_token(spec.key)
    flagged = (
        feed.select("row_id", "extract_id", raw_key.alias("_raw_key"))
        .join(rejected, "extract_id", "left")
        .join(survivors, "row_id", "left")
    )
    reason = (
        F.when(F.col("_rejected"), F.lit("fractional_year"))
        .when(F.col("_raw_key").isNull(), F.lit("null_key"))
        .when(strip_ws("_raw_key") == "", F.lit("empty_key"))
        .when(F.col("_survives").isNull(), F.lit("superseded"))
    )
    return flagged.select("row_id", "extract_id", reason.alias("reason")).where(F.col("reason").isNotNull())
