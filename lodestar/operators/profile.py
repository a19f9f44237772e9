"""Profiles of the landed feed: per-extract summaries, column quality, skew.

These read the raw text rows (``planet_feed`` shape) and the typed/cleaned
forms the load derives from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.coerce import parse_date, parse_double, parse_year, year_is_fractional
from lodestar.functions.hashing import row_hash
from lodestar.functions.text import is_blank, is_null_token, null_if_token, strip_ws
from lodestar.operators.clean import (
    clean_key,
    dedup_keep_last,
    fractional_extracts,
    has_key,
    key_text,
    typed_rows,
    with_fingerprint,
)
from lodestar.sources.warehouse import shared_root
from lodestar.spec import EXOPLANETS, EntitySpec


def extract_summary(feed: DataFrame, extracts: DataFrame, spec: EntitySpec = EXOPLANETS) -> DataFrame:
    """Per extract: lines, usable keys, distinct names, date range, rejection."""
    k = spec.key
    per = feed.groupBy("extract_id").agg(
        F.count("*").alias("lines"),
        F.count_if(has_key(k)).alias("keyed"),
        F.count_distinct(F.when(has_key(k), key_text(k))).alias("names"),
        F.min(parse_date(spec.watermark)).alias("first_date"),
        F.max(parse_date(spec.watermark)).alias("last_date"),
        F.max(year_is_fractional(null_if_token(spec.year))).alias("rejected"),
    )
    return extracts.select("extract_id", "landed_at").join(per, "extract_id", "left").select(
        "extract_id",
        "landed_at",
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        F.coalesce("keyed", F.lit(0)).cast("long").alias("keyed"),
        F.coalesce("names", F.lit(0)).cast("long").alias("names"),
        "first_date",
        "last_date",
        F.coalesce("rejected", F.lit(False)).alias("rejected"),
    )


def feed_column_profile(feed: DataFrame, spec: EntitySpec = EXOPLANETS) -> DataFrame:
    """Per raw text column: nulls, blanks, null tokens, padding, distinct values, length."""
    long = feed.select(*spec.business).unpivot([], list(spec.business), "column_name", "value")
    v = F.col("value")
    blank = is_blank(v)
    return long.groupBy("column_name").agg(
        F.count("*").alias("rows"),
        F.count_if(v.isNull()).alias("nulls"),
        F.count_if(blank).alias("blanks"),
        F.count_if(is_null_token(v)).alias("tokens"),
        F.count_if(v.isNotNull() & ~blank & (strip_ws(v) != v)).alias("padded"),
        F.count_distinct(v).alias("distinct_values"),
        F.max(F.length(v)).cast("int").alias("max_length"),
    )


def coercion_failure_counts(feed: DataFrame, spec: EntitySpec = EXOPLANETS) -> DataFrame:
    """Per (extract, typed column): present values that parse to null, with an example."""
    checks = [(spec.watermark, lambda c: parse_date(c).isNull())]
    checks.append((spec.year, lambda c: parse_year(c).isNull()))
    checks += [(m, lambda c: parse_double(c).isNull()) for m in spec.measures]
    flags, counts, results = [], [], []
    for name, failed in checks:
        v = F.col(name)
        present = v.isNotNull() & ~is_null_token(v) & (strip_ws(v) != "")
        flags += [present.alias(f"{name}_present"), F.when(present & failed(v), F.struct("line_no", v.alias("text"))).alias(f"{name}_failed")]
        counts += [
            F.struct(
                F.lit(name).alias("column_name"),
                F.count_if(f"{name}_present").alias("present"),
                F.count(f"{name}_failed").alias("failures"),
                F.min(f"{name}_failed")["text"].alias("example"),
            ).alias(name)
        ]
        results.append(name)
    # Every column is counted in one pass; only the few result rows are turned to long form.
    per_extract = feed.select("extract_id", *flags).groupBy("extract_id").agg(*counts)
    long = per_extract.select("extract_id", F.explode(F.array(*results)).alias("c"))
    return long.select("extract_id", "c.*").where("failures > 0")


def exact_duplicate_lines(feed: DataFrame, spec: EntitySpec = EXOPLANETS) -> DataFrame:
    """Groups of lines repeating all text fields within one extract (nulls equal)."""
    return (
        feed.groupBy("extract_id", *spec.business)
        .agg(F.count("*").alias("copies"), F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"))
        .where("copies > 1")
        .select("extract_id", spec.key, "copies", "first_line", "last_line")
    )


def typed_unrejected(feed: DataFrame, spec: EntitySpec = EXOPLANETS) -> DataFrame:
    """Keyed typed rows of extracts without a fractional year, fingerprinted."""
    typed = typed_rows(feed, spec)
    ok = typed.join(F.broadcast(fractional_extracts(typed)), "extract_id", "left_anti").where("keyed")
    return with_fingerprint(ok, spec)


def same_day_revisions(feed: DataFrame, spec: EntitySpec = EXOPLANETS) -> DataFrame:
    """(extract, key, date) groups delivered with differing content."""
    rows = typed_unrejected(feed, spec)
    return (
        rows.groupBy("extract_id", spec.key, spec.watermark)
        .agg(
            F.count("*").alias("lines"),
            F.count_distinct("source_row_hash").alias("versions"),
            F.max("line_no").alias("kept_line"),
        )
        .where("versions >= 2")
    )


def case_variant_keys(dimension: DataFrame, feed: DataFrame, spec: EntitySpec = EXOPLANETS) -> DataFrame:
    """Folded (lower-cased) names with more than one exact spelling."""
    k = spec.key
    dim_names = dimension.select(k).distinct().select(k, F.lit(1).alias("in_dim"), F.lit(0).alias("feed_rows"))
    feed_names = (
        clean_key(feed.select(k), spec)
        .groupBy(k)
        .agg(F.count("*").alias("feed_rows"))
        .select(k, F.lit(0).alias("in_dim"), "feed_rows")
    )
    spellings = (
        dim_names.unionByName(feed_names)
        .groupBy(k)
        .agg(F.max("in_dim").alias("in_dim"), F.sum("feed_rows").alias("feed_rows"))
    )
    return (
        spellings.groupBy(F.lower(k).alias("folded_name"))
        .agg(
            F.count("*").alias("spellings"),
            F.sum("in_dim").cast("long").alias("in_dim"),
            F.sum("feed_rows").cast("long").alias("feed_rows"),
        )
        .where("spellings >= 2")
    )


def hash_drift(dimension: DataFrame, spec: EntitySpec = EXOPLANETS) -> DataFrame:
    """Dimension rows whose stored fingerprint differs from a recomputation."""
    return (
        dimension.select("id", spec.key, F.col("source_row_hash").alias("stored_hash"), row_hash(spec).alias("computed_hash"))
        .where(F.col("stored_hash") != F.col("computed_hash"))
    )


def republished_planets(batches: DataFrame, extracts: DataFrame, spec: EntitySpec = EXOPLANETS) -> DataFrame:
    """(name, extract) pairs whose latest date beats every earlier extract's.

    The window per name holds one row per extract delivering it.
    """
    k, d = spec.key, spec.watermark
    per = batches.groupBy(k, "extract_id").agg(F.max(d).alias("new_date"))
    per = per.join(extracts.select("extract_id", "landed_at"), "extract_id")
    w = Window.partitionBy(k).orderBy("landed_at", "extract_id").rowsBetween(Window.unboundedPreceding, -1)
    return (
        per.withColumn("previous_date", F.max("new_date").over(w))
        .where(F.col("new_date") > F.col("previous_date"))
        .select(k, "extract_id", "previous_date", "new_date")
    )


def _counted_once(per_name: DataFrame) -> tuple[DataFrame, int]:
    """Counts by name, kept so that the feed is read only once, and the sum of their ``rows``."""
    shared_root(per_name.sparkSession)
    kept = per_name.checkpoint()
    return kept, kept.agg(F.sum("rows")).first()[0] or 0


def hot_name_share(feed: DataFrame, top: int = 10, spec: EntitySpec = EXOPLANETS) -> DataFrame:
    """The names carrying most feed rows, with their share and extract spread."""
    k = spec.key
    keyed = clean_key(feed.select("extract_id", k), spec)
    counts = keyed.groupBy(k).agg(F.count("*").alias("rows"), F.count_distinct("extract_id").alias("extracts"))
    per, total = _counted_once(counts)
    return (
        per.orderBy(F.desc("rows"), F.asc(k))
        .limit(top)
        .select(k, "rows", (F.col("rows") / F.lit(max(total, 1))).cast("double").alias("share"), "extracts")
    )


def heavy_hitters(feed: DataFrame, share: float = 0.01, spec: EntitySpec = EXOPLANETS) -> DataFrame:
    """Names with at least ``share`` of the keyed feed rows, with their counts.

    Counting is a hash aggregate with map-side combining, so a hot name costs
    one partial count per task; the counts are exact, within any tolerance.
    """
    counts = clean_key(feed.select(spec.key), spec).groupBy(spec.key).agg(F.count("*").alias("rows"))
    per, total = _counted_once(counts)
    return per.where(F.col("rows") >= F.lit(share * total)).withColumnRenamed("rows", "approx_rows")


def landing_gaps(extracts: DataFrame, feed: DataFrame) -> DataFrame:
    """Consecutive landings: hours between them, blank extracts, full scans.

    The window runs over the extract list, one row per landed file.
    """
    has_rows = feed.select("extract_id").distinct().withColumn("_has", F.lit(True))
    w = Window.orderBy("landed_at", "extract_id")
    ordered = extracts.join(has_rows, "extract_id", "left").select(
        "extract_id",
        F.lag("extract_id").over(w).alias("previous_id"),
        (
            F.timestamp_diff("MICROSECOND", F.lag("landed_at").over(w), F.col("landed_at")).cast("double") / 3.6e9
        ).alias("hours_since"),
        F.col("_has").isNull().alias("blank"),
        F.col("requested_cutoff").isNull().alias("full_scan"),
    )
    return ordered.where(F.col("previous_id").isNotNull())


def late_rows_report(feed: DataFrame, watermark, spec: EntitySpec = EXOPLANETS) -> DataFrame:
    """Per extract: keyed rows an incremental run would skip as late or undated."""
    d = parse_date(spec.watermark)
    keyed = feed.where(has_key(spec.key)).select("extract_id", d.alias("d"))
    wm = F.lit(watermark).cast("date")
    late = F.col("d").isNotNull() & wm.isNotNull() & (F.col("d") <= wm)
    fresh = F.col("d").isNotNull() & (wm.isNull() | (F.col("d") > wm))
    return keyed.groupBy("extract_id").agg(
        F.count("*").alias("lines"),
        F.count_if(late).alias("late"),
        F.count_if(F.col("d").isNull()).alias("undated"),
        F.count_if(fresh).alias("fresh"),
    )


def batches_after(feed: DataFrame, watermark, spec: EntitySpec = EXOPLANETS) -> DataFrame:
    """Clean batches built from rows dated after the watermark (all when null).

    A batch with a fractional year among those rows is rejected whole.
    """
    typed = typed_rows(feed, spec)
    if watermark is not None:
        typed = typed.where(F.col(spec.watermark) > F.lit(watermark).cast("date"))
    typed = typed.join(fractional_extracts(typed), "extract_id", "left_anti")
    return with_fingerprint(dedup_keep_last(typed, spec), spec)


def batch_key_conflicts(feed: DataFrame, watermark, spec: EntitySpec = EXOPLANETS) -> DataFrame:
    """Names an extract delivers under several dates past the watermark."""
    rows = batches_after(feed, watermark, spec)
    return (
        rows.groupBy("extract_id", spec.key)
        .agg(F.count("*").alias("dates"), F.min(spec.watermark).alias("first_date"), F.max(spec.watermark).alias("last_date"))
        .where("dates >= 2")
    )


def missed_corrections(batches: DataFrame, dimension: DataFrame, watermark, spec: EntitySpec = EXOPLANETS) -> DataFrame:
    """Cleaned rows at or before the watermark that differ from the stored row."""
    k, d = spec.key, spec.watermark
    if watermark is None:
        return batches.sparkSession.createDataFrame(
            [], "extract_id long, pl_name string, disc_pubdate date, dim_id long, feed_hash string, dim_hash string"
        )
    old = batches.where(F.col(d).isNotNull() & (F.col(d) <= F.lit(watermark).cast("date")))
    dim = dimension.select(k, d, F.col("id").alias("dim_id"), F.col("source_row_hash").alias("dim_hash"))
    return (
        old.select("extract_id", k, d, F.col("source_row_hash").alias("feed_hash"))
        .join(dim, [k, d])
        .where(F.col("feed_hash") != F.col("dim_hash"))
        .select("extract_id", k, d, "dim_id", "feed_hash", "dim_hash")
    )


def enforce_constraints(batches: DataFrame, spec: EntitySpec = EXOPLANETS) -> DataFrame:
    """Per batch and rule, the rows breaking the stored-table rules (only positive counts)."""
    k = spec.key
    checks = []
    for c in spec.length_checked:
        checks.append(("too_long", c, F.length(c) > spec.max_text_length))
    checks.append(("not_null", k, F.col(k).isNull()))
    checks.append(("not_null", "source_row_hash", F.col("source_row_hash").isNull()))
    per_row = batches.groupBy("extract_id").agg(
        *[F.count_if(cond).alias(f"{rule}:{col}") for rule, col, cond in checks]
    )
    dup = (
        batches.groupBy("extract_id", k)
        .count()
        .where("count > 1")
        .groupBy("extract_id")
        .agg(F.count("*").alias("duplicate_key:" + k))
    )
    both = per_row.join(dup, "extract_id", "left").fillna(0)
    cols = [c for c in both.columns if c != "extract_id"]
    long = both.unpivot(["extract_id"], cols, "_rule", "violations")
    return long.where("violations > 0").select(
        "extract_id",
        F.split_part("_rule", F.lit(":"), F.lit(1)).alias("rule"),
        F.split_part("_rule", F.lit(":"), F.lit(2)).alias("column_name"),
        F.col("violations").cast("long").alias("violations"),
    )


class ConstraintViolation(ValueError):
    """Some batches broke a stored-table rule; none of their rows was written."""


def write_if_valid(rows: DataFrame, violations: DataFrame, path: str) -> None:
    """Write the batches (extracts) without violations to ``path``, then raise if any was refused."""
    refused = violations.select("extract_id").distinct()
    rows.join(refused, "extract_id", "left_anti").write.mode("overwrite").parquet(path)
    refuse_violations(violations)


def refuse_violations(violations: DataFrame) -> None:
    """Raise when any rule has violations; names five of them and how many there are."""
    bad = violations.limit(5).collect()
    if bad:
        total = violations.count()
        listed = ", ".join(f"{r['rule']} on {r['column_name']} in extract {r['extract_id']}: {r['violations']}" for r in bad)
        raise ConstraintViolation(f"batches refused for {total} violated rules, such as {listed}")


_TEXT_COLS = "pl_name, hostname, discoverymethod, disc_year, disc_pubdate, pl_orbper, pl_rade, pl_bmasse, st_teff, sy_dist"

# Reference SQL (DuckDB, over views named like the tables) stating what the
# plain-text profiles return.
REFERENCE_SQL = {
    "exact_duplicate_lines": (
        f"SELECT extract_id, pl_name, count(*) AS copies, min(line_no) AS first_line, max(line_no) AS last_line "
        f"FROM planet_feed GROUP BY extract_id, {_TEXT_COLS} HAVING count(*) > 1"
    ),
    "landing_gaps": (
        "SELECT * FROM (SELECT extract_id, lag(extract_id) OVER w AS previous_id, "
        "date_diff('microsecond', lag(landed_at) OVER w, landed_at) / 3.6e9 AS hours_since, "
        "extract_id NOT IN (SELECT DISTINCT extract_id FROM planet_feed) AS blank, "
        "requested_cutoff IS NULL AS full_scan FROM feed_extracts WINDOW w AS (ORDER BY landed_at, extract_id)) "
        "WHERE previous_id IS NOT NULL"
    ),
}
