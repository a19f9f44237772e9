"""Reports on landed files: whether they arrived whole, and what they brought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.operators.clean import keep_last
from lodestar.sources.csv_landing import parse_csv_files
from lodestar.spec import EXOPLANETS, EntitySpec


def landed_sizes(extracts: DataFrame, feed: DataFrame, files: DataFrame) -> DataFrame:
    """Lines and bytes of each landed file name; parsed extracts no longer know their bytes."""
    feed_lines = feed.groupBy("extract_id").agg(F.count("*").alias("lines"))
    file_lines = parse_csv_files(files).groupBy("file_id").agg(F.count("*").alias("lines"))
    parsed = extracts.join(feed_lines, "extract_id", "left").select("file_name", "lines", F.lit(None).cast("long").alias("bytes"))
    size = F.octet_length("content").cast("long").alias("bytes")
    raw = files.select("file_id", "file_name", size).join(file_lines, "file_id", "left").select("file_name", "lines", "bytes")
    return parsed.unionByName(raw).groupBy("file_name").agg(
        F.coalesce(F.sum("lines"), F.lit(0)).alias("landed_lines"), F.sum("bytes").alias("landed_bytes")
    )


def landing_completeness(landed: DataFrame, manifests: DataFrame) -> DataFrame:
    """Each file's landed lines and bytes against the newest manifest that announced it."""
    newest = keep_last(manifests, ["file_name"], ["sent_at", "manifest_id"]).select(
        "file_name", F.col("line_count").alias("expected_lines"), F.col("byte_size").alias("expected_bytes")
    )
    pairs = [("landed_lines", "expected_lines"), ("landed_bytes", "expected_bytes")]
    # Null where one of the two figures is missing, so that the pair is not compared.
    off = [F.signum(F.col(got) - F.col(want)) for got, want in pairs]
    verdict = (
        F.when(F.col("landed_lines").isNull(), "missing")
        .when(off[0].isNull() & off[1].isNull(), "unknown")
        .when((off[0] < 0) | (off[1] < 0), "truncated")
        .when((off[0] > 0) | (off[1] > 0), "excess")
        .otherwise("complete")
    )
    columns = ["file_name", "expected_lines", "landed_lines", "expected_bytes", "landed_bytes"]
    return landed.join(newest, "file_name", "full_outer").select(*columns, verdict.alias("verdict"))


def new_discoveries_by_month(
    batches: DataFrame, extracts: DataFrame, dimension: DataFrame, spec: EntitySpec = EXOPLANETS
) -> DataFrame:
    """Keys the dimension lacks, counted once in the month and by the method of their first landing."""
    new = batches.join(dimension.select(spec.key), spec.key, "left_anti")
    new = new.join(extracts.select("extract_id", "landed_at"), "extract_id")
    published = F.col(spec.watermark)
    # Of several rows in the first extract the latest dated one counts, an undated one last.
    row = F.struct("landed_at", "extract_id", published.isNull(), -F.unix_date(published), "discoverymethod", published.alias("published"))
    first = new.groupBy(spec.key).agg(F.min(row).alias("f")).select("f.landed_at", "f.discoverymethod", "f.published")
    landed = F.to_date("landed_at")
    return first.groupBy(F.trunc(landed, "month").alias("landed_month"), "discoverymethod").agg(
        F.count("*").alias("planets"),
        F.count_if(F.col("published").isNull()).alias("undated"),
        F.avg(F.date_diff(landed, "published")).alias("avg_delay_days"),
    )


def backfill_plan(extracts: DataFrame, truncated: DataFrame, batches: DataFrame, spec: EntitySpec = EXOPLANETS) -> DataFrame:
    """Runs of publication days that no complete extract covers, to request again.

    An extract covers the days after its cutoff, or all days, up to the one it landed on; one whose
    file is in ``truncated`` covers nothing. Days are looked at from the first landing to the last.
    ``request_cutoff`` is the day before the first, as a request returns later dates only, and
    ``landed_planets`` counts the names that ``batches`` hold for these days all the same.
    """
    landed = F.to_date("landed_at")
    whole = extracts.join(truncated.select("file_name"), "file_name", "left_anti")
    ends = extracts.agg(F.min(landed).alias("first"), F.max(landed).alias("last"))
    opens = F.greatest(F.coalesce(F.date_add("requested_cutoff", 1), F.col("first")), F.col("first"))
    # One row of limits, so that the join adds nothing.
    spans = whole.join(F.broadcast(ends)).select(opens.alias("opens"), F.date_add(landed, 1).alias("closes")).where("opens < closes")
    changes = spans.select(F.explode(F.array(
        F.struct(F.col("opens").alias("day"), F.lit(1).alias("by")), F.struct(F.col("closes").alias("day"), F.lit(-1).alias("by"))
    )).alias("c")).groupBy("c.day").agg(F.sum("c.by").alias("by"))
    # The windows below run over calendar days, however many extracts there are.
    days = ends.where("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("day"))
    in_order = Window.orderBy("day")
    covers = F.sum(F.coalesce("by", F.lit(0))).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    open_days = days.join(changes, "day", "left").withColumn("covers", covers).where("covers = 0")
    runs = open_days.select("day", F.date_sub("day", F.row_number().over(in_order)).alias("run"))
    names = batches.select(F.col(spec.watermark).alias("day"), spec.key).distinct()
    landed_names = runs.join(names, "day").groupBy("run").agg(F.countDistinct(spec.key).alias("landed_planets"))
    windows = runs.groupBy("run").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").alias("days"))
    return windows.join(landed_names, "run", "left").select(
        "first_day", "last_day", "days", F.date_sub("first_day", 1).alias("request_cutoff"),
        F.coalesce("landed_planets", F.lit(0)).cast("long").alias("landed_planets"),
    )
