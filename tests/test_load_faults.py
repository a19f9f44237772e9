"""Loads that meet faults: split extracts, write errors, restarts out of order."""

import os

import pytest
from pyspark.sql import functions as F

from lodestar import jobs
from lodestar.functions.coerce import parse_year, year_is_fractional
from lodestar.operators.profile import ConstraintViolation, write_if_valid
from lodestar.operators.runlog import stage_log_reconcile
from lodestar.plans.replay import run_once
from lodestar.sources.csv_landing import parse_csv_files
from lodestar.sources.tables import read_table
from lodestar.sources.warehouse import Warehouse, new_warehouse_root
from lodestar.streaming.recurring import finish_load, load_batch


def _warehouse(spark, small, name):
    return Warehouse(
        spark, new_warehouse_root(spark, name), seed_dimension=read_table(spark, small, "planet_dim"),
        seed_staging=read_table(spark, small, "stage_rows"), seed_log=read_table(spark, small, "load_runs"),
    )


def test_extracts_split_over_batches_lose_no_rows(spark, small):
    wh = _warehouse(spark, small, "split")
    feed, extracts = read_table(spark, small, "planet_feed"), read_table(spark, small, "feed_extracts")
    landed = [r["extract_id"] for r in extracts.orderBy("landed_at", "extract_id").collect()]
    with_rows = {r["extract_id"] for r in feed.select("extract_id").distinct().collect()}
    first = [x for x in landed if x in with_rows][:3]
    for extract in first:
        for part in range(2):
            rows = feed.where((F.col("extract_id") == extract) & (F.col("line_no") % 2 == part))
            load_batch(wh, rows.withColumn("arrived_in", F.lit(f"{extract}-{part}")), extracts)
    finish_load(wh, extracts)
    whole = _warehouse(spark, small, "whole")
    chosen = F.col("extract_id").isin(first)
    jobs.replay(whole, feed.where(chosen), extracts.where(chosen))
    assert sorted(wh.dimension().collect()) == sorted(whole.dimension().collect())


def test_write_error_is_logged_and_raised(spark, small, monkeypatch):
    wh = _warehouse(spark, small, "fault")
    feed, extracts = read_table(spark, small, "planet_feed"), read_table(spark, small, "feed_extracts")
    run_id = wh.next_run_id()

    def full_disk(rows):
        raise OSError("no space left")

    monkeypatch.setattr(wh, "write_staging", full_disk)
    with_rows = feed.select("extract_id").distinct()
    newest = extracts.join(with_rows, "extract_id").orderBy(F.desc("landed_at"), F.desc("extract_id")).collect()
    fresh = feed.where(F.col("extract_id") == newest[0]["extract_id"]).limit(1).withColumn("pl_name", F.lit("Made-up 1 b"))
    fresh = fresh.withColumns({"disc_pubdate": F.lit("2999-01-01"), "disc_year": F.lit("2016")})
    with pytest.raises(OSError):
        run_once(wh, fresh, extracts, newest[0]["extract_id"], run_id=run_id)
    row = wh.run_log().where(F.col("id") == run_id).first()
    assert (row["status"], row["error_message"]) == ("FAILED", "no space left")


def test_latest_publication_is_current(spark, small):
    wh = _warehouse(spark, small, "order")
    dim = wh.dimension()
    wh.publish_dimension(dim.limit(5), 6)
    wh.publish_dimension(dim.limit(3), 5)
    assert wh.dimension().count() == 3


def test_long_quoted_field_parses(spark):
    long = "x" * 100_000 + '""' * 1_000
    text = f'pl_name,hostname\n"{long}","a, b"\n'
    files = spark.createDataFrame([(1, text)], "file_id long, content string")
    row = parse_csv_files(files).first()
    assert (row["pl_name"], row["hostname"]) == (long.replace('""', '"'), "a, b")


def test_tiny_fractions_count(spark):
    texts = {
        "1e-30": (None, True), "2016.00000000000000000001": (None, True), "2016.5": (None, True), "2016": (2016, False),
        "2016.0": (2016, False), "2.016e3": (2016, False), "20160e-1": (2016, False), "0.0e-9": (0, False), "1d": (None, False),
    }
    df = spark.createDataFrame([(x,) for x in texts], "t string")
    got = df.select("t", parse_year("t").alias("y"), year_is_fractional("t").alias("f")).collect()
    assert {r["t"]: (r["y"], r["f"]) for r in got} == texts


def test_staged_run_without_log_row_is_an_orphan(spark):
    log = spark.createDataFrame([(1, "SUCCESS", 1)], "id long, status string, rows_loaded long")
    staged = spark.createDataFrame([(1,), (2,)], "source_run_id long")
    assert {r["run_id"]: r["verdict"] for r in stage_log_reconcile(log, staged).collect()} == {1: "ok", 2: "orphan_stage"}


def test_only_faulty_batches_are_refused(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "extract_id long, pl_name string")
    bad = spark.createDataFrame([(2, "too_long", "pl_name", 1)], "extract_id long, rule string, column_name string, violations long")
    path = os.path.join(new_warehouse_root(spark, "valid"), "rows")
    with pytest.raises(ConstraintViolation):
        write_if_valid(rows, bad, path)
    assert [r["extract_id"] for r in spark.read.parquet(path).collect()] == [1]
