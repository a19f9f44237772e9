"""Recurring and repeated loads: stops at any step, late rows, and what a small load rewrites."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lodestar.operators import keys
from lodestar.plans.replay import replay, run_once, stage_append
from lodestar.sources.warehouse import Warehouse, new_warehouse_root
from lodestar.streaming.recurring import LateRows, finish_load, load_batch, start_recurring_load

FEED = (
    "row_id long, extract_id long, line_no int, pl_name string, hostname string, discoverymethod string, disc_year string, "
    "disc_pubdate string, pl_orbper string, pl_rade string, pl_bmasse string, st_teff string, sy_dist string"
)


def feed_of(spark, planets):
    """Feed rows of made-up planets, given as (extract, name, year, date)."""
    rows = [(n, extract, n, name, "Host", "Transit", year, date, *"12345") for n, (extract, name, year, date) in enumerate(planets, 1)]
    return spark.createDataFrame(rows, FEED)


def extracts_of(spark, count):
    start = dt.datetime(2025, 1, 1, 3)
    return spark.createDataFrame([(n, start + dt.timedelta(days=n)) for n in range(1, count + 1)], "extract_id long, landed_at timestamp_ntz")


# Made up for these tests: extract 2 is refused for its year, 4 repeats a name, the others load.
PLANETS = [
    (1, "A b", "2024", "2024-01-01"), (1, "B b", "2024", "2024-01-02"), (2, "C b", "2024.5", "2024-02-01"),
    (3, "A b", "2024", "2024-03-01"), (3, "D b", "2024", "2024-03-01"), (4, "E b", "2024", "2024-04-01"), (4, "E b", "2024", "2024-04-02"),
    (5, "F b", "2024", "2024-05-01"),
]


def outcome(warehouse):
    log = warehouse.run_log().drop("start_time", "end_time").collect()
    return sorted(map(tuple, warehouse.dimension().collect())), sorted(map(tuple, log)), warehouse.staging().count()


@pytest.fixture(scope="module")
def caught_up(spark):
    wh = Warehouse(spark, new_warehouse_root(spark, "caught_up"))
    replay(wh, feed_of(spark, PLANETS), extracts_of(spark, 5))
    return outcome(wh)


@pytest.mark.parametrize("step", ["write_staging", "write_buckets", "publish", "log_events"])
def test_stream_goes_on_after_an_error_at_any_step(spark, caught_up, monkeypatch, step):
    root = new_warehouse_root(spark, "stream")
    feed, extracts = feed_of(spark, PLANETS), extracts_of(spark, 5)
    feed.where("extract_id <= 3").repartition(2).write.parquet(f"{root}/landing/first")
    wh = Warehouse(spark, f"{root}/warehouse")
    work, calls = getattr(wh, step), []

    def fail_once(*args, **kwargs):
        calls.append(step)
        # The first call opens the first runs, the second opens those of the next files.
        if len(calls) == (2 if step == "log_events" else 1):
            raise OSError("no space left")
        return work(*args, **kwargs)

    monkeypatch.setattr(wh, step, fail_once)

    def stream():
        start_recurring_load(wh, f"{root}/landing/*", feed.schema, extracts, f"{root}/checkpoint").awaitTermination()

    if step == "log_events":
        stream()
        feed.where("extract_id > 3").write.parquet(f"{root}/landing/second")
    with pytest.raises(Exception, match="no space left"):
        stream()
        finish_load(wh, extracts)
    if step != "log_events":
        feed.where("extract_id > 3").write.parquet(f"{root}/landing/second")
    stream()
    finish_load(wh, extracts)
    assert outcome(wh) == caught_up


def test_stop_between_publication_and_log(spark, caught_up, monkeypatch):
    wh = Warehouse(spark, new_warehouse_root(spark, "stopped"))
    feed, extracts = feed_of(spark, PLANETS), extracts_of(spark, 5)
    publish = wh.publish

    def publish_and_stop(*args, **kwargs):
        publish(*args, **kwargs)
        raise KeyboardInterrupt

    monkeypatch.setattr(wh, "publish", publish_and_stop)
    with pytest.raises(KeyboardInterrupt):
        replay(wh, feed, extracts)
    assert outcome(wh) == caught_up


def test_late_rows_are_refused(spark):
    wh = Warehouse(spark, new_warehouse_root(spark, "late"))
    feed, extracts = feed_of(spark, PLANETS), extracts_of(spark, 5)
    files = feed.withColumn("arrived_in", F.concat(F.lit("file "), "row_id"))
    first = files.where("row_id <> 2 AND extract_id < 4")
    load_batch(wh, first, extracts)
    load_batch(wh, first, extracts)  # Delivered again, which changes nothing.
    with pytest.raises(LateRows) as late:
        load_batch(wh, files.where("row_id = 2"), extracts)
    assert late.value.extracts == [1]
    assert [r.pl_name for r in wh.dimension().collect()] == ["A b"]


def test_small_loads_keep_most_files(spark):
    wh = Warehouse(spark, new_warehouse_root(spark, "buckets"), buckets=64)
    extracts = extracts_of(spark, 2)
    many = feed_of(spark, [(1, f"P {n}", "2024", "2024-01-01") for n in range(2_000)])
    assert run_once(wh, many, extracts, 1)["rows_loaded"] == 2_000
    before = set(wh.dimension().inputFiles())
    few = feed_of(spark, [(2, f"P {n}", "2025", "2024-02-01") for n in range(5)] + [(2, f"Q {n}", "2025", "2024-02-01") for n in range(5)])
    run_once(wh, few, extracts, 2)
    after = wh.dimension()
    assert len(before & set(after.inputFiles())) >= len(before) - 10
    assert (after.count(), after.where("disc_year = 2025").count(), after.agg(F.max("id")).first()[0]) == (2_005, 10, 2_005)
    assert wh.dimension_limits() == (2_005, dt.date(2024, 2, 1))


def test_staging_reports_its_rows(spark):
    wh = Warehouse(spark, new_warehouse_root(spark, "counts"))
    feed, extracts = feed_of(spark, PLANETS), extracts_of(spark, 6)
    assert [stage_append(wh, feed, extracts, n) for n in (1, 2, 6)] == [2, 0, 0]
    assert wh.staging().count() == 2


def test_ids_have_no_gaps_and_tasks_stay_small(spark, monkeypatch):
    sizes = []
    spread = keys.F.spark_partition_id
    for rows in (1_000, 10_000):
        names = spark.range(rows).select(F.sha1(F.col("id").cast("string")).alias("name"))
        got = keys.assign_ordered_ids(names, ["name"], 5, rows_per_range=500).withColumn("task", spread())
        assert [r["id"] for r in got.orderBy("name").collect()] == list(range(5, rows + 5))
        sizes.append(got.groupBy("task").count().agg(F.max("count")).first()[0])
    assert max(sizes) < 1_000
