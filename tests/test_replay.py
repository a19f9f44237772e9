import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lodestar.operators.merge import merge_runs
from lodestar.plans.replay import RunFailed, replay, run_once
from lodestar.plans.scheduled import replay_invariants
from lodestar.sources.tables import read_table
from lodestar.sources.warehouse import Warehouse, new_warehouse_root
from lodestar.spec import EXOPLANETS
from tests import brute

DIM_COLS = [f.name for f in EXOPLANETS.dimension_schema().fields]


def _midnight(d):
    return None if d is None else dt.datetime(d.year, d.month, d.day)


def _norm(v):
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if brute.missing(v):
        return None
    return v


@pytest.mark.parametrize("which", ["small", "odd"])
def test_catch_up_equals_one_run_at_a_time(spark, request, which):
    folder = request.getfixturevalue(which)
    feed = pd.read_parquet(f"{folder}/planet_feed.parquet")
    extracts = pd.read_parquet(f"{folder}/feed_extracts.parquet")
    dim = pd.read_parquet(f"{folder}/planet_dim.parquet")
    runs = pd.read_parquet(f"{folder}/load_runs.parquet")
    want_dim, want_log = brute.replay(feed, extracts, dim, int(runs["id"].max()) + 1)

    wh = Warehouse(
        spark, new_warehouse_root(spark, "t_replay"), EXOPLANETS,
        seed_dimension=read_table(spark, folder, "planet_dim"),
        seed_staging=read_table(spark, folder, "stage_rows"),
        seed_log=read_table(spark, folder, "load_runs"),
    )
    result = replay(wh, read_table(spark, folder, "planet_feed"), read_table(spark, folder, "feed_extracts"))
    got = {r.id: tuple(_norm(getattr(r, c)) for c in DIM_COLS) for r in wh.dimension().collect()}
    want = {r["id"]: tuple(_norm(r[c]) for c in DIM_COLS) for r in want_dim}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == want[k], k
    got_log = [(r["id"], r["status"], r["rows_loaded"], r["watermark_before"], r["watermark_after"]) for r in result.runs]
    assert got_log == [
        (e["id"], e["status"], e["rows_loaded"], _midnight(e["watermark_before"]), _midnight(e["watermark_after"])) for e in want_log
    ]
    log = {r.id: r for r in wh.run_log().collect()}
    for r in result.runs:
        assert log[r["id"]].status == r["status"]
        assert (log[r["id"]].error_message is None) == (r["status"] == "SUCCESS")


def _dim(spark, rows):
    return spark.createDataFrame(rows, EXOPLANETS.dimension_schema())


def _stage(spark, rows):
    return spark.createDataFrame(rows, EXOPLANETS.staging_schema())


T0 = dt.datetime(2024, 1, 1)
T1 = dt.datetime(2025, 1, 1, 3, 0, 0, 123000)
T2 = dt.datetime(2025, 2, 1, 3, 0, 0)


def _b(name, host, radius, date=dt.date(2024, 5, 1)):
    return (name, host, "Transit", 2024, date, 1.0, radius, None, None, None)


def test_merge_cases(spark):
    dim = _dim(spark, [
        (1, *_b("A b", "A", 1.0), "h-a", T0, T0, True),
        (2, *_b("B b", "B", 2.0), "h-b", T0, T0, False),
        (3, *_b("C b", "C", 3.0), "h-c", T0, T0, True),
        (4, *_b("C b", "C", 9.0), "h-c2", T0, T0, True),
    ])
    src = _stage(spark, [
        (10, *_b("A b", "A", None), "h-a2", 7, T1),   # changed: null overwrites
        (11, *_b("B b", "B", 2.0), "h-b", 7, T1),     # equal hash: untouched, flag kept
        (12, *_b("C b", "C", 3.0), "h-c", 7, T1),     # one duplicate row equal, the other changed
        (13, *_b("z b", "Z", 5.0), "h-z", 7, T1),     # new
        (14, *_b("D b", "D", 4.0), "h-d", 7, T1),     # new, sorts before z
    ])
    out = {r.id: r for r in merge_runs(dim, src).collect()}
    assert out[1].pl_rade is None and out[1].source_row_hash == "h-a2" and out[1].last_seen_dttm == T1
    assert out[1].first_seen_dttm == T0
    assert out[2].is_current is False and out[2].last_seen_dttm == T0
    assert out[3].last_seen_dttm == T0 and out[4].last_seen_dttm == T1 and out[4].pl_rade == 3.0
    assert (out[5].pl_name, out[6].pl_name) == ("D b", "z b")
    assert out[5].first_seen_dttm == T1 and out[5].is_current


def test_merge_many_runs_tracks_last_change(spark):
    dim = _dim(spark, [(1, *_b("A b", "A", 1.0), "h1", T0, T0, True)])
    src = _stage(spark, [
        (1, *_b("A b", "A", 2.0), "h2", 5, T1),
        (2, *_b("A b", "A", 2.0), "h2", 6, T2),
        (3, *_b("N b", "N", 1.0), "n1", 6, T2),
    ])
    out = {r.pl_name: r for r in merge_runs(dim, src).collect()}
    assert out["A b"].last_seen_dttm == T1 and out["A b"].pl_rade == 2.0
    assert out["N b"].id == 2 and out["N b"].first_seen_dttm == T2


def _feed_rows(spark, rows):
    return spark.createDataFrame(
        rows,
        "row_id long, extract_id long, line_no int, pl_name string, hostname string, discoverymethod string, "
        "disc_year string, disc_pubdate string, pl_orbper string, pl_rade string, pl_bmasse string, "
        "st_teff string, sy_dist string",
    )


def test_failed_runs_log_and_keep_dimension(spark):
    # Made-up extracts: 1 repeats a name under two dates, 2 has a fractional year,
    # 3 is blank, 4 loads cleanly.
    feed = _feed_rows(spark, [
        (1, 1, 1, "A b", "A", "Transit", "2025", "2025-01-02", "1", "1", "1", "1", "1"),
        (2, 1, 2, "A b", "A", "Transit", "2025", "2025-01-03", "1", "1", "1", "1", "1"),
        (3, 2, 1, "B b", "B", "Transit", "2025.5", "2025-01-05", "1", "1", "1", "1", "1"),
        (4, 4, 1, "C b", "C", "Transit", "2025", "2025-01-09", "1", "1", "1", "1", "1"),
    ])
    extracts = spark.createDataFrame(
        [(1, T1), (2, T1 + dt.timedelta(days=1)), (3, T1 + dt.timedelta(days=2)), (4, T1 + dt.timedelta(days=3))],
        "extract_id long, landed_at timestamp_ntz",
    )
    dim = _dim(spark, [(1, *_b("Z b", "Z", 1.0, dt.date(2025, 1, 1)), "hz", T0, T0, True)])
    wh = Warehouse(spark, new_warehouse_root(spark, "t_fail"), EXOPLANETS, seed_dimension=dim)
    res = replay(wh, feed, extracts)
    assert [(r["status"], r["rows_loaded"]) for r in res.runs] == [("FAILED", None), ("FAILED", None), ("SUCCESS", 0), ("SUCCESS", 1)]
    assert res.runs[2]["watermark_after"] == dt.datetime(2025, 1, 1)
    staged = {r.source_run_id: r[1] for r in wh.staging().groupBy("source_run_id").count().collect()}
    assert staged == {1: 2, 4: 1}  # the failed merge keeps its staged rows; the rejected batch stages none
    assert sorted(r.pl_name for r in wh.dimension().collect()) == ["C b", "Z b"]
    fresh = Warehouse(spark, new_warehouse_root(spark, "t_fail_once"), EXOPLANETS, seed_dimension=dim)
    with pytest.raises(RunFailed):
        run_once(fresh, feed, extracts, 1)
    assert fresh.run_log().first().status == "FAILED"


def test_restart_replaces_staged_rows(spark, small):
    feed, extracts = read_table(spark, small, "planet_feed"), read_table(spark, small, "feed_extracts")
    seed = dict(seed_dimension=read_table(spark, small, "planet_dim"), seed_log=read_table(spark, small, "load_runs"))
    latest = extracts.orderBy(F.desc("landed_at"), F.desc("extract_id")).first()["extract_id"]
    clean = Warehouse(spark, new_warehouse_root(spark, "t_clean"), EXOPLANETS, **seed)
    try:
        run_once(clean, feed, extracts, latest)
    except RunFailed:
        pass  # compared below either way
    wh = Warehouse(spark, new_warehouse_root(spark, "t_restart"), EXOPLANETS, **seed)
    run_id = wh.next_run_id()
    run_once(wh, feed, extracts, latest, run_id=run_id, halt_after_staging=True)
    assert wh.run_log().where(F.col("id") == run_id).first().status == "RUNNING"
    try:
        run_once(wh, feed, extracts, latest, run_id=run_id)
    except RunFailed:
        pass  # compared below either way
    assert sorted(wh.dimension().collect()) == sorted(clean.dimension().collect())
    assert wh.staging().count() == clean.staging().count()
    assert wh.run_log().where(F.col("id") == run_id).first().status != "RUNNING"


def test_laws_over_odd_dimensions_in_few_reads(spark):
    t, d = [dt.datetime(2025, 1, n) for n in (1, 2, 3)], [dt.date(2025, 1, n) for n in (1, 2, 3)]
    schema = "id long, pl_name string, first_seen_dttm timestamp_ntz, disc_pubdate date"
    before = [
        (1, "a", t[1], d[1]), (2, "b", t[1], d[2]), (2, "b", t[2], d[1]), (3, "c", t[1], None),
        (4, None, None, d[1]), (5, None, t[1], d[1]), (None, "e", t[1], d[1]),
    ]
    after = [
        (1, "a", t[2], d[1]), (2, "b", t[1], d[1]), (2, "b", t[1], d[1]), (4, None, None, d[1]), (5, None, t[1], None),
        (None, "x", t[1], d[1]), (None, "x", t[1], d[1]), (0, "y", t[1], d[1]), (9, "z", t[1], d[1]),
    ]
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    frames = [spark.createDataFrame(rows, schema).mapInArrow(counted, schema) for rows in (before, after)]
    laws = {r.law: r.violations for r in replay_invariants(*frames).collect()}
    assert laws == {
        "id_kept": 2, "first_seen_kept": 3, "id_unique": 2, "new_ids_above": 1, "watermark_rises": 1, "no_new_duplicates": 2,
    }
    assert read.value <= 3 * len(before) + 2 * len(after)
    none = spark.createDataFrame([], schema)
    assert {r.violations for r in replay_invariants(none, none).collect()} == {0}
    assert {r.law for r in replay_invariants(frames[0], none).collect() if r.violations} == {"id_kept", "watermark_rises"}
