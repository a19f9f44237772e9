"""Refreshes, recovery, retirement and landing reports against row-by-row rules."""

import csv
import datetime as dt
import io
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lodestar import jobs
from lodestar.plans.batch_run import with_retries
from lodestar.plans.replay import run_once
from lodestar.sources.tables import read_table
from lodestar.sources.warehouse import Warehouse, new_warehouse_root
from tests import brute
from tests.test_jobs import _norm, _rows, _spark_rows

TABLES = ["planet_feed", "feed_extracts", "extract_files", "planet_dim", "stage_rows", "load_runs", "landing_manifests"]
OLDEST = dt.date.min


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request):
    folder = request.getfixturevalue(request.param)
    return folder, {n: pd.read_parquet(f"{folder}/{n}.parquet") for n in TABLES}


def _records(frame):
    return [{k: _norm(v) for k, v in r.items()} for r in frame.to_dict("records")]


def _merge(dim, batch, now):
    """Apply one run's rows, at most one for each name, to the list ``dim``."""
    names = defaultdict(list)
    for r in dim:
        names[r["pl_name"]].append(r)
    for s in sorted(batch, key=lambda s: s["pl_name"].encode()):
        values = {c: s[c] for c in [*brute.BUSINESS, "source_row_hash"]}
        for r in names[s["pl_name"]]:
            if r["source_row_hash"] != s["source_row_hash"]:
                r.update(values, last_seen_dttm=now, is_current=True)
        if not names[s["pl_name"]]:
            new_id = max([r["id"] for r in dim], default=0) + 1
            dim.append(values | {"id": new_id, "first_seen_dttm": now, "last_seen_dttm": now, "is_current": True})


def _batches(t):
    """Cleaned rows of all extracts, with the landing time of each."""
    rows = brute.typed(t["planet_feed"])
    rejected = {r["extract_id"] for r in rows if r["fractional"]}
    landed = {r["extract_id"]: _norm(r["landed_at"]) for r in _records(t["feed_extracts"])}
    return [r | {"landed_at": landed[r["extract_id"]]} for r in brute.keep_last(rows) if r["extract_id"] not in rejected]


def test_restore_merges_successful_runs_in_order(spark, case):
    folder, t = case
    ok = set(t["load_runs"].loc[t["load_runs"]["status"] == "SUCCESS", "id"])
    want = []
    for run, rows in t["stage_rows"].groupby("source_run_id"):
        if run in ok and not rows["pl_name"].duplicated().any():
            _merge(want, _records(rows), rows["load_dttm"].max().to_pydatetime())
    assert _spark_rows(jobs.restore_from_staging(spark, folder)) == _rows(want)


def test_full_refresh_takes_the_newest_values(spark, case):
    folder, t = case
    newest = {}
    for r in _batches(t):
        if any(r[c] is not None and len(r[c]) > 255 for c in ("pl_name", "hostname", "discoverymethod")):
            continue
        rank = (r["landed_at"], r["extract_id"], r["disc_pubdate"] or OLDEST)
        if r["pl_name"] not in newest or rank > newest[r["pl_name"]][0]:
            newest[r["pl_name"]] = rank, r | {"source_row_hash": brute.fingerprint(r)}
    want = _records(t["planet_dim"])
    _merge(want, [r for _, r in newest.values()], t["feed_extracts"]["landed_at"].max().floor("ms").to_pydatetime())
    assert _spark_rows(jobs.full_refresh_load(spark, folder)) == _rows(want)


def test_retirement_follows_the_newest_full_scan(spark, case):
    folder, t = case
    names = defaultdict(set)
    for r in brute.typed(t["planet_feed"]):
        if r["pl_name"]:
            names[r["extract_id"]].add(r["pl_name"])
    scans = [r for r in _records(t["feed_extracts"]) if r["requested_cutoff"] is None and names[r["extract_id"]]]
    want = _records(t["planet_dim"])
    if scans:
        scan = max(scans, key=lambda r: (r["landed_at"], r["extract_id"]))
        for r in want:
            if r["first_seen_dttm"] <= scan["landed_at"]:
                r["is_current"] = r["pl_name"] in names[scan["extract_id"]]
    assert _spark_rows(jobs.retire_withdrawn_planets(spark, folder)) == _rows(want)


def test_version_diff_lists_growth_and_changes(spark, case):
    folder, t = case
    old = {r["id"]: r for r in _records(t["planet_dim"])}
    new = {r["id"]: {k: _norm(v) for k, v in r.asDict().items()} for r in jobs.catch_up_load(spark, folder).collect()}
    want = {i: "updated" if i in old else "inserted" for i, r in new.items() if r != old.get(i)}
    got = jobs.dimension_version_diff(spark, folder).collect()
    assert {r.id: r.change for r in got} == want
    for r in got:
        before = old.get(r.id, {})
        assert (r.old_hostname, r.old_is_current) == (before.get("hostname"), before.get("is_current"))
        assert (r.new_hostname, r.new_last_seen_dttm) == (new[r.id]["hostname"], new[r.id]["last_seen_dttm"])


def test_new_discoveries_count_once(spark, case):
    folder, t = case
    known, first = set(t["planet_dim"]["pl_name"]), {}
    for r in _batches(t):
        rank = (r["landed_at"], r["extract_id"], -(r["disc_pubdate"] or OLDEST).toordinal())
        if r["pl_name"] not in known and (r["pl_name"] not in first or rank < first[r["pl_name"]][0]):
            first[r["pl_name"]] = rank, r
    groups = defaultdict(list)
    for _, r in first.values():
        day = r["landed_at"].date()
        delay = (day - r["disc_pubdate"]).days if r["disc_pubdate"] else None
        groups[day.replace(day=1), r["discoverymethod"]].append(delay)
    got = {(r[0], r[1]): tuple(r[2:]) for r in jobs.new_discoveries_by_month(spark, folder).collect()}
    assert set(got) == set(groups)
    for key, delays in groups.items():
        dated = [x for x in delays if x is not None]
        mean = pytest.approx(sum(dated) / len(dated)) if dated else None
        assert got[key] == (len(delays), len(delays) - len(dated), mean)


def test_landing_completeness(spark, case):
    folder, t = case
    lines = t["planet_feed"].groupby("extract_id").size()
    landed = {r["file_name"]: (int(lines.get(r["extract_id"], 0)), None) for r in _records(t["feed_extracts"])}
    for r in _records(t["extract_files"]):
        rows = [x for x in csv.reader(io.StringIO(r["content"], newline="")) if any(f.strip() for f in x)]
        landed[r["file_name"]] = max(len(rows) - 1, 0), len(r["content"].encode())
    announced = {}
    for r in sorted(_records(t["landing_manifests"]), key=lambda r: (r["sent_at"], r["manifest_id"])):
        announced[r["file_name"]] = r["line_count"], r["byte_size"]
    want = {}
    for name in landed.keys() | announced.keys():
        got, due = landed.get(name, (None, None)), announced.get(name, (None, None))
        pairs = [(g, d) for g, d in zip(got, due) if g is not None and d is not None]
        if name not in landed:
            verdict = "missing"
        elif not pairs:
            verdict = "unknown"
        elif any(g < d for g, d in pairs):
            verdict = "truncated"
        else:
            verdict = "excess" if any(g > d for g, d in pairs) else "complete"
        want[name] = due[0], got[0], due[1], got[1], verdict
    assert {r[0]: tuple(r[1:]) for r in jobs.landing_completeness(spark, folder).collect()} == want


def test_bootstrap_describes_the_given_tables(spark, case):
    folder, t = case
    rows = jobs.table_bootstrap(spark, folder).orderBy("table_name", "position").collect()
    for name, size in {"stage_rows": 0, "planet_dim": len(t["planet_dim"]), "load_runs": 0}.items():
        given = read_table(spark, folder, name).schema
        mine = [r for r in rows if r.table_name == name]
        assert [(r.column_name, r.data_type) for r in mine] == [(f.name, f.dataType.simpleString()) for f in given]
        assert {r.table_rows for r in mine} == {size}


def test_required_columns_refuse_nulls(spark, small):
    wh = Warehouse(spark, new_warehouse_root(spark, "nulls"))
    wh.bootstrap()
    with pytest.raises(Exception, match="required column pl_name is null"):
        wh.publish_dimension(read_table(spark, small, "planet_dim").withColumn("pl_name", F.lit(None).cast("string")), 1)
    assert wh.dimension().count() == 0


def test_the_last_retry_raises():
    tried = []

    def load(attempt):
        tried.append(attempt)
        raise OSError(f"no luck on {attempt}")

    with pytest.raises(OSError, match="no luck on 3"):
        with_retries(load, retries=2, wait_seconds=0)
    assert tried == [1, 2, 3]


def test_restart_after_publishing_logs_the_rows(spark, small, monkeypatch):
    wh = Warehouse(spark, new_warehouse_root(spark, "late_stop"))
    feed, extracts = read_table(spark, small, "planet_feed"), read_table(spark, small, "feed_extracts")
    # Made up for the test: an extract of one clean planet, so that the first run succeeds.
    planet = {"pl_name": F.lit("Made-up 1 b"), "disc_pubdate": F.lit("2024-01-01"), "disc_year": F.lit("2024")}
    one = feed.limit(1).withColumns(planet)
    extract, publish = one.first()["extract_id"], wh.publish

    def publish_and_stop(*args):
        publish(*args)
        raise KeyboardInterrupt

    monkeypatch.setattr(wh, "publish", publish_and_stop)
    with pytest.raises(KeyboardInterrupt):
        run_once(wh, one, extracts, extract, run_id=1)
    monkeypatch.setattr(wh, "publish", publish)
    assert run_once(wh, one, extracts, extract, run_id=1)["rows_loaded"] == 1
    row = wh.run_log().first()
    assert (row.status, row.rows_loaded, row.watermark_after) == ("SUCCESS", 1, dt.datetime(2024, 1, 1))
    assert wh.dimension().count() == 1
