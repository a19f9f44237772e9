"""Cleaned batches, landed files and first loads against the brute-force rules."""

import csv
import datetime as dt
import re

import pandas as pd
import pytest

from lodestar import jobs
from lodestar.plans.replay import run_once
from lodestar.sources.warehouse import Warehouse, new_warehouse_root
from lodestar.spec import EXOPLANETS
from tests import brute

DIM_COLS = [f.name for f in EXOPLANETS.dimension_schema().fields]


def _plain(v):
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return None if brute.missing(v) else v


def _by_id(rows):
    return {r["id"]: tuple(_plain(r[c]) for c in DIM_COLS) for r in rows}


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request):
    folder = request.getfixturevalue(request.param)
    names = ["planet_feed", "feed_extracts", "planet_dim", "load_runs", "extract_files"]
    tables = {n: pd.read_parquet(f"{folder}/{n}.parquet") for n in names}
    return folder, tables, brute.typed(tables["planet_feed"])


def _batches(rows):
    """Surviving rows by extract, without the extracts that hold a fractional year."""
    rejected = {r["extract_id"] for r in rows if r["fractional"]}
    out = {}
    for r in brute.keep_last(rows):
        if r["extract_id"] not in rejected:
            out.setdefault(r["extract_id"], []).append(r)
    return out


def _watermark(dim):
    return max((d for d in dim["disc_pubdate"] if not brute.missing(d)), default=None)


def test_stamps_and_metrics_of_batches(spark, case):
    folder, t, rows = case
    batches = _batches(rows)
    landed = dict(zip(t["feed_extracts"]["extract_id"], t["feed_extracts"]["landed_at"]))
    stamps = {r.extract_id: (r.rows, r.load_dttm) for r in jobs.audit_stamp(spark, folder).collect()}
    assert stamps == {e: (len(b), pd.Timestamp(landed[e]).floor("ms").to_pydatetime()) for e, b in batches.items()}
    metrics = {r.extract_id: (r.rows_staged, r.watermark_after) for r in jobs.batch_metrics(spark, folder).collect()}
    latest = {e: max((r["disc_pubdate"] for r in b if r["disc_pubdate"]), default=None) for e, b in batches.items()}
    assert metrics == {e: (len(b), latest[e]) for e, b in batches.items()}


def test_rejected_extracts_are_listed(spark, case):
    folder, _, rows = case
    jobs.clean_batch(spark, folder)
    listed = {r.extract_id for r in spark.table("rejected_extracts").collect()}
    assert listed == {r["extract_id"] for r in rows if r["fractional"]}


def test_rows_past_the_watermark(spark, case):
    folder, t, rows = case
    w = _watermark(t["planet_dim"])
    fresh = [r for r in rows if w is None or (r["disc_pubdate"] and r["disc_pubdate"] > w)]
    assert sorted(r.row_id for r in jobs.incremental_scan(spark, folder).collect()) == sorted(r["row_id"] for r in fresh)
    dates = {}
    for extract, batch in _batches(fresh).items():
        for r in batch:
            dates.setdefault((extract, r["pl_name"]), []).append(r["disc_pubdate"])
    got = {(r.extract_id, r.pl_name): (r.dates, r.first_date, r.last_date) for r in jobs.batch_key_conflicts(spark, folder).collect()}
    assert got == {k: (len(d), min(d), max(d)) for k, d in dates.items() if len(d) > 1}


def test_missed_corrections(spark, case):
    folder, t, rows = case
    w = _watermark(t["planet_dim"])
    stored = {}
    for r in t["planet_dim"].to_dict("records"):
        stored.setdefault((r["pl_name"], _plain(r["disc_pubdate"])), []).append((r["id"], r["source_row_hash"]))
    want = set()
    for extract, batch in _batches(rows).items():
        for r in batch:
            if r["disc_pubdate"] and w and r["disc_pubdate"] <= w:
                new = brute.fingerprint(r)
                same_day = stored.get((r["pl_name"], r["disc_pubdate"]), [])
                want |= {(extract, r["pl_name"], r["disc_pubdate"], i, new, old) for i, old in same_day if old != new}
    got = [tuple(r) for r in jobs.missed_corrections(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want


def test_failure_reasons(spark, case):
    folder, t, _ = case
    want = {}
    for r in t["load_runs"].to_dict("records"):
        if r["status"] == "FAILED":
            lines = [x for x in (_plain(r["error_message"]) or "").split("\n") if x.strip()]
            kind = lines[-1].split(":")[0].strip() if lines and ":" in lines[-1] else "unknown"
            want.setdefault((_plain(r["entity_name"]), kind), []).append(_plain(r["start_time"]))
    got = {(r.entity_name, r.error_class): (r.failures, r.first_start, r.last_start) for r in jobs.failure_reasons(spark, folder).collect()}
    assert got == {k: (len(s), min(s), max(s)) for k, s in want.items()}


def _parsed(files):
    """Landed CSV files as feed rows, read by Python's own CSV reader."""
    out = []
    for f in files.to_dict("records"):
        lines = [x for x in re.split("\r?\n", f["content"]) if x.strip()]
        header = [x.strip().lower() for x in next(csv.reader(lines[:1]), [])]
        for n, fields in enumerate(csv.reader(lines[1:]), 1):
            values = {c: None if v == "" or v in brute.TOKENS else v for c, v in zip(header, fields)}
            row = {"row_id": len(out), "extract_id": f["file_id"], "line_no": n}
            out.append(row | {c: values.get(c) for c in brute.BUSINESS})
    return pd.DataFrame(out, dtype=object)


def test_landed_files_load_one_by_one(spark, case):
    folder, t, _ = case
    files = t["extract_files"]
    extracts = files.rename(columns={"file_id": "extract_id"})[["extract_id", "landed_at"]]
    want, _ = brute.replay(_parsed(files), extracts, t["planet_dim"], int(t["load_runs"]["id"].max()) + 1)
    assert _by_id(jobs.load_csv_landing(spark, folder).collect()) == _by_id(want)


def test_first_load_fills_an_empty_dimension(spark):
    # Planets made up for this test; one line has no date and one is repeated.
    names = ["row_id", "extract_id", "line_no", *brute.BUSINESS]
    rows = [
        (1, 1, 1, "Test-2 b", "Test-2", "Transit", "2024", "2024-05-01", "1.5", "2", None, "5000", "10"),
        (2, 1, 2, " Test-1 b ", "Test-1", "Transit", "2023", None, "x", "1e1", None, None, "NaN"),
        (3, 1, 3, "Test-2 b", "Test-2", "Imaging", "2024", "2024-05-01", "1.5", "2", None, "5000", "10"),
    ]
    landed = dt.datetime(2025, 1, 1, 3, 0, 0, 123456)
    schema = "row_id long, extract_id long, line_no int, " + ", ".join(f"{c} string" for c in brute.BUSINESS)
    extracts = spark.createDataFrame([(1, landed)], "extract_id long, landed_at timestamp_ntz")
    wh = Warehouse(spark, new_warehouse_root(spark, "first_load"), EXOPLANETS)
    wh.bootstrap()
    run = run_once(wh, spark.createDataFrame(rows, schema), extracts, 1, run_id=1)
    listed = pd.DataFrame([{"extract_id": 1, "landed_at": landed}])
    want, log = brute.replay(pd.DataFrame(rows, columns=names, dtype=object), listed, pd.DataFrame(columns=DIM_COLS), 1)
    assert len(want) == 2 and _by_id(wh.dimension().collect()) == _by_id(want)
    assert (run["status"], run["rows_loaded"]) == (log[0]["status"], 2)
