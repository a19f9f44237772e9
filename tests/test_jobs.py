"""Load jobs and listings against the brute-force rules."""

import datetime as dt
from collections import defaultdict

import pandas as pd
import pytest

from lodestar import jobs
from lodestar.spec import EXOPLANETS
from tests import brute

DIM_COLS = [f.name for f in EXOPLANETS.dimension_schema().fields]


def _norm(v):
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return None if brute.missing(v) else v


def _rows(records):
    return sorted(tuple(_norm(r[c]) for c in DIM_COLS) for r in records)


def _spark_rows(df):
    return sorted(tuple(_norm(getattr(r, c)) for c in DIM_COLS) for r in df.collect())


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request):
    folder = request.getfixturevalue(request.param)
    t = {n: pd.read_parquet(f"{folder}/{n}.parquet") for n in
         ["planet_feed", "feed_extracts", "planet_dim", "stage_rows", "load_runs"]}
    return folder, t


def _latest(extracts):
    return extracts.sort_values(["landed_at", "extract_id"]).iloc[[-1]]


def test_incremental_load_and_restart(spark, case):
    folder, t = case
    want, log = brute.replay(t["planet_feed"], _latest(t["feed_extracts"]), t["planet_dim"], int(t["load_runs"]["id"].max()) + 1)
    assert _spark_rows(jobs.incremental_load(spark, folder)) == _rows(want)
    assert _spark_rows(jobs.restart_interrupted_run(spark, folder)) == _rows(want)
    got = jobs.run_log(spark, folder).collect()
    assert len(got) == 1 and got[0].status == log[0]["status"] and got[0].id == log[0]["id"]
    assert (got[0].error_message is None) == (log[0]["status"] == "SUCCESS")
    gate = jobs.scheduled_load_with_gate(spark, folder).first()
    dups = sum(1 for v in pd.Series([r["pl_name"] for r in want]).value_counts() if v > 1)
    assert (gate.status, gate.duplicate_count, gate.gate_passed) == (log[0]["status"], dups, dups == 0)


def test_rerun_does_not_grow(spark, case):
    folder, _ = case
    r = jobs.check_rerun_stable(spark, folder).first()
    assert r.dim_row_count == r.dim_row_count_after_second_run


def test_initial_and_rebuild(spark, case):
    folder, t = case
    empty = t["planet_dim"].iloc[0:0]
    feed, extracts = t["planet_feed"], t["feed_extracts"]
    with_rows = extracts[extracts["extract_id"].isin(set(feed["extract_id"]))].sort_values(["landed_at", "extract_id"])
    want, _ = brute.replay(feed, with_rows.iloc[[0]], empty, 1)
    assert _spark_rows(jobs.initial_full_load(spark, folder)) == _rows(want)
    want, _ = brute.replay(feed, extracts, empty, 1)
    assert _spark_rows(jobs.rebuild_dimension(spark, folder)) == _rows(want)


def test_catch_up_laws_hold(spark, case):
    folder, _ = case
    assert {r.law: r.violations for r in jobs.dimension_invariants(spark, folder).collect()} == {
        "id_kept": 0, "first_seen_kept": 0, "id_unique": 0, "new_ids_above": 0, "watermark_rises": 0, "no_new_duplicates": 0,
    }


def test_merge_listings_add_up(spark, case):
    folder, t = case
    counts = jobs.merge_outcome_counts(spark, folder).first()
    ok = set(t["load_runs"].loc[t["load_runs"]["status"] == "SUCCESS", "id"])
    run = max(r for r in t["stage_rows"]["source_run_id"] if r in ok)
    src = t["stage_rows"][t["stage_rows"]["source_run_id"] == run]
    dim = t["planet_dim"]
    assert counts.run_id == run
    assert counts.inserted == (~src["pl_name"].isin(set(dim["pl_name"]))).sum()
    assert counts.untouched == (~dim["pl_name"].isin(set(src["pl_name"]))).sum()
    assert counts.fails == bool(src["pl_name"].duplicated().any())
    merged = jobs.merge_upsert(spark, folder)
    if counts.fails:
        assert merged.count() == len(dim)
    else:
        assert merged.count() == len(dim) + counts.inserted
        got = {r.id: r for r in merged.collect()}
        now = src["load_dttm"].max().to_pydatetime()
        for r in jobs.merge_changed_rows(spark, folder).collect():
            assert got[r.id].source_row_hash == r.new_hash and got[r.id].last_seen_dttm == now


def test_stage_append_ids_and_rows(spark, case):
    folder, t = case
    out = jobs.stage_append(spark, folder)
    run = int(t["load_runs"]["id"].max()) + 1
    new = sorted((r.id, r.pl_name, r.disc_pubdate) for r in out.collect() if r.source_run_id == run)
    start = int(t["stage_rows"]["id"].max()) + 1
    assert [i for i, _, _ in new] == list(range(start, start + len(new)))
    order = sorted(new, key=lambda x: (x[1].encode("utf-8"), x[2] is not None, x[2] or dt.date.min))
    assert [i for i, _, _ in order] == [i for i, _, _ in new]
    assert out.count() == len(t["stage_rows"]) + len(new)


def test_quarantine_reasons(spark, case):
    folder, t = case
    rows = brute.typed(t["planet_feed"])
    rejected = {r["extract_id"] for r in rows if r["fractional"]}
    kept = {s["row_id"] for s in brute.keep_last(rows)}
    want = {}
    for raw, r in zip(t["planet_feed"].to_dict("records"), rows):
        if r["extract_id"] in rejected:
            want[r["row_id"]] = "fractional_year"
        elif brute.token_null(raw["pl_name"]) is None:
            want[r["row_id"]] = "null_key"
        elif r["pl_name"] is None:
            want[r["row_id"]] = "empty_key"
        elif r["row_id"] not in kept:
            want[r["row_id"]] = "superseded"
    assert dict((r.row_id, r.reason) for r in jobs.quarantine_rows(spark, folder).collect()) == want


def test_case_variants_and_republished(spark, case):
    folder, t = case
    rows = brute.typed(t["planet_feed"])
    feed_counts = defaultdict(int)
    for r in rows:
        if r["pl_name"]:
            feed_counts[r["pl_name"]] += 1
    spellings = defaultdict(set)
    for n in set(t["planet_dim"]["pl_name"]) | set(feed_counts):
        spellings[n.lower()].add(n)
    dim_names = set(t["planet_dim"]["pl_name"])
    want = {
        f: (len(s), sum(n in dim_names for n in s), sum(feed_counts.get(n, 0) for n in s))
        for f, s in spellings.items() if len(s) >= 2
    }
    got = {r.folded_name: (r.spellings, r.in_dim, r.feed_rows) for r in jobs.case_variant_keys(spark, folder).collect()}
    assert got == want

    batches = jobs.clean_batch(spark, folder).collect()
    landed = dict(zip(t["feed_extracts"]["extract_id"], t["feed_extracts"]["landed_at"]))
    per = defaultdict(dict)
    for b in batches:
        d = per[b.pl_name].get(b.extract_id)
        if b.disc_pubdate is not None and (d is None or b.disc_pubdate > d):
            per[b.pl_name][b.extract_id] = b.disc_pubdate
        else:
            per[b.pl_name].setdefault(b.extract_id, d)
    want = {}
    for name, by_ex in per.items():
        best = None
        for eid in sorted(by_ex, key=lambda e: (landed[e], e)):
            d = by_ex[eid]
            if d is not None and best is not None and d > best:
                want[(name, eid)] = (best, d)
            if d is not None and (best is None or d > best):
                best = d
    got = {(r.pl_name, r.extract_id): (r.previous_date, r.new_date) for r in jobs.republished_planets(spark, folder).collect()}
    assert got == want


def test_current_view_is_reachable_from_sql(spark, case):
    folder, t = case
    jobs.current_view(spark, folder)
    n = spark.sql("SELECT count(*) AS n FROM vw_exoplanets_latest").first().n
    assert n == int(t["planet_dim"]["is_current"].sum())


def test_catch_up_preview_matches_the_log(spark, case):
    folder, _ = case
    plan = {r.run_id: (r.status, r.watermark_before, r.watermark_after) for r in jobs.catch_up_preview(spark, folder).collect()}
    log = {r.id: (r.status, r.watermark_before, r.watermark_after) for r in jobs.catch_up_run_log(spark, folder).collect()}
    assert plan == log
