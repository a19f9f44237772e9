"""Feed profiles, skew and approximate reports against plain-Python versions."""

import math
from collections import Counter, defaultdict

import pandas as pd
import pytest

from lodestar import jobs
from tests import brute


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request):
    folder = request.getfixturevalue(request.param)
    feed = pd.read_parquet(f"{folder}/planet_feed.parquet")
    dim = pd.read_parquet(f"{folder}/planet_dim.parquet")
    return folder, feed, dim, brute.typed(feed)


def test_extract_summary(spark, case):
    folder, feed, _, rows = case
    extracts = pd.read_parquet(f"{folder}/feed_extracts.parquet")
    got = {r.extract_id: r for r in jobs.extract_summary(spark, folder).collect()}
    assert set(got) == set(extracts["extract_id"])
    for eid in extracts["extract_id"]:
        mine = [r for r in rows if r["extract_id"] == eid]
        keyed = [r for r in mine if r["pl_name"]]
        dates = [r["disc_pubdate"] for r in mine if r["disc_pubdate"] is not None]
        g = got[eid]
        assert (g.lines, g.keyed, g.names) == (len(mine), len(keyed), len({r["pl_name"] for r in keyed}))
        assert (g.first_date, g.last_date) == (min(dates, default=None), max(dates, default=None))
        assert g.rejected == any(r["fractional"] for r in mine)


def test_feed_column_profile(spark, case):
    folder, feed, _, _ = case
    got = {r.column_name: r for r in jobs.feed_column_profile(spark, folder).collect()}
    for c in brute.BUSINESS:
        vals = [None if brute.missing(v) else v for v in feed[c]]
        present = [v for v in vals if v is not None]
        blank = [v for v in present if brute.strip(v) == ""]
        g = got[c]
        assert g.rows == len(vals) and g.nulls == len(vals) - len(present) and g.blanks == len(blank)
        assert g.tokens == sum(v in brute.TOKENS for v in present)
        assert g.padded == sum(brute.strip(v) != "" and brute.strip(v) != v for v in present)
        assert g.distinct_values == len(set(present))
        assert g.max_length == max((len(v) for v in present), default=None)


def test_coercion_failure_counts(spark, case):
    folder, feed, _, _ = case
    want = {}
    parsers = {"disc_pubdate": brute.date, "disc_year": lambda v: brute.year(v)[0]}
    parsers.update({m: brute.number for m in brute.MEASURES})
    for c, parse in parsers.items():
        for r in feed.sort_values("line_no").to_dict("records"):
            v = r[c]
            if brute.missing(v) or v in brute.TOKENS or brute.strip(v) == "":
                continue
            k = (r["extract_id"], c)
            p, f, ex = want.get(k, (0, 0, None))
            bad = parse(v) is None
            want[k] = (p + 1, f + bad, ex if ex is not None or not bad else v)
    want = {k: v for k, v in want.items() if v[1] > 0}
    got = {(r.extract_id, r.column_name): (r.present, r.failures, r.example) for r in jobs.coercion_failure_counts(spark, folder).collect()}
    assert got == want


def test_hash_drift_and_row_hash(spark, case):
    folder, _, dim, _ = case
    want_hash = {}
    for r in dim.to_dict("records"):
        row = {c: (None if brute.missing(r[c]) else r[c]) for c in brute.BUSINESS}
        want_hash[r["id"]] = brute.fingerprint(row)
    got = dict(jobs.row_hash(spark, folder).collect())
    assert got == want_hash
    drift = {r.id for r in jobs.hash_drift(spark, folder).collect()}
    assert drift == {i for i, h in zip(dim["id"], dim["source_row_hash"]) if h != want_hash[i]}


def test_same_day_revisions(spark, case):
    folder, _, _, rows = case
    rejected = {r["extract_id"] for r in rows if r["fractional"]}
    groups = defaultdict(list)
    for r in rows:
        if r["pl_name"] and r["extract_id"] not in rejected:
            groups[(r["extract_id"], r["pl_name"], r["disc_pubdate"])].append(r)
    want = {}
    for k, g in groups.items():
        versions = len({brute.fingerprint(r) for r in g})
        if versions >= 2:
            want[k] = (len(g), versions, max(r["line_no"] for r in g))
    got = {(r.extract_id, r.pl_name, r.disc_pubdate): (r.lines, r.versions, r.kept_line) for r in jobs.same_day_revisions(spark, folder).collect()}
    assert got == want


def test_hot_names_and_heavy_hitters(spark, case):
    folder, _, _, rows = case
    counts = Counter(r["pl_name"] for r in rows if r["pl_name"])
    extracts = defaultdict(set)
    for r in rows:
        if r["pl_name"]:
            extracts[r["pl_name"]].add(r["extract_id"])
    total = sum(counts.values())
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]
    got = [(r.pl_name, r.rows, r.extracts) for r in jobs.hot_name_share(spark, folder).orderBy("rows", "pl_name", ascending=[False, True]).collect()]
    assert got == [(n, c, len(extracts[n])) for n, c in top]
    hh = {r.pl_name: r.approx_rows for r in jobs.approx_hot_names(spark, folder).collect()}
    for n, c in counts.items():
        if c >= 0.01 * total:
            assert abs(hh[n] - c) <= 0.001 * total
        if c < 0.005 * total:
            assert n not in hh


def test_approx_distinct_within_bound(spark, case):
    folder, _, _, rows = case
    per = defaultdict(set)
    for r in rows:
        if r["pl_name"]:
            per[r["extract_id"]].add(r["pl_name"])
            per[None].add(r["pl_name"])
    got = {r.extract_id: r.approx_names for r in jobs.approx_distinct_names_per_extract(spark, folder).collect()}
    assert set(got) == set(per)
    for k, names in per.items():
        assert abs(got[k] - len(names)) <= 0.05 * len(names)


def test_approx_quantiles_rank_bound(spark, case):
    folder, _, dim, _ = case
    cur = dim[dim["is_current"]]
    names = {"pl_orbper": "orbital_period_days", "pl_rade": "planet_radius_earth", "pl_bmasse": "planet_mass_earth",
             "st_teff": "star_temperature_kelvin", "sy_dist": "system_distance_parsec"}
    got = {(r.column_name, r.probability): r.value for r in jobs.approx_measure_quantiles(spark, folder).collect()}
    assert len(got) == 20
    for m, view_name in names.items():
        vals = sorted(v for v in cur[m] if not brute.missing(v))
        n = len(vals)
        for p in (0.25, 0.5, 0.75, 0.99):
            v = got[(view_name, p)]
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n


def test_surrogate_keys_continue_sequence(spark, case):
    folder, _, dim, rows = case
    names = sorted({r["pl_name"] for r in rows if r["pl_name"]} - set(dim["pl_name"]), key=lambda s: s.encode("utf-8"))
    start = int(dim["id"].max()) + 1
    got = {r.pl_name: r.id for r in jobs.surrogate_keys(spark, folder).collect()}
    assert got == {n: start + i for i, n in enumerate(names)}


def test_late_rows_report(spark, case):
    folder, _, dim, rows = case
    w = max(d for d in dim["disc_pubdate"] if not brute.missing(d))
    want = defaultdict(lambda: [0, 0, 0, 0])
    for r in rows:
        if not r["pl_name"]:
            continue
        c = want[r["extract_id"]]
        c[0] += 1
        d = r["disc_pubdate"]
        c[2 if d is None else (1 if d <= w else 3)] += 1
    got = {r.extract_id: [r.lines, r.late, r.undated, r.fresh] for r in jobs.late_rows_report(spark, folder).collect()}
    assert got == dict(want)


def test_enforce_constraints(spark, case):
    folder, _, _, rows = case
    rejected = {r["extract_id"] for r in rows if r["fractional"]}
    want = Counter()
    names = defaultdict(Counter)
    for s in brute.keep_last([r for r in rows if r["extract_id"] not in rejected]):
        for c in ("pl_name", "hostname", "discoverymethod"):
            if s[c] is not None and len(s[c]) > 255:
                want[(s["extract_id"], "too_long", c)] += 1
        names[s["extract_id"]][s["pl_name"]] += 1
    for eid, cnt in names.items():
        dups = sum(1 for v in cnt.values() if v > 1)
        if dups:
            want[(eid, "duplicate_key", "pl_name")] = dups
    got = {(r.extract_id, r.rule, r.column_name): r.violations for r in jobs.enforce_constraints(spark, folder).collect()}
    assert got == dict(want)
