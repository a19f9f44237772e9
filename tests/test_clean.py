import pandas as pd
import pytest
from pyspark.sql import functions as F

from lodestar import jobs
from tests import brute


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _feed(folder):
    return pd.read_parquet(f"{folder}/planet_feed.parquet")


def test_clean_key_matches_brute(spark, folder):
    got = {r.row_id: r.pl_name for r in jobs.clean_key(spark, folder).collect()}
    want = {}
    for r in _feed(folder).to_dict("records"):
        k = brute.key(r["pl_name"])
        if k:
            want[r["row_id"]] = k
    assert got == want


def test_coercions_match_brute(spark, folder):
    feed = _feed(folder)
    dates = dict(jobs.coerce_date(spark, folder).collect())
    years = {r[0]: (r[1], r[2]) for r in jobs.coerce_int(spark, folder).collect()}
    doubles = {r[0]: tuple(r[1:]) for r in jobs.coerce_double(spark, folder).collect()}
    for r in feed.to_dict("records"):
        assert dates[r["row_id"]] == brute.date(r["disc_pubdate"]), r["disc_pubdate"]
        assert years[r["row_id"]] == brute.year(r["disc_year"]), r["disc_year"]
        assert doubles[r["row_id"]] == tuple(brute.number(r[m]) for m in brute.MEASURES)


def test_clean_batch_matches_brute(spark, folder):
    feed = _feed(folder)
    extracts = pd.read_parquet(f"{folder}/feed_extracts.parquet")
    rows = brute.typed(feed)
    rejected = {r["extract_id"] for r in rows if r["fractional"]}
    landed = {e["extract_id"]: pd.Timestamp(e["landed_at"]).floor("ms") for e in extracts.to_dict("records")}
    want = {}
    for s in brute.keep_last([r for r in rows if r["extract_id"] not in rejected]):
        want[(s["extract_id"], s["pl_name"], s["disc_pubdate"])] = (brute.fingerprint(s), landed[s["extract_id"]])
    got = {
        (r.extract_id, r.pl_name, r.disc_pubdate): (r.source_row_hash, pd.Timestamp(r.load_dttm))
        for r in jobs.clean_batch(spark, folder).collect()
    }
    assert got == want


def test_quarantine_and_batch_partition_the_feed(spark, folder):
    feed = _feed(folder)
    quarantined = jobs.quarantine_rows(spark, folder)
    reasons = {r.reason for r in quarantined.select("reason").distinct().collect()}
    assert reasons <= {"fractional_year", "null_key", "empty_key", "superseded"}
    kept = jobs.clean_batch(spark, folder).count()
    assert kept + quarantined.count() == len(feed)
    assert quarantined.select("row_id").distinct().count() == quarantined.count()


def test_dedup_keeps_greatest_line(spark, folder):
    rows = brute.typed(_feed(folder))
    groups = {}
    for r in rows:
        if r["pl_name"] is None:
            continue
        groups.setdefault((r["extract_id"], r["pl_name"], r["disc_pubdate"]), []).append(r)
    want = {k: (max(v, key=lambda r: r["line_no"])["row_id"], len(v)) for k, v in groups.items()}
    got = {(r.extract_id, r.pl_name, r.disc_pubdate): (r.row_id, r.lines) for r in jobs.dedup_keep_last(spark, folder).collect()}
    assert got == want


def test_dedup_independent_of_partitioning(spark, small):
    from lodestar.operators.clean import dedup_keep_last, typed_rows
    from lodestar.sources.tables import read_table

    feed = read_table(spark, small, "planet_feed")
    a = dedup_keep_last(typed_rows(feed.repartition(1))).select("row_id")
    b = dedup_keep_last(typed_rows(feed.repartition(7, F.rand(3)))).select("row_id")
    assert sorted(a.collect()) == sorted(b.collect())


def test_batches_read_the_feed_once(spark, small):
    plan = jobs.clean_batch(spark, small)._jdf.queryExecution().optimizedPlan()
    files = [leaf.relation().location().rootPaths().mkString() for leaf in map(plan.collectLeaves().apply, range(plan.collectLeaves().size()))]
    assert sorted(path.split("/")[-1] for path in files) == ["feed_extracts.parquet", "planet_feed.parquet", "rejected_extracts"]


def test_the_last_row_of_a_group_is_packed_once(spark):
    from lodestar.operators.clean import keep_last

    rows = [(None, "x", 1, 7), (None, "y", 1, 7), ("a", None, 2, None), ("a", "z", 1, 9), ("b", None, None, None), ("b", "q", None, None)]
    last = keep_last(spark.createDataFrame(rows, "k string, v string, n int, m int"), ["k"], ["n", "m"], "lines")
    assert last.columns == ["k", "v", "n", "m", "lines"]
    assert sorted(map(tuple, last.collect()), key=str) == [("a", None, 2, None, 2), ("b", "q", None, None, 2), (None, "y", 1, 7, 2)]
    assert last._jdf.queryExecution().analyzed().toString().count("struct(") == 1


def test_csv_extract_parses_quotes_and_headers(spark):
    from lodestar.sources.csv_landing import lowercase_header, parse_csv_files

    # Made-up landed files for the test.
    content = (
        '\r\n  \nPL_NAME , "hostname",discoverymethod,disc_year,disc_pubdate,pl_orbper,pl_rade,pl_bmasse,st_teff,sy_dist\r\n'
        '"A, b","He said ""hi""",Transit,2016,2016-05-10,1.5,,NA,"NULL", 3 \n'
        '\n'
        ',x,,,,,,,,\n'
        'C d,h,m,2017,2017-01-01,1,2,3,4,5'
    )
    reordered = "sy_dist,pl_name\n7,Z z\n"
    files = spark.createDataFrame([(1, content), (2, reordered), (3, ""), (4, "   \n"), (5, "pl_name\n")], "file_id long, content string")
    rows = {(r.file_id, r.line_no): r for r in parse_csv_files(files).collect()}
    assert set(rows) == {(1, 1), (1, 2), (1, 3), (2, 1)}
    r = rows[(1, 1)]
    assert (r.pl_name, r.hostname, r.pl_rade, r.pl_bmasse, r.st_teff, r.sy_dist) == ("A, b", 'He said "hi"', None, None, None, " 3 ")
    assert rows[(1, 2)].pl_name is None and rows[(1, 2)].hostname == "x"
    assert rows[(2, 1)].pl_name == "Z z" and rows[(2, 1)].sy_dist == "7" and rows[(2, 1)].hostname is None
    headers = {r.file_id: r.columns for r in lowercase_header(files).collect()}
    assert headers[1][:2] == ["pl_name", "hostname"] and headers[3] == [] and headers[4] == [] and headers[5] == ["pl_name"]


def test_a_task_holds_few_rows_of_a_large_input(spark, monkeypatch):
    from lodestar.sources import tables

    monkeypatch.setattr(tables, "ROWS_PER_TASK", 100)
    rows = tables.spread(spark.range(0, 2_000, 1, 2))
    assert rows.rdd.getNumPartitions() == 20
    assert max(rows.groupBy(F.spark_partition_id()).count().toPandas()["count"]) < 200


def test_cleaning_moves_no_rows_to_meet_their_extract(spark, small):
    from lodestar.operators.clean import clean_batches
    from lodestar.sources.tables import read_table

    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        rows = clean_batches(read_table(spark, small, "planet_feed"), read_table(spark, small, "feed_extracts")).rows
        plan = rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan


def test_revisions_move_no_rows_to_meet_rejected_extracts(spark, small):
    from lodestar.operators.profile import same_day_revisions
    from lodestar.sources.tables import read_table

    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = same_day_revisions(read_table(spark, small, "planet_feed"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
