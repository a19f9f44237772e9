"""Streams over the feed give what the batch forms give, however they are split and restarted."""

import pandas as pd

from lodestar import jobs
from lodestar.sources.tables import read_table
from lodestar.sources.warehouse import Warehouse, new_warehouse_root
from lodestar.streaming.feed_quality import feed_quality_result, start_feed_quality
from lodestar.streaming.recurring import finish_load, start_recurring_load
from tests import brute


def _halves(spark, small):
    """The feed's extracts in landing order, as an earlier and a later half."""
    feed = read_table(spark, small, "planet_feed")
    ids = [r["extract_id"] for r in read_table(spark, small, "feed_extracts").orderBy("landed_at", "extract_id").collect()]
    cut = len(ids) // 2
    return [feed.where(feed["extract_id"].isin(part)).repartition(3, "extract_id") for part in (ids[:cut], ids[cut:])]


def test_feed_quality_stream_resumes_exactly(spark, small):
    root = new_warehouse_root(spark, "t_stream_q")
    extracts = read_table(spark, small, "feed_extracts")
    for n, half in enumerate(_halves(spark, small), 1):
        half.write.parquet(f"{root}/landing/{n}")
        start_feed_quality(spark, f"{root}/landing/*", half.schema, f"{root}/state", files_per_batch=n).awaitTermination()
    got = {r.extract_id: r for r in feed_quality_result(spark, f"{root}/state", extracts).collect()}
    raw = pd.read_parquet(f"{small}/planet_feed.parquet")
    assert set(got) == set(raw["extract_id"])
    landed = {r.extract_id: r.landed_at for r in extracts.collect()}
    for eid, g in raw.groupby("extract_id"):
        cols = ["pl_name", "hostname", "discoverymethod", "disc_year", "disc_pubdate",
                "pl_orbper", "pl_rade", "pl_bmasse", "st_teff", "sy_dist"]
        distinct = len(g[cols].astype(object).where(g[cols].notna(), "\0null").drop_duplicates())
        assert got[eid].lines == len(g)
        assert got[eid].repeated_lines == len(g) - distinct
        assert got[eid].null_keys == sum(brute.key(v) is None for v in g["pl_name"])
        present = [v for v in g["disc_pubdate"] if brute.token_null(v) is not None and brute.strip(v)]
        assert got[eid].bad_dates == sum(brute.date(v) is None for v in present)
        assert got[eid].late_landing == any(at > landed[eid] for other, at in landed.items() if other < eid)


def test_recurring_stream_equals_catch_up(spark, small):
    root = new_warehouse_root(spark, "t_stream_load")
    extracts = read_table(spark, small, "feed_extracts")
    wh = Warehouse(
        spark, f"{root}/warehouse",
        seed_dimension=read_table(spark, small, "planet_dim"),
        seed_staging=read_table(spark, small, "stage_rows"),
        seed_log=read_table(spark, small, "load_runs"),
    )
    for n, half in enumerate(_halves(spark, small)):
        half.write.parquet(f"{root}/landing/{n}")
        start_recurring_load(wh, f"{root}/landing/*", half.schema, extracts, f"{root}/checkpoint").awaitTermination()
    finish_load(wh, extracts)
    want = sorted(jobs.catch_up_load(spark, small).collect())
    assert sorted(wh.dimension().collect()) == want == sorted(jobs.recurring_stream_load(spark, small).collect())
    landed = set(pd.read_parquet(f"{small}/planet_feed.parquet")["extract_id"])
    assert wh.run_log().count() == read_table(spark, small, "load_runs").count() + len(landed)
