"""Landed files: large ones read in parts, line breaks in quotes, and scans past a watermark."""

import csv
import datetime as dt
import io
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lodestar import jobs
from lodestar.operators import landing
from lodestar.sources import csv_landing
from lodestar.sources.csv_landing import files_as_feed, parse_csv_files, read_csv_records
from lodestar.sources.dated_landing import rows_after, store_by_date
from lodestar.sources.tables import read_table
from lodestar.sources.warehouse import new_warehouse_root
from lodestar.spec import EXOPLANETS


def made_up_file(rows, seed, line_end="\n"):
    """CSV text with line breaks, commas and quotes inside fields, and blank lines between records."""
    draw = random.Random(seed)
    out = io.StringIO()
    writer = csv.writer(out, lineterminator=line_end)
    writer.writerow([name.upper() for name in EXOPLANETS.business])
    for n in range(rows):
        writer.writerow([f"P {n}", *("".join(draw.choices('ab ,"\n', k=draw.randrange(1, 12))) + "x" for _ in range(9))])
        if not draw.randrange(5):
            out.write(f"  {line_end}")
    return out.getvalue()


def plain_records(text):
    rows = list(csv.reader(io.StringIO(text, newline="")))
    return [tuple(row) for row in rows[1:] if len(row) > 1]


@pytest.mark.parametrize("split", ["500", "7000", "128m"])
def test_large_files_are_read_in_parts(spark, tmp_path, split):
    texts = {n: made_up_file(400, n, "\r\n" if n else "\n") for n in range(2)}
    for n, text in texts.items():
        (tmp_path / f"{n}.csv").write_bytes(text.encode())
    (tmp_path / "empty.csv").write_bytes(b"")
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        got = read_csv_records(spark, str(tmp_path)).collect()
        tasks = spark.read.text(str(tmp_path)).rdd.getNumPartitions()
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)
    assert tasks > 20 or split != "500"
    for n, text in texts.items():
        mine = sorted(r[1:] for r in got if r["file_name"].endswith(f"{n}.csv"))
        assert mine == [(i, *row) for i, row in enumerate(plain_records(text), 1)]


def test_only_the_end_of_a_block_breaks_a_record():
    text = made_up_file(300, 3)
    lines = [(line.count('"'), not line.strip(), line) for line in text.split("\n")[:-1]]
    batches = []
    for block, mine in enumerate((lines[:1000], lines[1000:])):
        for at in range(0, len(mine), 7):
            quotes, blank, texts = zip(*mine[at : at + 7])
            columns = {"file": ["f"] * len(texts), "block": [block] * len(texts), "quotes": quotes, "blank": blank, "text": texts}
            batches.append(pa.RecordBatch.from_pydict(columns))
    found = csv_landing._summaries(iter(batches))
    first = next(r for r in next(found).to_pylist() if r["block"] == 0)
    assert first["turns"] == 1
    entries = {("f", 0): (0, 0), ("f", 1): (1, first["outside"])}
    pieces = [r for b in csv_landing._pieces(entries)(iter(batches)) for r in b.to_pylist()]
    broken = first["outside"] - 1
    assert [r["record_no"] for r in pieces] == sorted([*range(301), broken])
    assert [(r["record_no"], r["part"]) for r in pieces if r["part"] is not None] == [(broken, 0), (broken, 1)]
    whole = {}
    for r in pieces:
        whole[r["record_no"]] = "\n".join(filter(None, (whole.get(r["record_no"]), r["text"])))
    assert plain_records("\n".join(whole.values())) == plain_records(text)


@pytest.mark.parametrize("split", ["4", "128m"])
def test_a_quote_left_open_takes_the_rest_of_the_file(spark, tmp_path, split):
    # Made up for the test: the last quote is never closed.
    (tmp_path / "open.csv").write_text('pl_name,hostname\n\n  \n"a\n\nb",c\nNA,""\nd,"e\n\nf,g\n')
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        got = read_csv_records(spark, str(tmp_path)).orderBy("record_no").collect()
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)
    assert [(r.record_no, r.pl_name, r.hostname) for r in got] == [(1, "a\n\nb", "c"), (2, None, None), (3, "d", '"e\n\nf')]


def test_line_breaks_in_small_files(spark):
    text = made_up_file(50, 5)
    stray = 'pl_name,hostname\n5" wide,a\n"b\r\nc",d\r\n"",e'
    files = spark.createDataFrame([(1, text), (2, stray)], "file_id long, content string")
    got = parse_csv_files(files).orderBy("file_id", "line_no").collect()
    assert [tuple(r[2:]) for r in got if r["file_id"] == 1] == plain_records(text)
    assert [(r["line_no"], r["pl_name"], r["hostname"]) for r in got if r["file_id"] == 2] == [(1, '5" wide', "a"), (2, "b\r\nc", "d"), (3, None, "e")]


def test_the_jvm_compiles_the_cleaning_of_fields(spark, capsys):
    rows = spark.createDataFrame([(1, "a,b", ["pl_name"])], "id long, record string, header array<string>")
    csv_landing.with_named_fields(rows, "record", "header", EXOPLANETS).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # Longer methods stay interpreted.


def test_fields_by_their_place_in_the_header(spark):
    header = ["st_teff", "pl_name", "other", "pl_name"]
    records = ['"a ""b""",c,d,e', 'NA," x ",', '"null",""', "", None, '"a"b,"c', ",,"]
    rows = spark.createDataFrame([(n, r, header) for n, r in enumerate(records)], "id long, record string, header array<string>")
    got = csv_landing.with_named_fields(rows, "record", "header", EXOPLANETS).orderBy("id").collect()
    assert [(r.st_teff, r.pl_name) for r in got] == [('a "b"', "c"), (None, " x "), (None, None), (None, None), (None, None), ('a', '"c'), (None, None)]
    assert {r.hostname for r in got} == {None}


def test_file_ids_of_any_size(spark):
    ids = [7, 1 << 31, (1 << 63) - 1]
    files = spark.createDataFrame([(i, dt.datetime(2025, 1, 1), "pl_name\na b\nc d\n") for i in ids], "file_id long, landed_at timestamp_ntz, content string")
    feed, _ = files_as_feed(files)
    rows = feed.orderBy("row_id").collect()
    assert [(r.extract_id, r.line_no, r.pl_name) for r in rows] == [(i, n, name) for i in ids for n, name in ((1, "a b"), (2, "c d"))]
    assert len({r.row_id for r in rows}) == 6


def test_a_watermark_skips_files(spark, small):
    feed = read_table(spark, small, "planet_feed")
    path = f"{new_warehouse_root(spark, 'dated')}/landing"
    store_by_date(feed, path)
    newer = rows_after(spark, path, dt.date(2025, 6, 1))
    plan = newer._jdf.queryExecution().toString()
    assert "GreaterThan(parsed_date,2025-06-01)" in plan
    assert newer.schema == feed.schema and rows_after(spark, path, None).count() == feed.count()
    assert 0 < newer.count() < newer.agg(F.lit(feed.count())).first()[0]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_backfill_plan(spark, request, which):
    folder = request.getfixturevalue(which)
    truncated = {r.file_name for r in jobs.landing_completeness(spark, folder).collect() if r.verdict == "truncated"}
    extracts = read_table(spark, folder, "feed_extracts").collect()
    covered, landed = set(), sorted(r.landed_at.date() for r in extracts)
    days = [landed[0] + dt.timedelta(days=n) for n in range((landed[-1] - landed[0]).days + 1)]
    for r in extracts:
        if r.file_name not in truncated:
            covered |= {x for x in days if x <= r.landed_at.date() and (r.requested_cutoff is None or x > r.requested_cutoff)}
    names = {(r.disc_pubdate, r.pl_name) for r in jobs.clean_batch(spark, folder).collect()}
    want, run = [], []
    for day in [*days, None]:
        if day is not None and day not in covered:
            run.append(day)
        elif run:
            planets = {name for at, name in names if at in set(run)}
            want.append((run[0], run[-1], len(run), run[0] - dt.timedelta(days=1), len(planets)))
            run = []
    assert sorted(map(tuple, jobs.backfill_plan(spark, folder).collect())) == want


def test_backfill_windows_of_made_up_landings(spark):
    at = dt.datetime(2025, 1, 1, 3)
    rows = [(1, at, "a", None), (2, at + dt.timedelta(days=9), "b", dt.date(2025, 1, 6)), (3, at + dt.timedelta(days=12), "c", dt.date(2025, 1, 10))]
    extracts = spark.createDataFrame(rows, "extract_id long, landed_at timestamp_ntz, file_name string, requested_cutoff date")
    batches = spark.createDataFrame([("P", dt.date(2025, 1, 3)), ("P", dt.date(2025, 1, 4)), ("Q", None)], "pl_name string, disc_pubdate date")
    plan = landing.backfill_plan(extracts, spark.createDataFrame([("c",)], "file_name string"), batches)
    day = [dt.date(2025, 1, n) for n in range(1, 14)]
    assert sorted(map(tuple, plan.collect())) == [(day[1], day[5], 5, day[0], 1), (day[10], day[12], 3, day[9], 0)]
