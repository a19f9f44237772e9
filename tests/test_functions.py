import datetime as dt
import hashlib
import random
import struct

from lodestar.functions import double_text, parse_date, parse_double, parse_year, row_hash, strip_ws, year_is_fractional
from lodestar.spec import EXOPLANETS
from tests import brute


def test_strip_removes_unicode_edges_only(spark):
    texts = ["　Kepler-1 b\r", "\t x  ", "a　b", "\x1cname\x1f", "", "   "]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(strip_ws("t")).collect()]
    assert got == [t.strip() for t in texts]


def test_parse_date_forms(spark):
    cases = {
        "2016-05": dt.date(2016, 5, 1), " 2016-05-10 12:30:00": dt.date(2016, 5, 10),
        "2016": dt.date(2016, 1, 1), "2016-5-7": dt.date(2016, 5, 7),
        "2016-05-10T08:15:00": dt.date(2016, 5, 10), "2016-05-10 08:15": dt.date(2016, 5, 10),
        "2016-05-10 12:30:00.25": dt.date(2016, 5, 10),
        "2016-05-10 junk": None, "05/10/2016": None, "2019-02-30": None, "2016-00": None,
        "bad-date": None, "": None, "NA": None, None: None, "2016-13-01": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = dict(df.select("t", parse_date("t").alias("d")).collect())
    assert got == cases


def test_parse_numbers(spark):
    cases = ["1e3", " 3.5 ", "3.500000e+00", "NaN", "inf", "-inf", "1d", "2f", "x", "--", "?", "", None, ".5", "-2", "5."]
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    got = dict(df.select("t", parse_double("t")).collect())
    assert got == {c: brute.number(c) for c in cases}


def test_parse_year(spark):
    cases = ["2016", "2016.0", " 2016", "2.016e3", "2016.5", "unknown", "", None, "NaN", "inf", "1d", "3000000000", "-7", "1e1"]
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    got = {r[0]: (r[1], r[2]) for r in df.select("t", parse_year("t"), year_is_fractional("t")).collect()}
    assert got == {c: brute.year(c) for c in cases}


def test_double_text_is_shortest_round_trip(spark):
    rng = random.Random(7)
    vals = [5500.0, 3.5, 0.001, 1e7, 4e-4, 1e23, 2e23, 0.1, 9999999.999, 1.234e-5, 100.5, -2.5e-9, 123456789.0, 5e-324, -1.5e-323, 2.2250738585072014e-308]
    for _ in range(3000):
        x = struct.unpack("d", struct.pack("Q", rng.getrandbits(64)))[0]
        if x == x and abs(x) != float("inf"):
            vals.append(x)
    vals += [struct.unpack("d", struct.pack("Q", rng.getrandbits(rng.randint(1, 52))))[0] for _ in range(1000)]
    for _ in range(3000):
        vals.append(float(f"{rng.uniform(1, 10):.{rng.randint(1, 6)}f}e{rng.randint(-8, 12)}"))
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    for x, s in df.select("x", double_text("x")).collect():
        assert s == brute.dtext(x), x


def test_row_hash_example(spark):
    text = "Aa b|Aa|Transit|2016|2016-05-10 00:00:00|3.5|1.2|2.0|5500.0|100.5"
    row = ("Aa b", "Aa", "Transit", 2016, dt.date(2016, 5, 10), 3.5, 1.2, 2.0, 5500.0, 100.5)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in EXOPLANETS.business_fields())
    df = spark.createDataFrame([row], schema)
    assert df.select(row_hash(EXOPLANETS)).first()[0] == hashlib.sha256(text.encode()).hexdigest()


def test_row_hash_nulls_are_empty(spark):
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in EXOPLANETS.business_fields())
    df = spark.createDataFrame([("X b",) + (None,) * 9], schema)
    assert df.select(row_hash(EXOPLANETS)).first()[0] == hashlib.sha256(b"X b|||||||||").hexdigest()


def test_no_python_in_cleaning_plan(spark, small):
    from lodestar.operators.clean import clean_batches
    from lodestar.sources.tables import read_table

    rows = clean_batches(read_table(spark, small, "planet_feed"), read_table(spark, small, "feed_extracts")).rows
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
