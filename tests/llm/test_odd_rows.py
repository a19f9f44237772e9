"""Odd rows and empty tables: nulls, repeated rows, clashing extra columns."""

import random
import tracemalloc
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lodestar.llm import (
    byte_bpe, components, host_rules, knn_join, line_dedup, near_dup, packing, passage_quality, pii, secrets, shared, warc_zip,
)
from tests.llm import plain

# Extra columns are named like some that the operators make.
DOCS = (
    "doc_id long, text string, lang string, source string, n_chars long, score double, n_lines long, doc long, tag string, "
    "bitmap string, _doc long, _tag string, row string, spans string, id long"
)
LINE = "a line that many documents share, long enough to count"
ROWS = [
    (1, None, None, None, None, None, None, None, None), (2, "", "en", "a", 0, 1.0, 1, 1, "x"),
    (3, "one two", "en", "a", 7, 1.0, 1, 1, "x"), (3, "one two", "en", "a", 7, 1.0, 1, 1, "x"),
    (None, f"{LINE}\nno id", "en", "a", 9, 1.0, 1, 1, "x"), (4, "word " * 20_000, "en", None, 9, 1.0, 1, 1, "x"),
    *((n, f"{LINE}\nown text {n}", "en", "b", 9, 1.0, 1, 1, "x") for n in range(10, 16)),
]
ROWS = [(*row, "b", 1, "t", "r", "s", 1) for row in ROWS]
MODEL = passage_quality.fit_model([], [])
OPERATORS = {
    "quality": lambda d: passage_quality.score_documents(d, MODEL, ["doc_id"]),
    "secrets": secrets.find_secrets,
    "redaction": secrets.redact_secrets,
    "bpe": byte_bpe.encode_documents,
    "near_dup": near_dup.near_duplicates,
    "lines": lambda d: line_dedup.drop_shared_lines(d, ["doc_id"]),
    "pii": pii.find_personal_data,
    "hosts": host_rules.judge_documents,
    "packing": packing.pack_documents,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_comes_back(spark, name):
    odd = OPERATORS[name](spark.createDataFrame(ROWS, DOCS))
    pieces = odd.where("piece = 0") if name == "packing" else odd
    assert pieces.count() == len(ROWS)
    assert OPERATORS[name](spark.createDataFrame([], DOCS)).count() == 0


def test_shared_lines_stay_in_the_largest_document(spark):
    kept = line_dedup.drop_shared_lines(spark.createDataFrame(ROWS, DOCS), ["doc_id"])
    assert {r["doc_id"] for r in kept.where(F.col("kept_text").contains(LINE)).collect()} == {15}


def test_vectors_without_numbers_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0]), (2, None), (3, [None, 1.0]), (4, [float("nan"), 1.0]), (5, [0.5, 0.5]), (0, [1.0, 0.0])]
    schema = "vec_id long, embedding array<double>"
    got = knn_join.knn_join(spark.createDataFrame(rows, schema), F.col("vec_id") == 0, k=3).collect()
    assert [tuple(r) for r in sorted(got)] == [(0, 1, 1, 4096), (0, 2, 5, 2048)]
    assert knn_join.knn_join(spark.createDataFrame([], schema), F.col("vec_id") == 0).count() == 0


def test_ids_with_a_common_factor_are_dealt_evenly():
    for shares in (2, 4, 5, 10, 20):
        held = Counter(knn_join.share_of(20 * n, shares) for n in range(2_000 * shares))
        assert len(held) == shares and max(held.values()) < 2_200


def test_crowded_cells_are_solved_in_parts(spark, monkeypatch):
    monkeypatch.setattr(knn_join, "QUERY_BLOCK", 8)
    rows = [(n, [1.0, n / 64]) for n in range(400)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = knn_join.knn_join(vectors, F.col("vec_id") % 20 == 0, k=2, pivots=1).collect()
    assert sorted((r["query_id"], r["rank"], r["vec_id"]) for r in got) == [
        (q, rank, best) for q in range(0, 400, 20) for rank, best in ((1, 399 if q else 1), (2, 398 if q else 2))
    ]


def test_one_bad_passage_of_a_long_text_is_learnt(spark):
    # The texts are made up for this test; the bad ones differ in their third passage only.
    size = passage_quality.PASSAGE_BYTES
    prose = ("the river ran past the old mill and on to the sea " * 2_000)[: 80 * size]
    spoiled = prose[: 2 * size] + ("$#@! " * size)[:size] + prose[3 * size :]
    docs = spark.createDataFrame([(n, (prose, spoiled)[n % 2], 1 - n % 2) for n in range(10)], "doc_id long, text string, quality int")
    model = passage_quality.fit_on_labels(docs.drop("quality"), docs.drop("text"))
    assert model.score(spoiled.encode()) < 0.2 < 0.8 < model.score(prose.encode())


def test_archives_of_odd_pages(spark):
    schema = "page_id long, url string, html string"
    pages = spark.createDataFrame([(1, None, None), (2, "u", ""), (None, "u", "x"), (3, "u\nv", "é")], schema)
    got = {r["page_id"]: r for r in warc_zip.read_archives(warc_zip.archive_pages(pages)).collect()}
    assert (got[1]["record_type"], got[1]["refers_to"], got[3]["payload"].decode()) == ("revisit", 2, "é")
    assert warc_zip.read_archives(warc_zip.archive_pages(spark.createDataFrame([], schema))).count() == 0


def test_wide_directories_are_read(tmp_path, monkeypatch):
    monkeypatch.setattr("zipfile.ZIP64_LIMIT", 10)
    monkeypatch.setattr("zipfile.ZIP_FILECOUNT_LIMIT", 1)
    [path] = warc_zip.write_archives(str(tmp_path), iter([(7, "u", b"payload", None, False)]))
    [(_, at, size)] = warc_zip.record_places(path)
    with open(path, "rb") as f:
        f.seek(at)
        record = warc_zip.parse_record(warc_zip.gzip.decompress(f.read(size)))
    assert (record[0], record[-1]) == (7, b"payload")


def test_disguised_identifiers():
    # The addresses and numbers are made up for this test.
    cases = {"mail joe [at] site [dot] com now": "joe [at] site [dot] com", "jоe@site.com": "jоe@site.com",
             "at 192 dot 168 dot 1 dot 1": "192 dot 168 dot 1 dot 1", "look at the dot in a picture": None}
    for text, want in cases.items():
        spans = pii.personal_data(text)[1]
        assert (want in [text[a:b] for a, b, _ in spans]) if want else not spans


def test_spelled_dots_before_any_top_level_domain():
    # The addresses are made up for this test.
    for address in ("ana@firma dot pt", "ana at firma dot ie", "ana at firma dot gr", "ana@firma dot photography",
                    "ana at firma dot co dot uk", "ana at firma dot co dot in", "ana@firma dot it"):
        text = f"write to {address} today"
        assert [text[a:b] for a, b, _ in pii.personal_data(text)[1]] == [address]
    assert pii.personal_data("write to ana at ditta dot it.")[1] == [(9, 28, "email")]
    for text in ("look at the dot it made", "look at the dot in", "thanks @ana dot product is fast"):
        assert not pii.personal_data(text)[1]


def test_linked_parts_count_only_together(spark):
    # The credentials are made up for this test.
    key = "Zx9Qw8Er7Ty6Ui5Op4As3Df2Gh1Jk0LzZ"
    docs = spark.createDataFrame([(1, f"user_name: alice key {key}"), (2, f"key {key} alone")], "doc_id long, text string")
    assert {r["doc"]: len(r["spans"]) for r in secrets.find_secrets(docs).collect()} == {1: 2, 2: 0}


def test_reach_runs_from_end_to_start(spark):
    # The credentials are made up for this test.
    key = "Zx9Qw8Er7T" * 24
    texts = [f"key {key} user_name: alice", f"https://site.test/?a={'.' * 300}&key:{key}&b={'.' * 300}", f"key {key} {'.' * 200} user_name: alice"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc"]: len(r["spans"]) for r in secrets.find_secrets(docs).collect()} == {0: 2, 1: 1, 2: 0}


def test_parts_meet_as_in_pairwise_comparison(spark):
    rng = random.Random(3)
    rows = []
    for doc in range(200):
        spans = [(at, rng.randrange(6), at + rng.choice([5, 30, 400])) for at in rng.sample(range(3_000), rng.randint(2, 12))]
        rows.append((doc, 0, spans))
    got = secrets.linked_parts(spark.createDataFrame(rows, "doc long, tag long, parts array<struct<start:long,kind:int,end:long>>"), 200)
    found = {r["_doc"]: sorted(map(tuple, r["linked"])) for r in got.collect()}
    for doc, _, spans in rows:
        want = []
        for a, kind, b in spans:
            near = {k for c, k, d in spans if c - b <= 200 and a - d <= 200}
            name, secret, place = (bool(near & set(x)) for x in (secrets.IS_IDENTIFIER, secrets.IS_SECRET, secrets.IS_ENDPOINT))
            if {3: secret, 4: name or place, 5: name and secret}.get(kind):
                want.append((a, kind, b))
        assert found.get(doc, []) == sorted(want)


def test_stages_keep_the_columns(spark, small):
    docs = spark.createDataFrame(ROWS, DOCS)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, small).schema.names == docs.schema.names


def test_very_long_texts_are_scored_in_little_memory():
    model = passage_quality.AttentionModel.new()
    text = b"A line of plain words, 40 bytes of it.\n" * 600_000
    tracemalloc.start()
    score = model.score(text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert 0 < score < 1 and peak < 100 << 20


def test_parts_of_a_text_do_not_change_its_score(monkeypatch):
    model = passage_quality.AttentionModel.new(3)
    text = "".join(random.Random(4).choices("ab C1.,\n", k=30_000)).encode()
    whole = model.score(text)
    monkeypatch.setattr(passage_quality, "PASSAGES_AT_ONCE", 3)
    assert abs(model.score(text) - whole) < 1e-6


def test_long_near_copies_are_compared_in_bounded_blocks(spark, monkeypatch):
    # The texts are made up for this test: copies of one long text, each with a word of its own.
    words = [f"w{n}" for n in range(900)]
    texts = {n: " ".join([*words[:n], f"own{n}", *words[n:]]) for n in range(60)} | {99: "quite another text of some words"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    monkeypatch.setattr(near_dup, "BLOCK", 9_000)
    held, dealt = [], near_dup.in_blocks

    def watched(posts, block):
        out = dealt(posts, block)
        held.append(out.groupBy("place", "value", "i", "j").agg(F.sum("n_shingles").alias("n")).agg(F.max("n")).first()[0])
        return out

    monkeypatch.setattr(near_dup, "in_blocks", watched)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dup.near_duplicates(docs).collect()}
    assert got == plain.near_groups(texts)
    assert held[0] < 4 * 9_000 < 60 * 900


def test_hosts_are_judged_by_shrunk_rates(spark):
    # Hosts are made up for this test: (documents, failing ones).
    hosts = {f"good{n}": (100, 4 + n) for n in range(8)} | {"bad": (40, 36), "small": (1, 1), "mixed": (50, 15)}
    fine = " ".join(f"word{n}" for n in range(30))
    rows = [(f"{host}{n}", "too short" if n < failed else fine, host) for host, (size, failed) in hosts.items() for n in range(size)]
    docs = spark.createDataFrame(rows, "doc_id string, text string, source string")
    # Method of moments by hand: what the rates spread beyond chance gives the prior's strength.
    n, f = (sum(x[i] for x in hosts.values()) for i in (0, 1))
    rate = f / n
    noise = rate * (1 - rate)
    between = sum(b * b / a for a, b in hosts.values()) - n * rate**2 - (len(hosts) - 1) * noise
    strength = max(noise / (between / (n - sum(a * a for a, _ in hosts.values()) / n)) - 1, 1)
    want = {host: (b + rate * strength) / (a + strength) for host, (a, b) in hosts.items()}
    assert want["bad"] > 0.5 > max(x for host, x in want.items() if host != "bad")
    got = host_rules.judge_documents(docs).collect()
    assert sum(r.kept for r in got) == sum(a - b for host, (a, b) in hosts.items() if host != "bad")
    verdicts = host_rules.host_verdicts(docs.withColumn("base_failed", F.col("text") == "too short"), "source", 0.5).collect()
    assert {r.source: round(r.host_rate, 9) for r in verdicts} == {host: round(x, 9) for host, x in want.items()}


def test_intermediate_tables_go(spark):
    docs = spark.createDataFrame(ROWS, DOCS)
    with shared.intermediate_tables(spark):
        kept = shared.written(near_dup.near_duplicates(docs), "groups", intermediate=False)
        inner = shared.written(docs, "inner")
    assert kept.count() == len(ROWS)
    with pytest.raises(Exception, match="(?i)exist|not found"):
        inner.sparkSession.read.parquet(*[x.rpartition("/")[0] for x in inner.inputFiles()[:1]]).count()


def test_growing_tables_do_not_pass_through_the_driver(spark, monkeypatch, capsys):
    """A file's size says little about the rows that come of it, so no join is left to an estimate from it."""
    monkeypatch.setattr(shared, "BROADCAST_ROWS", -1)

    def watched(df, name):
        df.explain()
        return shared.written(df, name)

    monkeypatch.setattr(near_dup, "written", watched)
    monkeypatch.setattr(components, "written", watched)
    # The texts are made up for this test: four groups of three near copies.
    texts = [" ".join(f"w{n // 3}x{i}" for i in range(100)) + f" end {n}" for n in range(12)]
    groups = near_dup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    groups.explain()
    assert {r.doc_id: r.component_id for r in groups.collect()} == {n: n - n % 3 for n in range(12)}
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans
    assert "BroadcastExchange" not in plans
