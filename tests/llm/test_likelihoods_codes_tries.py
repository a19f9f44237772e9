"""Language-model scores, vector codes and conversation tries against direct computations."""

import os
import random
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodestar.llm import prefix_trie, queries, recurrent_lm, text_likelihood, vector_codes
from lodestar.llm.recurrent_lm import END, WORDS, RecurrentModel
from tests.llm import plain


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_document_likelihoods(spark, tables):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    got = {r.doc_id: r for r in queries.document_likelihoods(spark, tables).collect()}
    want = plain.word_likelihoods(texts)
    assert got.keys() == want.keys()
    for doc, r in got.items():
        assert r.held_out == (zlib.crc32(str(doc).encode()) % 10 == 0)
        assert (r.n_tokens, r.n_known, r.train_tokens) == want[doc][:3]
        assert r.base_score == pytest.approx(want[doc][3], rel=1e-9)
    apart = [r for r in got.values() if r.held_out]
    assert sum(r.score for r in apart) > sum(r.base_score for r in apart)


def test_rare_words_are_looked_up(spark, small, monkeypatch):
    monkeypatch.setattr(text_likelihood, "TEXT_PART", 50)
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text")
    learnt = docs.where(~text_likelihood.held_out("doc_id"))
    counts = text_likelihood.count_words(learnt, frequent=100)
    assert 10 < len(counts.frequent) <= 100 and counts.frequent[0] == b""
    want = plain.word_likelihoods({r.doc_id: r.text for r in docs.collect()})
    monkeypatch.setattr(text_likelihood.count_words, "__defaults__", ("text", 100))
    got = text_likelihood.document_likelihoods(docs, rounds=1).collect()
    assert all((r.n_tokens, r.n_known) == want[r.doc_id][:2] for r in got)
    assert all(r.base_score == pytest.approx(want[r.doc_id][3], rel=1e-9) for r in got)


def test_odd_documents_are_scored(spark):
    schema = "doc_id long, text string, score double, word string, row long"
    rows = [(None, "no id", 1.0, "x", 1), (1, None, 1.0, "x", 1), (2, "", 1.0, "x", 1), (3, "a " * 30_000 + "x" * 3_000_000, 1.0, "x", 1), (3, "A", 1.0, "x", 1)]
    got = text_likelihood.document_likelihoods(spark.createDataFrame(rows, schema)).collect()
    assert sorted(r.n_tokens for r in got) == [1, 1, 2, 3, 30_002]
    assert all(r.score < 0 and r.base_score < 0 for r in got)
    assert text_likelihood.document_likelihoods(spark.createDataFrame([], schema)).count() == 0


def test_model_gradients_match_differences():
    rng = np.random.default_rng(1)
    model = RecurrentModel.from_counts(rng.integers(1, 50, WORDS))
    for name in ("classes", "words"):
        model.weights[name] += rng.normal(0, 0.3, model.weights[name].shape).astype(np.float32)
    model.weights = {k: x.astype(np.float64) for k, x in model.weights.items()}
    lanes = rng.integers(0, WORDS, (6, 3)).astype(np.int32)
    lanes[2, 1], lanes[5, 2] = END, -1
    before, after, state = next(recurrent_lm.windows(lanes))

    def loss():
        valid = after >= 0
        return -model.outputs(model.states(before, state)[0].transpose(0, 2, 1)[valid], after[valid])[0].astype(float).sum()

    for name, slope in model.gradients(before, after, state)[0].items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        weights, old = model.weights[name], model.weights[name][at]
        ends = []
        for step in (0.01, -0.01):
            weights[at] = old + step
            ends.append(loss())
        weights[at] = old
        assert slope[at] == pytest.approx((ends[0] - ends[1]) / 0.02, rel=0.02)


def test_outputs_are_made_in_small_parts():
    rng = np.random.default_rng(3)
    model = RecurrentModel.from_counts(rng.integers(1, 50, WORDS))
    for name in ("classes", "words"):
        model.weights[name] += rng.normal(0, 0.3, model.weights[name].shape).astype(np.float32)
    states = rng.uniform(-1, 1, (50_000, recurrent_lm.STATE)).astype(np.float32)
    targets = np.zeros(len(states), np.int32)
    tracemalloc.start()
    try:
        logs = model.outputs(states, targets)[0]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    # The scores of all states at once would leave the processor's cache, which takes longer than computing them.
    assert peak < 4 * len(states) * (recurrent_lm.CLASSES + recurrent_lm.CLASS_WORDS)
    assert logs[::5_000] == pytest.approx([model.outputs(states[i : i + 1], targets[:1])[0][0] for i in range(0, 50_000, 5_000)], rel=1e-4)


def test_documents_side_by_side_score_as_alone():
    rng = np.random.default_rng(2)
    model = RecurrentModel.from_counts(rng.integers(1, 50, WORDS))
    model.learn([rng.integers(2, 40, 5_000).astype(np.int32)], model.no_memory(), 0.1)
    docs = [np.append(rng.integers(0, WORDS, n), END).astype(np.int32) for n in (0, 1, 500, 30, 70, 24, 3)]
    assert model.log_likelihoods(docs) == pytest.approx([model.log_likelihoods([x])[0] for x in docs], rel=1e-4)


def test_vector_codes(spark, tables):
    rows = spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "embedding", "label").collect()
    want, books = plain.vector_codes(rows)
    got = queries.vector_codes_with_errors(spark, tables).collect()
    assert sorted(tuple(r)[:4] for r in got) == want
    assert {r.codebooks_sha256 for r in got} == {plain.sha256(",".join(map(str, books.reshape(-1))))}


def test_curve_steps_to_a_neighbour():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    steps = np.abs(np.diff(grid[vector_codes.hilbert_order(grid)], axis=0)).sum(1)
    assert (steps == 1).all()


def test_odd_vectors(spark):
    schema = "vec_id long, embedding array<double>, label string, code string, low double"
    rows = [(1, [0.1] * 20, "a", "x", 1.0), (1, [0.1] * 20, "a", "x", 1.0), (2, None, None, "x", 1.0), (3, [None] * 20, None, "x", 1.0), (None, [1e300] * 20, None, "x", 1.0),
            (4, [float("inf")] * 20, "a", "x", 1.0), (5, [], "a", "x", 1.0), (6, [1.0], "a", "x", 1.0)]
    codes, _ = vector_codes.compress_vectors(spark.createDataFrame(rows, schema))
    assert sorted((r.vec_id or 0, r.error) for r in codes.collect()) == [(0, 0), (1, 0), (1, 0)]
    codes, books = vector_codes.compress_vectors(spark.createDataFrame([], schema))
    assert codes.count() == 0 and books.size == 0


def beginnings(rows):
    """The conversations of the registered query: id -> its turns."""
    held = {}
    for conv, turn, role, text in rows:
        held.setdefault(conv, []).append((plain.turn_order(turn, role or "", text or ""), role or "", text or ""))
    own = {conv: [x[1:] for x in sorted(turns)] for conv, turns in held.items()}
    out = {}
    for conv, turns in own.items():
        n = zlib.crc32(str(conv).encode()) % 9
        out[conv] = tuple(own.get(conv - conv % 5, [])[:n] + turns[n:])
    return out


def test_conversation_beginnings(spark, tables):
    rows = spark.read.parquet(f"{tables}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()
    got = [tuple(r) for r in queries.conversation_beginnings(spark, tables).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain.trie_nodes(beginnings(rows))


@pytest.mark.parametrize("shards", [2, 23])
def test_tries_do_not_depend_on_shards(spark, shards, monkeypatch):
    # The turns are made up for this test: few texts, so that paths meet at every depth.
    monkeypatch.setattr(prefix_trie, "IDS_AT_ONCE", 3)
    rng = random.Random(shards)
    said = {conv: tuple(("user", rng.choice("ab")) for _ in range(rng.randrange(6))) for conv in range(300)}
    said |= {conv: (("user", "a"),) * 3 for conv in range(300, 500)}
    rows = [(conv, n, *turn) for conv, turns in said.items() for n, turn in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    paths = prefix_trie.conversation_paths(turns)
    silent = spark.createDataFrame([(conv, []) for conv, turns in said.items() if not turns], "conv long, turns array<string>")
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        for key, value in zip(old, (str(shards), "false"), strict=True):
            spark.conf.set(key, value)
        got = prefix_trie.prefix_trie(paths.unionByName(silent)).collect()
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)
    assert sorted(map(tuple, got), key=str) == sorted(plain.trie_nodes(said), key=str)


def test_odd_conversations(spark):
    schema = "conv_id long, turn long, role string, text string, conv string, path string, shard int"
    rows = [(None, 1, "user", "x", "c", "p", 1), (1, None, None, None, "c", "p", 1), (1, 0, "user", "x", "c", "p", 1), (1, 0, "user", "x", "c", "p", 1)]
    nodes = prefix_trie.prefix_trie(prefix_trie.conversation_paths(spark.createDataFrame(rows, schema))).orderBy("depth").collect()
    assert [(r.conv_id, r.depth, r.n_convs, r.n_children) for r in nodes] == [(1, 0, 1, 1), (1, 1, 1, 1), (1, 2, 1, 1), (1, 3, 1, 0)]
    assert prefix_trie.prefix_trie(prefix_trie.conversation_paths(spark.createDataFrame([], schema))).where(F.lit(True)).count() == 0
