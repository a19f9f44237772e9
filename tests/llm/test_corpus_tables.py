"""Every operator over whole tables, against direct statements of its result."""

import base64
import hashlib
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from lodestar.llm import queries
from tests.llm import plain


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def texts(spark, tables):
    rows = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()
    assert len({r.doc_id for r in rows}) == len(rows)
    return {r.doc_id: r.text for r in rows}


def tokenizer(name):
    made = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    made.no_truncation()
    made.no_padding()
    return made


def test_nearest_vectors(spark, tables):
    rows = spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "embedding").collect()
    got = queries.nearest_vectors(spark, tables).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == plain.nearest(rows)


def test_document_quality_on_held_out_labels(spark, tables, texts):
    got = {r.doc_id: r for r in queries.document_quality(spark, tables).collect()}
    assert got.keys() == texts.keys()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got.values())
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in got.items())
    labels = spark.read.parquet(f"{tables}/labels.parquet").where("quality IS NOT NULL").collect()
    judged = [(got[r.doc_id].predicted, r.quality) for r in labels if r.doc_id in got and got[r.doc_id].held_out and texts[r.doc_id]]
    assert np.mean([a == b for a, b in judged]) >= 0.9


def test_document_secrets(spark, tables, texts):
    for r in queries.document_secrets(spark, tables).collect():
        spans = plain.secret_spans(texts[r.doc_id] or "")
        listed = ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in spans)
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(k == n for _, k, _ in spans) for n in range(3)]
        assert r.base_sha256 == plain.sha256(listed)
        assert set(filter(None, listed.split(","))) <= set(r.spans.split(","))


def test_token_round_trip(spark, tables, texts):
    reference = tokenizer("byte_bpe_50k.json")
    for r in queries.token_round_trip(spark, tables).collect():
        ids = reference.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256) == (len(ids), plain.sha256(",".join(map(str, ids))))
        assert r.decoded_sha256 == plain.sha256(reference.decode(ids, skip_special_tokens=False))


def test_near_duplicate_groups(spark, tables, texts):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in queries.near_duplicate_groups(spark, tables).collect()}
    assert got == plain.near_groups(texts)


def test_shared_line_removal(spark, tables, texts):
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in queries.shared_line_removal(spark, tables).collect()}
    assert got == {i: (n, gone, plain.sha256(text)) for i, (n, gone, text) in plain.shared_lines(texts).items()}


def test_archived_pages(spark, tables):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{tables}/pages.parquet").collect()}
    largest = {}
    for i, html in pages.items():
        largest[html] = max(i, largest.get(html, i))
    got = queries.archived_pages(spark, tables).collect()
    assert sorted(r.page_id for r in got) == sorted(pages)
    for r in got:
        html = pages[r.page_id]
        assert r.payload_bytes == len(html)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(html).digest()).decode()
        original = largest[html]
        assert (r.record_type, r.refers_to) == (("response", None) if original == r.page_id else ("revisit", original))


def test_document_personal_data(spark, tables, texts):
    for r in queries.document_personal_data(spark, tables).collect():
        spans = plain.personal_spans(texts[r.doc_id] or "")
        kinds = [k for _, _, k in spans]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [kinds.count(k) for k in ("email", "ip", "card", "phone")]
        listed = ",".join(f"{k}:{a}:{b}" for a, b, k in spans)
        assert r.base_sha256 == plain.sha256(listed)
        assert set(filter(None, listed.split(","))) <= set(r.spans.split(","))


def test_host_quality(spark, tables, texts):
    for r in queries.host_quality(spark, tables).collect():
        counts = plain.text_counts(texts[r.doc_id] or "")
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_packed_sequences(spark, tables, texts):
    reference = tokenizer("word_bpe_49k.json")
    got = queries.packed_sequences(spark, tables).orderBy("doc_id", "piece").collect()
    ids = {i: [*reference.encode(text or "", add_special_tokens=False).ids, 1] for i, text in texts.items()}
    want = [
        (i, n, at, len(x[at : at + 4096]), zlib.crc32(np.array(x[at : at + 4096], "<u4").tobytes()))
        for i, x in sorted(ids.items()) for n, at in enumerate(range(0, len(x), 4096))
    ]
    assert [tuple(r)[:5] for r in got] == want
    held = {}
    for r in got:
        held.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in held.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 4096
    assert len(held) <= 1.01 * sum(map(len, ids.values())) / 4096 + 1
