"""Exact removal of lines that many documents share.

Only line hashes travel: they are range-partitioned with a secondary sort by
document, each partition is read as a stream, and the outcome is a compressed
bitmap of kept lines for each affected document. The sort key includes the
document, so a line found in a third of the corpus spreads over many
partitions; runs that cross a partition's edge are settled from one small
count per edge.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.shared import arrow_batch, join_small, per_text, slices, utf8, written


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """A line's hash without outer white space and letter case; None if it is short."""
    key = line.strip().lower()
    if len(key) < min_chars or (not key.isascii() and len(key.decode("utf-8", "replace")) < min_chars):
        return None
    return xxhash.xxh3_128_digest(key)


POSTS = "key binary, doc bigint, tag bigint, places binary"
STREAMED = "kind string, " + POSTS
BITMAPS = "doc bigint, tag bigint, bitmap binary"


def _posted(min_chars: int):
    """For each document and distinct long line: the hash and the line numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows: list[tuple] = []
            ids, tags = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for doc, tag, text in zip(ids, tags, utf8(batch.column(2)), strict=True):
                found: dict[bytes, list[int]] = {}
                for n, line in enumerate(text.split(b"\n")):
                    if len(line) >= min_chars and (key := line_key(line, min_chars)):
                        found.setdefault(key, []).append(n)
                rows += [(key, doc, tag, np.array(x, "<u4").tobytes()) for key, x in found.items()]
            yield arrow_batch(rows, POSTS)

    return run


def _streamed(min_docs: int):
    """Stream sorted posts and yield those whose lines go.

    A run is all posts of one key, largest document first, and that document
    keeps its lines. Later posts are held until the run has ``min_docs``
    documents and go from then on ('drop'). The first and the last run of a
    partition may belong to a longer one that its neighbours share. Their
    undecided posts are passed on ('open'), with one row that holds the largest
    document and, in place of the tag, the number of documents seen ('edge').
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        key = first = doc = None
        held: list[tuple] = []
        count, is_open = 0, False
        for batch in batches:
            for post in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if post[0] != key:
                    if is_open:
                        out.append(("edge", key, first, count, None))
                    is_open = key is None
                    key, first, doc, count, held = post[0], post[1], post[1], 1, []
                elif post[1] != doc:
                    doc, count = post[1], count + 1
                if is_open:
                    out.append(("open", *post))
                elif post[1] == first:
                    continue
                elif count < min_docs:
                    held.append(post)
                else:
                    out += [("drop", *x) for x in held] + [("drop", *post)]
                    held = []
            yield arrow_batch(out, STREAMED)
            out = []
        if key is not None:
            out = [("open", *x) for x in held] + [("edge", key, first, count, None)]
            yield arrow_batch(out, STREAMED)

    return run


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's dropped line numbers as a compressed bitmap of kept lines."""
    for batch in batches:
        rows = []
        for doc, tag, places in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            gone = np.frombuffer(b"".join(places), "<u4")
            bits = np.ones((int(gone.max()) // 8 + 1) * 8, bool)
            bits[gone] = False
            rows.append((doc, tag, zlib.compress(np.packbits(bits).tobytes())))
        yield arrow_batch(rows, BITMAPS)


def keep_bitmaps(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """Bitmaps of the lines to keep, for each document that loses any.

    A line's key ignores white space at its ends and ASCII letter case. Keys of
    at least ``min_chars`` characters found in at least ``min_docs`` documents
    lose all their lines except those in the largest document id.

    Returns ``doc``, ``tag`` (a hash that tells rows with one id and different
    texts apart) and ``bitmap``: zlib over packed bits, 1 for a kept line;
    lines beyond its end are kept. Null and empty texts are one empty line,
    which is never long enough. Rows with a null id count as one document, the
    smallest. Repeated rows count once.
    """
    source = docs.select(F.col(doc_id).cast("long").alias("doc"), F.xxhash64(text).alias("tag"), F.col(text))
    posts = written(source.mapInArrow(_posted(min_chars), POSTS), "line_posts")
    order = [F.col("key"), F.col("doc").desc()]
    sorted_posts = posts.repartitionByRange(*order).sortWithinPartitions(*order)
    seen = written(sorted_posts.mapInArrow(_streamed(min_docs), STREAMED), "line_runs")
    edges = (
        seen.where("kind = 'edge'")
        .groupBy("key")
        .agg(F.sum("tag").alias("docs"), F.max("doc").alias("largest"))
        .where(F.col("docs") >= min_docs)
        .select(F.col("key").alias("edge_key"), "largest")
    )
    still_open = seen.where("kind = 'open'")
    crossing = join_small(still_open, edges, F.col("key") == F.col("edge_key")).where(
        F.col("edge_key").isNotNull() & ~F.col("doc").eqNullSafe(F.col("largest"))
    )
    columns = ["doc", "tag", "places"]
    gone = seen.where("kind = 'drop'").select(*columns).unionByName(crossing.select(*columns))
    per_doc = gone.groupBy("doc", "tag").agg(F.collect_list("places").alias("places"))
    return written(per_doc.mapInArrow(_bitmaps, BITMAPS), "line_bitmaps")


def apply_bitmap(text: bytes, bitmap: bytes | None) -> tuple[str, int, int]:
    """The kept lines of a text, its line count and how many lines went."""
    lines = text.split(b"\n")
    if bitmap is None:
        return text.decode("utf-8", "replace"), len(lines), 0
    bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))[: len(lines)]
    gone = set(np.flatnonzero(bits == 0).tolist())
    kept = b"\n".join(x for n, x in enumerate(lines) if n not in gone)
    return kept.decode("utf-8", "replace"), len(lines), len(gone)


def drop_shared_lines(
    docs: DataFrame, keep: list[str], doc_id: str = "doc_id", text: str = "text", min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """Every input row with its shared lines removed (see ``keep_bitmaps``).

    Returns the ``keep`` columns, ``kept_text`` (never null), ``n_lines`` before
    removal and ``n_dropped``.
    """
    maps = keep_bitmaps(docs, doc_id, text, min_chars, min_docs)
    # Kept columns travel in one, so that their names can't clash with others.
    rows = docs.select(F.struct(*keep).alias("row"), F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    same = F.col("id").eqNullSafe(F.col("doc")) & (F.xxhash64("text") == F.col("tag"))
    joined = join_small(rows, maps, same, payload=F.length("bitmap"))
    made = per_text(joined, ["row"], "text", apply_bitmap, "kept_text string, n_lines bigint, n_dropped bigint", also=["bitmap"])
    return made.select("row.*", "kept_text", "n_lines", "n_dropped")
