"""Vectors compressed to short codes: one byte for each of their parts.

Every vector is cut into equal parts, and each part is replaced by the nearest entry of
that part's codebook. Codebooks are fitted in rounds over all vectors, in exact integers,
so the outcome depends neither on how the rows are dealt out nor on their order.

The parts are laid out once, sorted along a Hilbert curve and cut into flat blocks of
neighbours that keep their bounding box and sum. In a round, the distances from a block's
box to the entries leave a short list of entries that can be nearest to any of its parts.
Only these are measured; where one is left, the block's sum counts without a look inside.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from lodestar.llm.shared import arrow_batch, join_small, written

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
#: Vectors stored in one row of blocks, and parts in one block.
STORED, BLOCK = 4_096, 64
#: Larger components are cut to this, so that squared distances fit 64 bits.
LARGEST = 1 << 28


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """Row numbers of integer points in the order in which a Hilbert curve meets them.

    The points are scaled to a grid of as many cells a side as 63 bits allow; beyond 63
    coordinates the first ones decide.
    """
    points = points[:, :63]
    size = points.shape[1]
    bits = min(12, 63 // size)
    low = points.min(0)
    wide = np.maximum(points.max(0) - low, 1)
    x = ((points - low) * ((1 << bits) - 1) // wide).T.copy()
    # Turn coordinates into the curve's own axes, from the coarsest cells to the finest.
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for i in range(size):
            upper = (x[i] >> level & 1).astype(bool)
            swapped = np.where(upper, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(upper, below, swapped)
            x[i] ^= swapped
    for i in range(1, size):
        x[i] ^= x[i - 1]
    turned = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= turned
    along = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(size):
            along = along << 1 | (x[i] >> level & 1)
    return np.argsort(along, kind="stable")


def flat_blocks(vectors: np.ndarray, parts: int) -> tuple[np.ndarray, ...]:
    """For each part: the sorted order, the parts in it, and the boxes and sums of their blocks."""
    cut = vectors.reshape(len(vectors), parts, -1).transpose(1, 0, 2)
    orders = np.array([hilbert_order(x) for x in cut], np.int32)
    laid = np.take_along_axis(cut, orders[:, :, None].astype(np.intp), 1)
    starts = np.arange(0, len(vectors), BLOCK)
    return (
        orders, laid.astype(np.int32), np.minimum.reduceat(laid, starts, 1).astype(np.int32),
        np.maximum.reduceat(laid, starts, 1).astype(np.int32), np.add.reduceat(laid, starts, 1),
    )


def short_lists(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """For each block, which entries may be nearest to a point of its box."""
    below, above = low[:, None, :] - entries, entries - high[:, None, :]
    nearest = (np.maximum(np.maximum(below, above), 0) ** 2).sum(-1)
    farthest = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(-1)
    return nearest <= farthest.min(1, keepdims=True)


def measured(block: np.ndarray, entries: np.ndarray, listed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest listed entry of each part, the first of equally near ones, and its squared distance."""
    apart = ((block[:, None, :] - entries[listed]) ** 2).sum(-1)
    best = apart.argmin(1)
    return listed[best], apart[np.arange(len(block)), best]


BLOCKS = ("orders", "laid", "low", "high", "sums")


def _stored(parts: int, width: int):
    """Pack vectors with their blocks, so many to a row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, STORED):
                ids, labels, vectors = batch.slice(at, STORED).columns
                rows = np.zeros((len(ids), -(-width // parts) * parts), np.int64)
                rows[:, :width] = vectors.flatten().to_numpy().reshape(len(ids), width)
                ends = pa.array([0, len(ids)], pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.concat_arrays([x])) for x in (ids, labels)]
                binary = [pa.array([x.tobytes()], pa.binary()) for x in flat_blocks(rows, parts)]
                yield pa.RecordBatch.from_arrays([*lists, *binary], ["ids", "labels", *BLOCKS])

    return run


def _unpacked(row: dict, parts: int) -> tuple[np.ndarray, ...]:
    """The arrays that ``flat_blocks`` made, with part and block in front."""
    kinds = (np.int32, np.int32, np.int32, np.int32, np.int64)
    orders, *rest = (np.frombuffer(row[name], kind).reshape(parts, -1) for name, kind in zip(BLOCKS, kinds, strict=True))
    width = rest[0].shape[1] // orders.shape[1]
    return orders, *(x.reshape(parts, -1, width).astype(np.int64) for x in rest)


def _summed(codebooks: np.ndarray):
    """Sums and numbers of the parts nearest to each entry, over all rows of a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, width = codebooks.shape
        sums, numbers = np.zeros((parts, entries, width), np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            for row in batch.select(BLOCKS).to_pylist():
                _, laid, low, high, block_sums = _unpacked(row, parts)
                for p in range(parts):
                    for b, able in enumerate(short_lists(low[p], high[p], codebooks[p])):
                        block, listed = laid[p, b * BLOCK : (b + 1) * BLOCK], np.flatnonzero(able)
                        if len(listed) == 1:
                            sums[p, listed[0]] += block_sums[p, b]
                            numbers[p, listed[0]] += len(block)
                        else:
                            best, _ = measured(block, codebooks[p], listed)
                            np.add.at(sums[p], best, block)
                            numbers[p] += np.bincount(best, minlength=entries)
        used = np.argwhere(numbers)
        rows = [(int(p), int(e), i, int(sums[p, e, i]), int(numbers[p, e])) for p, e in used for i in range(width)]
        yield arrow_batch(rows, "part int, entry int, place int, total bigint, n bigint")

    return run


def _coded(codebooks: np.ndarray, names: list[str]):
    """Each vector's code and its squared distance from what the code stands for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = len(codebooks)
        for batch in batches:
            for i in range(batch.num_rows):
                ids, labels = (batch.column(c).slice(i, 1).flatten() for c in (0, 1))
                orders, laid, low, high, _ = _unpacked(batch.select(BLOCKS).slice(i, 1).to_pylist()[0], parts)
                codes, errors = np.zeros((len(ids), parts), np.uint8), np.zeros(len(ids), np.int64)
                for p in range(parts):
                    for b, able in enumerate(short_lists(low[p], high[p], codebooks[p])):
                        part = slice(b * BLOCK, (b + 1) * BLOCK)
                        best, apart = measured(laid[p, part], codebooks[p], np.flatnonzero(able))
                        codes[orders[p, part], p] = best
                        errors[orders[p, part]] += apart
                yield pa.RecordBatch.from_arrays([ids, labels, pa.array([x.tobytes().hex() for x in codes], pa.string()), pa.array(errors)], names)

    return run


def compress_vectors(
    vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label",
    parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE,
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, component) that give them a meaning.

    Components become floor(``scale`` * x). Codebooks start as the parts of the ``entries``
    smallest ids (at most 256, fewer if there are fewer vectors). A round assigns every part to its nearest
    entry, the first of equally near ones, and replaces the entry by the floor of its parts'
    mean; entries without parts stay.

    Returns ``vec_id``, ``code`` (two hexadecimal digits for each part), ``error`` (squared
    distance) and ``label_error`` (the errors summed over rows with an equal label; null
    labels are equal). Vectors that are null or empty, or hold a null or a number that is not
    finite, take no part, nor do those of another length than the smallest id's. Lengths that do not divide
    into equal parts are filled up with zeros. Repeated rows count as often as they occur.
    """
    x = F.col(embedding).cast("array<double>")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    cut = F.transform(x, lambda v: F.greatest(F.least(F.floor(v * float(scale)), F.lit(LARGEST)), F.lit(-LARGEST)).cast("long"))
    kept = vectors.where((F.size(x) > 0) & ~bad).select(F.col(vec_id).cast("long").alias("id"), F.col(label).alias("label"), cut.alias("vector"))
    first = [r["vector"] for r in kept.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()]
    width = len(first[0]) if first else parts
    filled = -(-width // parts) * parts
    books = np.array([v + [0] * (filled - width) for v in first if len(v) == width], np.int64)
    books = books.reshape(-1, parts, filled // parts).transpose(1, 0, 2).copy()

    kinds = [StructField("ids", ArrayType(kept.schema["id"].dataType)), StructField("labels", ArrayType(kept.schema["label"].dataType))]
    schema = StructType(kinds + StructType.fromDDL(", ".join(f"{x} binary" for x in BLOCKS)).fields)
    blocks = written(kept.where(F.size("vector") == width).mapInArrow(_stored(parts, width), schema), "vector_blocks")
    for _ in range(rounds):
        found = blocks.mapInArrow(_summed(books), "part int, entry int, place int, total bigint, n bigint")
        # One row for each component of the codebooks, whatever the number of vectors.
        for r in found.groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
            books[r["part"], r["entry"], r["place"]] = r["total"] // r["n"]

    names = ["vec_id", "label", "code", "error"]
    out = StructType([StructField("vec_id", kept.schema["id"].dataType), StructField("label", kept.schema["label"].dataType),
                      *StructType.fromDDL("code string, error bigint").fields])
    codes = written(blocks.mapInArrow(_coded(books, names), out), "vector_codes")
    by_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    joined = join_small(codes, by_label, F.col("label").eqNullSafe(F.col("_label")))
    return joined.select("vec_id", "code", "error", "label_error"), books


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers, by part, entry and place."""
    return hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()
