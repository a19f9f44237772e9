"""Exact top-k search by inner product as a Voronoi kNN join.

Vectors are quantised to integers, so scores are exact. One added coordinate
gives every candidate the same norm, which turns the largest inner product into
the nearest neighbour and makes the triangle inequality usable. Pivots divide
queries and candidates into cells. Small summaries of the cells bound how far a
group of queries has to look; a candidate is sent only to the groups whose bound
it may meet, and each group is solved on its own in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.llm.shared import written

PIVOTS = 64
#: Queries of one group, and candidates sent to one task with them.
QUERY_BLOCK, CANDIDATE_BLOCK = 65_536, 65_536
#: Queries solved at once.
QUERY_SLICE = 2_048
#: Candidates whose scores are held at once.
SLICE = 1_024
CELLS = "vec_id bigint, vector binary, is_query boolean, cell int, far double"
RESULT = "query_id bigint, vec_id bigint, score bigint"


def quantised(vectors: DataFrame, scale: int, vec_id: str, embedding: str) -> DataFrame:
    """Distinct ids with components floor(scale * x); rows that hold no finite vector go."""
    x = F.col(embedding).cast("array<double>")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    made = F.transform(x, lambda v: F.floor(v * F.lit(float(scale))).cast("long"))
    usable = vectors.where(F.col(vec_id).isNotNull() & F.col(embedding).isNotNull() & ~bad)
    return usable.select(F.col(vec_id).cast("long").alias("vec_id"), made.alias("vector")).distinct()


def share_of(number: int, shares: int) -> int:
    """The share an id falls to; even also where all ids have a common factor."""
    return (number * 0x9E3779B97F4A7C15 % 2**64 >> 32) % shares


def stacked(column: pa.Array, width: int) -> np.ndarray:
    """Integer vectors as rows of a matrix; shorter ones end in zeros."""
    out = np.zeros((len(column), width), np.int64)
    for i, x in enumerate(column.to_pylist()):
        out[i, : len(x)] = x
    return out


def top_scores(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int, exact: type
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query its k best candidates: row numbers, ids and integer scores.

    Candidates come in slices; after each, only k for each query are kept. Equal
    scores go to smaller ids, and a query's own id never matches.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order].astype(exact)
    left, best_id, best = queries.astype(exact), np.empty((len(queries), 0), np.int64), np.empty((len(queries), 0), np.int64)
    lowest = np.iinfo(np.int64).min
    for at in range(0, len(ids), SLICE):
        part = ids[at : at + SLICE]
        scores = (left @ vectors[at : at + SLICE].T).astype(np.int64)
        scores[query_ids[:, None] == part[None, :]] = lowest
        if len(part) > k:
            # Everything above the k-th score, then the smallest ids at it: ids ascend.
            cut = np.partition(scores, len(part) - k, axis=1)[:, [len(part) - k]]
            above, level = scores > cut, scores == cut
            room = k - above.sum(axis=1, keepdims=True)
            chosen = above | (level & (np.cumsum(level, axis=1) <= room))
            columns = np.nonzero(chosen)[1].reshape(len(queries), k)
        else:
            columns = np.broadcast_to(np.arange(len(part)), (len(queries), len(part)))
        best = np.hstack([best, np.take_along_axis(scores, columns, 1)])
        best_id = np.hstack([best_id, part[columns]])
        rank = np.lexsort((best_id, -best), axis=1)[:, :k]
        best, best_id = np.take_along_axis(best, rank, 1), np.take_along_axis(best_id, rank, 1)
    rows, columns = np.nonzero(best != lowest)
    return rows, best_id[rows, columns], best[rows, columns]


def query_groups(cells: list, pivots: np.ndarray, nearest: dict[int, list[float]], k: int) -> tuple[dict, np.ndarray]:
    """Groups of neighbouring query cells, and how near a candidate must be to its pivot.

    ``cells`` has (cell, queries, radius). Returns for each cell its first group and how many
    groups share it, and for each group and candidate cell the least distance from the
    candidate to its pivot that can still matter.
    """
    apart = np.sqrt(np.maximum(((pivots[:, None, :] - pivots[None, :, :]) ** 2).sum(-1), 0))
    # A query of cell i has k others within radius + |p_i p_j| + |p_j s| of it, for the k+1 best s.
    members: list[list[int]] = []
    held = 0
    size = {c: n for c, n, _ in cells}
    radius = {c: r for c, _, r in cells}
    rest = set(size)
    at = min(rest, default=None)
    place: dict[int, tuple[int, int]] = {}
    while rest:
        rest.remove(at)
        parts = -(-size[at] // QUERY_BLOCK)
        if parts > 1 or not members or held + size[at] > QUERY_BLOCK:
            place[at] = (len(members), parts)
            members += [[at] for _ in range(parts)]
            held = size[at] if parts == 1 else QUERY_BLOCK
        else:
            place[at] = (len(members) - 1, 1)
            members[-1].append(at)
            held += size[at]
        at = min(rest, key=lambda c: apart[at, c], default=None)
    reach = np.full((len(members), len(pivots)), np.inf)
    for g, group in enumerate(members):
        for i in group:
            ends = sorted(radius[i] + apart[i, j] + d for j, ds in nearest.items() for d in ds)
            bound = ends[k] if len(ends) > k else np.inf
            reach[g] = np.minimum(reach[g], apart[i] - radius[i] - bound)
    return place, reach * (1 - 1e-9) - 1e-6


def knn_join(
    vectors: DataFrame, is_query, k: int = 20, scale: int = 64, vec_id: str = "vec_id", embedding: str = "embedding",
    pivots: int = PIVOTS,
) -> DataFrame:
    """The k candidates of highest integer inner product for each query, exactly.

    ``is_query`` is a condition on ``vec_id``; candidates are all other rows. Components are
    floor(scale * x). Ties go to the smaller id. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; fewer than k rows where there are fewer candidates.
    Vectors that are null or hold a null, NaN or infinite component take no part.
    So do rows with a null id. Shorter vectors are read as ending in zeros. Repeated
    rows count once. ``pivots`` bounds the sample of rows that become pivots; it
    affects speed only.
    """
    whole = written(quantised(vectors, scale, vec_id, embedding), "knn_vectors")
    norm = F.aggregate("vector", F.lit(0.0), lambda a, v: a + v.cast("double") * v)
    size = whole.agg(F.max(F.size("vector")).alias("width"), F.max(norm).alias("norm"), F.max(F.array_max(F.transform("vector", F.abs))).alias("top")).first()
    width, top_norm = size["width"] or 0, size["norm"] or 0.0
    # Sums stay below the largest squared norm, so this type holds every score exactly.
    exact = np.float32 if top_norm < 2**24 else np.float64 if top_norm < 2**53 else np.int64
    kept = np.int16 if (size["top"] or 0) < 2**15 else np.int64
    sample = whole.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).toArrow()
    centres = lifted(stacked(sample.column("vector").combine_chunks(), width) if len(sample) else np.zeros((1, width)), top_norm)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = stacked(batch.column(1), width)
            asks = batch.column(2).to_numpy(zero_copy_only=False)
            packed = pa.array([x.tobytes() for x in rows.astype(kept)], pa.binary())
            for chosen, points in ((asks, np.hstack([rows, np.zeros((len(rows), 1))])), (np.ones(len(rows), bool), lifted(rows, top_norm))):
                at = np.flatnonzero(chosen)
                far2 = (points[at] ** 2).sum(1)[:, None] + (centres**2).sum(1) - 2 * points[at] @ centres.T
                cell = far2.argmin(1)
                far = np.sqrt(np.maximum(far2[np.arange(len(at)), cell], 0))
                take = pa.array(at)
                role = pa.array(np.full(len(at), chosen is asks))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(take), packed.take(take), role, pa.array(cell.astype(np.int32)), pa.array(far)],
                    ["vec_id", "vector", "is_query", "cell", "far"],
                )

    marked = whole.withColumn("is_query", F.coalesce(is_query, F.lit(False)))
    celled = written(marked.mapInArrow(assign, CELLS), "knn_cells")
    asked = celled.where("is_query").groupBy("cell").agg(F.count(F.lit(1)), F.max("far")).collect()
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("far"))
    near = celled.where("NOT is_query").select("cell", "far").withColumn("n", rank).where(F.col("n") <= k + 1)
    nearest: dict[int, list[float]] = {}
    for r in near.collect():
        nearest.setdefault(r["cell"], []).append(r["far"])
    place, reach = query_groups([tuple(r) for r in asked], centres, nearest, k)
    total = celled.where("NOT is_query").count()
    slices = max(1, -(-total // CANDIDATE_BLOCK))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Queries go to every slice of their group; candidates to one slice of each group in reach."""
        for batch in batches:
            rows, groups, parts = [], [], []
            columns = (batch.column(n).to_pylist() for n in ("vec_id", "is_query", "cell", "far"))
            for i, (number, asks, cell, far) in enumerate(zip(*columns, strict=True)):
                if asks:
                    first, shared = place[cell]
                    goes = [(first + share_of(number, shared), s) for s in range(slices)]
                else:
                    part = share_of(number, slices)
                    goes = [(g, part) for g in np.flatnonzero(far >= reach[:, cell]).tolist()]
                rows += [i] * len(goes)
                groups += [g for g, _ in goes]
                parts += [s for _, s in goes]
            sent = batch.select(["vec_id", "vector", "is_query"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*sent.columns, pa.array(groups, pa.int32()), pa.array(parts, pa.int32())], [*sent.schema.names, "g", "s"])

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        asks = rows["is_query"].to_numpy(bool)
        ids = rows["vec_id"].to_numpy()
        values = np.frombuffer(b"".join(rows["vector"]), kept).reshape(len(rows), width)
        made = []
        for at in range(0, int(asks.sum()), QUERY_SLICE):
            part = slice(at, at + QUERY_SLICE)
            found, match, score = top_scores(ids[asks][part], values[asks][part], ids[~asks], values[~asks], k, exact)
            made.append(pd.DataFrame({"query_id": ids[asks][part][found], "vec_id": match, "score": score}))
        return pd.concat(made) if made else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    sent = celled.mapInArrow(send, "vec_id bigint, vector binary, is_query boolean, g int, s int")
    local = sent.groupBy("g", "s").applyInPandas(solve, RESULT)
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return local.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def lifted(rows: np.ndarray, top_norm: float) -> np.ndarray:
    """Candidates with the coordinate that brings each to the largest norm."""
    rows = rows.astype(np.float64)
    return np.hstack([rows, np.sqrt(np.maximum(top_norm - (rows**2).sum(1, keepdims=True), 0))])
