"""Near-duplicate documents by an inverted join of MinHash coordinates.

A document's signature has one value for each coordinate, and two documents agree
in about as many coordinates as their shingle sets overlap. Every document is posted
under its coordinate-value pairs. To agree in enough coordinates, two documents must
meet under one of their rarest pairs, so only these prefixes are posted: pairs that
much of the corpus shares are skipped unless a document has little else. Within a
posting list collisions are counted on whole shingle sets by merging their postings,
which gives exact overlaps for all members at once.

Exact copies are one class from the start, however many there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.llm.components import components
from lodestar.llm.shared import arrow_batch, join_shuffled, join_small, slices, utf8, window_hashes, word_hashes, written

COORDINATES = 32
#: Coordinates in which similar documents agree at least. Sets with 75 % in common
#: fall short of it in four cases of 100,000.
AGREEMENT = 14
SHINGLE_WORDS = 5
#: Shingles of a posting list's documents that make up a block; longer lists are dealt out in pairs of blocks.
BLOCK = 1_000_000
_draw = np.random.default_rng(5)
MULTIPLIERS = _draw.integers(1, 1 << 62, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
MASKS = _draw.integers(1, 1 << 63, COORDINATES, dtype=np.uint64)


def shingles(text: bytes, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles, without ASCII letter case.

    A text of fewer words is one shingle; one without words has none.
    """
    words = word_hashes(text.lower().split())
    return np.unique(window_hashes(words, min(width, len(words)))) if len(words) else np.empty(0, np.uint64)


def signature(items: np.ndarray) -> np.ndarray:
    """The least hash of the set under each coordinate's permutation, as 32 bits."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(items), 4_096):
        part = (items[at : at + 4_096, None] ^ MASKS) * MULTIPLIERS
        np.minimum(least, part.min(0), out=least)
    return (least >> np.uint64(32)).astype(np.uint32).view(np.int32)


FEATURES = "doc bigint, n_shingles bigint, same binary"


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        rows, signed = [], []
        for doc, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True):
            items = shingles(text)
            rows.append((doc, len(items), hashlib.blake2b(items.tobytes(), digest_size=16).digest()))
            signed.append(signature(items))
        made = arrow_batch(rows, FEATURES)
        flat = pa.array(np.concatenate(signed) if signed else np.empty(0, np.int32))
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * COORDINATES, pa.int32()), flat)
        yield pa.RecordBatch.from_arrays([*made.columns, lists], [*made.schema.names, "signature"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        rows = zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True)
        yield arrow_batch([(doc, shingles(text).tobytes()) for doc, text in rows], "doc bigint, items binary")


def posted(classes: DataFrame) -> DataFrame:
    """Each class under its rarest coordinate-value pairs, as many as agreement demands."""
    pairs = classes.select("doc", "n_shingles", F.posexplode("signature").alias("place", "value"))
    shared = pairs.groupBy("place", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    common = join_shuffled(pairs, shared, ["place", "value"])
    own = Window.partitionBy("doc")
    ranked = common.withColumns({
        "rank": F.row_number().over(own.orderBy("n", "place")), "held": F.count(F.lit(1)).over(own),
    })
    # Pairs that no other class has come first in the prefix and lead nowhere.
    return ranked.where(F.col("rank") <= F.col("held") - (AGREEMENT - 1)).select("place", "value", "doc", "n_shingles")


def distinct_lists(posts: DataFrame) -> DataFrame:
    """One posting list of each membership: its place, value and all shingles of its documents, where it has several."""
    member = F.xxhash64("doc").cast("decimal(38,0)")
    lists = posts.groupBy("place", "value").agg(
        F.count(F.lit(1)).alias("n"), F.sum(member).alias("sum"), F.bit_xor(F.xxhash64("doc", F.lit(1))).alias("xor"),
        F.sum("n_shingles").alias("held"),
    )
    first = F.min(F.struct("place", "value")).alias("at")
    return lists.where("n > 1").groupBy("n", "sum", "xor", "held").agg(first).select("at.place", "at.value", "held")


def in_blocks(posts: DataFrame, block: int) -> DataFrame:
    """Each posting list's documents, dealt out in pairs (i, j) of blocks of about ``block`` shingles."""
    lists = distinct_lists(posts).withColumnsRenamed({"place": "p", "value": "v"})
    chosen = join_shuffled(posts, lists, (F.col("place") == F.col("p")) & (F.col("value") == F.col("v"))).drop("p", "v")
    blocks = F.ceil(F.col("held") / block).cast("int")
    own = F.pmod(F.xxhash64("doc"), blocks).cast("int")
    paired = chosen.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return paired.select("place", "value", F.least(own, "other").alias("i"), F.greatest(own, "other").alias("j"), "doc", "n_shingles")


def linked_members(docs: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all members whose sets overlap by ``percent`` of their union.

    A member's overlap with all others is counted by merging the postings of its
    items. The most typical member goes first; after that, only those outside the
    largest component need counting, as every missing link has an end there.
    """
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    items, item = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(item, kind="stable")
    owners, counts = owner[order], np.bincount(item, minlength=len(items))
    begins = np.cumsum(counts) - counts
    first = np.cumsum(sizes) - sizes
    group = np.arange(len(sets))
    links = []

    def count_from(i: int) -> None:
        mine = item[first[i] : first[i] + sizes[i]]
        mine = mine[counts[mine] > 1]
        if not len(mine):
            return
        n = counts[mine]
        ends = np.cumsum(n)
        met = owners[np.repeat(begins[mine] - ends + n, n) + np.arange(ends[-1])]
        both = np.bincount(met, minlength=len(sets))
        near = np.flatnonzero((100 + percent) * both >= percent * (sizes + sizes[i]))
        for g in np.unique(group[near]):
            if g != group[i]:
                j = near[group[near] == g][0]
                links.append((int(docs[i]), int(docs[j])))
                group[group == g] = group[i]

    typical = np.bincount(owner, counts[item], len(sets))
    done = np.zeros(len(sets), bool)
    for i in np.argsort(-typical, kind="stable")[:3]:
        count_from(i)
        done[i] = True
    for i in np.flatnonzero(~done & (group != np.bincount(group).argmax())):
        count_from(i)
    return links


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """Groups of documents linked by 5-word shingle sets that overlap by ``percent``.

    Returns one row for each input row: ``doc_id``, ``n_shingles`` (the set's size),
    ``component_id`` (the least id reachable over links, its own included) and
    ``kept``, true for that least one. Texts without words, null ones included, are
    linked with nothing. Rows with a null id are in no group and kept. Repeated rows
    have equal results; an id stands for one text.
    """
    source = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"))
    features = written(source.mapInArrow(_features, FEATURES + ", signature array<int>"), "shingle_features")
    usable = features.where("n_shingles > 0 AND doc IS NOT NULL")
    classes = written(
        usable.groupBy("same").agg(F.min("doc").alias("doc"), F.max("doc").alias("last"), F.first("signature").alias("signature"),
                                    F.first("n_shingles").alias("n_shingles")),
        "copy_classes",
    )
    posts = written(posted(classes), "coordinate_posts")
    dealt = written(in_blocks(posts, BLOCK), "posting_lists")
    needed = dealt.select(F.col("doc").alias("needed")).distinct()
    wanted = join_small(source, needed, F.col("doc") == F.col("needed")).where("needed IS NOT NULL").select("doc", "text")
    sets = written(wanted.mapInArrow(_sets, "doc bigint, items binary").dropDuplicates(["doc"]), "shingle_sets")

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        items = [np.frombuffer(x, np.uint64) for x in rows["items"]]
        return pd.DataFrame(linked_members(rows["doc"].to_numpy(), items, percent), columns=["a", "b"], dtype="int64")

    compared = join_shuffled(dealt.drop("n_shingles"), sets, "doc").groupBy("place", "value", "i", "j")
    links = compared.applyInPandas(link, "a bigint, b bigint")
    found = components(links)
    grouped = join_small(classes.select("same", "doc", "last"), found, F.col("doc") == F.col("node"))
    least = F.coalesce("component", "doc")
    # Classes of one document in no group need no join.
    joined = written(grouped.where((F.col("last") > F.col("doc")) | F.col("component").isNotNull())
                     .select(F.col("same").alias("_same"), least.alias("least")), "near_groups")
    rows = join_small(features.select("doc", "n_shingles", "same"), joined, F.col("same") == F.col("_same"))
    component = F.when(F.col("doc").isNotNull(), F.coalesce("least", "doc"))
    return rows.select(
        F.col("doc").alias("doc_id"), "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("doc"), F.lit(True)).alias("kept"),
    )
