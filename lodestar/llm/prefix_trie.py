"""The trie of conversation beginnings: what many conversations have in common, and where.

Each distinct sequence of first turns is a node. Conversations are written as paths of
turn digests and range-partitioned by path, so that a node's members lie side by side.
Only a node on the path of some partition's first conversation can have members in two
partitions. These splitter paths form the trie's skeleton, which every task knows. A task
walks its sorted shard once, finishes all other nodes on its own, and passes on its share
of the skeleton nodes. The shares are summed up, and the skeleton is completed from its
leaves to the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.shared import arrow_batch, join_small, written
from lodestar.sources.warehouse import shared_root

#: Bytes of a path for one turn: the digest of its role and text, and the text's length.
TURN = 20
#: Conversation ids written as one row where a skeleton node's members end, and nodes in one batch.
IDS_AT_ONCE, NODES_AT_ONCE = 4_096, 20_000
NO_ENDS = hashlib.sha256(b"").hexdigest()


def conversation_paths(
    turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row for each conversation: ``conv`` and its turns in order, as an array of digests.

    Null turn numbers come first, and turns with equal numbers follow the order of their
    digests. Null roles and texts are empty. Turns without a conversation are passed over.
    """
    said, size = F.coalesce(F.col(text), F.lit("")), F.octet_length(F.coalesce(F.col(text), F.lit("")))
    who = F.coalesce(F.col(role), F.lit(""))
    # The role's length tells where the role ends and the text begins.
    digest = F.md5(F.concat(F.length(who).cast("string"), F.lit(":"), who, said).cast("binary"))
    key = F.concat(digest, F.lpad(F.hex(size.cast("long")), 8, "0"))
    digests = turns.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).cast("long").alias("conv"), F.struct(F.col(turn).alias("turn"), key.alias("key")).alias("turn")
    )
    listed = F.sort_array(F.collect_list("turn"))
    return digests.groupBy("conv").agg(F.transform(listed, lambda t: t["key"]).alias("turns"))


def with_shared_beginnings(paths: DataFrame, base: Column, turns: Column, most: int) -> DataFrame:
    """Replace each conversation's first ``turns`` turns, ``most`` at most, by those of conversation ``base``."""
    wanted = paths.select("conv", "turns", base.cast("long").alias("base"), turns.cast("int").alias("n"))
    given = paths.select(F.col("conv").alias("base"), F.slice("turns", 1, most).alias("beginning"))
    own = F.slice("turns", F.col("n") + 1, F.greatest(F.size("turns") - F.col("n"), F.lit(0)))
    begun = F.slice(F.coalesce("beginning", F.slice("turns", 1, 0)), F.lit(1), F.col("n"))
    return wanted.join(given, "base", "left").select("conv", F.concat(begun, own).alias("turns"))


def common_turns(a: bytes, b: bytes) -> int:
    """The number of first turns that two paths share."""
    most = min(len(a), len(b)) // TURN
    if a[: most * TURN] == b[: most * TURN]:
        return most
    low, high = 0, most
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if a[: middle * TURN] == b[: middle * TURN] else (low, middle)
    return low


class Skeleton:
    """The trie of splitter paths, the first of each shard.

    A node of it is named by the first splitter that has it and by its depth.
    """

    def __init__(self, firsts: dict[int, bytes]):
        self.place = {shard: n for n, shard in enumerate(sorted(firsts))}
        self.paths = [firsts[shard] for shard in self.place]
        # The turns that each splitter shares with the one before it.
        self.joins = [-1, *(common_turns(a, b) for a, b in zip(self.paths, self.paths[1:], strict=False))]
        self.owners: dict[tuple[int, int], int] = {}

    def owner(self, n: int, depth: int) -> int:
        """The first splitter that has the node at ``depth`` of splitter ``n``."""
        if (n, depth) not in self.owners:
            first = n
            while self.joins[first] >= depth:
                first -= 1
            self.owners[n, depth] = first
        return self.owners[n, depth]

    def nearest(self, shard: int, path: bytes) -> tuple[int, int]:
        """Of a shard's own splitter and the next, the one that shares most turns with ``path``, and how many."""
        own = self.place[shard]
        shared = [(common_turns(path, x), own + i) for i, x in enumerate(self.paths[own : own + 2])]
        turns, n = max(shared)
        return n, turns


@dataclass
class Node:
    """What a walk has gathered of a node and the finished nodes below it."""

    size: int = 0
    conv: int | None = None
    convs: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: object = None

    def add(self, conv: int, convs: int = 1) -> None:
        self.conv = conv if self.conv is None else min(self.conv, conv)
        self.convs += convs

    def take(self, child: Node) -> None:
        """Add a finished child."""
        self.add(child.conv, child.convs)
        self.children += 1
        self.leaves += child.leaves
        self.saved += child.saved

    def finish(self) -> None:
        self.leaves += not self.children
        self.saved += (self.convs - 1) * self.size

    def figures(self) -> tuple[int, int, int, int]:
        return self.convs, self.children, self.leaves, self.saved


# A finished node names its parent by conversation or, if that is a skeleton node, by splitter and
# depth. A share of a skeleton node and a part of the ids that end there have their shard.
WALKED = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "saved_tokens bigint, ends_sha256 string, splitter int, shared int, shard int, size bigint, part int, ids string"
)


def _walked(skeleton: Skeleton):
    """Walk a shard's sorted conversations; yield finished nodes and shares of skeleton nodes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        ids: list[int] = []
        # Nodes from the root to the present path, each with its finished children, which lack their parent.
        stack: list[tuple[Node, list[tuple]]] = []
        path = shard = None
        splitter = shared = part = 0

        def pass_ids() -> None:
            nonlocal part
            depth = len(path) // TURN
            out.append((*(None,) * 8, skeleton.owner(splitter, depth), depth, shard, None, part, ",".join(map(str, ids))))
            part += 1
            ids.clear()

        def close(depth: int) -> None:
            """Finish the nodes deeper than ``depth``, or pass on the shard's share of them."""
            while len(stack) > depth + 1:
                node, children = stack.pop()
                at = len(stack)
                if at <= shared:
                    name = skeleton.owner(splitter, at), at
                    out.extend((*x[:2], None, *x[2:], *name, *(None,) * 4) for x in children)
                    out.append((node.conv, at, None, *node.figures(), None, *name, shard, node.size, None, None))
                else:
                    out.extend((*x[:2], node.conv, *x[2:], *(None,) * 6) for x in children)
                    node.finish()
                    stack[-1][0].take(node)
                    digest = node.ends.hexdigest() if node.ends else NO_ENDS
                    stack[-1][1].append((node.conv, at, *node.figures(), digest))

        for batch in batches:
            for new, conv, shard in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if new != path:
                    if ids:
                        pass_ids()
                    close(common_turns(path, new) if path is not None else -1)
                    path, part = new, 0
                    splitter, shared = skeleton.nearest(shard, path)
                    for depth in range(len(stack), len(path) // TURN + 1):
                        stack.append((Node(int.from_bytes(path[depth * TURN - 4 : depth * TURN], "big") if depth else 0), []))
                last = stack[-1][0]
                last.add(conv)
                if shared == len(path) // TURN:
                    ids.append(conv)
                    if len(ids) == IDS_AT_ONCE:
                        pass_ids()
                elif last.ends:
                    last.ends.update(b",%d" % conv)
                else:
                    last.ends = hashlib.sha256(b"%d" % conv)
                if len(out) >= NODES_AT_ONCE:
                    yield arrow_batch(out, WALKED)
                    out.clear()
        if ids:
            pass_ids()
        close(-1)
        yield arrow_batch(out, WALKED)

    return run


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each skeleton node from its ids, which stream past in order."""
    out: list[tuple] = []
    node = digest = None
    for batch in batches:
        for splitter, shared, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (splitter, shared) == node:
                digest.update(b"," + ids.encode())
                continue
            if node:
                out.append((*node, digest.hexdigest()))
            node, digest = (splitter, shared), hashlib.sha256(ids.encode())
    if node:
        out.append((*node, digest.hexdigest()))
    yield arrow_batch(out, "splitter int, shared int, digest string")


def completed(skeleton: Skeleton, shares: list, digests: dict[tuple[int, int], str]) -> list[tuple]:
    """The skeleton's nodes from their summed shares, leaves first: rows as in ``WALKED``, up to ``shared``."""
    nodes = {(r["splitter"], r["shared"]): Node(r["size"], r["conv_id"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved_tokens"]) for r in shares}
    parents = {}
    for splitter, depth in sorted(nodes, key=lambda x: -x[1]):
        node = nodes[splitter, depth]
        node.finish()
        if depth:
            parents[splitter, depth] = parent = skeleton.owner(splitter, depth - 1), depth - 1
            nodes[parent].take(node)
    return [
        (node.conv, name[1], nodes[parents[name]].conv if name[1] else None, *node.figures(), digests.get(name, NO_ENDS), *name)
        for name, node in nodes.items()
    ]


def prefix_trie(paths: DataFrame) -> DataFrame:
    """All nodes of the trie over conversations, given as ``conv`` and ``turns`` (see ``conversation_paths``).

    Returns one row for each distinct sequence of first turns, the empty one included:
    ``conv_id`` (the smallest conversation that begins so, a member), ``depth``,
    ``parent_conv_id`` (null for the root), ``n_convs`` (members), ``n_children``, ``n_leaves``
    (nodes below without children, itself included), ``saved_tokens`` (what storing each
    turn once saves in this node and below: members but one times the bytes of the last text)
    and ``ends_sha256`` (digest of the comma-joined ids of members that end here). Without
    conversations there are no nodes.

    The driver holds one path for each partition, and the figures of its nodes.
    """
    spark = paths.sparkSession
    shared_root(spark)
    path = F.unhex(F.array_join("turns", ""))
    # The id is part of the order, so that equal conversations spread over many shards. A checkpoint
    # keeps the shards as they are, where a second sort might draw other limits.
    shards = (
        paths.select(path.alias("path"), "conv").repartitionByRange("path", "conv").sortWithinPartitions("path", "conv")
        .withColumn("shard", F.spark_partition_id()).checkpoint()
    )
    skeleton = Skeleton({r["shard"]: bytes(r["first"]) for r in shards.groupBy("shard").agg(F.min("path").alias("first")).collect()})
    walked = written(shards.mapInArrow(_walked(skeleton), WALKED), "trie_nodes")

    name = ["splitter", "shared"]
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    shares = walked.where("size IS NOT NULL").groupBy(*name).agg(F.min("conv_id").alias("conv_id"), F.max("size").alias("size"), *sums)
    ends = walked.where("ids IS NOT NULL").repartition(*name).sortWithinPartitions(*name, "shard", "part").select(*name, "ids")
    digests = {(r["splitter"], r["shared"]): r["digest"] for r in ends.mapInArrow(_digests, "splitter int, shared int, digest string").collect()}
    rows = completed(skeleton, shares.collect(), digests)
    trunk = spark.createDataFrame(rows, WALKED.partition(", shard")[0])

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    above = trunk.select(F.col("splitter").alias("_splitter"), F.col("shared").alias("_shared"), F.col("conv_id").alias("_conv"))
    finished = join_small(
        walked.where("shard IS NULL"), above, (F.col("splitter") == F.col("_splitter")) & (F.col("shared") == F.col("_shared"))
    ).withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_conv"))
    return finished.select(*columns).unionByName(trunk.select(*columns))
