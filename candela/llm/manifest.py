"""Merkle manifest of a table: one root over all rows, and for every row the proof that it is part of it.

Digests travel by time-forward processing.  Every node of a tree has a label,
its level and place, and children send their digests to their parent's label.
The queue that delivers messages in label order is external: between blocks of
``1 << BLOCK_LEVELS`` consecutive nodes it is Spark's sorted shuffle, which
spills to disk, and inside a block a heap.  A sweep in reverse order then sends
every child the part of its proof that its ancestors share.  A billion rows
need three shuffles up and three down, whatever the sizes of the groups.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.runtime import ship_package
from candela.sources.sinks import checkpointed

#: Levels of a tree that one task builds: a block holds 4096 nodes.
BLOCK_LEVELS = 12
#: Place of the other child in a pair: before, after, or none (an odd node at the end of its level).
BEFORE, AFTER, NONE = "<", ">", "-"
DIGEST = 64


def record_digest(*values: Column) -> Column:
    """SHA-256 (lowercase hex) of values that cannot run into each other: ``-`` for null, else byte count, colon, value."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@dataclass
class Node:
    """Digests that a node's children sent, in order, and the children's places."""

    label: tuple[int, int]
    children: list[tuple[int, str]] = field(default_factory=list)


def send_up(digests: list[str], levels: int) -> tuple[str, list[Node]]:
    """The digest ``levels`` above consecutive nodes, and all nodes between in label order."""
    queue = [(1, place >> 1, place, d) for place, d in enumerate(digests)]  # in order, so it is a heap
    nodes: list[Node] = []
    own = digests[0]
    while levels and queue:
        level, place = queue[0][:2]
        node = Node((level, place))
        while queue and queue[0][:2] == node.label:
            node.children.append(heapq.heappop(queue)[2:])
        nodes.append(node)
        own = digest("".join(d for _, d in node.children))
        if level < levels:
            heapq.heappush(queue, (level + 1, place >> 1, place, own))
    return own, nodes


def send_down(n: int, levels: int, nodes: list[Node], above: tuple[str, str]) -> list[tuple[str, str]]:
    """For each of the ``n`` lowest nodes the digests beside its way to the root, nearest first, and their sides."""
    proofs = {(levels, 0): above}
    for node in reversed(nodes):
        beside, sides = proofs.pop(node.label)
        level = node.label[0] - 1
        for place, _ in node.children:
            other = next((d for p, d in node.children if p != place), "")
            side = NONE if not other else BEFORE if place & 1 else AFTER
            proofs[level, place] = (other + beside, side + sides)
    return [proofs[0, place] for place in range(n)]


def fold(own: str, beside: str, sides: str) -> str:
    """The root that a digest leads to with the digests beside its way."""
    at = 0
    for side in sides:
        other = "" if side == NONE else beside[at : at + DIGEST]
        at += len(other)
        own = digest(other + own if side == BEFORE else own + other)
    return own


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Rows with ``at``, their place in ``group`` from 0, and ``n_rows``, the size of the group.

    Rows are sorted over all partitions, so a group may hold all of them.
    """
    placed = checkpointed(rows.repartitionByRange(group, *order)).withColumn("part", F.spark_partition_id())
    counts = placed.groupBy(group, "part").agg(F.count(F.lit(1)).alias("n"))
    parts = Window.partitionBy(group)
    before = F.coalesce(F.sum("n").over(parts.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = counts.select(group, "part", before.alias("before"), F.sum("n").over(parts).alias("n_rows"))
    inside = F.row_number().over(Window.partitionBy(group, "part").orderBy(*order)) - 1
    return placed.withColumn("inside", inside).join(starts, [group, "part"]).withColumn("at", F.col("before") + F.col("inside")).drop("part", "before", "inside")


def height(n: Column) -> Column:
    """Levels above ``n`` nodes until one is left."""
    return F.when(n <= 1, 0).otherwise(F.length(F.bin(n - 1))).cast("int")


NODE = "struct<at:long,digest:string,key:long,claim:string>"


def climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of every round, lowest first, and the roots: ``tree`` and ``digest``.

    ``nodes`` has ``tree``, ``at``, ``height``, ``digest``, and ``key`` and ``claim``, which only come back down.
    """
    rounds = []
    while True:
        block = F.shiftright("at", BLOCK_LEVELS).alias("block")
        packed = F.sort_array(F.collect_list(F.struct("at", "digest", "key", "claim").cast(NODE)))
        rounds.append(checkpointed(nodes.groupBy("tree", "height", block).agg(packed.alias("nodes"))))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                heights = batch.column("height").to_pylist()
                tops = [send_up(batch.column("nodes")[i].values.field("digest").to_pylist(), min(h, BLOCK_LEVELS))[0] for i, h in enumerate(heights)]
                left = [max(0, h - BLOCK_LEVELS) for h in heights]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("tree"), batch.column("block"), pa.array(left, pa.int32()), pa.array(tops, pa.string())],
                    names=["tree", "at", "height", "digest"],
                )

        above = checkpointed(rounds[-1].mapInArrow(run, "tree string, at long, height int, digest string"))
        if above.filter("height > 0").isEmpty():
            return rounds, above.select("tree", "digest")
        nodes = above.withColumns({"key": F.lit(None).cast("long"), "claim": F.lit(None).cast("string")})


PROOF = "tree string, at long, digest string, key long, claim string, beside string, sides string"


def descend(rounds: list[DataFrame], proofs: DataFrame, proven: bool = False) -> DataFrame:
    """Proofs of the lowest nodes, from those of the roots (``tree``, ``beside`` and ``sides``).

    With ``proven``, ``beside`` is the SHA-256 of the digests and ``sides`` the root that ``claim`` leads to.
    """
    proofs = proofs.select("tree", F.lit(0).cast("long").alias("at"), "beside", "sides")
    for number, blocks in reversed(list(enumerate(rounds))):
        last = proven and number == 0

        def run(batches: Iterator[pa.RecordBatch], last: bool = last) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    of = {name: batch.column(name)[i] for name in batch.schema.names}
                    rows, levels = of["nodes"].values, min(of["height"].as_py(), BLOCK_LEVELS)
                    _, nodes = send_up(rows.field("digest").to_pylist(), levels)
                    found = send_down(len(rows), levels, nodes, (of["beside"].as_py(), of["sides"].as_py()))
                    if last:
                        found = [(digest(b), fold(c, b, s)) for c, (b, s) in zip(rows.field("claim").to_pylist(), found)]
                    beside, sides = (pa.array(column, pa.string()) for column in zip(*found))
                    tree = pa.array([of["tree"].as_py()] * len(rows), pa.string())
                    columns = [tree, *[rows.field(n) for n in ("at", "digest", "key", "claim")], beside, sides]
                    yield pa.RecordBatch.from_arrays(columns, names=["tree", "at", "digest", "key", "claim", "beside", "sides"])

        met = blocks.join(proofs, (blocks["tree"] == proofs["tree"]) & (blocks["block"] == proofs["at"])).select(blocks["tree"], "height", "nodes", "beside", "sides")
        proofs = met.mapInArrow(run, PROOF)
    return proofs


def merkle_manifest(rows: DataFrame, group: str, key: str, leaf: Column, claim: Column) -> DataFrame:
    """One row per input row: ``key``, ``leaf``, ``subroot``, ``root``, ``proof_sha256``, ``folded_root`` and ``verified``.

    Leaves of one ``group`` (a string, null first) ascend by the integer ``key``
    and, where keys repeat, by digest.  Every two consecutive nodes become the
    digest of their digests, a last odd one that of its own, until one is left
    as the group's subroot; subroots make the root in the same way.
    ``claim`` is the digest that is checked: ``folded_root`` is what it leads to
    with the digests beside the leaf's way, and equals the root only for an
    unchanged row.  An empty table has an empty manifest.
    """
    ship_package(rows.sparkSession)
    tree = F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit(""))  # null before any text
    leaves = rows.select(tree.alias("tree"), F.col(key).cast("long").alias("key"), leaf.alias("digest"), claim.alias("claim"))
    leaves = numbered(leaves, "tree", ["key", "digest"]).withColumn("height", height(F.col("n_rows")))
    rounds, subroots = climb(leaves)
    tops = numbered(subroots.select(F.lit("").alias("all"), "tree", "digest"), "all", ["tree"])
    tops = tops.select(
        F.col("all").alias("tree"), "at", height(F.col("n_rows")).alias("height"), "digest", F.lit(None).cast("long").alias("key"), F.col("tree").alias("claim")
    )
    top_rounds, top = climb(tops)
    start = top.select("tree", F.lit("").alias("beside"), F.lit("").alias("sides"))
    groups = checkpointed(descend(top_rounds, start).select(F.col("claim").alias("tree"), F.col("digest").alias("subroot"), "beside", "sides"))
    root = top.select(F.col("digest").alias("root"))
    proven = descend(rounds, groups, proven=True)
    named = proven.join(groups.select("tree", "subroot"), "tree").join(F.broadcast(root))  # one row
    return named.select(
        F.col("key").alias(key), F.col("digest").alias("leaf"), "subroot", "root", F.col("beside").alias("proof_sha256"),
        F.col("sides").alias("folded_root"), (F.col("sides") == F.col("root")).alias("verified"),
    )
