"""Exact similarity join of documents by the Jaccard similarity of their word n-grams.

The universe of n-grams is partitioned by hash into segments.  Two similar
sets differ in few n-grams, and by the pigeonhole principle agree on more
segments than a set leaves out, so similar sets share a signature:

* Larger sets sign their ``d + 1`` fullest segments, where ``d`` is the
  largest difference that two similar sets of their size band may have.  Any
  two similar sets sign a common segment, as both rank segments alike.
* Small sets have too few n-grams for that.  They sign fewer segments, each
  with its one-deletion neighbourhood, and match where a segment differs by
  one n-gram at most.

Which way a size band takes, and into how many segments it is cut, follows
from the estimated cost of its signatures and of chance matches.

Sets that share a signature are compared exactly: first each with the set of
its group that shares most signatures with others, then only those that are
not connected yet.  N-grams and whole sets are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import exp

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.batches import release_memory, text_slices, words_of
from candela.llm.components import components
from candela.llm.ngrams import spread
from candela.runtime import ship_package
from candela.sources.sinks import checkpointed

ODD = np.uint64(0x9E3779B97F4A7C15)
#: Bits of the sketches that rule out pairs of sets without fetching them.
SKETCH_BITS = 2048
#: Sets of one signature compared at a time where they are not yet connected.
BLOCK_SETS = 500
#: Groups with more than this share (one in so many) of all documents are named by broadcast.
LARGE_GROUPS = 10_000
#: Wanted documents up to which their ids are sent to all executors instead of shuffling texts.
SENT_IDS = 500_000


def _mix(code: np.ndarray) -> np.ndarray:
    code = (code ^ code >> np.uint64(32)) * ODD
    code = (code ^ code >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return code ^ code >> np.uint64(32)


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word n-grams of every text as ``(starts, codes)``, sorted within a text.

    ASCII capitals count as small letters.  A text of fewer words has all its
    words as one n-gram; one without words has none.
    """
    starts, codes, names = words_of(pc.ascii_lower(texts))
    if not len(codes):
        return np.zeros(len(texts) + 1, np.int64), np.zeros(0, np.uint64)
    hashes = pd.util.hash_array(np.array(names.to_pylist(), object), categorize=False)[codes]
    sizes = np.diff(starts)
    doc = np.repeat(np.arange(len(texts)), sizes)
    left = starts[1:][doc] - np.arange(len(codes))
    first = np.flatnonzero((left >= words) | (left == sizes[doc]))
    code = np.zeros(len(first), np.uint64)
    for k in range(words):
        inside = left[first] > k
        code = np.where(inside, _mix(code + hashes[np.minimum(first + k, len(codes) - 1)] + np.uint64(1)), code)
    order = np.lexsort((code, doc[first]))
    doc, code = doc[first][order], code[order]
    new = np.append(True, (doc[1:] != doc[:-1]) | (code[1:] != code[:-1]))
    return np.searchsorted(doc[new], np.arange(len(texts) + 1)), code[new]


def set_ids(starts: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """A 64-bit identity of every set."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_mix(codes), dtype=np.uint64)))
    return _mix(sums[starts[1:]] - sums[starts[:-1]] + np.diff(starts).astype(np.uint64)).view(np.int64)


@dataclass(frozen=True)
class Band:
    """Sets of ``low`` to ``high`` n-grams, and how they and larger partners are signed."""

    low: int
    high: int
    segments: int
    signed: int  # segments that a set signs
    deletions: bool


@lru_cache(8)
def size_bands(percent: int, largest: int, documents: int) -> list[Band]:
    """Bands such that the larger of two similar sets is in the smaller one's band or the next.

    Bands in which only equal sets are similar sign nothing.
    """
    bands, low = [], 1
    while low <= largest:
        high = low * 100 // percent
        most = (high + high * 100 // percent) * (100 - percent) // (100 + percent)  # n-grams in which similar sets differ
        best = (float("inf"), 0, 0, False)
        if most:
            by_deletion = most // 2 + 1
            best = (high + by_deletion, by_deletion, by_deletion, True)
            for more in (1.0, 1.1, 1.25, 1.5):
                segments = int((most + 1) * more)
                mean, spare = low / segments, segments - most - 1
                empty, single = segments * exp(-mean), segments * mean * exp(-mean)
                chance = max(0.0, empty - spare) * documents / 100 + max(0.0, empty + single - spare) * documents / 1e5
                best = min(best, (most + 1 + chance, segments, most + 1, False))
        bands.append(Band(low, high, *best[1:]))
        low = high + 1
    return bands


def signatures(starts: np.ndarray, codes: np.ndarray, percent: int, documents: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of set number and signature; every set signs for its own band and for the one below."""
    sizes = np.diff(starts)
    bands = size_bands(percent, 1 << int(sizes.max(initial=1)).bit_length(), documents)
    band = np.searchsorted([b.low for b in bands], sizes, side="right") - 1
    segments, signed = (np.array([getattr(b, n) for b in bands]) for n in ("segments", "signed"))
    deletions = np.array([b.deletions for b in bands])
    owners, found = [], []
    mixed = _mix(codes)
    for below in (0, 1):
        own = band - below
        use = np.flatnonzero((own >= 0) & (sizes > 0) & (segments[own] > 0))
        row, at = spread(use, starts, np.arange(len(codes)))
        cuts = segments[own[use]]
        base = np.concatenate(([0], np.cumsum(cuts)))
        segment = base[row] + (codes[at] % cuts[row].astype(np.uint64)).astype(np.int64)
        filled = np.bincount(segment, minlength=base[-1])
        total = np.zeros(base[-1], np.uint64)
        np.add.at(total, segment, mixed[at])
        of = np.repeat(np.arange(len(use)), cuts)
        place = (own[use][of] * 1_000_003 + np.arange(base[-1]) - base[of]).astype(np.uint64)
        # rank segments by content alone, so that two sets rank an equal segment alike
        whole = _mix(total + _mix(place))
        order = np.lexsort((whole, -filled, of))
        chosen = order[np.arange(len(order)) - base[of] < signed[own[use]][of]]
        owners.append(use[of[chosen]]), found.append(whole[chosen])
        less = np.flatnonzero(deletions[own[use]][row])
        owners.append(use[row[less]])
        found.append(_mix(total[segment[less]] - mixed[at[less]] + _mix(place[segment[less]])))
    return np.concatenate(owners), np.concatenate(found).view(np.int64)


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by ``sig`` and ``node``, the distinct ones whose signature has several nodes."""
    sig, node, joined = np.zeros(0, np.int64), np.zeros(0, np.int64), False
    for batch in batches:
        sig = np.concatenate((sig, batch.column("sig").to_numpy()))
        node = np.concatenate((node, batch.column("node").to_numpy()))
        if not len(sig):
            continue
        new = np.append(True, (sig[1:] != sig[:-1]) | (node[1:] != node[:-1]))
        sig, node = sig[new], node[new]
        same = sig[1:] == sig[:-1]
        after = np.append(joined, same)
        keep = after | np.append(same, False)
        keep[-1] = False
        yield pa.RecordBatch.from_arrays([pa.array(sig[keep]), pa.array(node[keep])], names=["sig", "node"])
        sig, node, joined = sig[-1:], node[-1:], bool(after[-1])
    if joined:
        yield pa.RecordBatch.from_arrays([pa.array(sig), pa.array(node)], names=["sig", "node"])


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a`` and ``b`` whose sets are similar enough."""
    one = sets.select(F.col("node").alias("a"), F.col("grams").alias("grams_a"))
    two = sets.select(F.col("node").alias("b"), F.col("grams").alias("grams_b"))
    common = F.size(F.array_intersect("grams_a", "grams_b"))
    return (
        pairs.join(one, "a").join(two, "b")
        .select("a", "b", common.alias("common"), (F.size("grams_a") + F.size("grams_b")).alias("both"))
        .filter(100 * F.col("common") >= percent * (F.col("both") - F.col("common"))).select("a", "b")
    )


def _close_pairs(percent: int):
    """Pairs of unconnected sets in two blocks whose sketches do not rule them out.

    A sketch keeps the parity of n-grams by hash.  Each n-gram in only one of
    two sets flips one bit, so sketches never differ in more bits than sets in n-grams.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                (nodes_a, parts_a, size_a, bits_a), (nodes_b, parts_b, size_b, bits_b) = (
                    (
                        *(v.field(n).to_numpy() for n in ("node", "component", "n")),
                        np.frombuffer(b"".join(v.field("sketch").to_pylist()), np.uint64).reshape(len(v), -1),
                    )
                    for v in (batch.column(side)[i].values for side in ("left", "right"))
                )
                for k in range(len(nodes_a)):
                    most = (size_a[k] + size_b) * (100 - percent) // (100 + percent)
                    apart = np.bitwise_count(bits_a[k] ^ bits_b).sum(1, dtype=np.int64)
                    close = (apart <= most) & (parts_a[k] != parts_b) & (nodes_a[k] != nodes_b)
                    if close.any():
                        other = nodes_b[close]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.minimum(nodes_a[k], other)), pa.array(np.maximum(nodes_a[k], other))], names=["a", "b"]
                        )

    return run


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grams = batch.column("grams")
        starts = grams.offsets.to_numpy().astype(np.int64) - grams.offsets[0].as_py()
        row = np.repeat(np.arange(len(grams)), np.diff(starts))
        bit = (_mix(grams.flatten().to_numpy().view(np.uint64)) % np.uint64(SKETCH_BITS)).astype(np.int64)
        odd = np.bincount(row * SKETCH_BITS + bit, minlength=len(grams) * SKETCH_BITS) % 2
        packed = np.packbits(odd.astype(bool).reshape(len(grams), SKETCH_BITS), axis=1)
        yield pa.RecordBatch.from_arrays(
            [batch.column("node"), pa.array(np.diff(starts)), pa.array([p.tobytes() for p in packed], pa.binary())], names=["node", "n", "sketch"]
        )


def join_similar(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` hundredths.

    Returns one row per document: ``key``, ``n_shingles`` (distinct n-grams of
    ``words`` words) and ``component_id``, the smallest key reachable by links.
    Null and empty texts, and texts without words, have no n-grams and link
    with nothing.  ``key`` is an integer; every row of a repeated key is grouped by its own text.
    ``text_hash`` tells such rows apart, and ``component_text_hash`` is the one of the row that
    ``component_id`` stands for: of several the smallest.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                starts, codes = shingle_sets(part.column("text"), words)
                columns = [part.column("key"), part.column("text_hash"), pa.array(np.diff(starts)), pa.array(set_ids(starts, codes))]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "text_hash", "n", "node"])
            release_memory()

    hashed = texts.withColumn("text_hash", F.xxhash64("text"))
    described = checkpointed(hashed.mapInArrow(describe, "key long, text_hash long, n long, node long"))
    documents = described.count()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.int64)
        for batch in batches:
            for part in text_slices(batch, "text"):
                starts, codes = shingle_sets(part.column("text"), words)
                nodes = set_ids(starts, codes)
                owner, sig = signatures(starts, codes, percent, documents)
                own, first = np.unique(nodes, return_index=True)
                fresh = np.zeros(len(nodes), bool)  # copies sign once in a task
                fresh[first[~np.isin(own, seen)]] = True
                seen = np.union1d(seen, own)
                use = fresh[owner]
                yield pa.RecordBatch.from_arrays([pa.array(sig[use]), pa.array(nodes[owner[use]])], names=["sig", "node"])
            release_memory()

    signed = texts.mapInArrow(sign, "sig long, node long").repartition("sig").sortWithinPartitions("sig", "node")
    members = checkpointed(signed.mapInArrow(_repeated, "sig long, node long"))

    # whole sets of those that share a signature, from one document each
    first_of = described.groupBy("node").agg(F.min("key").alias("key"))
    wanted = checkpointed(first_of.join(members.select("node").distinct(), "node", "left_semi"))
    few = wanted.count() <= SENT_IDS
    chosen = texts.join(F.broadcast(wanted) if few else wanted, "key")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                starts, codes = shingle_sets(part.column("text"), words)
                grams = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(codes.view(np.int64)))
                own = pc.equal(part.column("node"), pa.array(set_ids(starts, codes)))  # another text may have the same key
                yield pa.RecordBatch.from_arrays([part.column("node"), grams], names=["node", "grams"]).filter(own)
            release_memory()

    sets = checkpointed(chosen.select("node", "text").mapInArrow(gather, "node long, grams array<long>").dropDuplicates(["node"]))

    # the set that shares most signatures is closest to the middle of a family of copies
    shared = members.join(members.groupBy("sig").agg(F.count(F.lit(1)).alias("n")), "sig")
    degree = shared.groupBy("node").agg(F.sum("n").alias("degree"))
    middles = members.join(degree, "node").groupBy("sig").agg(F.max_by("node", F.struct("degree", "node")).alias("middle"))
    pairs = members.join(middles, "sig").filter("node <> middle").select(
        F.least("node", "middle").alias("a"), F.greatest("node", "middle").alias("b")
    ).distinct()
    links = checkpointed(_verified(pairs, sets, percent))
    labels = components(links)

    # signatures whose sets are not all connected: compare what is left, block by block
    labelled = members.join(labels, "node", "left").select("sig", "node", F.coalesce("component", "node").alias("component"))
    open_sigs = labelled.groupBy("sig").agg(
        F.count(F.lit(1)).alias("n_sets"), F.min("component").alias("least"), F.max("component").alias("most")
    ).filter("least <> most and n_sets > 2").select("sig", "n_sets")
    sketched = sets.mapInArrow(_sketches, "node long, n long, sketch binary")
    rest = labelled.join(open_sigs, "sig").join(sketched, "node")
    blocks = rest.withColumn("block", F.pmod(F.xxhash64("node"), F.ceil(F.col("n_sets") / BLOCK_SETS))).groupBy("sig", "block").agg(
        F.sort_array(F.collect_list(F.struct("node", "component", "n", "sketch"))).alias("sets")
    )
    # many signatures have the same sets
    blocks = checkpointed(blocks)
    left = blocks.select("sig", F.col("block").alias("i"), F.col("sets").alias("left"))
    right = blocks.select("sig", F.col("block").alias("j"), F.col("sets").alias("right"))
    close = left.join(right, "sig").filter("i <= j").select("left", "right").mapInArrow(_close_pairs(percent), "a long, b long").distinct()
    late = checkpointed(_verified(close, sets, percent))
    if not late.isEmpty():
        labels = components(links.union(late))

    grouped = described.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    # Groups of more than one in LARGE_GROUPS documents are fewer than that, so their
    # names go to every executor; no task of the join below gets a whole large group.
    groups = grouped.filter("n > 0").groupBy("component").agg(F.min(F.struct("key", "text_hash")).alias("smallest"), F.count(F.lit(1)).alias("n_docs"))
    groups = checkpointed(groups)
    large = groups.filter(F.col("n_docs") * LARGE_GROUPS > documents).select("component", F.col("smallest").alias("of_large"))
    named = grouped.join(F.broadcast(large), "component", "left")
    open_name = F.when((F.col("n") > 0) & F.col("of_large").isNull(), F.col("component")).otherwise(F.xxhash64("key", F.lit("named")))
    named = named.select("key", "text_hash", "n", "of_large", open_name.alias("component")).join(groups.select("component", "smallest"), "component", "left")
    first = F.when(F.col("n") > 0, F.coalesce("of_large", "smallest")).otherwise(F.struct("key", "text_hash"))
    return named.select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), first["key"].alias("component_id"),
        "text_hash", first["text_hash"].alias("component_text_hash"),
    )
