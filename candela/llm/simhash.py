"""Near-duplicates by SimHash fingerprints, found through an index of their bytes.

Fingerprints that differ in few bits agree in most of their eight bytes.  The
index lists fingerprints by the bytes at several positions.  Within a list
every pair's shared positional bytes are tallied, pairs with fewer than the
bits allow are dropped, and the rest are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.llm.batches import release_memory
from candela.llm.components import components
from candela.runtime import ship_package
from candela.sources.sinks import checkpointed

BYTES = 8
#: Hashes whose bits are counted at a time.
CHUNK = 1 << 18
#: Fingerprints of one list that are compared with each other directly; longer lists are cut by further bytes.
DIRECT = 512
#: Fingerprints with more than this share (one in so many) of all documents are named by broadcast.
LARGE_GROUPS = 10_000


def lower_words(text: Column) -> Column:
    """Words between U+0020 and U+0009 to U+000D, with only A to Z lower-cased; one empty word if there are none."""
    small = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.split(F.regexp_replace(small, r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", ""), r"[\x20\x09-\x0D]+")


def shingle_hashes(parts: Column, words: int) -> Column:
    """XXH64 (seed 42) of every run of ``words`` words, repeats included; of the whole sequence if it is shorter."""
    runs = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(parts) - (words - 1)))
    hashes = F.transform(runs, lambda i: F.xxhash64(F.concat_ws(" ", F.slice(parts, i, words))))
    return F.when(parts[0] == "", F.array().cast("array<bigint>")).otherwise(hashes)


def majority_bits(hashes: pa.ListArray) -> np.ndarray:
    """One unsigned integer per list: each bit is 1 if it is set in over half of the list's values."""
    starts = hashes.offsets.to_numpy().astype(np.int64)
    values = hashes.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    starts = starts - starts[0]
    sizes = np.diff(starts)
    ones = np.zeros((len(sizes), 64), np.int64)
    for lo in range(0, len(values), CHUNK):
        hi = min(lo + CHUNK, len(values))
        rows = np.flatnonzero((starts[1:] > lo) & (starts[:-1] < hi) & (sizes > 0))
        bits = np.unpackbits(values[lo:hi].view(np.uint8).reshape(-1, BYTES), axis=1, bitorder="little")
        ones[rows] += np.add.reduceat(bits, np.maximum(starts[rows], lo) - lo, axis=0, dtype=np.int32)
    return np.packbits(2 * ones > sizes[:, None], axis=1, bitorder="little").view(np.uint64).reshape(-1)


def fingerprints(docs: DataFrame, words: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``fingerprint`` (64 bits as a long) of every whole text; 0 for null, empty and wordless ones."""
    ship_package(docs.sparkSession)
    split = docs.select(F.col(key).alias("key"), lower_words(F.col(text)).alias("words"))
    hashed = split.select("key", shingle_hashes(F.col("words"), words).alias("hashes"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = majority_bits(batch.column("hashes")).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(bits)], names=["key", "fingerprint"])
            release_memory()

    return hashed.mapInArrow(run, hashed.select("key").schema.add("fingerprint", "long"))


def position_sets(bits: int) -> list[tuple[int, ...]]:
    """Sets of byte positions such that fingerprints differing in ``bits`` bits share all bytes of one of them.

    The positions are dealt into ``bits + 2`` groups.  At least two groups hold
    no differing bit, so every two groups make a set.
    """
    groups = [range(i, BYTES, bits + 2) for i in range(bits + 2)]
    return [tuple(sorted({*a, *b})) for a, b in combinations(groups, 2)]


def close_pairs(values: np.ndarray, bits: int, rest: tuple[int, ...], apart: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of ``values`` that differ in at most ``bits`` bits, where all share the bytes at positions outside ``rest``.

    At most ``apart`` of the bytes at ``rest`` may differ.  A long list is cut
    by the first byte that a pair shares: it is one of the next ``apart + 1``.
    """
    if len(values) > DIRECT and len(rest) > apart:
        for i, position in enumerate(rest[: apart + 1]):
            own = values.view(np.uint8).reshape(-1, BYTES)[:, position]
            order = np.argsort(own, kind="stable")
            for part in np.split(values[order], np.flatnonzero(np.diff(own[order])) + 1):
                if len(part) > 1:
                    yield from close_pairs(part, bits, rest[i + 1 :], apart - i)
        return
    for lo in range(0, len(values), DIRECT):
        block = values[lo : lo + DIRECT]
        for at in range(lo, len(values), DIRECT):
            differ = block[:, None] ^ values[None, at : at + DIRECT]
            shared = (differ.view(np.uint8).reshape(*differ.shape, BYTES) == 0).sum(2, dtype=np.uint8)
            a, b = np.nonzero(shared >= BYTES - bits)
            near = (np.bitwise_count(differ[a, b]) <= bits) & (lo + a < at + b)
            yield block[a[near]], values[at + b[near]]


def fingerprint_links(found: DataFrame, bits: int) -> DataFrame:
    """Pairs ``a`` and ``b`` of distinct fingerprints that differ in at most ``bits`` bits."""
    sets = position_sets(bits)
    masks = [sum(255 << (8 * p) for p in chosen) for chosen in sets]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    lists = F.array(*[F.struct(F.lit(i).alias("set"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bytes")) for i, m in enumerate(signed)])
    index = found.select(F.inline(lists), "fingerprint").repartition("set", "bytes").sortWithinPartitions("set", "bytes")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((3, 0), np.int64)
        ended = False
        while not ended:
            batch = next(batches, None)
            ended = batch is None
            if batch is not None:
                held = np.concatenate((held, [c.to_numpy() for c in batch.columns]), axis=1)
            cuts = np.flatnonzero((held[:2, 1:] != held[:2, :-1]).any(0)) + 1
            bounds = np.concatenate(([0], cuts, [held.shape[1]] if ended else [])).astype(np.int64)
            for i in np.flatnonzero(np.diff(bounds) > 1):
                lo, hi = bounds[i : i + 2]
                rest = tuple(p for p in range(BYTES) if p not in sets[held[0, lo]])
                for a, b in close_pairs(held[2, lo:hi].view(np.uint64), bits, rest, bits):
                    if len(a):
                        yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])
            held = held[:, bounds[-1] :].copy()

    return index.mapInArrow(run, "a long, b long").distinct()


def group_by_fingerprint(docs: DataFrame, words: int = 5, bits: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents link where their fingerprints differ in at most ``bits`` bits;
    ``component_id`` is the smallest key reachable by links.  Null and empty
    texts have fingerprint zero and link like any other.  A null key is never
    the smallest of a group that has others; repeated rows are grouped like
    different documents.
    """
    of_docs = checkpointed(fingerprints(docs, words, key, text))
    found = checkpointed(of_docs.groupBy("fingerprint").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("n")))
    links = checkpointed(fingerprint_links(found, bits))
    labels = components(links).select(F.col("node").alias("fingerprint"), "component")
    labelled = found.join(labels, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    names = checkpointed(labelled.join(smallest, "component").select("fingerprint", "n", "component_id"))
    # Fingerprints with more than one in LARGE_GROUPS documents are fewer than that, so their
    # names go to every executor; their documents are spread over the join below.
    large = names.filter(F.col("n") * LARGE_GROUPS > of_docs.count()).select("fingerprint", F.struct("component_id").alias("of_large"))
    marked = of_docs.join(F.broadcast(large), "fingerprint", "left")
    rare = names.select(F.col("fingerprint").alias("rare"), F.col("component_id").alias("of_rare"))
    sought = F.when(F.col("of_large").isNull(), F.col("fingerprint")).otherwise(F.xxhash64("key"))
    named = marked.withColumn("sought", sought).join(rare, F.col("sought") == F.col("rare"), "left")
    component = F.when(F.col("of_large").isNotNull(), F.col("of_large.component_id")).otherwise(F.col("of_rare"))
    return named.select(F.col("key").alias(key), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), component.alias("component_id"))
