"""Approximate nearest neighbours with an inverted multi-index.

Vectors are cut in two halves, each quantised by a codebook of its own, so a
few hundred centroids give many thousand cells.  A query visits cells in order
of the summed similarity of their two centroids until they hold enough
vectors, and those are ranked by their exact inner product.  A query carries
only the least similarity of the cells that it visits, never a list of them.

The index has the same number of parts whatever its size.  A task holds queries
and lets a part's vectors pass by, so it keeps and returns no more than each
query's best ones, however many vectors there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.runtime import ship_package
from candela.sources.sinks import checkpointed

#: Parts of an index, and queries that a task holds at most, about.
PARTS, MOST_QUERIES = 24, 100_000
#: Scores held at a time.
SCORES = 1 << 20


def codebook(sample: np.ndarray, k: int, rounds: int = 15) -> np.ndarray:
    """``k`` centroids of ``sample`` by Lloyd's algorithm from evenly spaced starting rows."""
    centroids = sample[np.linspace(0, len(sample) - 1, min(k, len(sample))).astype(int)].copy()
    for _ in range(rounds):
        owner = nearest(sample, centroids)
        counts = np.bincount(owner, minlength=len(centroids))
        for d in range(sample.shape[1]):
            sums = np.bincount(owner, weights=sample[:, d], minlength=len(centroids))
            centroids[:, d] = np.where(counts > 0, sums / np.maximum(counts, 1), centroids[:, d])
    return centroids


def nearest(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(1) - 2 * rows @ centroids.T).argmin(1)


def cells_in_order(first: np.ndarray, second: np.ndarray, counts: np.ndarray, wanted: int) -> np.ndarray:
    """Non-empty cells by falling summed similarity until they hold ``wanted`` vectors.

    ``first`` and ``second`` are a query half's similarities to each codebook.
    """
    filled = np.flatnonzero(counts)
    cells = filled[np.argsort(-(first[filled // len(second)] + second[filled % len(second)]), kind="stable")]
    return cells[: np.searchsorted(np.cumsum(counts[cells]), wanted) + 1]


def needed_share(sample: np.ndarray, books: tuple[np.ndarray, np.ndarray], k: int, recall: float, queries: int = 200) -> float:
    """Share of all vectors that queries must visit to meet ``recall`` of their ``k`` nearest, as measured on a sample."""
    half, width = books[0].shape[1], len(books[1])
    cell = nearest(sample[:, :half], books[0]) * width + nearest(sample[:, half:], books[1])
    counts = np.bincount(cell, minlength=len(books[0]) * width)
    needed = []
    for at in np.unique(np.linspace(0, len(sample) - 1, queries).astype(int)):
        own = sample[at]
        score = sample @ own
        score[at] = -np.inf
        near = np.argsort(-score, kind="stable")[: min(k, len(sample) - 1)]
        cells = cells_in_order(books[0] @ own[:half], books[1] @ own[half:], counts, len(sample))
        visited = np.zeros(len(counts))
        visited[cells] = np.cumsum(counts[cells]) / len(sample)
        needed.extend(visited[cell[near]])
    return float(np.quantile(needed, recall)) if needed and recall < 1 else 1.0


def least_of_best(score: np.ndarray, most: int) -> np.ndarray:
    """For every row a finite bound that its ``most`` best finite scores reach, and few others.

    The best scores of separate runs of columns are ``most`` scores or more, so
    the row's own best ones are no worse than those.
    """
    runs, best = 6 * most, score
    bound = np.full(len(score), -np.inf)
    if score.shape[1] >= 2 * runs:
        best = score[:, : score.shape[1] // runs * runs].reshape(len(score), runs, -1).max(2)
    if best.shape[1] > most:
        bound = np.partition(best, -most, axis=1)[:, -most] - 1e-9
    return np.maximum(bound, np.finfo(np.float64).min)


def best_of_each(query: np.ndarray, key: np.ndarray, score: np.ndarray, most: int) -> tuple[np.ndarray, ...]:
    """The rows with every query's ``most`` best scores, and their ranks from 0; ties go to the smaller key."""
    order = np.lexsort((key, -score, query))
    starts = np.flatnonzero(np.diff(query[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
    order, rank = order[rank < most], rank[rank < most]
    return query[order], key[order], score[order], rank


def part_bounds(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last part of every cell: neighbouring cells share a part, and a crowded cell spreads over several."""
    ends = np.cumsum(counts)
    block = -(-int(ends[-1]) // PARTS)
    return (ends - counts) // block, np.maximum(ends - 1, 0) // block


def matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def find_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 20, recall: float = 0.92, sample_rows: int = 20_000,
    key: str = "vec_id", vector: str = "embedding",
) -> DataFrame:
    """The ``k`` nearest rows to every query row, itself excepted, by largest inner product.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller key.  Vectors that are null, zero, of unusual length or hold
    null or non-finite components take no part.  The codebooks are fitted on
    about ``sample_rows`` vectors chosen by hash; every vector is indexed.
    The number of cells grows with the square root of that of the vectors.  A
    query visits cells until they hold the share of all vectors that gave
    ``recall`` within the sample: about half among vectors without any
    clusters, far less where there are some, and all with a ``recall`` of 1.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    whole = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    given = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("asks"))
    valid = given.filter(F.col("v").isNotNull() & whole & F.col("id").isNotNull())
    usual = valid.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size, total = (usual["size"], usual["count"]) if usual else (0, 0)
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if total < 2:
        return empty
    # Copies of a vector tie, so only the k + 1 smallest keys among them can be results.
    copies = Window.partitionBy("v")
    valid = checkpointed(valid.filter(F.size("v") == size).distinct())
    indexed = valid.withColumn("n", F.row_number().over(copies.orderBy("id"))).filter(F.col("n") <= k + 1).select("id", "v")
    asked = valid.filter("asks").groupBy("v").agg(F.min("id").alias("asker"))

    share = int((1 << 30) * min(1.0, sample_rows / total))
    sample = np.array([r["v"] for r in valid.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < share).orderBy("id").select("v").collect()])
    if not len(sample):
        sample = np.array([valid.first()["v"]])
    half = size // 2
    most = max(2, round(3 * total**0.25))
    books = codebook(sample[:, :half], most), codebook(sample[:, half:], most)
    width = len(books[1])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = matrix(batch.column("v"))
                cell = nearest(rows[:, :half], books[0]) * width + nearest(rows[:, half:], books[1])
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell)], names=["id", "v", "cell"])

    index = checkpointed(indexed.mapInArrow(assign, "id long, v array<double>, cell long"))
    held = index.groupBy("cell").count().collect()  # at most one row per cell
    counts = np.zeros(len(books[0]) * width, np.int64)
    counts[[r["cell"] for r in held]] = [r["count"] for r in held]
    wanted = max(k + 1, int(np.ceil(needed_share(sample, books, k, recall) * counts.sum())))
    first, last = part_bounds(counts)
    groups = -(-valid.filter("asks").count() // MOST_QUERIES) or 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, deal = batch.column("cell").to_numpy(), batch.column("deal").to_numpy()
            part = first[cell] + deal % (last[cell] - first[cell] + 1)
            yield pa.RecordBatch.from_arrays([pa.array(part), *batch.columns[:3]], names=["part", "id", "v", "cell"])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows, parts, least = matrix(batch.column("v")), [], []
                for a, b in zip(rows[:, :half] @ books[0].T, rows[:, half:] @ books[1].T):
                    cells = cells_in_order(a, b, counts, wanted)
                    wide = cells[last[cells] > first[cells] + 1]
                    parts.append(np.unique(np.concatenate((first[cells], last[cells], *(np.arange(first[c], last[c]) for c in wide)))))
                    # a little less, as sums may be rounded otherwise where they are compared
                    least.append(a[cells[-1] // width] + b[cells[-1] % width] - 1e-12 * (np.abs(a).max() + np.abs(b).max()))
                lists = pa.array(parts, pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([batch.column("asker"), batch.column("v"), pa.array(least), lists], names=["id", "v", "least", "parts"])

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
        for batch in batches:
            numbers, asks = batch.column("part").to_numpy(), batch.column("least").is_valid().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((numbers[1:] != numbers[:-1]) | (asks[1:] != asks[:-1])) + 1
            for lo, hi in zip([0, *cuts], [*cuts, batch.num_rows]):
                if lo < hi:
                    yield numbers[lo], asks[lo], batch.slice(lo, hi - lo)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, part in groupby(runs(batches), itemgetter(0)):
            asking, best = [], None
            for _, asks, run in part:
                ids, rows = run.column("id").to_numpy(), matrix(run.column("v"))
                if asks:
                    asking.append((ids, rows, run.column("least").to_numpy()))
                    continue
                if not asking:
                    continue
                if best is None:
                    askers, asked_rows, least = (np.concatenate(c) for c in zip(*asking))
                    best, bound = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)), np.full(len(askers), -np.inf)
                cells, of = np.unique(run.column("cell").to_numpy(), return_inverse=True)
                met, step = [best], max(1, SCORES // len(ids))
                for at in range(0, len(askers), step):
                    queries = asked_rows[at : at + step]
                    near = (queries[:, :half] @ books[0].T)[:, cells // width] + (queries[:, half:] @ books[1].T)[:, cells % width]
                    score = queries @ rows.T
                    score[(near < least[at : at + step, None])[:, of]] = -np.inf
                    enough = np.maximum(least_of_best(score, k + 1), bound[at : at + step])
                    query, found = np.divmod(np.flatnonzero(score >= enough[:, None]), len(ids))
                    exact = np.zeros(len(found))
                    for d in range(size):  # one order of summing everywhere, so that copies tie exactly
                        exact += queries[query, d] * rows[found, d]
                    met.append(best_of_each(at + query, ids[found], exact, k + 1)[:3])
                *best, nth = best_of_each(*(np.concatenate(c) for c in zip(*met)), k + 1)
                full = nth == k
                bound[best[0][full]] = best[2][full] - 1e-9
            if best is not None:
                yield pa.RecordBatch.from_arrays([pa.array(askers[best[0]]), *map(pa.array, best[1:])], names=["asker", "vec_id", "score"])

    # in every part the queries that visit it come first, then its vectors, which meet each group of queries
    dealt = index.withColumn("deal", F.pmod(F.xxhash64("id"), F.lit(1 << 20))).mapInArrow(place, "part long, id long, v array<double>, cell long")
    dealt = dealt.withColumn("least", F.lit(None).cast("double")).withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    probes = asked.select("asker", "v").mapInArrow(visit, "id long, v array<double>, least double, parts array<long>")
    asking = probes.select(F.explode("parts").alias("part"), "id", "v", F.lit(None).cast("long").alias("cell"), "least")
    met = dealt.union(asking.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")))
    met = met.withColumn("part", F.col("part") * groups + F.col("group")).drop("group")
    met = met.repartition("part").sortWithinPartitions("part", F.col("least").isNull())

    best = Window.partitionBy("asker").orderBy(F.desc("score"), "vec_id")
    found = met.mapInArrow(rank, "asker long, vec_id long, score double")
    found = found.withColumn("n", F.row_number().over(best)).filter(F.col("n") <= k + 1).drop("n")
    # every query with the same vector has these neighbours, but for itself
    same = valid.filter("asks").join(asked, "v").select("asker", F.col("id").alias("query_id"))
    own = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = same.join(found, "asker").filter("query_id <> vec_id").withColumn("rank", F.row_number().over(own))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
