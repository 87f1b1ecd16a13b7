"""Language identification by nearest centroid.

A text becomes a vector of hashed character n-grams, weighted by TF-IDF and
scaled to length one.  Each language has several centroids, found by
clustering, so that different kinds of text in one language need not share a
mean.  The language of the most similar centroid (by cosine) wins; a text less
similar to it than nearly all of its training texts is marked as far.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.llm.batches import add_text_columns, buffer_of
from candela.runtime import ship_package
from candela.sources.sinks import checkpointed

BUCKETS = 4096
UNDETERMINED = "und"
#: Texts turned into dense vectors at a time.
ROWS = 512
#: ASCII and Latin-1 characters that are no letters count as spaces.
_LETTER = np.array([c if chr(c).isalpha() else 32 for c in range(256)], np.uint32)


def ngram_counts(texts: pa.Array) -> np.ndarray:
    """One row per text: counts of its character n-grams of one to three letters by bucket."""
    ends, data = buffer_of(pc.binary_join_element_wise("", pc.utf8_lower(pc.fill_null(texts, "")), "", " "))
    points = np.frombuffer(data[ends[0] : ends[-1]].tobytes().decode().encode("utf-32-le"), "<u4")
    points = np.where(points < 256, _LETTER[np.minimum(points, 255)], points)
    sizes = pc.utf8_length(pc.fill_null(texts, "")).to_numpy(zero_copy_only=False).astype(np.int64) + 2
    row = np.repeat(np.arange(len(texts), dtype=np.int64) * BUCKETS, sizes)
    counts = np.zeros(len(texts) * BUCKETS, np.int64)
    code = np.zeros(len(points), np.uint32)
    for n in (1, 2, 3):
        code = (code[: len(points) - n + 1] + points[n - 1 :] * np.uint32(2 * n + 1)) * np.uint32(0x9E3779B1)
        code ^= code >> np.uint32(15)
        bucket = (code * np.uint32(0x85EBCA77)) >> np.uint32(20)
        own = row[: len(code)] == row[n - 1 :]  # not across two texts
        counts += np.bincount((row[: len(code)] + bucket)[own], minlength=len(counts))
    return counts.reshape(len(texts), BUCKETS)


@dataclass(frozen=True)
class LanguageModel:
    """Weights of the buckets, and for every centroid its language, vector and least usual similarity."""

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    reach: np.ndarray

    def vectors(self, texts: pa.Array) -> np.ndarray:
        return _unit(ngram_counts(texts).astype(np.float32) * self.idf)

    def predict(self, texts: pa.Array) -> list[pa.Array]:
        """Language, similarity from 0 to 1 and whether the text is far from all it was learned from."""
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
        for lo in range(0, len(texts) if self.languages else 0, ROWS):
            near = self.vectors(texts.slice(lo, ROWS)) @ self.centroids.T
            best[lo : lo + ROWS], score[lo : lo + ROWS] = near.argmax(1), near.max(1)
        names = pa.array([*self.languages, UNDETERMINED], pa.string())
        known = lettered & bool(self.languages)
        score = np.where(known, np.clip(score, 0, 1), 0.0)
        far = ~known | (score < np.append(self.reach, 2)[best])
        return [names.take(pa.array(np.where(known, best, len(self.languages)))), pa.array(score), pa.array(far)]


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def cluster(vectors: np.ndarray, k: int, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Unit centroids of unit vectors, and the cosine that 99 % of each one's members reach.

    Starts from the first vector and then always from the one least similar to those chosen.
    """
    chosen = [0]
    near = vectors @ vectors[0]
    for _ in range(min(k, len(vectors)) - 1):
        chosen.append(int(near.argmin()))
        near = np.maximum(near, vectors @ vectors[chosen[-1]])
    centroids = vectors[chosen]
    for _ in range(rounds):
        owner = (vectors @ centroids.T).argmax(1)
        centroids = _unit(np.stack([vectors[owner == i].sum(0) if (owner == i).any() else c for i, c in enumerate(centroids)]))
    similar = vectors @ centroids.T
    owner = similar.argmax(1)
    reach = [np.quantile(similar[owner == i, i], 0.01) if (owner == i).any() else 0.0 for i in range(len(centroids))]
    return centroids, np.array(reach)


def fit_languages(
    docs: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id", rows_per_language: int = 1000, clusters: int = 4
) -> LanguageModel:
    """Learn centroids from at most ``rows_per_language`` texts of each language, chosen by a hash of ``key``.

    Rows without text or language take no part.  Every language is clustered
    in a task of its own over its bounded sample.
    """
    ship_package(docs.sparkSession)
    by_hash = Window.partitionBy("language").orderBy(F.xxhash64("key"), "key")
    known = docs.filter(F.col(text).isNotNull() & F.col(language).isNotNull())
    ids = known.select(F.col(language).alias("language"), F.col(key).alias("key"))
    # A frequent language is thinned out by hash first: about four times the rows wanted
    # are left, those of smallest hash, so no task ranks a whole language.
    sizes = ids.groupBy("language").agg(F.count(F.lit(1)).alias("size"))
    low_enough = F.xxhash64("key").cast("double") <= 2.0**64 * F.least(F.lit(1.0), 4 * rows_per_language / F.col("size")) - 2.0**63
    ids = ids.join(sizes, "language").filter(low_enough).withColumn("n", F.row_number().over(by_hash))
    ids = ids.filter(F.col("n") <= rows_per_language).select("key").distinct()
    sample = known.join(F.broadcast(ids), known[key] == ids["key"]).select(
        F.col(language).alias("language"), F.col(text).alias("text"), F.col(key).alias("key")
    )
    sample = checkpointed(sample.repartition(max(8, docs.sparkSession.sparkContext.defaultParallelism)))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for lo in range(0, batch.num_rows, ROWS):
                counts = ngram_counts(batch.column("text").slice(lo, ROWS))
                found, rows = found + (counts > 0).sum(0), rows + len(counts)
        yield pa.RecordBatch.from_arrays([pa.array([*range(-1, BUCKETS)]), pa.array([rows, *found.tolist()])], names=["bucket", "n"])

    totals = {r["bucket"]: r["n"] for r in sample.select("text").mapInArrow(frequencies, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()}
    found = np.array([totals.get(i, 0) for i in range(BUCKETS)])
    idf = np.log((1 + totals.get(-1, 0)) / (1 + found)).astype(np.float32) + np.float32(0.05)
    weights = LanguageModel(idf, [], np.zeros((0, BUCKETS), np.float32), np.zeros(0))

    def centroids(rows: pd.DataFrame) -> pd.DataFrame:
        texts = pa.array(rows.sort_values("key")["text"], pa.string())
        vectors = np.concatenate([weights.vectors(texts.slice(lo, ROWS)) for lo in range(0, len(texts), ROWS)])
        own, reach = cluster(vectors, clusters)
        return pd.DataFrame({"language": rows["language"].iloc[0], "centroid": list(own.astype(float)), "reach": reach})

    learned = sample.groupBy("language").applyInPandas(centroids, "language string, centroid array<double>, reach double").collect()
    learned.sort(key=lambda r: (r["language"], r["reach"]))
    matrix = np.array([r["centroid"] for r in learned], np.float32).reshape(-1, BUCKETS)
    return LanguageModel(idf, [r["language"] for r in learned], matrix, np.array([r["reach"] for r in learned]))


PREDICTED = T.StructType(
    [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("far", T.BooleanType())]
)


def predict_language(docs: DataFrame, model: LanguageModel, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Documents with the language of their whole text, its similarity and the ``far`` mark.

    Texts that are null or hold no letter are ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return add_text_columns(docs, text, PREDICTED, lambda texts: shared.value.predict(texts), keep_text)
