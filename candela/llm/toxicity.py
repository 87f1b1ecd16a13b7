"""Toxicity scores from character n-grams.

A text is described by which character n-grams occur in it.  Each n-gram's
feature has the size of its naive Bayes log-count ratio: how much more often
it occurs in toxic than in clean texts.  A logistic regression over these
scaled features gives the score.  Presence, not frequency, is what counts, so
one toxic passage in a long text is not diluted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.llm.batches import add_text_columns, release_memory, text_slices, words_of
from candela.llm.ngrams import distinct_pairs, spread, word_ngrams
from candela.runtime import ship_package
from candela.sources.sinks import checkpointed


@dataclass(frozen=True)
class ToxicityModel:
    """N-gram hashes in ascending order, the weight of each one's presence, and the intercept."""

    ngrams: np.ndarray
    weights: np.ndarray
    intercept: float
    sizes: tuple[int, ...]

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for every text; null and empty texts get the intercept's."""
        docs, found = present_ngrams(texts, self.ngrams, self.sizes)
        z = self.intercept + np.bincount(docs, weights=self.weights[found], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(z, -500, 500)))


def present_ngrams(texts: pa.Array, ngrams: np.ndarray, sizes: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of text and index into the sorted ``ngrams`` that occur in it."""
    none = np.zeros(0, np.int64)
    starts, codes, words = words_of(texts)
    if not len(codes) or not len(ngrams):
        return none, none
    owner, code = word_ngrams(words, sizes)
    at = np.minimum(np.searchsorted(ngrams, code), len(ngrams) - 1)
    hit = ngrams[at] == code
    word, feature = distinct_pairs(owner[hit], at[hit], len(ngrams))
    runs = np.searchsorted(word, np.arange(len(words) + 1))
    marked = np.flatnonzero((np.diff(runs) > 0)[codes])
    doc = np.searchsorted(starts, marked, side="right") - 1
    rows, feature = spread(codes[marked], runs, feature)
    return distinct_pairs(doc[rows], feature, len(ngrams))


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str, label: str, max_rows: int) -> DataFrame:
    """About ``max_rows`` labelled documents at most, chosen by a hash of ``key``.

    Null labels and keys take no part.  The chosen labels are bounded by
    ``max_rows``, so they are broadcast and the documents are scanned once.
    """
    known = labels.filter(F.col(label).isNotNull() & F.col(key).isNotNull()).select(key, label).distinct()
    share = int((1 << 30) * min(1.0, max_rows / max(1, known.count())))
    chosen = known.filter(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < share)
    return docs.join(F.broadcast(chosen), key)


def fit_toxicity(
    labelled: DataFrame, text: str = "text", label: str = "toxic", sizes: tuple[int, ...] = (4, 5), max_features: int = 4000
) -> ToxicityModel:
    """Learn a model from rows of text and a 0/1 label, both classes together in memory-bounded steps.

    Statistics of the n-grams and the regression run as Spark jobs; only the
    ``max_features`` most telling n-grams come to the driver.  Without rows of
    both classes every text gets the share of label 1 (0 without any rows).
    """
    spark = labelled.sparkSession
    ship_package(spark)
    rows = labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label")).filter("text is not null")
    rows = checkpointed(rows.repartition(max(8, spark.sparkContext.defaultParallelism)))
    sizes_by_label = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    clean, toxic = sizes_by_label.get(0, 0), sizes_by_label.get(1, 0)
    if not clean or not toxic:
        share = toxic / max(1, clean + toxic)
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), float(np.log((share + 1e-6) / (1 - share + 1e-6))), sizes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", 1 << 20):
                starts, codes, words = words_of(part.column("text"))
                doc = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
                doc, word = distinct_pairs(doc, codes, max(1, len(words)))
                owner, code = word_ngrams(words, sizes)
                order = np.argsort(owner, kind="stable")
                names, code = np.unique(code[order], return_inverse=True)
                pair, code = spread(word, np.searchsorted(owner[order], np.arange(len(words) + 1)), code)
                doc, code = distinct_pairs(doc[pair], code, max(1, len(names)))
                is_toxic = part.column("label").to_numpy()[doc] == 1
                counts = [np.bincount(code[m], minlength=len(names)) for m in (is_toxic, ~is_toxic)]
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in (names, *counts)], names=["ngram", "n1", "n0"])
            release_memory()

    rate1, rate0 = (F.col("n1") + 1) / (toxic + 2), (F.col("n0") + 1) / (clean + 2)
    ratio = F.log(rate1 / rate0)
    telling = (
        rows.mapInArrow(count, "ngram long, n1 long, n0 long")
        .groupBy("ngram").agg(F.sum("n1").alias("n1"), F.sum("n0").alias("n0"))
        .select("ngram", ratio.alias("ratio"), ((rate1 - rate0) * ratio).alias("gain"))
        .orderBy(F.desc("gain"), "ngram").limit(max_features)
        .orderBy("ngram").toPandas()
    )
    ngrams, ratios = telling["ngram"].to_numpy(), telling["ratio"].to_numpy()

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                docs, found = present_ngrams(part.column("text"), ngrams, sizes)
                runs = pa.array(np.searchsorted(docs, np.arange(part.num_rows + 1)).astype(np.int32))
                sparse = [
                    pa.array(np.zeros(part.num_rows, np.int8)), pa.array(np.full(part.num_rows, len(ngrams), np.int32)),
                    pa.ListArray.from_arrays(runs, pa.array(found.astype(np.int32))), pa.ListArray.from_arrays(runs, pa.array(ratios[found])),
                ]
                vectors = pa.StructArray.from_arrays(sparse, names=VectorUDT.sqlType().fieldNames())
                yield pa.RecordBatch.from_arrays([part.column("label").cast(pa.float64()), vectors], names=["label", "features"])
            release_memory()

    described = T.StructType([T.StructField("label", T.DoubleType()), T.StructField("features", VectorUDT())])
    described = checkpointed(rows.mapInArrow(features, described))
    fitted = LogisticRegression(maxIter=50, regParam=1e-4, standardization=False).fit(described)
    return ToxicityModel(ngrams, fitted.coefficients.toArray() * ratios, float(fitted.intercept), sizes)


SCORED = T.StructType([T.StructField("score", T.DoubleType())])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Documents with ``score``, the model's probability that the whole text is toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return add_text_columns(docs, text, SCORED, lambda texts: [pa.array(shared.value.score(texts))], keep_text)
