"""Prepares a folder of documents for training a language model, stage by stage.

Each stage takes and returns documents: quality rules and toxicity scores
remove documents, near-duplicates are reduced to one each, sources are mixed
to their weights, and the mix is encoded.  Stages accept nulls in any column,
repeated rows, empty tables and columns of any name beside those they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm import queries
from candela.llm.bpe import encode_documents
from candela.llm.jaccard_join import SENT_IDS, join_similar
from candela.llm.mixing import cycled_weights, mix_documents, mixing_plan, word_count
from candela.llm.quality import judge_quality, measure_quality, quality_thresholds
from candela.llm.toxicity import score_toxicity
from candela.sources.sinks import checkpointed, run_folder


def _folded(docs: DataFrame, *used: str) -> DataFrame:
    """All columns but the text in one, so that none clashes with what an operator adds."""
    return docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("row"), "text", *used)


def _unfolded(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select(*[F.col(c) if c == "text" else F.col(f"row.{c}").alias(c) for c in columns])


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rules and the thresholds of their language and source."""
    thresholds = checkpointed(quality_thresholds(measure_quality(docs.select("lang", "source", "text"), keep_text=False)))
    few = thresholds.count() <= SENT_IDS
    judged = judge_quality(measure_quality(_folded(docs, "lang", "source")), F.broadcast(thresholds) if few else thresholds)
    return _unfolded(judged.filter("kept"), docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents scored below the threshold by a classifier that the labelled ones among them train."""
    model = queries.toxicity_model(docs, queries.table(spark, sf_dir, "labels"))
    return _unfolded(score_toxicity(_folded(docs), model).filter(F.col("score") < queries.TOXIC_FROM), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the smallest id, of every group that shares four fifths of its five-word sequences.

    Where ids repeat, every row is judged by its own text, and of equal rows one stays.
    """
    row = F.struct(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("hash"))
    first = F.struct("component_id", "component_text_hash") == F.struct("doc_id", "text_hash")
    groups = join_similar(docs).filter("n_shingles > 0").groupBy("doc_id", "text_hash").agg(F.bool_or(first).alias("first"), F.count(F.lit(1)).alias("n"))
    groups = checkpointed(groups.filter("not first or n > 1").select(F.struct(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).alias("row"), "first"))
    few = groups.count() <= SENT_IDS
    folded = docs.select(F.struct(*docs.columns).alias("doc"), row.alias("row"))
    kept = folded.join(F.broadcast(groups) if few else groups, "row", "left_anti")
    repeated = groups.filter("first").select("row")
    if not repeated.isEmpty():
        again = folded.join(F.broadcast(repeated) if few else repeated, "row").groupBy("row").agg(F.first("doc").alias("doc"))
        kept = kept.select("doc").union(again.select("doc"))
    return kept.select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources at their target weights; a document of a repeated source occurs once per epoch."""
    plan = mixing_plan(docs, cycled_weights(docs, queries.MIX_WEIGHTS), word_count())
    return _unfolded(mix_documents(_folded(docs, "doc_id", "source"), plan), docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids, their number, and the text that the ids decode to."""
    return encode_documents(docs, queries.tokenizer_json(), keep_text=False)


STAGES = [
    ("quality rules", keep_good),
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written as Parquet before the next reads it."""
    docs = queries.table(spark, sf_dir, "documents")
    folder = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
