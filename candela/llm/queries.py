"""Ready-made jobs over a folder of corpus tables: ``documents``, ``embeddings``, ``pages`` and ``labels``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.bpe import encode_documents
from candela.llm.divergence import audit_sources
from candela.llm.jaccard_join import join_similar
from candela.llm.language import fit_languages, predict_language
from candela.llm.manifest import merkle_manifest, record_digest
from candela.llm.mixing import cycled_weights, mixing_plan, taken_size, with_plan, word_count
from candela.llm.neighbours import find_neighbours
from candela.llm.quality import judge_quality, measure_quality, quality_thresholds
from candela.llm.simhash import group_by_fingerprint
from candela.llm.token_store import read_tokens, write_tokens
from candela.llm.toxicity import ToxicityModel, fit_toxicity, labelled_sample, score_toxicity
from candela.llm.urls import ALLOW, BLOCK, judge_urls
from candela.sources.sinks import checkpointed, run_folder

WORD_TOKENIZER = "word_bpe_49k.json"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_json(name: str = WORD_TOKENIZER, folder: str | None = None) -> str:
    """Content of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text they decode to."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return encode_documents(docs, tokenizer_json(), keep_text=False).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


#: Labelled rows that a classifier learns from at most.
TRAINING_ROWS = 20_000
TOXIC_FROM = 0.3


def held_out(key: str = "doc_id") -> Column:
    """Whether a row belongs to the quarter of documents that no classifier learns from."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(4)) == 2


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    sample = labelled_sample(docs.select("doc_id", "text"), labels.filter(~held_out()), "doc_id", "toxic", TRAINING_ROWS)
    return fit_toxicity(sample)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and verdict of every document, learned from the labels outside the held-out quarter."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    model = toxicity_model(docs, table(spark, root, "labels"))
    return score_toxicity(docs, model, keep_text=False).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts of every document and whether the base rules and the thresholds of its language and source keep it."""
    docs = table(spark, root, "documents").select("doc_id", "lang", "source", "text")
    measured = checkpointed(measure_quality(docs, keep_text=False))
    return judge_quality(measured, quality_thresholds(measured)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def language_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from the documents outside the held-out quarter."""
    docs = table(spark, root, "documents")
    model = fit_languages(docs.filter(~held_out()).select("doc_id", "lang", "text"))
    return predict_language(docs.select("doc_id", "text"), model, keep_text=False).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "far"
    )


MIX_WEIGHTS = (5.0, 2.0, 1.0)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from every document."""
    docs = table(spark, root, "documents").select("doc_id", "source", word_count().alias("size"))
    docs = checkpointed(docs)
    plan = mixing_plan(docs, cycled_weights(docs, MIX_WEIGHTS), F.col("size"))
    return with_plan(docs, plan).select("doc_id", "size", "source_size", "target", taken_size(F.col("size")).alias("taken"))


END_ID = 1


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' token ids to compressed files, and read back each one's place, length and checksum."""
    path = run_folder(spark, "tokens")
    write_tokens(table(spark, root, "documents"), path, tokenizer_json(), END_ID)
    return read_tokens(spark, path).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word sequences."""
    return join_similar(table(spark, root, "documents"), words=3, percent=90).select("doc_id", "n_shingles", "component_id")


URL_RULES = {
    "org/": ALLOW, "example.org/es/": BLOCK, "example.org/en/1": BLOCK, "com/fr/": ALLOW, "com/de/": BLOCK,
}


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth vector."""
    return find_neighbours(table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    pages = table(spark, root, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "template")


def fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document, and the group of those that differ from another one in two bits at most."""
    return group_by_fingerprint(table(spark, root, "documents"), words=3, bits=2)


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Merkle proof of every document, checked against a copy in which some documents claim one character more."""
    changed = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(7)) == 0
    before, size, text = [F.col("doc_id"), F.col("source"), F.col("lang")], F.col("n_chars"), F.col("text")
    leaf = record_digest(*before, size, text)
    claim = F.when(changed, record_digest(*before, size + 1, text)).otherwise(leaf)
    return merkle_manifest(table(spark, root, "documents"), "lang", "doc_id", leaf, claim)


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far each source's words lie from those of the other sources, and the terms that set it apart."""
    return audit_sources(table(spark, root, "documents"))
