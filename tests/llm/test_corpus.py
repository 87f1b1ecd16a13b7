"""Corpus operators on small rows that the tests make up, odd ones included, against plain calculations."""

from __future__ import annotations

import os
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from candela.llm import neighbours
from candela.llm.bpe import codec, encode_documents
from candela.llm.components import components
from candela.llm.divergence import foremost
from candela.llm.jaccard_join import join_similar
from candela.llm.language import fit_languages, predict_language
from candela.llm.mixing import cycled_weights, mixing_plan, taken_size, with_plan, word_count
from candela.llm.neighbours import PARTS, best_of_each, cells_in_order, codebook, find_neighbours, least_of_best, needed_share, part_bounds
from candela.llm.quality import count_text, judge_quality, measure_quality, quality_thresholds
from candela.llm.queries import WORD_TOKENIZER, tokenizer_json
from candela.llm.rans import CorruptBlock, Packed, pack, unpack
from candela.llm.separators import count_tokens
from candela.llm.token_store import read_tokens, write_tokens
from candela.llm.toxicity import fit_toxicity, score_toxicity
from candela.llm.urls import judge_urls

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Made-up texts: odd scripts, white space, special tokens, repeats and nulls.
ODD = [
    None, "", "  \n\t ", "one", "don't 'tis \"'s I'LL", "<|endoftext|>x", "İstanbul ΑΣ ﬁ é", "漢字 १२३ ½ x²", "a b c\x85d",
    "a" * 3000, "!!!???...", "\U0001f600 ok", "the cat sat on the mat " * 9, "the cat sat on the mat " * 9, "same\nsame\n\nsame",
]


def documents(spark, texts=ODD):
    rows = [(i, t, [None, "en", "de"][i % 3], [None, "a", "b", "c"][i % 4], None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_encoding_equals_the_library(spark):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))
    got = {r.doc_id: r for r in encode_documents(documents(spark), tokenizer_json()).collect()}
    for i, text in enumerate(ODD):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i].token_ids, "<u4").tolist() == ids and got[i].n_tokens == len(ids)
        assert got[i].decoded == library.decode(ids, skip_special_tokens=False)
    assert codec(tokenizer_json()).encode(pa.array([], pa.string())).to_pylist() == []


def test_token_files_round_trip(spark, tmp_path):
    path = f"file://{tmp_path}/tokens"
    write_tokens(documents(spark), path, tokenizer_json(), end_id=1)
    rows = sorted(read_tokens(spark, path).collect(), key=lambda r: r.key)
    ids = codec(tokenizer_json()).encode(pa.array(ODD, pa.string())).to_pylist()
    assert [r.token_ids for r in rows] == [i + b"\1\0\0\0" for i in ids]
    assert [r.start for r in rows] == np.cumsum([0, *[r.n_tokens for r in rows]])[:-1].tolist()


def test_numeral_coder_round_trip_and_damage():
    for n in (1, 63, 64, 65_537, 200_000):
        tokens = np.minimum(np.random.default_rng(n).zipf(1.3, n), 49_407)
        packed = pack(tokens)
        assert (unpack(packed) == tokens).all()
    streams = packed.streams.copy()
    streams[5] ^= 1  # deliberately corrupted
    with pytest.raises(CorruptBlock):
        unpack(Packed(packed.n_tokens, packed.symbols, packed.frequencies, streams, packed.ends, packed.states, packed.checksums))


def test_separators_are_found_across_blocks(spark, tmp_path):
    # Made-up files: an empty document, one over many blocks, and an unfinished one.
    data = {"a": [5, 9, 9, *range(10, 60), 9, 7], "b": [9], "c": []}
    for name, ids in data.items():
        (tmp_path / name).write_bytes(np.array(ids, "<u2").tobytes())
    files = spark.createDataFrame([(f"file://{tmp_path}/{n}", 2 * len(v)) for n, v in data.items()], "path string, length long")
    got = sorted((r.path[-1], r.position, r.start, r.n_tokens) for r in count_tokens(files, 9, block_bytes=16).collect())
    assert got == [("a", 0, 0, 1), ("a", 1, 2, 0), ("a", 2, 3, 50), ("a", 3, 54, 1), ("b", 0, 0, 0)]


def linked(texts, words, percent):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    group = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    return {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_similarity_join_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    texts = list(ODD)
    for size in (4, 12, 40, 150):
        base = [f"w{k}" for k in rng.integers(0, 500, size)]
        for changes in (0, 0, 1, 1, 2, 3, 5, 8):
            own = list(base)
            for at in rng.integers(0, size, changes):
                own[at] = f"x{rng.integers(0, 99)}"
            texts.append(" ".join(own))
    for words, percent in ((3, 90), (5, 80), (1, 70)):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in join_similar(documents(spark, texts), words, percent).collect()}
        assert got == linked(texts, words, percent)


def test_similarity_join_keeps_texts_of_one_key_apart(spark):
    words = [f"w{i}" for i in range(40)]
    texts = [" ".join(words), " ".join(words[:-1] + ["x"]), "another text of the same key"]
    docs = spark.createDataFrame([(7, texts[2]), (7, texts[0]), (8, texts[1]), (8, texts[2])], "doc_id long, text string")
    got = sorted((r.doc_id, r.n_shingles, r.component_id) for r in join_similar(docs).collect())
    assert got == [(7, 2, 7), (7, 36, 7), (8, 2, 7), (8, 36, 7)]


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 40), (40, 40)], "a long, b long")
    assert {r.node: r.component for r in components(links).collect()} == {**{i: 0 for i in range(31)}, 40: 40, 50: 40}


def test_quality_counts_and_verdicts(spark):
    text = "a b c d e f g h x a b c d e f g h\nrow\nrow\n \n"
    counts = [c[0].as_py() for c in count_text(pa.array([text]))]
    assert counts == [19, 23, 0, 3, 1, 16]
    clean = ["word%d and some other plain text that has nothing odd in it at all and goes on %d" % (i, i) + " more%d" % i * 9 for i in range(40)]
    judged = measure_quality(documents(spark, clean + [" ".join(f"w{i}$$$" for i in range(60)), None, ""]))
    kept = {r.doc_id: (r.base_failed, r.kept) for r in judge_quality(judged, quality_thresholds(judged)).collect()}
    assert all(kept[i] == (False, True) for i in range(40) if not kept[i][0])
    assert kept[40] == (False, False) and kept[41] == kept[42] == (True, False)


def test_classifiers_learn_and_take_odd_rows(spark):
    # Made-up toxic texts hold one invented word.
    texts = [f"plain words {i} here today" + (" zorgblat" if i % 4 == 0 else "") for i in range(200)]
    rows = documents(spark, texts).withColumn("toxic", (F.col("doc_id") % 4 == 0).cast("int"))
    model = fit_toxicity(rows.filter("doc_id < 150"))
    scores = {r.doc_id: r.score for r in score_toxicity(rows.filter("doc_id >= 150"), model).collect()}
    assert all((s >= 0.3) == (i % 4 == 0) for i, s in scores.items())
    assert all(0 <= r.score <= 1 for r in score_toxicity(documents(spark), model).collect())
    assert fit_toxicity(rows.limit(0)).score(pa.array(["x"]))[0] < 0.3

    talk = ["the weather is nice and the children play", "das wetter ist schön und die kinder spielen"]
    spoken = spark.createDataFrame([(i, f"{talk[i % 2]} {i}", ["en", "de"][i % 2]) for i in range(60)], "doc_id long, text string, lang string")
    languages = fit_languages(spoken)
    got = predict_language(spark.createDataFrame([(0, "the children"), (1, "die kinder"), (2, None), (3, "12 $"), (4, "")], "doc_id long, text string"), languages)
    assert [r.lang_pred for r in got.orderBy("doc_id").collect()] == ["en", "de", "und", "und", "und"]


def test_mix_meets_targets(spark):
    docs = documents(spark, [f"{'w ' * (i % 13)}" for i in range(400)]).withColumn("size", word_count())
    plan = mixing_plan(docs, cycled_weights(docs, (5.0, 2.0, 1.0)), F.col("size"))
    rows = with_plan(docs, plan).withColumn("taken", taken_size(F.col("size"))).toPandas()
    assert (rows.taken <= 2 * rows["size"]).all()
    sums = rows.groupby("mix_source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"), size=("source_size", "first"))
    assert (abs(sums.taken - sums.target) < 1).all() and (sums.target <= 2 * sums["size"]).all()
    assert abs(sums.target.sum() - 1.5 * rows["size"].sum()) < 1e-6


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(300, 8)).round(2)
    vectors[40:80] = vectors[40]  # copies tie
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, None), (320, [0.0] * 8), (340, [float("nan")] * 8), (360, [None] * 8)]
    found = defaultdict(list)
    for r in find_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, k=5, recall=1.0).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    exact = vectors.astype(np.float32).astype(float)
    for q in range(0, 300, 20):
        scores = np.zeros(300)
        for d in range(8):
            scores += exact[q, d] * exact[:, d]
        assert found[q] == [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
    assert set(found) == set(range(0, 300, 20))


def test_neighbours_reach_recall_without_visiting_all(spark):
    vectors = np.random.default_rng(6).normal(size=(3000, 16)).astype(np.float32).astype(float)
    assert needed_share(vectors, (codebook(vectors[:, :8], 22), codebook(vectors[:, 8:], 22)), 20, 0.92) < 0.9
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = find_neighbours(rows, F.col("vec_id") % 20 == 0).toPandas().groupby("query_id")["vec_id"].agg(set)
    assert len(found) == 150
    exact = {q: set([i for i in np.argsort(-(vectors @ vectors[q])) if i != q][:20]) for q in found.index}
    assert np.mean([len(found[q] & exact[q]) / 20 for q in found.index]) >= 0.9
    assert find_neighbours(rows.limit(0), F.lit(True)).count() == 0


def test_search_sends_no_cell_lists_to_the_index(spark):
    rng = np.random.default_rng(3)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rng.normal(size=(3000, 8)))], "vec_id long, embedding array<double>")
    plan = find_neighbours(rows, F.col("vec_id") % 20 == 0)._jdf.queryExecution().optimizedPlan().toString()
    assert "cells" not in plan and "collect_list" not in plan
    cells = cells_in_order(np.array([3.0, 1.0]), np.array([0.0, 1.5]), np.array([4, 0, 5, 6]), 7)
    assert cells.tolist() == [0, 3]  # sums 3, 4.5 (empty), 1 and 2.5


def test_bound_of_the_best_scores_loses_none():
    score = np.random.default_rng(4).normal(size=(50, 1000))
    score[:, ::3] = -np.inf
    score[0, 5:] = -np.inf
    taken = score >= least_of_best(score, 5)[:, None]
    for row, own in zip(score, taken):
        assert set(np.argsort(-row)[: min(5, np.isfinite(row).sum())]) <= set(np.flatnonzero(own))
        assert np.isfinite(row[own]).all()


def test_larger_index_has_no_more_parts():
    # every part returns some vectors for each query
    for held in (1, 100, 10_000):
        first, last = part_bounds(np.array([3, 0, 5, 40, 1, 1]) * held)
        assert first[0] == 0 and last.max() < PARTS and (first <= last)[[0, 2, 3, 4, 5]].all()
    assert part_bounds(np.full(1000, 50_000))[1].max() == PARTS - 1


def test_queries_held_in_groups_find_the_same(spark, monkeypatch):
    vectors = np.random.default_rng(8).normal(size=(700, 6)).round(1)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    whole = sorted(map(tuple, find_neighbours(rows, F.col("vec_id") % 20 == 0, k=4).collect()))
    monkeypatch.setattr(neighbours, "MOST_QUERIES", 10)
    assert len(whole) == 35 * 4 and sorted(map(tuple, find_neighbours(rows, F.col("vec_id") % 20 == 0, k=4).collect())) == whole


def test_each_query_keeps_its_best_scores():
    query, key, score = np.array([1, 0, 1, 1, 0]), np.array([7, 3, 5, 6, 9]), np.array([2.0, 1.0, 2.0, 3.0, 4.0])
    assert [c.tolist() for c in best_of_each(query, key, score, 2)] == [[0, 0, 1, 1], [9, 3, 6, 5], [4.0, 1.0, 3.0, 2.0], [0, 1, 0, 1]]
    assert not len(best_of_each(query[:0], key[:0], score[:0], 2)[0])


def test_only_the_foremost_terms_of_a_source_are_named(spark):
    # three tasks found their own best terms of two sources
    found = spark.createDataFrame([(g, t * 10 + i, i) for t in range(3) for g in (0, 1) for i in range(4)], "group long, item long, value long")
    rows = sorted(tuple(r) for r in foremost(found, 4).select("group", "rank", "item").collect())
    assert rows == [(g, rank, item) for g in (0, 1) for rank, item in enumerate((3, 13, 23, 2), 1)]


def test_url_rules_and_templates(spark):
    rules = {"org/": "allow", "a.org/x/": "block", "com/de/": "block"}
    urls = ["http://A.org/x/1?q", "https://b.a.org/x", "http://aorg/x/", None, "no scheme", "http://z.org", *[f"http://s.com/de/{i}" for i in range(40)], "http://s.com/es/1"]
    got = [r[1:] for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).select("page_id", "host", "path", "rule", "verdict").orderBy("page_id").collect()]
    assert got[:6] == [
        ("a.org", "/x/1", "a.org/x/", "block"), ("b.a.org", "/x", "org/", "allow"), ("aorg", "/x/", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("z.org", "", None, "allow"),
    ]
    assert got[-1] == ("s.com", "/es/1", None, "block")  # all that is known of the host is blocked


def test_pipeline_stages_take_odd_and_empty_tables(spark, tmp_path):
    labels = spark.createDataFrame([(0, 1, 0), (3, None, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = documents(spark).withColumn("n_words", F.lit("clash")).withColumn("score", F.lit(None).cast("string"))
    for rows in (docs, docs.union(docs), docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, rows, str(tmp_path)).toPandas().columns.tolist() == docs.columns, name
        assert corpus_pipeline.STAGES[-1][1](spark, rows, str(tmp_path)).count() == rows.count()
