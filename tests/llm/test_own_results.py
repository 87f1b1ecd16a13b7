"""Each text's result is its own, and damaged, repeated or odd rows are treated as documented, against plain calculations."""

from __future__ import annotations

import re
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from candela.llm.language import ngram_counts
from candela.llm.quality import count_text, judge_quality, measure_quality, quality_thresholds
from candela.llm.rans import CorruptBlock, pack, unpack
from candela.llm.urls import judge_urls

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    """Words, characters in words, symbols, repeated lines, and words in repeated windows of eight."""
    words = WORDS.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORDS.search(line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    return [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(inside)]


def test_quality_counts_equal_a_plain_version(spark):
    rng = np.random.default_rng(2)
    few = [f"w{i}" for i in range(12)]
    texts = [None, "", " \n\t", "a#b $\n\na#b $\n"] + [" ".join(rng.choice(few[: rng.integers(1, 12)], rng.integers(0, 60))) for _ in range(300)]
    texts += [" ".join(few[i:] + few[:i]) for i in range(12)] * 2  # every window also occurs in another text
    texts += [f"{i} " + "long\n" * 400_000 for i in range(2)]  # longer than a slice
    together = np.array([c.to_pylist() for c in count_text(pa.array(texts))]).T[:, [0, 1, 2, 4, 5]]
    for text, counts in zip(texts[:-2], together):
        assert counts.tolist() == plain_counts(text)
    assert together[-1].tolist() == [400_001, 1_600_001, 0, 399_998, 400_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = measure_quality(rows, keep_text=False).orderBy("doc_id").select("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert [list(r) for r in got.collect()] == together.tolist()


@pytest.mark.parametrize("size", [199, 201])
def test_thresholds_change_smoothly_with_the_number_of_documents(spark, size):
    # a small source of long words beside a large one of short words
    rows = [("en", "big", 30, 90)] * 800 + [("en", "own", 30, 30 * 9)] * size
    measured = spark.createDataFrame(rows, "lang string, source string, n_words long, word_chars long").withColumns(
        {c: F.lit(0).cast("long") for c in ("n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")}
    )
    bound = {r.of_source: r.max_chars_per_word for r in quality_thresholds(measured).collect()}
    assert 9.9 < bound["own"] < 10.1 and judge_quality(measured, quality_thresholds(measured)).filter("not kept").count() == 0


def test_language_ngrams_stay_inside_a_text():
    texts = ["ab", "", "cd e", "ab", "x" * 5000]
    together = ngram_counts(pa.array(texts))
    for text, counts in zip(texts, together):
        assert (ngram_counts(pa.array([text]))[0] == counts).all()


def test_damage_anywhere_in_coded_tokens_is_found():
    packed = pack(np.minimum(np.random.default_rng(1).zipf(1.3, 90_000), 49_407))
    unpack(packed)
    states, symbols, frequencies = packed.states.copy(), packed.symbols.copy(), packed.frequencies.copy()
    states[0, 3] ^= np.uint64(1 << 9)  # deliberately corrupted, like the rest
    symbols[0] += 1
    frequencies[[0, 1]] += [1, -1]
    for damaged in (
        replace(packed, states=states), replace(packed, symbols=symbols), replace(packed, frequencies=frequencies),
        replace(packed, streams=packed.streams[:-9]), replace(packed, n_tokens=60_000),
    ):
        with pytest.raises(CorruptBlock):
            unpack(damaged)


def test_near_duplicates_keep_every_text_once(spark):
    a, b = " ".join(f"a{i}" for i in range(30)), " ".join(f"b{i}" for i in range(30))
    keep = lambda rows: sorted(map(tuple, corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string, row string"), "").collect()))
    assert keep([(7, a, "x"), (8, a, "x"), (8, b, "x")]) == [(7, a, "x"), (8, b, "x")]
    assert keep([(7, a, "x"), (7, a, "x")]) == [(7, a, "x")]
    assert keep([(7, a, "x"), (7, a + " more", "x"), (7, b, "x")]) in ([(7, t, "x"), (7, b, "x")] for t in (a, a + " more"))
    assert keep([(1, None, "x"), (2, "", "x"), (3, None, "x")]) == [(1, None, "x"), (2, "", "x"), (3, None, "x")]


def test_stages_pass_columns_named_like_their_own(spark, tmp_path):
    added = ["epochs", "target", "cut_at", "cut_size", "source_size", "mix_source", "mix_copy", "row", "hash", "kept", "base_failed", "score", "key", "n_shingles"]
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame(
        [(i, "plain words that say number %d and go on for a while in the usual way of such texts, until they end %d" % (i, i), "en", "s", *added) for i in range(20)],
        ["doc_id", "text", "lang", "source", *added],
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, docs, str(tmp_path))
        assert rows.columns == docs.columns, name
        assert {tuple(r)[4:] for r in rows.collect()} == {tuple(added)}, name


def test_url_templates_decide_where_rules_are_silent(spark):
    """Made-up hosts: one mostly blocked in one deep folder, one mixed, one without decided URLs."""
    rules = {"a.com/x/y/z/w/bad": "block", "a.com/x/y/z/w/good": "allow", "b.com/p/no": "block", "b.com/p/yes": "allow"}
    urls = [f"http://a.com/x/y/z/{'w' if i % 2 else 'v'}/{'bad' if i % 2 else 'item'}{chr(97 + i % 7)}/{i}" for i in range(200)]
    urls += [f"http://b.com/p/{'no' if i % 2 else 'yes'}{i}" for i in range(100)]
    urls += ["http://a.com/x/y/z/w/other", "http://b.com/p/other", "http://c.com/x/y/z/w/other", None]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.url: r for r in judge_urls(rows, rules).collect()}
    assert len(got) == len(urls) and got["http://a.com/x/y/z/w/other"].verdict == "block"
    assert [got[u].verdict for u in urls[-3:]] == ["allow"] * 3
    assert got[urls[0]].template.startswith("/x/y/z/v") and got["http://c.com/x/y/z/w/other"].template == "/x/y/z/w/other"
    assert judge_urls(rows.limit(0), rules).count() == 0
