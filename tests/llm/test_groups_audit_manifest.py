"""SimHash groups, the audit of sources and the Merkle manifest against plain calculations on made-up rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from candela.llm import divergence, manifest
from candela.llm.divergence import audit_sources
from candela.llm.manifest import merkle_manifest, record_digest
from candela.llm.simhash import close_pairs, fingerprint_links, group_by_fingerprint, position_sets
from candela.llm.transducer import build, joined

LONG = "lorem " + " ".join(f"word{i % 997}" for i in range(300_000))  # longer than a slice
ODD = [None, "", " \n\t ", "one", "Two Words", "İstanbul ΑΣ ﬁ é", "漢字 १२३ x²", "a b c\x85d", "\0 nul", LONG, "same text here again", "same text here again"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, digest string, ordinal int"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def documents(spark, texts, languages=(None, "", "de", "en", "en", "en"), sources=(None, "a", "b", "é")):
    rows = [(i, t, languages[i % len(languages)], sources[i % len(sources)], None if i % 5 == 0 else len(t or ""), "x", "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def near_copies(n=40):
    rng = np.random.default_rng(8)
    base = [[f"w{k}" for k in rng.integers(0, 400, size)] for size in (30, 200, 600)]
    texts = []
    for i in range(n):
        own = list(base[i % 3])
        for at in rng.integers(0, len(own), i % 4):
            own[at] = f"x{i}"
        texts.append(" ".join(own))
    return texts


def grouped(values, bits):
    component = list(range(len(values)))
    while True:
        before = list(component)
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= bits:
                    component[i] = component[j] = min(component[i], component[j])
        if before == component:
            return component


@pytest.mark.parametrize("words, bits", [(3, 2), (1, 4)])
def test_fingerprint_groups_equal_brute_force(spark, words, bits):
    texts = ODD + near_copies()
    values = []
    for text in texts:
        own = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        runs = [" ".join(own[i : i + words]) for i in range(max(1, len(own) - words + 1))] if own else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        ones = Counter(b for h in hashes for b in range(64) if h >> b & 1)
        values.append(sum(1 << b for b, n in ones.items() if 2 * n > len(hashes)))
    rows = group_by_fingerprint(documents(spark, texts), words, bits).orderBy("doc_id").collect()
    assert [r.fingerprint for r in rows] == [f"{v:016x}" for v in values]
    assert [r.component_id for r in rows] == grouped(values, bits)
    assert group_by_fingerprint(documents(spark, texts).limit(0)).count() == 0
    twice = documents(spark, texts[-9:])
    assert group_by_fingerprint(twice.union(twice)).count() == 18


def test_close_fingerprints_are_found_in_dense_lists(spark):
    # thousands of fingerprints that share most bytes: an index list is cut by further bytes
    rng = np.random.default_rng(1)
    values = np.unique(np.uint64(0xABCDEF0123456789) ^ rng.integers(0, 1 << 14, 3000).astype(np.uint64) << np.uint64(25))
    want = {(int(a), int(b)) for i, a in enumerate(values) for b in values[i + 1 :][np.bitwise_count(values[i + 1 :] ^ a) <= 2]}
    found = {tuple(sorted(map(int, p))) for a, b in close_pairs(values, 2, tuple(range(8)), 2) for p in zip(a, b)}
    assert found == want
    rows = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    linked = {tuple(sorted((r.a % 2**64, r.b % 2**64))) for r in fingerprint_links(rows, 2).collect()}
    assert linked == want
    for bits in range(5):
        assert all(any(not set(s) & set(apart) for s in position_sets(bits)) for apart in [range(bits), range(8 - bits, 8), range(0, 8, 8 // max(1, bits))[:bits]])


def test_transducer_numbers_its_keys():
    keys = sorted({f"{a}{b}".encode() for a in ("", "a", "ab", "z", "é") for b in ("", "s", "ing", "ing漢", "x" * 500)})
    whole, parts = build(keys), joined([build(keys[:7]), build(keys[7:15], 7), build(keys[15:], 15)])
    asked = pa.array([*keys, b"aa", b"in", b"zz", b"\xff"])
    for transducer in (whole, parts):
        assert transducer.ordinals_of(asked).tolist() == [*range(len(keys)), -1, -1, -1, -1]
    assert len(whole.final) < len({k[:i] for k in keys for i in range(len(k) + 1)}) / 3  # endings are shared
    assert build([]).ordinals_of(asked).tolist() == [-1] * len(asked)


@pytest.mark.parametrize("range_terms, pass_terms", [(50_000, 5_000_000), (40, 100)])
def test_audit_equals_exact_arithmetic(spark, monkeypatch, range_terms, pass_terms):
    monkeypatch.setattr(divergence, "RANGE_TERMS", range_terms)
    monkeypatch.setattr(divergence, "PASS_TERMS", pass_terms)
    letters = "abcdefghijklmnopqrstuvwxyzéß"
    rng = np.random.default_rng(9)
    texts = ODD + [" ".join("".join(letters[int(k)] for k in rng.integers(0, 28, 2)) + f"{i}Z" for i in rng.zipf(1.5, 80) % 9) for _ in range(60)]
    docs = documents(spark, texts)
    in_docs, counts, expected = defaultdict(Counter), defaultdict(Counter), []
    for r in docs.collect():
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(r.text))
        in_docs[r.lang or ""].update(set(terms))
        counts[r.lang or "", r.source or ""].update(terms)
    for lang, found in in_docs.items():
        kept = [t for t, n in found.items() if n >= 3]
        own = {s: c for (of, s), c in counts.items() if of == lang}
        share = lambda c: {t: 1 + 10**9 * (c[t] + 1) // (sum(c[k] for k in kept) + len(kept)) for t in kept}
        shares, usual = {s: share(c) for s, c in own.items()}, share(sum(own.values(), Counter()))
        for s, p in shares.items():
            pairs = [(sum((p[t] - q[t]) ** 2 // q[t] for t in kept), o) for o, q in shares.items() if o != s]
            terms = [((p[t] - usual[t]) ** 2 // usual[t], t) for t in kept if own[s][t] and p[t] > usual[t]]
            for part, items in (("pair", pairs), ("term", sorted(terms, key=lambda x: (-x[0], x[1].encode()))[:20])):
                items.sort(key=lambda x: (-x[0], x[1].encode()))
                expected += [(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(items)]
    assert sorted(map(tuple, audit_sources(docs, most_terms=20).collect())) == sorted(expected)
    assert audit_sources(docs.limit(0)).count() == 0


@pytest.mark.parametrize("levels", [12, 2])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    docs = documents(spark, ODD + near_copies(29))
    record = lambda change: record_digest(F.col("doc_id"), F.col("lang"), F.col("n_chars") + change, F.col("text"))
    claim = F.when(F.col("doc_id") % 4 == 1, record(1)).otherwise(record(0))
    got = {r.doc_id: r for r in merkle_manifest(docs, "lang", "doc_id", record(0), claim).collect()}
    digest = lambda *parts: hashlib.sha256("".join(parts).encode()).hexdigest()
    text = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r, change: digest(*map(text, (r.doc_id, r.lang, r.n_chars if r.n_chars is None else r.n_chars + change, r.text)))

    def tree(nodes):
        levels = [nodes]
        while len(levels[-1]) > 1:
            levels.append([digest(*levels[-1][i : i + 2]) for i in range(0, len(levels[-1]), 2)])
        return levels

    def way(levels, at):
        for nodes in levels[:-1]:
            yield nodes[at // 2 * 2 : at // 2 * 2 + 2], at % 2
            at //= 2

    of_lang = defaultdict(list)
    for r in docs.orderBy("doc_id").collect():
        of_lang[r.lang].append(r)
    languages = sorted(of_lang, key=lambda x: (x is not None, x or ""))
    trees = {k: tree([leaf(r, 0) for r in rows]) for k, rows in of_lang.items()}
    top = tree([trees[k][-1][0] for k in languages])
    for place, lang in enumerate(languages):
        for at, r in enumerate(of_lang[lang]):
            folded, beside = leaf(r, int(r.doc_id % 4 == 1)), ""
            for run, own in [*way(trees[lang], at), *way(top, place)]:
                beside += "".join(run[:own] + run[own + 1 :])
                folded = digest(*run[:own], folded, *run[own + 1 :])
            root = top[-1][0]
            assert tuple(got[r.doc_id]) == (r.doc_id, leaf(r, 0), trees[lang][-1][0], root, digest(beside), folded, folded == root)
    assert len(got) == docs.count() and {r.verified for r in got.values()} == {True, False}
    assert merkle_manifest(docs.limit(0), "lang", "doc_id", record(0), claim).count() == 0
    twice = docs.filter("doc_id < 5")
    assert merkle_manifest(twice.union(twice), "lang", "doc_id", record(0), record(0)).filter("verified").count() == 10
