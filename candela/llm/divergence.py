"""How far the sources of each language differ in their words.

A first pass over the texts finds the terms that enough documents of a
language use.  Sorted, they become minimal transducers, one for each range of
terms, that give every term its lexicographic ordinal.  A second pass runs the
texts through them and counts the kept terms of each source, so rare words
never leave the task that reads them.  Ordinals stand for the terms from then
on, and settle ties.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.llm.batches import binary_array, buffer_of, release_memory, text_slices, words_of
from candela.llm.transducer import build, joined
from candela.runtime import ship_package
from candela.sources.sinks import checkpointed

#: Terms of one transducer, about, and of all that are sent to the executors for one pass over the texts.
RANGE_TERMS, PASS_TERMS = 50_000, 5_000_000
#: Counts that a task adds up before it sends them on.
HELD_ROWS = 1 << 20
#: Terms times sources compared at a time.
CELLS = 1 << 20

# Letters A to Z in small, other ASCII characters but a to z as spaces, the rest as it is.
_TERM_BYTES = np.array([b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)], np.uint8)


def terms_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Runs of letters A to Z (in small) and of characters beyond ASCII, like ``words_of``."""
    ends, data = buffer_of(texts)
    return words_of(binary_array(_TERM_BYTES[data[ends[0] : ends[-1]]], ends - ends[0], pa.string()))


def term_key(language: pa.Array, term: pa.Array) -> pa.Array:
    """Language and term in one string; no term holds U+0000, so the last one parts them."""
    return pc.binary_join_element_wise(language, term, "\0")


def summed(counts: Iterator[pa.RecordBatch], value: str) -> Iterator[pa.RecordBatch]:
    """Add up ``value`` over equal rows of one task, of which ``HELD_ROWS`` are held at most."""
    held, rows = [], 0

    def total() -> list[pa.RecordBatch]:
        keys = [n for n in held[0].schema.names if n != value]
        table = pa.Table.from_batches(held).group_by(keys).aggregate([(value, "sum")])
        return table.select([*keys, f"{value}_sum"]).rename_columns([*keys, value]).combine_chunks().to_batches()

    for part in counts:
        held.append(part)
        rows += part.num_rows
        if rows > HELD_ROWS:
            held = total()
            rows = sum(b.num_rows for b in held)
            if rows > HELD_ROWS // 2:
                yield from held
                held, rows = [], 0
    if held:
        yield from total()


def document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each language and term the number of a slice's documents with it."""
    for batch in batches:
        for part in text_slices(batch, "text"):
            starts, codes, terms = terms_of(part.column("text"))
            languages = part.column("lang").dictionary_encode()
            width = max(1, len(terms))
            doc = np.repeat(np.arange(part.num_rows), np.diff(starts))
            once = np.unique(doc * width + codes)
            own = languages.indices.to_numpy()[once // width].astype(np.int64)
            pairs, counts = np.unique(own * width + once % width, return_counts=True)
            columns = [languages.dictionary.take(pa.array(pairs // width)), terms.take(pa.array(pairs % width)), pa.array(counts)]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "term", "docs"])
        release_memory()


def kept_terms(texts: DataFrame, min_docs: int) -> DataFrame:
    """``lang`` and ``term`` of all terms in at least ``min_docs`` documents of the language, sorted and cut into ranges."""
    counted = texts.select("lang", "text").mapInArrow(lambda batches: summed(document_counts(batches), "docs"), "lang string, term string, docs long")
    kept = checkpointed(counted.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).filter(F.col("docs") >= min_docs))
    ranges = max(1, round(kept.count() / RANGE_TERMS))
    keyed = kept.select("lang", "term", F.concat("lang", F.lit("\0"), "term").alias("key"))
    return checkpointed(keyed.repartitionByRange(ranges, "key").sortWithinPartitions("key"))


@dataclass(frozen=True)
class Groups:
    """Languages and their sources, numbered in order: the sources of a language have consecutive numbers."""

    names: list[tuple[str, str]]

    @property
    def numbers(self) -> dict[tuple[str, str], int]:
        return {name: i for i, name in enumerate(self.names)}

    @property
    def starts(self) -> np.ndarray:
        """Number of each language's first source, and the number of all sources."""
        return np.array([i for i, (lang, _) in enumerate(self.names) if i == 0 or lang != self.names[i - 1][0]] + [len(self.names)])


def recount(texts: DataFrame, kept: DataFrame, first: dict[int, int], groups: Groups) -> DataFrame:
    """``group``, ``ordinal`` and ``n`` of every kept term that a source uses.

    ``first`` holds the ordinal of the first term in each range.  The texts are
    read once for every ``PASS_TERMS`` terms, so what is sent out stays bounded.
    """

    def automata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        keys = (k.encode() for batch in batches for k in batch.column("key").to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([pickle.dumps(build(keys, first.get(part, 0)))])], names=["part", "automaton"])

    built = checkpointed(kept.select("key").mapInArrow(automata, "part long, automaton binary"))
    numbers = texts.sparkSession.sparkContext.broadcast(groups.numbers)
    turn = {part: ordinal // PASS_TERMS for part, ordinal in first.items()}
    counted = texts.sparkSession.createDataFrame([], "group long, ordinal long, n long")
    for number in sorted(set(turn.values())):
        own = [part for part in turn if turn[part] == number]
        rows = sorted(built.filter(F.col("part").between(min(own), max(own))).collect())
        shared = texts.sparkSession.sparkContext.broadcast(joined([pickle.loads(r["automaton"]) for r in rows if r["part"] in turn]))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in text_slices(batch, "text"):
                    starts, codes, terms = terms_of(part.column("text"))
                    languages, sources = part.column("lang").dictionary_encode(), part.column("source").to_pylist()
                    language, width = languages.indices.to_numpy().astype(np.int64), max(1, len(terms))
                    group = np.array([numbers.value[name] for name in zip(part.column("lang").to_pylist(), sources)], np.int64)
                    asked, back = np.unique(np.repeat(language, np.diff(starts)) * width + codes, return_inverse=True)
                    keys = term_key(languages.dictionary.take(pa.array(asked // width)), terms.take(pa.array(asked % width)))
                    ordinals = shared.value.ordinals_of(keys)
                    uses, n = np.unique(np.repeat(group, np.diff(starts)) * max(1, len(asked)) + back, return_counts=True)
                    group, ordinal = uses // max(1, len(asked)), ordinals[uses % max(1, len(asked))]
                    known = ordinal >= 0
                    yield pa.RecordBatch.from_arrays([pa.array(c[known]) for c in (group, ordinal, n)], names=["group", "ordinal", "n"])
                release_memory()

        mapped = texts.select("lang", "source", "text").mapInArrow(lambda batches, run=run: summed(run(batches), "n"), counted.schema)
        counted = counted.union(mapped)
    return counted.groupBy("group", "ordinal").agg(F.sum("n").alias("n"))


def smoothed_share(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 plus the billionths of ``total`` that ``n + 1`` are, rounded down: exact long division by thousands."""
    digits, rest = np.divmod(n + 1, total)
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, total)
        digits = digits * 1000 + digit
    return 1 + digits


def best_terms(rows: np.ndarray, most: int) -> np.ndarray:
    """Of the columns ``group``, ``ordinal`` and ``value`` the ``most`` of largest value for every group."""
    rows = rows[:, np.lexsort((rows[1], -rows[2], rows[0]))]
    first = np.searchsorted(rows[0], rows[0])
    return rows[:, np.arange(rows.shape[1]) - first < most]


def foremost(found: DataFrame, most: int) -> DataFrame:
    """The ``most`` rows of largest ``value`` of every ``group`` with their ``rank``; every task may have found as many."""
    ranked = F.row_number().over(Window.partitionBy("group").orderBy(F.desc("value"), "item"))
    return found.withColumn("rank", ranked).filter(F.col("rank") <= most)


def compare_shares(starts: np.ndarray, totals: np.ndarray, kept: np.ndarray, most_terms: int):
    """Differences between sources, summed over the terms of a task, and each source's foremost terms.

    ``totals`` has the occurrences of kept terms in each source, ``kept`` the
    number of kept terms of each language.  Rows hold one term with its uses.
    """
    language_of = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    sizes = totals + kept[language_of]
    language_sizes = np.add.reduceat(totals, starts[:-1]) + kept if len(totals) else kept

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        terms = np.zeros((3, 0), np.int64)
        for batch in batches:
            uses = batch.column("uses")
            ends = uses.offsets.to_numpy().astype(np.int64)
            group, n = (uses.values.field(c).to_numpy() for c in ("group", "n"))
            row = np.repeat(np.arange(len(uses)), np.diff(ends))
            language = language_of[group[ends[:-1]]]
            share = smoothed_share(n, sizes[group])
            usual = smoothed_share(np.add.reduceat(n, ends[:-1]), language_sizes[language])[row]
            more = share > usual
            value = (share - usual) ** 2 // usual
            found = np.stack([group, batch.column("ordinal").to_numpy()[row], value])[:, more]
            terms = best_terms(np.concatenate((terms, found), axis=1), most_terms)
            for own in np.unique(language):
                lo, hi = starts[own : own + 2]
                unused = smoothed_share(np.zeros(hi - lo, np.int64), sizes[lo:hi])
                total = sums.setdefault(own, np.zeros((hi - lo, hi - lo), np.int64))
                chosen = np.flatnonzero(language == own)
                for part in np.array_split(chosen, -(-len(chosen) * int(hi - lo) // CELLS)):
                    shares = np.tile(unused, (len(part), 1))
                    inside = np.isin(row, part)
                    shares[np.searchsorted(part, row[inside]), group[inside] - lo] = share[inside]
                    for i in range(hi - lo):
                        total[i] += ((shares[:, i, None] - shares) ** 2 // shares).sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(["term"] * terms.shape[1], pa.string()), *map(pa.array, terms)], names=["part", "group", "item", "value"])
        for own, total in sums.items():
            a, b = np.nonzero(~np.eye(len(total), dtype=bool))
            columns = [pa.array(["pair"] * len(a), pa.string()), *map(pa.array, (a + starts[own], b + starts[own], total[a, b]))]
            yield pa.RecordBatch.from_arrays(columns, names=["part", "group", "item", "value"])

    return run


def audit_sources(docs: DataFrame, min_docs: int = 3, most_terms: int = 200, text: str = "text", language: str = "lang", source: str = "source") -> DataFrame:
    """How far every source lies from the others of its language, and which terms set it apart.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` from 1.
    Part ``pair`` lists each other source of the language, part ``term`` the
    first ``most_terms`` terms that the source uses more than its language
    does.  ``value`` is the squared difference of the shares over the other
    one's share.  Nulls count as empty strings, repeated rows as further
    documents.  A language without kept terms has pairs of value 0.  The names
    of all sources go to every task: the report has the square of their number.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((language, "lang"), (source, "source"), (text, "text"))])
    groups = Groups([tuple(r) for r in texts.select("lang", "source").distinct().orderBy("lang", "source").collect()])
    kept = kept_terms(texts, min_docs)
    first, total = {}, 0
    for r in kept.groupBy(F.spark_partition_id().alias("part")).count().orderBy("part").collect():  # one row per range
        first[r["part"]] = total
        total += r["count"]
    counts = checkpointed(recount(texts, kept, first, groups))

    used = {r["group"]: r["total"] for r in counts.groupBy("group").agg(F.sum("n").alias("total")).collect()}
    terms_of_lang = {r["lang"]: r["count"] for r in kept.groupBy("lang").count().collect()}
    starts = groups.starts
    totals = np.array([used.get(i, 0) for i in range(len(groups.names))], np.int64)
    compare = compare_shares(starts, totals, np.array([terms_of_lang.get(groups.names[i][0], 0) for i in starts[:-1]], np.int64), most_terms)
    by_term = counts.groupBy("ordinal").agg(F.collect_list(F.struct("group", "n")).alias("uses"))
    compared = checkpointed(by_term.mapInArrow(compare, "part string, group long, item long, value long"))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = first.get(TaskContext.get().partitionId(), 0)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("term"), pa.array(np.arange(at, at + batch.num_rows))], names=["name", "item"])
            at += batch.num_rows

    named = spark.createDataFrame([(i, *name) for i, name in enumerate(groups.names)], "group long, lang string, source string")
    others = named.select("lang", F.col("group").alias("item"), F.col("source").alias("name"))
    sums = compared.filter("part = 'pair'").groupBy("group", "item").agg(F.sum("value").alias("value"))
    pairs = named.join(others, "lang").filter("group <> item").join(sums, ["group", "item"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "name", F.coalesce("value", F.lit(0)).alias("value"), "item")
    # sources and terms are numbered in the order that settles ties
    ranked = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    apart = foremost(compared.filter("part = 'term'"), most_terms).join(F.broadcast(named), "group")
    terms = apart.join(kept.select("term").mapInArrow(number, "name string, item long"), "item")
    columns = ["lang", "source", "part", F.col("name").alias("item"), "value", "rank"]
    return pairs.withColumn("rank", ranked).select(*columns).union(terms.select(*columns))
