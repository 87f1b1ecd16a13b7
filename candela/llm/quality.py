"""Quality rules whose thresholds follow each language and source.

Every document gets a few counts over its whole text.  Fixed base rules catch
texts that are too short or mostly repetition.  For the rest, quantile
sketches of each language and source show what is usual there; a document
whose measures lie far above that is rejected.  Sketches merge, so a source
is judged by its whole language too, the more so the fewer documents it has.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.llm.batches import add_text_columns, buffer_of, words_of

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
COUNTS = T.StructType(
    [T.StructField(n, T.LongType()) for n in ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")]
)


def _totals(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    sums = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return sums[starts[1:]] - sums[starts[:-1]]


def _repeated_words(starts: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Words of each text inside a window of ``WINDOW`` words that the text holds more than once.

    Windows are compared by a 64-bit hash of their words within one text.
    """
    covered = np.zeros(len(codes) + 1, np.int64)
    doc = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    first = np.flatnonzero(doc[: -WINDOW + 1] == doc[WINDOW - 1 :]) if len(codes) >= WINDOW else doc[:0]
    if len(first):
        code = (doc[first].astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        code = (code ^ code >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)  # a text's number must not cancel out with a word's
        for k in range(WINDOW):
            code = (code ^ codes[first + k].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            code ^= code >> np.uint64(29)
        order = np.argsort(code)
        same = code[order[1:]] == code[order[:-1]]
        repeated = first[order[np.append(False, same) | np.append(same, False)]]
        np.add.at(covered, repeated, 1)
        np.add.at(covered, repeated + WINDOW, -1)
    return _totals(np.cumsum(covered[:-1]) > 0, starts)


def _repeated_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Number of lines with a word, and of those equal to an earlier line of the text."""
    lines = pc.split_pattern(texts, "\n")
    flat = lines.flatten().dictionary_encode()
    starts = lines.offsets.to_numpy().astype(np.int64) - lines.offsets[0].as_py()
    wordy = pc.match_substring_regex(flat.dictionary, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)
    codes = flat.indices.to_numpy()
    real = wordy[codes]
    doc = np.repeat(np.arange(len(texts)), np.diff(starts))[real]
    n_lines = np.bincount(doc, minlength=len(texts))
    distinct = np.unique(doc * max(1, len(wordy)) + codes[real]) // max(1, len(wordy))
    return n_lines, n_lines - np.bincount(distinct, minlength=len(texts))


def count_text(texts: pa.Array) -> list[pa.Array]:
    """The fields of ``COUNTS`` for every text; all are 0 for null and empty texts."""
    texts = pc.fill_null(texts, "")
    starts, codes, words = words_of(texts)
    ends, data = buffer_of(texts)
    is_symbol = np.zeros(256, bool)
    is_symbol[list(SYMBOLS)] = True
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    counts = (
        np.diff(starts),
        _totals(lengths[codes], starts),
        _totals(is_symbol[data[ends[0] : ends[-1]]], ends - ends[0]),
        *_repeated_lines(texts),
        _repeated_words(starts, codes),
    )
    return [pa.array(c.astype(np.int64)) for c in counts]


def measure_quality(docs: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Documents with the counts that the rules use, all 0 for null and empty texts."""
    return add_text_columns(docs, text, COUNTS, count_text, keep_text)


def base_failed(min_words: int = 20, max_repeat_percent: int = 30) -> Column:
    """Texts that are too short, or whose repeated passages hold too many of their words."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))


#: Measures that the adaptive rules bound, and the least spread each is granted:
#: a measure that is 0 in most documents would otherwise reject any other value.
MEASURES = {
    "symbols_per_word": ("n_symbols / greatest(n_words, 1)", 0.03),
    "repeated_line_share": ("n_dup_lines / greatest(n_lines, 1)", 0.1),
    "chars_per_word": ("word_chars / greatest(n_words, 1)", 0.8),
    "repeated_word_share": ("n_repeat_words / greatest(n_words, 1)", 0.06),
}
SPREADS = 5.0


def quality_thresholds(measured: DataFrame, language: str = "lang", source: str = "source", language_rows: int = 200) -> DataFrame:
    """Upper bound of every measure for each language and source, null ones included.

    A bound lies ``SPREADS`` times the distance from first quartile to median
    above the median, so up to half of a source's documents may be junk
    without moving it.  The bound of the language, from merged sketches, counts
    as much as ``language_rows`` documents of the source.
    """
    sketches = [F.kll_sketch_agg_double(F.expr(m).cast("double")).alias(n) for n, (m, _) in MEASURES.items()]
    groups = measured.groupBy(F.col(language).alias("of_lang"), F.col(source).alias("of_source")).agg(
        F.count(F.lit(1)).alias("n_rows"), *sketches
    )
    wide = groups.groupBy(F.col("of_lang").alias("wide_lang")).agg(
        *[F.kll_merge_agg_double(n).alias(f"wide_{n}") for n in MEASURES]
    )

    def bound(name: str, floor: float) -> Column:
        bounds = []
        for sketch in (name, f"wide_{name}"):
            low, middle = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.5))
            bounds.append(middle + SPREADS * F.greatest(middle - low, F.lit(floor)))
        return ((F.col("n_rows") * bounds[0] + language_rows * bounds[1]) / (F.col("n_rows") + language_rows)).alias(f"max_{name}")

    joined = groups.join(wide, F.col("of_lang").eqNullSafe(F.col("wide_lang")))
    return joined.select("of_lang", "of_source", *[bound(n, floor) for n, (_, floor) in MEASURES.items()])


def judge_quality(measured: DataFrame, thresholds: DataFrame, language: str = "lang", source: str = "source") -> DataFrame:
    """Measured documents with ``base_failed`` and ``kept``; null and empty texts fail.  Null languages and sources are groups like others."""
    own = measured.drop("base_failed", "kept")
    joined = own.join(
        thresholds, own[language].eqNullSafe(thresholds["of_lang"]) & own[source].eqNullSafe(thresholds["of_source"]), "left"
    )
    within = [F.coalesce(F.expr(m) <= F.col(f"max_{n}"), F.lit(True)) for n, (m, _) in MEASURES.items()]
    kept = ~F.col("base_failed")
    for inside in within:
        kept = kept & inside
    return joined.withColumn("base_failed", base_failed()).withColumn("kept", kept).select(*own.columns, "base_failed", "kept")
