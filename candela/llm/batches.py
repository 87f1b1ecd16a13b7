"""Helpers for Arrow batches of documents inside Spark tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from candela.runtime import ship_package


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``max_bytes`` at most.

    A single longer text forms a run of its own, so temporary arrays stay
    proportional to the longest text or to ``max_bytes``, whichever is larger.
    """
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    run = np.cumsum(sizes, dtype=np.int64) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), batch.num_rows]
    for lo, hi in zip(cuts[:-1], cuts[1:]):
        yield batch.slice(lo, hi - lo)


def release_memory() -> None:
    """Give freed memory back to the machine: Python workers live on between tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The words of every text, where a word is a run of characters other than space and U+0009 to U+000D.

    Returns ``(starts, codes, dictionary)``: the words of text ``i`` are
    ``codes[starts[i]:starts[i + 1]]``, indexes into the distinct words.
    Null texts have no words.
    """
    parts = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat = parts.flatten().dictionary_encode()
    codes = flat.indices.to_numpy(zero_copy_only=False)
    starts = parts.offsets.to_numpy() - parts.offsets[0].as_py()
    empty = pc.index(flat.dictionary, "").as_py()
    if empty >= 0:  # leading and trailing white space leaves empty strings
        real = codes != empty
        starts = np.concatenate(([0], np.cumsum(real)))[starts]
        codes = codes[real]
    return starts.astype(np.int64), codes, flat.dictionary


def buffer_of(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(offsets, bytes)`` of a string or binary array without nulls."""
    wide = pa.types.is_large_string(array.type) or pa.types.is_large_binary(array.type)
    _, offsets, data = array.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[array.offset : array.offset + len(array) + 1]
    return ends.astype(np.int64), np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)


def binary_array(data: np.ndarray, offsets: np.ndarray, kind: pa.DataType | None = None) -> pa.Array:
    """Binary (or string) values ``data[offsets[i]:offsets[i + 1]]`` without copying ``data``."""
    kind = kind or pa.binary()
    return pa.Array.from_buffers(
        kind, len(offsets) - 1, [None, pa.py_buffer(np.ascontiguousarray(offsets, dtype=np.int32)), pa.py_buffer(data)]
    )


def add_text_columns(
    docs: DataFrame,
    text: str,
    new: T.StructType,
    compute: Callable[[pa.Array], list[pa.Array]],
    keep_text: bool = True,
    slice_bytes: int = 4 << 20,
) -> DataFrame:
    """Append columns that ``compute`` derives from whole texts, a slice of rows at a time.

    Columns of ``docs`` named like a new one (in any case) are replaced by it.
    ``compute`` gets an Arrow string array, which may hold nulls, and returns
    one array for each field of ``new``.  Without ``keep_text`` the text itself
    does not travel back from Python.
    """
    ship_package(docs.sparkSession)
    taken = {n.lower() for n in new.fieldNames()} - {text.lower()}
    kept = docs.select(*[docs[f"`{c}`"] for c in docs.columns if c.lower() not in taken])
    back = [i for i, f in enumerate(kept.schema.fields) if keep_text or f.name != text]
    at = kept.columns.index(text)
    schema = T.StructType([kept.schema.fields[i] for i in back] + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text, slice_bytes):
                columns = [part.column(i) for i in back] + compute(part.column(at))
                yield pa.RecordBatch.from_arrays(columns, names=schema.fieldNames())
                del columns
            release_memory()

    return kept.mapInArrow(run, schema)
