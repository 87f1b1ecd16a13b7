"""Files of token ids in document order, compressed by a static numeral coder.

The files are Parquet.  A row holds a run of whole documents: their keys and
lengths, one frequency table, and the blocks coded with it.  Rows are
numbered within their file, and files follow the order of the keys.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.batches import binary_array, buffer_of, text_slices
from candela.llm.bpe import codec
from candela.llm.rans import CorruptBlock, Packed, pack, unpack
from candela.runtime import ship_package

#: Tokens after which a row is closed; a longer document has a row of its own.
ROW_TOKENS = 4 << 20
SCHEMA = (
    "part int, offset long, keys array<long>, lengths array<long>, n_tokens long, symbols binary, frequencies binary, "
    "streams binary, ends array<long>, states binary, checksums array<long>, documents_checksum long"
)


def write_tokens(docs: DataFrame, path: str, tokenizer_json: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode whole texts, end each with ``end_id``, and write them to the new folder ``path`` by ascending integer ``key``.

    A null or empty text is stored as its end id alone.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    ordered = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    ordered = ordered.repartitionByRange("key").sortWithinPartitions("key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part, offset = codec(shared.value), TaskContext.get().partitionId(), 0
        keys: list[pa.Array] = []
        lengths: list[np.ndarray] = []
        tokens: list[np.ndarray] = []

        def row() -> pa.RecordBatch:
            nonlocal offset, keys, lengths, tokens
            flat, ids, sizes = np.concatenate(tokens), pa.concat_arrays(keys), np.concatenate(lengths)
            p = pack(flat)
            values = [
                part, offset, ids.to_pylist(), sizes.tolist(), len(flat),
                p.symbols.astype("<u4").tobytes(), p.frequencies.astype("<u4").tobytes(), p.streams.astype("<u4").tobytes(),
                p.ends.tolist(), p.states.astype("<u8").tobytes(), p.checksums.tolist(), documents_checksum(ids, sizes, len(flat)),
            ]
            offset += len(flat)
            keys, lengths, tokens = [], [], []
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, ARROW.types)], schema=ARROW)

        for batch in batches:
            for piece in text_slices(batch, "text"):
                ids = own.encode(piece.column("text"))
                starts, data = buffer_of(ids)
                starts = starts // 4
                ended = np.insert(data.view("<u4")[starts[0] : starts[-1]], starts[1:] - starts[0], end_id)
                keys.append(piece.column("key")), lengths.append(np.diff(starts) + 1), tokens.append(ended)
                if sum(map(len, tokens)) >= ROW_TOKENS:
                    yield row()
        if tokens:
            yield row()

    ordered.mapInArrow(run, SCHEMA).write.parquet(path)


def documents_checksum(keys: pa.Array, lengths: np.ndarray, n_tokens: int) -> int:
    """Checksum of the documents' keys (null as 0) and lengths and the number of all tokens."""
    known = pc.fill_null(keys, 0).to_numpy(zero_copy_only=False)
    return zlib.crc32(np.concatenate((known, lengths, [n_tokens])).astype("<i8").tobytes())


_KINDS = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
ARROW = pa.schema([(name, _KINDS[kind]) for name, kind in (field.split(" ") for field in SCHEMA.split(", "))])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token folder: ``key``, ``start`` (ids of all documents before it), ``n_tokens`` and ``token_ids``.

    ``token_ids`` holds little-endian unsigned 32-bit integers with the end id.
    Damaged blocks raise an error.
    """
    ship_package(spark)
    rows = spark.read.schema(SCHEMA).parquet(path)
    # one number per file comes to the driver
    sizes = rows.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    starts, total = {}, 0
    for r in sizes:
        starts[r["part"]] = total
        total += r["n"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                of = {name: batch.column(name)[i] for name in ARROW.names}
                words = {n: np.frombuffer(of[n].as_buffer(), "<u4") for n in ("symbols", "frequencies", "streams")}
                packed = Packed(
                    n_tokens=of["n_tokens"].as_py(), ends=of["ends"].values.to_numpy(),
                    states=np.frombuffer(of["states"].as_buffer(), "<u8").reshape(len(of["ends"].values), -1),
                    checksums=of["checksums"].values.to_numpy(), symbols=words["symbols"],
                    frequencies=words["frequencies"].astype(np.int64), streams=words["streams"],
                )
                lengths = of["lengths"].values.to_numpy()
                if documents_checksum(of["keys"].values, lengths, packed.n_tokens) != of["documents_checksum"].as_py():
                    raise CorruptBlock("the list of documents is damaged")
                ends = np.concatenate(([0], np.cumsum(lengths)))
                ids = binary_array(unpack(packed).astype("<u4").view(np.uint8), ends * 4)
                first = starts[of["part"].as_py()] + of["offset"].as_py()
                yield pa.RecordBatch.from_arrays(
                    [of["keys"].values, pa.array(first + ends[:-1]), pa.array(lengths), ids], names=["key", "start", "n_tokens", "token_ids"]
                )

    return rows.mapInArrow(run, "key long, start long, n_tokens long, token_ids binary")
