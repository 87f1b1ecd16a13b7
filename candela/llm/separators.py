"""Token counts of documents in flat token files.

Such files hold nothing but token ids, one document after the other, each
closed by a separator id.  Blocks of all files are searched in parallel; a
running maximum over the blocks of a file then tells where the document that
enters a block began, so documents may span any number of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.runtime import ship_package
from candela.sources.sinks import checkpointed


def count_tokens(files: DataFrame, separator: int, id_type: str = "<u2", block_bytes: int = 32 << 20) -> DataFrame:
    """One row per document: ``path``, ``position`` in its file from 0, ``start`` (in tokens) and ``n_tokens`` without the separator.

    ``files`` has the columns ``path`` and ``length`` (in bytes), as Spark's
    binary file source lists them; paths are opened by Arrow's file systems.
    Tokens after a file's last separator are a document of their own.  Empty
    files have no documents, and two separators in a row enclose an empty one.
    """
    ship_package(files.sparkSession)
    width = np.dtype(id_type).itemsize
    step = block_bytes // width * width
    blocks = files.filter("length > 0").select(
        "path", "length", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(step))).alias("block")
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, length, block in zip(*(batch.column(n).to_pylist() for n in ("path", "length", "block"))):
                if length % width:
                    raise ValueError(f"{path} does not hold whole {width}-byte ids")
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as f:
                    ids = np.frombuffer(f.read_at(min(step, length - block), block), id_type)
                ends = np.flatnonzero(ids == separator) + block // width
                if block + step >= length and ids[-1] != separator:
                    ends = np.append(ends, length // width)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path]), pa.array([block], pa.int64()), pa.array([ends.tolist()], pa.list_(pa.int64()))],
                    names=["path", "block", "ends"],
                )

    # each block is a task's worth of reading, whatever the number of files
    spread = blocks.repartition(max(8, files.sparkSession.sparkContext.defaultParallelism * 4), "path", "block")
    found = checkpointed(spread.mapInArrow(scan, "path string, block long, ends array<long>").filter("size(ends) > 0"))
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.select("path", "block", F.size("ends").alias("n"), F.element_at("ends", -1).alias("last")).select(
        "path", "block",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"),
        F.coalesce(F.max("last").over(before) + 1, F.lit(0)).alias("open_since"),
    )
    each = found.join(carried, ["path", "block"]).select("path", "earlier", "open_since", "ends", F.posexplode("ends").alias("i", "end"))
    start = F.when(F.col("i") == 0, F.col("open_since")).otherwise(F.element_at("ends", F.greatest("i", F.lit(1))) + 1)
    return each.select("path", (F.col("earlier") + F.col("i")).alias("position"), start.alias("start"), (F.col("end") - start).alias("n_tokens"))
