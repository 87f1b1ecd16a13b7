"""Writing tables: overwrite, partition overwrite and versions by batch.

Jobs write to locations their caller names.  ``run_folder`` gives a fresh,
uniquely named folder under the session's checkpoint directory for callers
that want one per run, which is the shared folder a cluster names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The folder of intermediate data that driver and executors share.

    ``spark.checkpoint.dir`` names it.  Where that is unset, it is a new folder
    on the session's default file system: shared on a cluster, local otherwise.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(f"/tmp/candela-checkpoints-{uuid.uuid4().hex[:12]}")
        root = path.getFileSystem(conf).makeQualified(path).toString()
        spark.sparkContext.setCheckpointDir(root)
    return root


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so lost executors cost no rework."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder path, unique to this call, under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "candela-runs", f"{name}-{uuid.uuid4().hex[:12]}")


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
) -> None:
    """Write ``df`` as parquet.  With ``partition_by`` and mode 'overwrite',
    only the partitions present in ``df`` are replaced (dynamic overwrite)."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    w.parquet(path)


def hadoop_path(spark: SparkSession, path: str):
    """``(files, place)``: the file system that holds ``path`` and the path on it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def table_exists(spark: SparkSession, path: str) -> bool:
    files, place = hadoop_path(spark, path)
    return files.exists(place)


def write_version(df: DataFrame, path: str, date: str, batch: int) -> None:
    """Add what batch ``batch`` says about each date it covers; a retried batch replaces its own rows only."""
    write_table(df.withColumn("batch", F.lit(batch).cast("long")), path, partition_by=[date, "batch"])


def read_version(spark: SparkSession, path: str, latest: dict[dt.date, int], date: str, schema: str | None = None) -> DataFrame:
    """The rows that the batch in ``latest`` wrote for each date; only the folders of these are read.

    A date whose latest batch left no rows has none, whatever earlier batches
    wrote.  A table that may have no rows at all needs its ``schema``.
    """
    named = F.concat_ws("/", F.col(date).cast("string"), F.col("batch").cast("string"))
    reader = spark.read.schema(f"{schema}, batch long") if schema else spark.read
    return reader.parquet(path).filter(named.isin([f"{day}/{batch}" for day, batch in latest.items()])).drop("batch")
