"""Explicit schemas of the market tables and their readers.

Tables are read with a declared schema, never an inferred one, so that a job
fails early when a vendor changes a column and so that the plan carries the
types Catalyst needs for pushdown.  NaN in a double column is turned into
NULL by ``read_table``, so that "missing" has a single representation.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, D, L, I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()
TS, NTZ, DT = T.TimestampType(), T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "instruments": _schema(
        ("symbol", S), ("instrument_id", L), ("name", S), ("exchange", S), ("currency", S),
        ("sector", S), ("listed_on", DT), ("tick_size", D),
    ),
    "daily_bars": _schema(
        ("symbol", S), ("trade_date", S), ("open", D), ("high", D), ("low", D), ("close", D),
        ("adj_close", D), ("volume", L), ("source_file", S), ("loaded_at", TS),
    ),
    "minute_bars": _schema(
        ("symbol", S), ("bar_time", NTZ), ("open", D), ("high", D), ("low", D), ("close", D),
        ("volume", L), ("dividends", D), ("stock_splits", D), ("fetched_at", TS),
    ),
    "ticks": _schema(
        ("tick_id", L), ("symbol", S), ("trade_ts", TS), ("price", D), ("size", L), ("venue", S),
        ("conditions", T.ArrayType(S, True)), ("received_at", TS),
    ),
    "served_models": _schema(
        ("model_id", L), ("model_name", S), ("symbol", S), ("dialect", S),
        ("features", T.ArrayType(S, True)), ("coefficients", T.ArrayType(D, True)),
        ("intercept", D), ("trained_at", TS), ("train_start", DT), ("train_end", DT),
        ("status", S),
    ),
    "forecast_log": _schema(
        ("forecast_id", L), ("run_id", S), ("model_name", S), ("symbol", S), ("made_at", TS),
        ("target_date", DT), ("horizon", I), ("predicted", D), ("lower", D), ("upper", D),
    ),
}

MARKET_TABLES = tuple(SCHEMAS)

# Price and size measures of the daily vendor lines, in their stored order.
DAILY_MEASURES = ("open", "high", "low", "close", "adj_close", "volume")


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a data folder: a parquet file or directory."""
    return os.path.join(root, f"{name}.parquet")


def nan_as_null(df: DataFrame) -> DataFrame:
    """Every top-level double column with NaN replaced by NULL."""
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]
    if not doubles:
        return df
    return df.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in doubles})


def read_table(spark: SparkSession, root: str, name: str, nan_as_null: bool = True) -> DataFrame:
    """Read one market table with its declared schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
    return globals()["nan_as_null"](df) if nan_as_null else df


def stream_source(spark: SparkSession, root: str, name: str) -> str:
    """A path the file stream source accepts for table ``name``: its folder of
    parquet files, or a pattern for exactly the one file that it is."""
    path = table_path(root, name)
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return path if files.getFileStatus(place).isDirectory() else f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read the files of table ``name`` at ``path`` as a stream, in arrival order."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return nan_as_null(reader.parquet(path))


def read_stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table exactly as stored: its own columns and types, NaN included."""
    return spark.read.parquet(table_path(root, name))
