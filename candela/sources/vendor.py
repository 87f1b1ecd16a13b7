"""Vendor bar files: CSV with a header, and vendor column names.

Vendors spell columns in title case (``Date``, ``Adj Close``, ``Datetime``)
and add extras (``Dividends``, ``Stock Splits``).  ``normalize_bars`` maps any
spelling to the snake_case contract case-insensitively and drops the extras.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.sources.sinks import checkpointed
from candela.sources.tables import SCHEMAS

# What Spark knows of the file that a line comes from.
FILE_FACTS = ("file_name", "file_modification_time")

# Vendor spellings of the bar columns, compared after lower-casing and removing
# spaces and underscores, and the contract name each maps to.
VENDOR_NAMES = {
    "symbol": "symbol",
    "ticker": "symbol",
    "date": "trade_date",
    "tradedate": "trade_date",
    "datetime": "bar_time",
    "bartime": "bar_time",
    "open": "open",
    "high": "high",
    "low": "low",
    "close": "close",
    "adjclose": "adj_close",
    "volume": "volume",
    "sourcefile": "source_file",
    "loadedat": "loaded_at",
    "fetchedat": "fetched_at",
} | {name.replace("_", ""): name for name in FILE_FACTS}


def _canon(name: str) -> str:
    return re.sub(r"[\s_]+", "", name.strip().lower())


def normalize_bars(df: DataFrame, keep: tuple[str, ...] | None = None) -> DataFrame:
    """Rename vendor columns to the contract names; drop unknown extras.

    When the frame has a ``Date`` column but no ``Datetime``, the date is the
    bar time.  ``keep`` restricts and orders the output columns.
    """
    mapping: dict[str, str] = {}
    for c in df.columns:
        target = VENDOR_NAMES.get(_canon(c))
        if target and target not in mapping.values():
            mapping[c] = target
    if "bar_time" not in mapping.values() and "trade_date" in mapping.values() and keep and "bar_time" in keep:
        src = next(k for k, v in mapping.items() if v == "trade_date")
        mapping[src] = "bar_time"
    out = df.select([F.col(f"`{src}`").alias(dst) for src, dst in mapping.items()])
    if keep:
        missing = [c for c in keep if c not in out.columns]
        if missing:
            raise ValueError(f"vendor data lacks columns {missing}")
        out = out.select(*keep)
    return out


def read_vendor_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read vendor CSV files with a header as text, with the vendor's own column names.

    All files must have the same header: one with other or reordered columns
    fails, as its values would end up in the wrong columns.
    """
    return spark.read.option("header", True).option("enforceSchema", False).csv(path)


def read_daily_csv(spark: SparkSession, path: str, symbol: str | None = None) -> DataFrame:
    """Daily vendor CSV files as the lines that daily cleaning takes.

    Columns are found by name and values that do not parse become NULL.  Where
    the files do not say so themselves, a line belongs to ``symbol``, its
    source is the file's name, and it was loaded when the file was last written.
    """
    raw = read_vendor_csv(spark, path)
    lines = normalize_bars(raw.select("*", "_metadata.file_name", "_metadata.file_modification_time"))
    own = {"source_file": F.col("file_name"), "loaded_at": F.col("file_modification_time")}
    if symbol is not None:
        own["symbol"] = F.lit(symbol)
    given = {c: F.col(c) for c in lines.columns if c not in FILE_FACTS}
    missing = [f.name for f in SCHEMAS["daily_bars"] if f.name not in given | own]
    if missing:
        raise ValueError(f"vendor files lack columns {missing}")
    values = own | given
    return lines.select(*[_parsed(values[f.name], f.dataType).alias(f.name) for f in SCHEMAS["daily_bars"]])


#: Columns that every daily file must have, by their contract names.
DAILY_COLUMNS = ("trade_date", "open", "high", "low", "close", "adj_close", "volume")


def read_daily_folder(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """All daily CSV files under ``path``, whose columns may differ in order and number from file to file.

    Files lie in folders ``symbol=S/loaded_at=T/source_file=F``, as those belong
    to a file and not to its lines; ``T`` is a time with its zone.  Returns the
    lines that daily cleaning takes, and the rejected files (``file`` and
    ``missing``, the columns that their header lacks).  A file's first line
    that is not blank is its header, and lines equal to it are no data.  Values
    hold no line breaks.
    """
    layout = "value string, symbol string, loaded_at string, source_file string"
    lines = spark.read.schema(layout).text(path).select("*", "_metadata.file_path", "_metadata.file_block_start")
    lines = lines.filter(F.trim("value") != "")
    first = lines.filter("file_block_start = 0").withColumn("place", F.monotonically_increasing_id())
    headers = first.groupBy(F.col("file_path").alias("file")).agg(F.min_by("value", "place").alias("header"))
    headers = checkpointed(headers)
    widest = headers.agg(F.max(F.size(F.split("header", ",")))).first()[0] or 1
    cells = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(widest)])

    def parsed(line: str) -> Column:
        return F.from_csv(line, cells.simpleString()[7:-1].replace(":", " "))

    def listed(row: str) -> Column:
        return F.array(*[F.col(f"{row}.{c}") for c in cells.fieldNames()])

    spelled = {n: [v for v, name in VENDOR_NAMES.items() if name == n] for n in DAILY_COLUMNS}
    names = F.transform(listed("cells"), lambda c: F.regexp_replace(F.lower(c), r"[\s_\x{FEFF}]+", ""))
    headers = headers.withColumn("cells", parsed("header")).withColumn("names", names)
    at = {n: F.greatest(*[F.coalesce(F.array_position("names", v), F.lit(0)) for v in [*vs, vs[0]]]) for n, vs in spelled.items()}
    headers = headers.select("file", "header", *[p.cast("int").alias(f"at_{n}") for n, p in at.items()])
    missing = F.array_compact(F.array(*[F.when(F.col(f"at_{n}") == 0, F.lit(n)) for n in DAILY_COLUMNS]))
    headers = headers.withColumn("missing", missing)

    found = lines.join(headers.filter(F.size("missing") == 0), F.col("file_path") == F.col("file")).filter("value <> header")
    found = found.withColumn("cells", parsed("value")).withColumn("cells", listed("cells"))
    values = {n: F.get("cells", F.col(f"at_{n}") - 1) for n in DAILY_COLUMNS}
    values |= {n: F.col(n) for n in ("symbol", "loaded_at", "source_file")}
    daily = found.select(*[_parsed(values[f.name], f.dataType).alias(f.name) for f in SCHEMAS["daily_bars"]])
    return daily, headers.filter(F.size("missing") > 0).select("file", "missing")


def _parsed(value: Column, kind: T.DataType) -> Column:
    if isinstance(kind, T.LongType):  # volumes may be written as 1200.0
        return value.try_cast("double").try_cast(kind)
    number = value.try_cast(kind)
    return F.when(~F.isnan(number), number) if isinstance(kind, T.DoubleType) else number
